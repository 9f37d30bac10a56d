"""Each named query against its reference SQL in DuckDB, on small tables with odd rows."""

from __future__ import annotations

import pytest

from civicpulse.plans import catalog
from civicpulse.plans.sql import reference_names, reference_sql
from tests.compare import assert_same_rows, duckdb_rows

# Floating-point statistics are summed in a different order by the two engines.
TOLERANCE = {"resolution_by_agency": 1e-4, "resolution_by_acronym": 1e-4}

NAMES = reference_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    check(spark, odd_dir, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_small_tables(spark, small_dir, name):
    check(spark, small_dir, name)


def check(spark, folder, name):
    df = getattr(catalog, name)(spark, folder)
    cols, expected = duckdb_rows(folder, reference_sql(name))
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, TOLERANCE.get(name, 1e-9), name)

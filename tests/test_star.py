"""The star of requests: numbers match combinations, nothing is lost, and later loads keep the numbers."""

from __future__ import annotations

import os

import pytest

from civicpulse.plans import star
from civicpulse.plans.jobs import refresh_snapshot_with_exports
from civicpulse.workspace import current_version


@pytest.fixture()
def inputs(odd_dir):
    return [os.path.join(odd_dir, f"{name}.parquet") for name in ("service_requests", "request_export_lines")]


def rows(df):
    return sorted(map(str, df.collect()))


def registers(spark, folder):
    version = current_version(spark, folder)
    return {name: spark.read.parquet(f"{folder}/version={version}/registers/{name}").collect() for name in star.DIMENSIONS}


def test_star_gives_back_every_request(spark, inputs, scratch):
    facts = star.build_star_schema(spark, *inputs, f"{scratch}/star")
    refreshed = refresh_snapshot_with_exports(spark, *inputs, f"{scratch}/refreshed")
    columns = [*star.FACT_COLUMNS, *[c for names in star.DIMENSIONS.values() for c in names]]
    assert rows(star.join_star(spark, f"{scratch}/star").select(columns)) == rows(refreshed.select(columns))
    assert facts.columns == [*star.FACT_COLUMNS, *[f"{name}_id" for name in star.DIMENSIONS]]
    for name, names in star.DIMENSIONS.items():
        table = star.read_star(spark, f"{scratch}/star", name)
        n = table.count()
        assert n == table.select(f"{name}_id").distinct().count() == refreshed.select(*names).distinct().count()
        assert table.where(f"{name}_id is null").count() == 0


def test_later_loads_keep_the_numbers(spark, inputs, scratch):
    snapshot, lines = inputs
    some = f"{scratch}/some-lines"
    table = spark.read.parquet(lines)
    first_file = table.agg({"file_name": "min"}).first()[0]
    table.where(table["file_name"] == first_file).write.parquet(some)
    star.build_star_schema(spark, snapshot, some, f"{scratch}/star")
    before = registers(spark, f"{scratch}/star")
    star.build_star_schema(spark, snapshot, lines, f"{scratch}/star")
    after = registers(spark, f"{scratch}/star")
    for name in star.DIMENSIONS:
        assert set(before[name]) <= set(after[name])
        assert len({r[0] for r in after[name]}) == len(after[name]) == len({r[1:] for r in after[name]})
    assert sum(map(len, after.values())) > sum(map(len, before.values()))
    # A rerun with the same inputs gives the same tables.
    facts = rows(star.read_star(spark, f"{scratch}/star", "requests"))
    assert rows(star.build_star_schema(spark, snapshot, lines, f"{scratch}/star")) == facts


def test_stopped_load_shows_no_new_table(spark, inputs, scratch, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(star, "commit_version", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        star.build_star_schema(spark, *inputs, f"{scratch}/star")
    assert current_version(spark, f"{scratch}/star") is None


def test_numbers_follow_on(spark):
    df = spark.range(5_000).selectExpr("cast(id as string) as a", "if(id % 2 = 0, null, id) as b")
    got = {r["n"]: r["a"] for r in star.number_rows(df, 11, "n").collect()}
    assert sorted(got) == list(range(11, 5_011))
    assert got == {r["n"]: r["a"] for r in star.number_rows(df.repartition(3), 11, "n").collect()}

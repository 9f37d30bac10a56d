"""Repeatable random samples.

Spark's ``DataFrame.sample`` draws per partition, so the same seed gives another
sample when the input is split differently. :func:`sample_rows` decides each row from a
hash of the seed, the row's values and, among equal rows, the number of the copy. The
sample then depends on the rows and the seed only, not on files or partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Keep each row independently with probability ``fraction``, equal rows each on their own.

    Equal rows are counted (a partial aggregation, so very many copies cost one row per
    task), then numbered again, and each copy is drawn by itself.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be between 0 and 1")
    columns = df.columns
    copies = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    copy = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_copy")
    numbered = copies.select(*columns, copy)
    h = F.xxhash64(F.lit(seed), *columns, "_copy")
    return numbered.where(F.pmod(h, F.lit(_BUCKETS)) < F.lit(int(round(fraction * _BUCKETS)))).select(*columns)

"""Which values occur at the same places more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cooccurring_values(df: DataFrame, place: str, value: str) -> DataFrame:
    """``value_a, value_b, places_a, places_b, places_both, lift`` for each two values that share a place.

    ``value_a`` is the smaller one. ``lift`` compares the places with both to what independent values would
    give: above 1 they meet more often. Rows with a null place or value are ignored.

    Every place is first reduced to its distinct values, so the pairs at a place are bounded by the number of
    values, not of rows. Single values and places are counted in the same pass as the pairs.
    """
    values = df.where(F.col(place).isNotNull() & F.col(value).isNotNull())
    values = values.groupBy(place).agg(F.array_sort(F.collect_set(value)).alias("values"))
    pairs = F.transform(
        "values",
        lambda a, i: F.transform(F.slice("values", i + 1, F.size("values") - i), lambda b: F.struct(a.alias("a"), b.alias("b"))),
    )
    any_place = F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    counts = values.select(F.explode(F.concat(any_place, F.flatten(pairs))).alias("pair")).groupBy("pair.a", "pair.b").count()
    single = counts.where("a = b")
    return (
        counts.where("a < b")
        .join(single.select("a", F.col("count").alias("places_a")), "a")
        .join(single.select("b", F.col("count").alias("places_b")), "b")
        .join(counts.where("a is null").select(F.col("count").alias("places")), F.lit(True))
        .select(
            F.col("a").alias("value_a"),
            F.col("b").alias("value_b"),
            "places_a",
            "places_b",
            F.col("count").alias("places_both"),
            (F.col("count") * F.col("places") / (F.col("places_a") * F.col("places_b"))).alias("lift"),
        )
    )

"""The ten request reports: shares, rankings, time patterns and resolution times.

Each report takes a request table (usually the cleaned one) and, where it reports a
share of all requests, the denominator ``total``: a number, a column (for example a
scalar subquery) or ``None`` for the row count of the input itself. Every report
aggregates first and runs its windows over aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions import format_percent, time_part
from civicpulse.operators.cleaning import exclude_containing, exclude_sentinel
from civicpulse.operators.grouping import as_total, group_count, share_in_parent, share_of_total, sorted_small
from civicpulse.operators.ranking import group_mode, keep_top_dense, top_per_group
from civicpulse.operators.stats import rounded_resolution_stats, slowest
from civicpulse.schema import CLOSED, UNSPECIFIED

Total = int | float | Column | DataFrame | None


def top_agencies(df: DataFrame, total: Total = None, k: int = 10) -> DataFrame:
    """The ``k`` agency names with the most requests and their share of ``total``."""
    shares = share_of_total(df, "agency_name", total)
    return shares.orderBy(F.col("count_service_requests").desc(), F.col("agency_name").asc_nulls_last()).limit(k)


def agency_top_complaints(df: DataFrame, k: int = 5, n: int = 3) -> DataFrame:
    """Top ``n`` complaint types (dense rank, ties kept) in the ``k`` busiest agencies
    (dense rank of agency volume), with each type's share of its agency."""
    pairs = share_in_parent(
        df, "agency_name", "complaint_type", "count_sr_by_agency", "count_sr_by_agency_complaint", None
    )
    kept = top_per_group(keep_top_dense(pairs, "count_sr_by_agency", k), "agency_name", "count_sr_by_agency_complaint", n)
    out = kept.select(
        "agency_name",
        "complaint_type",
        "count_sr_by_agency",
        "count_sr_by_agency_complaint",
        format_percent(F.col("count_sr_by_agency_complaint") / F.col("count_sr_by_agency")).alias("percentage_in_agency"),
    )
    return sorted_small(
        out,
        F.col("count_sr_by_agency").desc(),
        F.col("agency_name").asc_nulls_last(),
        F.col("count_sr_by_agency_complaint").desc(),
        F.col("complaint_type").asc_nulls_last(),
    )


def borough_share(df: DataFrame, total: Total = None) -> DataFrame:
    """Requests per borough and each borough's share of ``total``."""
    shares = share_of_total(df, "borough", total)
    return sorted_small(shares, F.col("count_service_requests").desc(), F.col("borough").asc_nulls_last())


def channel_share(df: DataFrame, total: Total = None) -> DataFrame:
    """Requests per submission channel and each channel's share of ``total``."""
    shares = share_of_total(df, "open_data_channel_type", total)
    return sorted_small(shares, F.col("count_service_requests").desc(), F.col("open_data_channel_type").asc_nulls_last())


def channel_by_year(df: DataFrame) -> DataFrame:
    """Each channel's share of each creation year's requests; empty pairs give no row."""
    years = df.select(time_part("created_date", "year").alias("year"), "open_data_channel_type")
    out = share_in_parent(years, "year", "open_data_channel_type", "count_sr_by_year", "count_sr_by_year_channel")
    return sorted_small(
        out,
        F.col("year").asc_nulls_last(),
        F.col("count_sr_by_year_channel").desc(),
        F.col("open_data_channel_type").asc_nulls_last(),
    )


def complaint_hotspots(df: DataFrame, k: int = 5, n: int = 3) -> DataFrame:
    """Top ``n`` ZIP codes of the ``k`` most frequent complaint types with a known place.

    Rows with an ``Unspecified`` (or null) ZIP or borough are left out. Counts are per
    complaint and per (complaint, ZIP) over all boroughs, but a ZIP seen in two
    boroughs gives one row per borough, each with the full pair count.
    """
    located = exclude_sentinel(df, ["incident_zip", "borough"], UNSPECIFIED)
    triples = group_count(located, ["complaint_type", "borough", "incident_zip"], "_n")
    with_counts = triples.select(
        "complaint_type",
        "borough",
        "incident_zip",
        F.sum("_n").over(Window.partitionBy("complaint_type")).alias("count_sr_by_complaint"),
        F.sum("_n").over(Window.partitionBy("complaint_type", "incident_zip")).alias("count_sr_by_complaint_zipcode"),
    )
    kept = top_per_group(
        keep_top_dense(with_counts, "count_sr_by_complaint", k), "complaint_type", "count_sr_by_complaint_zipcode", n
    )
    out = kept.select(
        "complaint_type",
        "borough",
        "incident_zip",
        "count_sr_by_complaint",
        "count_sr_by_complaint_zipcode",
        format_percent(F.col("count_sr_by_complaint_zipcode") / F.col("count_sr_by_complaint")).alias(
            "percentage_in_complaint"
        ),
    )
    return sorted_small(
        out,
        F.col("count_sr_by_complaint").desc(),
        F.col("complaint_type").asc_nulls_last(),
        F.col("count_sr_by_complaint_zipcode").desc(),
        F.col("incident_zip").asc_nulls_last(),
        F.col("borough").asc_nulls_last(),
    )


def hourly_top_complaint(df: DataFrame, total: Total = None) -> DataFrame:
    """For each hour of the day, the most frequent complaint type(s), the hour's volume
    and the hour's share of ``total``. ``Unspecified`` (and null) complaints are left out;
    ``total`` defaults to the input's rows before that filter."""
    denominator = as_total(total, df)
    kept = exclude_sentinel(df, ["complaint_type"], UNSPECIFIED)
    hours = kept.select(time_part("created_date", "hour").alias("hour"), "complaint_type")
    pairs = share_in_parent(hours, "hour", "complaint_type", "count_sr_by_hour", "count_sr_by_hour_complaint", None)
    out = group_mode(pairs, "hour", "count_sr_by_hour_complaint").select(
            "hour",
            F.col("complaint_type").alias("recurrent_complaint_type"),
            "count_sr_by_hour",
            "count_sr_by_hour_complaint",
            format_percent(F.col("count_sr_by_hour") / denominator).alias("percentage_hour"),
    )
    return sorted_small(
        out, F.col("count_sr_by_hour").desc(), F.col("hour").asc(), F.col("recurrent_complaint_type").asc()
    )


def resolution_by_agency(df: DataFrame, k: int = 15) -> DataFrame:
    """Rounded resolution statistics of the ``k`` slowest agency names, over closed
    requests of agencies whose name does not contain ``School``."""
    closed = exclude_containing(df.where(F.col("status") == CLOSED), "agency_name", "School")
    return slowest(rounded_resolution_stats(closed, "agency_name"), "agency_name", k)


def resolution_by_acronym(df: DataFrame, k: int = 15) -> DataFrame:
    """Rounded resolution statistics of the ``k`` slowest agency acronyms, over all closed
    requests; the acronym is output as ``agency_acronym``."""
    closed = df.where(F.col("status") == CLOSED)
    return slowest(rounded_resolution_stats(closed, "agency", "agency_acronym"), "agency_acronym", k)


def resolution_by_borough(df: DataFrame) -> DataFrame:
    """Rounded resolution statistics per borough over closed requests, slowest first."""
    closed = df.where(F.col("status") == CLOSED)
    stats = rounded_resolution_stats(closed, "borough")
    return sorted_small(stats, F.col("avg_time").desc_nulls_last(), F.col("borough").asc_nulls_last())


def monthly_top_complaints(df: DataFrame, total: Total = None, n: int = 3) -> DataFrame:
    """Top ``n`` complaint types (dense rank) of each calendar month, all years pooled,
    with the month's share of ``total`` and each type's share of its month."""
    denominator = as_total(total, df)
    kept = exclude_sentinel(df, ["complaint_type"], UNSPECIFIED)
    months = kept.select(time_part("created_date", "month").alias("month"), "complaint_type")
    pairs = share_in_parent(months, "month", "complaint_type", "count_sr_by_month", "count_sr_by_month_complaint", None)
    out = top_per_group(pairs, "month", "count_sr_by_month_complaint", n).select(
            "month",
            F.col("complaint_type").alias("recurrent_complaint_types"),
            "count_sr_by_month",
            format_percent(F.col("count_sr_by_month") / denominator).alias("percentage_month"),
            "count_sr_by_month_complaint",
            format_percent(F.col("count_sr_by_month_complaint") / F.col("count_sr_by_month")).alias(
            "percentage_complaint_month"
        ),
    )
    return sorted_small(
        out, F.col("month").asc(), F.col("count_sr_by_month_complaint").desc(), F.col("recurrent_complaint_types").asc()
    )


def channel_year_rollup(df: DataFrame) -> DataFrame:
    """Requests per (year, channel), with yearly subtotals and a grand total, in one pass."""
    years = df.select(time_part("created_date", "year").alias("year"), "open_data_channel_type")
    rolled = years.rollup("year", "open_data_channel_type").agg(
        F.count(F.lit(1)).alias("requests"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "pair").when(F.col("_g") == 1, "year").otherwise("total")
    out = rolled.select(level.alias("level"), "year", "open_data_channel_type", "requests")
    return sorted_small(out, F.col("year").asc_nulls_last(), F.col("open_data_channel_type").asc_nulls_last())

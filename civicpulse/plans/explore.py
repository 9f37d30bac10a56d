"""Questions asked of the raw request table: volumes, rankings, checks and trends.

These work on raw rows: nulls are values of their own and nothing is cleaned first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions.expressions import longer_than
from civicpulse.functions import day_units, days_from_units, duration_days, time_part
from civicpulse.operators.changes import duplicate_keys
from civicpulse.operators.cleaning import keep_domain
from civicpulse.operators.cooccurrence import cooccurring_values
from civicpulse.operators.grouping import (
    group_count,
    partition_count,
    share_in_parent,
    share_of_total,
    sorted_small,
    top_values,
)
from civicpulse.operators.incidents import group_incidents
from civicpulse.operators.reshape import melt
from civicpulse.operators.quantiles import approx_quantiles, lower_median
from civicpulse.operators.ranking import dense_rank_desc, group_mode, rank_within, top_per_group, top_rows_per_group
from civicpulse.operators.stats import partition_stats
from civicpulse.operators.survival import closing_curve
from civicpulse.schema import CLOSED, UNSPECIFIED, VALID_CHANNELS
from civicpulse.workspace import keep_table

# Default snapshot cut-off for the open backlog.
SNAPSHOT_CUTOFF = dt.datetime(2023, 1, 1)


def closed_with_days(raw: DataFrame, require_closed_date: bool = True) -> DataFrame:
    """Rows with status exactly ``Closed`` (and a closing time), with unrounded ``days``."""
    rows = raw.where(F.col("status") == CLOSED)
    if require_closed_date:
        rows = rows.where(F.col("closed_date").isNotNull())
    return rows.withColumn("days", duration_days("created_date", "closed_date"))


def top_complaints_of_top_agencies(raw: DataFrame, k: int = 5, n: int = 5) -> DataFrame:
    """The ``n`` most frequent complaint types of each of the ``k`` busiest agency names.

    Ties in either list go to the smaller value, null last, so there are at most
    ``k * n`` rows. The ``k`` agencies are a ``k``-row table, broadcast to the pairs.
    """
    pairs = group_count(raw, ["agency_name", "complaint_type"], "count")
    agencies = (
        pairs.groupBy("agency_name")
        .agg(F.sum("count").alias("_agency_count"))
        .orderBy(F.col("_agency_count").desc(), F.col("agency_name").asc_nulls_last())
        .limit(k)
        .select("agency_name")
    )
    chosen = pairs.join(F.broadcast(agencies), pairs["agency_name"].eqNullSafe(agencies["agency_name"]), "left_semi")
    top = top_rows_per_group(chosen, "agency_name", [F.col("count").desc(), F.col("complaint_type").asc_nulls_last()], n)
    return sorted_small(top, F.col("agency_name").asc_nulls_last(), F.col("count").desc(), F.col("complaint_type").asc_nulls_last())


def complaints_for_agency(raw: DataFrame, agency_name: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent complaint types of one agency name (exact spelling), null included."""
    return top_values(raw.where(F.col("agency_name") == agency_name), "complaint_type", k)


def channel_counts_by_year(raw: DataFrame) -> DataFrame:
    """Requests per creation year and valid channel."""
    valid = keep_domain(raw, "open_data_channel_type", VALID_CHANNELS)
    years = valid.select(time_part("created_date", "year").alias("created_year"), "open_data_channel_type")
    counts = group_count(years, ["created_year", "open_data_channel_type"], "count")
    return sorted_small(counts, "created_year", F.col("count").desc(), "open_data_channel_type")


def hotspots(raw: DataFrame, text: str, k: int = 5) -> DataFrame:
    """Top ``k`` boroughs and top ``k`` ZIP codes of complaints whose type contains ``text``.

    ``dimension, value, count``. Both lists come from one scan: the two columns are
    unpivoted and counted together, then limited per dimension.
    """
    kept = raw.where(F.col("complaint_type").contains(text)).select("borough", "incident_zip")
    long = melt(kept, ["borough", "incident_zip"], "dimension", "value")
    counts = group_count(long, ["dimension", "value"], "count")
    top = top_rows_per_group(counts, "dimension", [F.col("count").desc(), F.col("value").asc_nulls_last()], k)
    return sorted_small(top, "dimension", F.col("count").desc(), F.col("value").asc_nulls_last())


def requests_by_hour(raw: DataFrame) -> DataFrame:
    """Requests per hour of the day of creation."""
    hours = raw.select(time_part("created_date", "hour").alias("hour_of_the_day"))
    return sorted_small(group_count(hours, "hour_of_the_day", "count"), "hour_of_the_day")


def mean_resolution(raw: DataFrame) -> DataFrame:
    """Unrounded mean resolution time in days per agency acronym, over rows with both times."""
    rows = raw.where(F.col("created_date").isNotNull() & F.col("closed_date").isNotNull())
    return (
        rows.groupBy("agency")
        .agg(F.avg(duration_days("created_date", "closed_date")).alias("avg_resolution_time_in_days"))
    )


def resolution_stats_by_complaint(raw: DataFrame) -> DataFrame:
    """Unrounded resolution statistics per complaint type over closed requests."""
    rows = closed_with_days(raw, require_closed_date=False)
    return rows.groupBy("complaint_type").agg(
        F.count(F.lit(1)).alias("closed_requests"),
        F.avg("days").alias("avg_days"),
        F.max("days").alias("max_days"),
        F.min("days").alias("min_days"),
        F.stddev_samp("days").alias("stddev_days"),
    ).withColumn("coefficient_var", F.try_divide(F.col("stddev_days"), F.col("avg_days")))


def status_share(raw: DataFrame) -> DataFrame:
    """Requests per status value and each status's share of all rows."""
    return share_of_total(raw, "status")


def agency_volume_per_request(raw: DataFrame) -> DataFrame:
    """Every request with the number of requests of its agency name."""
    return partition_count(raw.select("unique_key", "agency_name"), "agency_name", "agency_requests")


def complaint_share_in_borough(raw: DataFrame) -> DataFrame:
    """Each complaint type's share of its borough's requests."""
    return share_in_parent(raw, "borough", "complaint_type", "borough_requests", "pair_requests")


def agency_volume_rank(raw: DataFrame) -> DataFrame:
    """Agency names by request volume with a dense rank (1 = most)."""
    counts = group_count(raw, "agency_name", "requests")
    return dense_rank_desc(counts, "requests", "volume_rank").select("agency_name", "requests", "volume_rank")


def complaint_rank_in_agency(raw: DataFrame) -> DataFrame:
    """Complaint types with their dense volume rank within each agency name."""
    pairs = group_count(raw, ["agency_name", "complaint_type"], "requests")
    return rank_within(pairs, "agency_name", "requests", "rank_in_agency")


def resolution_vs_agency_stats(raw: DataFrame) -> DataFrame:
    """Each closed request's resolution time next to its agency's statistics."""
    rows = closed_with_days(raw).select("unique_key", "agency_name", "days")
    return partition_stats(rows, "agency_name", "days", "agency_").select(
        "unique_key",
        "agency_name",
        "days",
        F.col("agency_avg").alias("agency_avg_days"),
        F.col("agency_max").alias("agency_max_days"),
        F.col("agency_min").alias("agency_min_days"),
        F.col("agency_stddev").alias("agency_stddev_days"),
    )


def requests_in_time_order(raw: DataFrame) -> DataFrame:
    """All requests ordered by creation time, then key (a range-partitioned global sort)."""
    return raw.select("unique_key", "created_date", "agency").orderBy(
        F.col("created_date").asc_nulls_last(), F.col("unique_key").asc_nulls_last()
    )


def top_descriptors_per_complaint(raw: DataFrame, n: int = 3) -> DataFrame:
    """Descriptors whose count has dense rank at most ``n`` within their complaint type."""
    pairs = group_count(raw, ["complaint_type", "descriptor"], "count")
    return top_per_group(pairs, "complaint_type", "count", n, "rank")


def modal_channel_per_borough(raw: DataFrame) -> DataFrame:
    """The most used channel(s) of each borough, with all ties."""
    pairs = group_count(raw, ["borough", "open_data_channel_type"], "count")
    return group_mode(pairs, "borough", "count")


def request_durations(raw: DataFrame) -> DataFrame:
    """Resolution days rounded to four decimals for every request with a closing time."""
    rows = raw.where(F.col("closed_date").isNotNull())
    return rows.select("unique_key", days_from_units(day_units("created_date", "closed_date")).alias("resolution_days"))


def duplicate_request_keys(raw: DataFrame) -> DataFrame:
    """Keys with more than one row and whether their rows are identical."""
    return duplicate_keys(raw, "unique_key")


BAD_CHANNEL = "bad_channel"
CLOSED_BEFORE_CREATED = "closed_before_created"


def split_invalid_requests(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into ``(passing, quarantined)``.

    Quarantined rows are whole input rows with ``reasons``, the failed rules in order:
    ``bad_channel`` (null or not a valid channel) and ``closed_before_created``.
    """
    checks = F.array(
        F.when(F.col("open_data_channel_type").isNull() | ~F.col("open_data_channel_type").isin(VALID_CHANNELS), BAD_CHANNEL),
        F.when(F.col("closed_date") < F.col("created_date"), CLOSED_BEFORE_CREATED),
    )
    reasons = F.filter(checks, lambda r: r.isNotNull())
    tagged = raw.withColumn("_reasons", reasons)
    passing = tagged.where(F.size("_reasons") == 0).drop("_reasons")
    quarantined = tagged.where(F.size("_reasons") > 0).withColumnRenamed("_reasons", "reasons")
    return passing, quarantined


def zip_borough_conflicts(raw: DataFrame) -> DataFrame:
    """ZIP codes seen under two or more boroughs (``Unspecified`` and nulls left out)."""
    rows = raw.where(
        F.col("incident_zip").isNotNull() & F.col("borough").isNotNull() & (F.col("borough") != UNSPECIFIED)
    )
    pairs = group_count(rows, ["incident_zip", "borough"], "_n")
    return (
        pairs.groupBy("incident_zip")
        .agg(F.count(F.lit(1)).alias("boroughs"), F.sum("_n").alias("requests"))
        .where(F.col("boroughs") >= 2)
    )


def canonical_agencies(raw: DataFrame) -> DataFrame:
    """Every row with its agency acronym trimmed and in upper case and one name per acronym.

    Names are repaired first (mis-decoded apostrophes, surrounding and repeated spaces); the
    most frequent repaired name of an acronym wins, the smaller one among equals.
    """
    acronym = F.upper(F.trim("agency"))
    repaired = F.regexp_replace(F.trim(F.replace("agency_name", F.lit("\u00e2\u20ac\u2122"), F.lit("\u2019"))), " +", " ")
    names = raw.select(acronym.alias("_acronym"), repaired.alias("_name")).where("_name is not null")
    counts = names.groupBy("_acronym", "_name").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("_acronym").agg(F.min(F.struct(-F.col("_n"), "_name")).getField("_name").alias("_name"))
    # Written first, so that Spark knows how small it is and leaves the rows where they are; a shuffle by
    # acronym would send all requests of a large agency to one task.
    best = keep_table(best, "agency-names")
    joined = raw.withColumn("_key", acronym).join(best, F.col("_key") == F.col("_acronym"), "left")
    return joined.withColumns({"agency": F.col("_key"), "agency_name": F.col("_name")}).select(*raw.columns)


def agency_name_variants(raw: DataFrame) -> DataFrame:
    """Acronyms used with two or more agency names, the names sorted in binary order."""
    pairs = raw.select("agency", "agency_name").where(F.col("agency_name").isNotNull()).distinct()
    return (
        pairs.groupBy("agency")
        .agg(F.sort_array(F.collect_list("agency_name")).alias("names"))
        .select("agency", "names", F.size("names").cast("int").alias("name_count"))
        .where(F.col("name_count") >= 2)
    )


def request_time_parts(raw: DataFrame) -> DataFrame:
    """Year, month and hour of creation of every request."""
    return raw.select(
        "unique_key",
        "created_date",
        time_part("created_date", "year").alias("year"),
        time_part("created_date", "month").alias("month"),
        time_part("created_date", "hour").alias("hour"),
    )


def filter_closed_requests(raw: DataFrame) -> DataFrame:
    """Closed requests whose closing time is known and not before creation."""
    return raw.where(
        (F.col("status") == CLOSED) & F.col("closed_date").isNotNull() & (F.col("closed_date") >= F.col("created_date"))
    ).select("unique_key", "agency_name", "complaint_type", "created_date", "closed_date")


def approx_distinct_zips_by_agency(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct ZIP values per agency name (HyperLogLog++ sketches)."""
    return raw.groupBy("agency_name").agg(F.approx_count_distinct("incident_zip", rsd).alias("approx_zips"))


def approx_resolution_quantiles(raw: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of resolution days per agency name."""
    rows = closed_with_days(raw)
    return approx_quantiles(rows, ["agency_name"], "days", {"median_days": 0.5, "p90_days": 0.9}, "durations")


def daily_request_counts(raw: DataFrame) -> DataFrame:
    """Requests created per calendar day, and how many of them are closed."""
    return (
        raw.groupBy(F.to_date("created_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == CLOSED).alias("closed_requests"))
    )


def open_backlog_by_agency(raw: DataFrame, cutoff: dt.datetime = SNAPSHOT_CUTOFF) -> DataFrame:
    """Requests open at ``cutoff`` per agency name, with the oldest open creation time.

    Open means created before the cut-off and not closed before it; status is
    ignored and copies of a key count once.
    """
    c = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    # Copies of a key are identical: filter first, then drop copies of the few columns
    # kept with a hash aggregate (no sort).
    open_rows = raw.select("unique_key", "agency_name", "created_date", "closed_date").where(
        (F.col("created_date") < c) & (F.col("closed_date").isNull() | (F.col("closed_date") >= c))
    )
    return open_rows.distinct().groupBy("agency_name").agg(
        F.count(F.lit(1)).alias("open_requests"), F.min("created_date").alias("oldest_open_created")
    )


def complaint_trend_yoy(raw: DataFrame) -> DataFrame:
    """Yearly volume per complaint type with the change against the previous calendar year."""
    years = raw.where(F.col("complaint_type").isNotNull()).select(
        "complaint_type", time_part("created_date", "year").alias("year")
    )
    counts = group_count(years, ["complaint_type", "year"], "requests")
    w = Window.partitionBy("complaint_type").orderBy("year")
    prev_year, prev_requests = F.lag("year").over(w), F.lag("requests").over(w)
    previous = F.when(prev_year == F.col("year") - 1, prev_requests)
    out = counts.withColumn("previous_year_requests", previous)
    return out.withColumn(
        "change_ratio",
        F.try_divide(F.col("requests") - F.col("previous_year_requests"), F.col("previous_year_requests").cast("double")),
    )


def resolution_outliers(raw: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Closed requests slower than their agency's mean by more than ``sigmas`` deviations."""
    rows = closed_with_days(raw).select("unique_key", "agency_name", "days")
    stats = partition_stats(rows, "agency_name", "days", "agency_")
    return stats.where(F.col("days") > F.col("agency_avg") + F.lit(sigmas) * F.col("agency_stddev")).select(
        "unique_key",
        "agency_name",
        "days",
        F.col("agency_avg").alias("agency_avg_days"),
        F.col("agency_stddev").alias("agency_stddev_days"),
    )


def duplicate_complaint_groups(raw: DataFrame, gap_hours: float = 24.0) -> DataFrame:
    """Repeated complaints of one type at one address grouped into incidents."""
    # Copies of a key are identical, so distinct rows of these columns count each key once.
    rows = (
        raw.select("unique_key", "incident_address", "complaint_type", "created_date")
        .where(F.col("incident_address").isNotNull() & F.col("complaint_type").isNotNull())
        .distinct()
    )
    return group_incidents(rows, ["incident_address", "complaint_type"], "created_date", gap_hours)


def repeat_complaint_rate(raw: DataFrame, gap_hours: float = 24.0) -> DataFrame:
    """Per agency name: requests, incidents and the share of requests that repeat one.

    A request repeats when an earlier request with the same address, agency and
    complaint type came at most ``gap_hours`` before it (the incidents of
    :func:`duplicate_complaint_groups` with the agency added to the key). Copies of a
    key count once; rows without an address or complaint type are left out.
    """
    rows = (
        raw.select("unique_key", "agency_name", "incident_address", "complaint_type", "created_date")
        .where(F.col("incident_address").isNotNull() & F.col("complaint_type").isNotNull())
        .distinct()
    )
    incidents = group_incidents(rows, ["agency_name", "incident_address", "complaint_type"], "created_date", gap_hours)
    per_agency = incidents.groupBy("agency_name").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("incidents")
    )
    return per_agency.select(
        "agency_name",
        "requests",
        "incidents",
        ((F.col("requests") - F.col("incidents")) / F.col("requests")).alias("repeat_share"),
    )


def late_change_share(raw: DataFrame, changes: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per agency acronym: changes, late changes and their share.

    A change is late when it was published more than ``late_hours`` after the agency
    acted (``resolution_action_updated_date``); changes without that time are counted
    but never late. Repeated deliveries count once, and changes for keys not in the
    snapshot are left out. Changes are summed per key before the join with the snapshot,
    so a key with very many changes adds one row to it.
    """
    keys = raw.select("unique_key", "agency").distinct()
    delivered = changes.dropDuplicates(["change_id"]).select("unique_key", "change_ts", "resolution_action_updated_date")
    late = longer_than("resolution_action_updated_date", "change_ts", late_hours)
    per_key = delivered.groupBy("unique_key").agg(F.count(F.lit(1)).alias("changes"), F.count_if(late).alias("late_changes"))
    return (
        per_key.join(keys, "unique_key")
        .groupBy("agency")
        .agg(F.sum("changes").alias("changes"), F.sum("late_changes").alias("late_changes"))
        .withColumn("late_share", F.col("late_changes") / F.col("changes"))
    )


def agency_monthly_kpis(raw: DataFrame) -> DataFrame:
    """Monthly volume, closed share and exact lower-median resolution days per agency name."""
    rows = raw.select(
        "agency_name",
        F.trunc(F.to_date("created_date"), "month").alias("month_start"),
        (F.col("status") == CLOSED).alias("_closed"),
        F.when(
            (F.col("status") == CLOSED) & F.col("closed_date").isNotNull(), duration_days("created_date", "closed_date")
        ).alias("_days"),
    )
    kpis = rows.groupBy("agency_name", "month_start").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("_closed")).alias("closed_requests")
    )
    medians = lower_median(rows, ["agency_name", "month_start"], "_days", "median_days")
    joined = kpis.join(
        medians,
        kpis["agency_name"].eqNullSafe(medians["agency_name"]) & (kpis["month_start"] == medians["month_start"]),
        "left",
    )
    return joined.select(
        kpis["agency_name"],
        kpis["month_start"],
        "requests",
        "closed_requests",
        (F.col("closed_requests") / F.col("requests")).alias("closed_share"),
        "median_days",
    )


def borough_hour_heatmap(raw: DataFrame) -> DataFrame:
    """Requests per borough and hour, one column ``h00`` to ``h23`` per hour."""
    hours = raw.select("borough", time_part("created_date", "hour").alias("hour"))
    pivoted = hours.groupBy("borough").pivot("hour", list(range(24))).agg(F.count(F.lit(1)))
    return pivoted.select(
        "borough", *[F.coalesce(F.col(str(h)), F.lit(0)).cast("long").alias(f"h{h:02d}") for h in range(24)]
    )


__all__ = [
    "agency_monthly_kpis",
    "agency_name_variants",
    "agency_volume_per_request",
    "agency_volume_rank",
    "approx_distinct_zips_by_agency",
    "approx_resolution_quantiles",
    "borough_hour_heatmap",
    "channel_counts_by_year",
    "closed_with_days",
    "complaint_rank_in_agency",
    "complaint_share_in_borough",
    "complaint_trend_yoy",
    "complaints_for_agency",
    "daily_request_counts",
    "duplicate_complaint_groups",
    "duplicate_request_keys",
    "filter_closed_requests",
    "hotspots",
    "late_change_share",
    "mean_resolution",
    "modal_channel_per_borough",
    "open_backlog_by_agency",
    "repeat_complaint_rate",
    "request_durations",
    "request_time_parts",
    "requests_by_hour",
    "requests_in_time_order",
    "resolution_outliers",
    "resolution_stats_by_complaint",
    "resolution_vs_agency_stats",
    "split_invalid_requests",
    "status_share",
    "top_complaints_of_top_agencies",
    "top_descriptors_per_complaint",
    "top_values",
    "zip_borough_conflicts",
]


def closing_curve_by_agency(raw: DataFrame, cutoff: dt.datetime = SNAPSHOT_CUTOFF) -> DataFrame:
    """Per agency name, the share of requests still open after each number of days, open ones counted too."""
    return closing_curve(raw, cutoff)


def complaint_pairs_at_address(raw: DataFrame) -> DataFrame:
    """Complaint types that share addresses, with how much more often than chance they do."""
    named = raw.where(F.col("complaint_type") != UNSPECIFIED)
    return cooccurring_values(named, "incident_address", "complaint_type").toDF(
        "complaint_a", "complaint_b", "addresses_a", "addresses_b", "addresses_both", "lift"
    )


def new_values(fresh: DataFrame, known: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value, requests``: values of ``columns`` in ``fresh`` that ``known`` never has in the same column."""
    found = melt(fresh, columns).where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("requests"))
    return found.join(melt(known, columns).distinct(), ["column_name", "value"], "left_anti")


# A ZIP code of five digits, possibly with its four-digit extension.
ZIP_PATTERN = r"^([0-9]{5})(-[0-9]{4})?\z"


def fill_missing_boroughs(raw: DataFrame) -> DataFrame:
    """``unique_key, borough, borough_source``: unknown boroughs replaced by the most frequent one of the ZIP code.

    ``borough_source`` is ``given``, ``zip`` or ``none``. Equal counts go to the smaller borough. ZIP codes have
    five digits, so the table of their boroughs never exceeds 100,000 rows and is broadcast.
    """
    five = F.nullif(F.regexp_extract(F.trim("incident_zip"), ZIP_PATTERN, 1), F.lit(""))
    known = F.when(F.col("borough") != UNSPECIFIED, F.col("borough"))
    rows = raw.select("unique_key", known.alias("given"), F.nullif(five, F.lit("00000")).alias("zip"))
    counts = rows.where("zip is not null and given is not null").groupBy("zip", "given").agg(F.count(F.lit(1)).alias("n"))
    most = F.min(F.struct((-F.col("n")).alias("rank"), F.col("given").alias("borough")))
    by_zip = counts.groupBy("zip").agg(most.alias("most")).select("zip", F.col("most.borough").alias("of_zip"))
    source = F.when(F.col("given").isNotNull(), "given").when(F.col("of_zip").isNotNull(), "zip").otherwise("none")
    return rows.join(F.broadcast(by_zip), "zip", "left").select(
        "unique_key", F.coalesce("given", "of_zip", F.lit(UNSPECIFIED)).alias("borough"), source.alias("borough_source")
    )

"""Named queries over a folder of tables: ``query(spark, folder) -> DataFrame``.

``folder`` holds ``service_requests.parquet``, ``request_export_lines.parquet`` and
``request_updates.parquet``. Queries that write (cleaning, report jobs, merges,
streams) keep their outputs in a stable folder per query and input under the
session's shared folder (see :mod:`civicpulse.workspace`), so a rerun replaces
its earlier output and a restarted stream resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.operators import profiling
from civicpulse.operators.cleaning import exclude_containing, exclude_sentinel
from civicpulse.operators.clustering import kmeans_by_group
from civicpulse.operators.events import link_reports
from civicpulse.operators.forecasting import forecast_daily_counts
from civicpulse.operators.grouping import group_count, row_total, top_values
from civicpulse.operators.modeling import fit_resolution_model, predict_open
from civicpulse.operators.sampling import sample_rows
from civicpulse.operators.sentences import sentence_use
from civicpulse.operators.stays import status_stays
from civicpulse.operators.tiles import tile_counts
from civicpulse.operators.worklist import open_worklist
from civicpulse.plans import explore, jobs, reports
from civicpulse.plans.release import publish_monthly_release as publish_release
from civicpulse.plans.star import build_star_schema as publish_star
from civicpulse.schema import UNSPECIFIED, UPDATE_SCHEMA, VALID_CHANNELS
from civicpulse.sources.tables import read_padded, read_requests, read_table
from civicpulse.streaming import (
    read_change_details,
    read_hourly_counts,
    read_latest_state,
    read_loaded_exports,
    read_surges,
    start_change_details,
    start_daily_counts,
    start_export_loader,
    start_hourly_counts,
    start_latest_state,
)
from civicpulse.workspace import job_dir, publish, read_published


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def requests_table(spark: SparkSession, folder: str) -> DataFrame:
    """The raw request snapshot under the declared schema."""
    return read_requests(spark, table_path(folder, "service_requests"))


def _cleaned_and_total(spark: SparkSession, folder: str) -> tuple[DataFrame, object]:
    raw = requests_table(spark, folder)
    return jobs.cleaned_rows(raw), row_total(raw)


# Raw-table rankings and counts.


def top_agencies_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty agency names with the most raw requests."""
    return top_values(requests_table(spark, folder), "agency_name", 20)


def top_boroughs_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent raw borough values, null included."""
    return top_values(requests_table(spark, folder), "borough", 5)


def top_channels_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent raw channel values, showing null and bad channels."""
    return top_values(requests_table(spark, folder), "open_data_channel_type", 20)


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent raw city values, null included."""
    return top_values(requests_table(spark, folder), "city", 5)


def top_zips(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent non-null ZIP values as spelled."""
    return top_values(requests_table(spark, folder), "incident_zip", 10, drop_nulls=True)


def top_complaints_of_top_agencies(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent complaint types of each of the five busiest agency names."""
    return explore.top_complaints_of_top_agencies(requests_table(spark, folder))


def complaints_for_agency(spark: SparkSession, folder: str, agency_name: str = "Metro Public Safety Department") -> DataFrame:
    """The five most frequent complaint types of one named agency."""
    return explore.complaints_for_agency(requests_table(spark, folder), agency_name)


def agency_name_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot rewritten with one canonical name per agency acronym; returns its keys and agencies."""
    src = table_path(folder, "service_requests")
    out = job_dir(spark, "agency_name_canonical", src)
    publish(explore.canonical_agencies(requests_table(spark, folder)), out)
    return read_published(spark, out).select("unique_key", "agency", "agency_name")


def channel_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Raw requests per creation year and valid channel."""
    return explore.channel_counts_by_year(requests_table(spark, folder))


def noise_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Top boroughs and ZIP codes of all noise complaint types."""
    return explore.hotspots(requests_table(spark, folder), "Noise")


def drug_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Top boroughs and ZIP codes of drug activity complaints."""
    return explore.hotspots(requests_table(spark, folder), "Drug Activity")


def requests_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Raw requests per hour of the day."""
    return explore.requests_by_hour(requests_table(spark, folder))


def mean_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded mean resolution days per agency acronym."""
    return explore.mean_resolution(requests_table(spark, folder))


def distinct_agency_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (acronym, name) pairs of agencies as spelled."""
    return requests_table(spark, folder).select("agency", "agency_name").distinct()


def resolution_stats_by_complaint(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded resolution statistics per complaint type over closed requests."""
    return explore.resolution_stats_by_complaint(requests_table(spark, folder))


def status_share(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per status with each status's share of all rows."""
    return explore.status_share(requests_table(spark, folder))


def requests_by_agency_status(spark: SparkSession, folder: str) -> DataFrame:
    """Request counts per agency acronym and status."""
    return group_count(requests_table(spark, folder), ["agency", "status"], "count")


def agency_volume_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """Every request with its agency name's request count."""
    return explore.agency_volume_per_request(requests_table(spark, folder))


def complaint_share_in_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Each complaint type's share of its borough's requests."""
    return explore.complaint_share_in_borough(requests_table(spark, folder))


def agency_volume_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Agency names with their dense volume rank."""
    return explore.agency_volume_rank(requests_table(spark, folder))


def complaint_rank_in_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint types ranked by volume within each agency name."""
    return explore.complaint_rank_in_agency(requests_table(spark, folder))


def resolution_vs_agency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Closed requests' resolution days next to their agency's statistics."""
    return explore.resolution_vs_agency_stats(requests_table(spark, folder))


def requests_in_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """All requests sorted by creation time, then key."""
    return explore.requests_in_time_order(requests_table(spark, folder))


def preview_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Any twenty requests."""
    return requests_table(spark, folder).select("unique_key", "agency_name", "complaint_type", "status").limit(20)


def top_descriptors_per_complaint(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptors with the three highest counts (dense rank) per complaint type."""
    return explore.top_descriptors_per_complaint(requests_table(spark, folder))


def modal_channel_per_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Most used channel(s) of each borough."""
    return explore.modal_channel_per_borough(requests_table(spark, folder))


def request_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded resolution days of every request with a closing time."""
    return explore.request_durations(requests_table(spark, folder))


def duplicate_request_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated request keys and whether their copies are identical."""
    return explore.duplicate_request_keys(requests_table(spark, folder))


def quarantine_invalid_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing the channel or time-order checks, written to a quarantine table."""
    src = table_path(folder, "service_requests")
    written = jobs.quarantine_invalid_requests_job(spark, src, job_dir(spark, "quarantine_invalid_requests", src))
    return spark.read.parquet(written["quarantine"]).select("unique_key", "reasons")


def zip_borough_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP codes reported under more than one borough."""
    return explore.zip_borough_conflicts(requests_table(spark, folder))


def agency_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Acronyms that appear with more than one agency name."""
    return explore.agency_name_variants(requests_table(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row with the null count of every raw column."""
    return profiling.null_counts(requests_table(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and share of every raw column, most-null first."""
    return profiling.null_profile(requests_table(spark, folder))


def sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw columns over ten percent null: the columns cleaning drops."""
    return profiling.sparse_columns(requests_table(spark, folder), 0.1)


def channel_domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of channel values outside the five valid ones."""
    return profiling.domain_violations(requests_table(spark, folder), "open_data_channel_type", VALID_CHANNELS)


# Main categorical columns profiled for bad values.
PROFILED_COLUMNS = [
    "agency",
    "agency_name",
    "complaint_type",
    "status",
    "incident_zip",
    "city",
    "borough",
    "open_data_channel_type",
]


def value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent values of the main categorical columns."""
    return profiling.value_profile(requests_table(spark, folder), PROFILED_COLUMNS, 20)


def request_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month and hour of creation of every request."""
    return explore.request_time_parts(requests_table(spark, folder))


def filter_closed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Closed requests with a known closing time not before creation."""
    return explore.filter_closed_requests(requests_table(spark, folder))


def exclude_unspecified_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose ZIP and borough are both known."""
    rows = exclude_sentinel(requests_table(spark, folder), ["incident_zip", "borough"], UNSPECIFIED)
    return rows.select("unique_key", "incident_zip", "borough")


def exclude_school_agencies(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose agency name does not contain ``School``."""
    return exclude_containing(requests_table(spark, folder), "agency_name", "School").select("unique_key", "agency_name")


def sample_requests(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable ten percent sample of the requests.

    The sample does not change when the same rows are stored in other files.
    """
    raw = requests_table(spark, folder).select("unique_key", "created_date", "agency_name")
    return sample_rows(raw, fraction, seed)


def approx_distinct_zips_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct ZIP values per agency name."""
    return explore.approx_distinct_zips_by_agency(requests_table(spark, folder))


def approx_resolution_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile resolution days per agency name."""
    return explore.approx_resolution_quantiles(requests_table(spark, folder))


def daily_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests created and closed-status requests per calendar day."""
    return explore.daily_request_counts(requests_table(spark, folder))


def open_backlog_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Requests open at the snapshot cut-off per agency name."""
    return explore.open_backlog_by_agency(requests_table(spark, folder))


def complaint_trend_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly volume of each complaint type with the change on the previous year."""
    return explore.complaint_trend_yoy(requests_table(spark, folder))


def resolution_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Closed requests more than three deviations slower than their agency's mean."""
    return explore.resolution_outliers(requests_table(spark, folder))


def duplicate_complaint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated complaints at one address grouped into incidents."""
    return explore.duplicate_complaint_groups(requests_table(spark, folder))


def agency_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly volume, closed share and median resolution days per agency name."""
    return explore.agency_monthly_kpis(requests_table(spark, folder))


def borough_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per borough and hour of day, one column per hour."""
    return explore.borough_hour_heatmap(requests_table(spark, folder))


def predict_resolution_days(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution days predicted for open requests by a model fit on closed ones."""
    raw = requests_table(spark, folder)
    return predict_open(fit_resolution_model(raw), raw)


def location_hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Five k-means clusters of request coordinates per complaint type."""
    rows = requests_table(spark, folder).where(F.col("complaint_type").isNotNull())
    return kmeans_by_group(rows, "complaint_type", "x_coordinate", "y_coordinate", k=5)


def resolution_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded resolution statistics per borough over closed cleaned requests."""
    cleaned, _ = _cleaned_and_total(spark, folder)
    return reports.resolution_by_borough(cleaned)


def repeat_complaint_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency name, the share of requests repeating an open incident (same address,
    agency and complaint type, within a day of the previous one)."""
    return explore.repeat_complaint_rate(requests_table(spark, folder))


def late_change_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency acronym, the share of change-feed rows published over a day after the agency acted."""
    changes = read_table(spark, table_path(folder, "request_updates"), UPDATE_SCHEMA)
    return explore.late_change_share(requests_table(spark, folder), changes)


def export_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected export lines per file and reason, with the file's share of rejected lines."""
    return jobs.export_quarantine_summary(spark, table_path(folder, "request_export_lines"))


def link_event_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The event of every request: reports of one topic, close in time and place, chained together."""
    return link_reports(requests_table(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Every stay of every changed request in a status, with the time spent in it."""
    return status_stays(read_table(spark, table_path(folder, "request_updates"), UPDATE_SCHEMA))


def closing_curve_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each agency's requests still open after each number of days."""
    return explore.closing_curve_by_agency(requests_table(spark, folder))


def forecast_request_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Expected requests of each agency name on each of the 90 days after the snapshot."""
    return forecast_daily_counts(requests_table(spark, folder), explore.SNAPSHOT_CUTOFF.date())


def complaint_pairs_at_address(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint types that occur at the same addresses, with their lift over chance."""
    return explore.complaint_pairs_at_address(requests_table(spark, folder))


def fill_missing_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    """Every request with its borough, taken from its ZIP code where it was missing."""
    return explore.fill_missing_boroughs(requests_table(spark, folder))


def new_export_values(spark: SparkSession, folder: str) -> DataFrame:
    """Category values of the loaded exports that the snapshot has never had."""
    return explore.new_values(incremental_export_load(spark, folder), requests_table(spark, folder), PROFILED_COLUMNS)


def request_map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per web map tile and complaint type, from the zoom of a city to that of a street block."""
    return tile_counts(requests_table(spark, folder), "complaint_type")


def resolution_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """The standard sentences with which each agency reports what it did, and how often it uses them."""
    return sentence_use(requests_table(spark, folder))


def open_request_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Every request open after the latest changes, its age set against what such requests usually take."""
    return open_worklist(apply_request_updates(spark, folder), explore.SNAPSHOT_CUTOFF)


# Reports on the cleaned rows, shares over the raw row count.


def top_agencies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten agencies with the most cleaned requests."""
    cleaned, total = _cleaned_and_total(spark, folder)
    return reports.top_agencies(cleaned, total)


def agency_top_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Top three complaint types in each of the five busiest agencies."""
    cleaned, _ = _cleaned_and_total(spark, folder)
    return reports.agency_top_complaints(cleaned)


def borough_share(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned requests per borough with each borough's share of all raw requests."""
    cleaned, total = _cleaned_and_total(spark, folder)
    return reports.borough_share(cleaned, total)


def channel_share(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned requests per channel with each channel's share of all raw requests."""
    cleaned, total = _cleaned_and_total(spark, folder)
    return reports.channel_share(cleaned, total)


def channel_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's share of each year's cleaned requests."""
    cleaned, _ = _cleaned_and_total(spark, folder)
    return reports.channel_by_year(cleaned)


def complaint_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Top three ZIP codes of the five most frequent located complaint types."""
    cleaned, _ = _cleaned_and_total(spark, folder)
    return reports.complaint_hotspots(cleaned)


def hourly_top_complaint(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent complaint type of each hour, with the hour's share of all requests."""
    cleaned, total = _cleaned_and_total(spark, folder)
    return reports.hourly_top_complaint(cleaned, total)


def resolution_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded resolution statistics of the fifteen slowest non-school agency names."""
    cleaned, _ = _cleaned_and_total(spark, folder)
    return reports.resolution_by_agency(cleaned)


def monthly_top_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Top three complaint types of each calendar month."""
    cleaned, total = _cleaned_and_total(spark, folder)
    return reports.monthly_top_complaints(cleaned, total)


def resolution_by_acronym(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded resolution statistics of the fifteen slowest agency acronyms."""
    cleaned, _ = _cleaned_and_total(spark, folder)
    return reports.resolution_by_acronym(cleaned)


def channel_year_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned requests per year and channel with subtotals and a grand total."""
    cleaned, _ = _cleaned_and_total(spark, folder)
    return reports.channel_year_rollup(cleaned)


# Jobs that write.


def clean_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Profile, clean and write the snapshot; returns the written cleaned table."""
    src = table_path(folder, "service_requests")
    written = jobs.clean_requests_job(spark, src, job_dir(spark, "clean_requests", src))
    return spark.read.parquet(written["cleaned"])


def read_cleaned_padded(spark: SparkSession, folder: str) -> DataFrame:
    """The written cleaned table read back under the full 41-column schema."""
    src = table_path(folder, "service_requests")
    written = jobs.clean_requests_job(spark, src, job_dir(spark, "read_cleaned_padded", src))
    return read_padded(spark, written["cleaned"])


def run_exploration(spark: SparkSession, folder: str) -> DataFrame:
    """The whole exploration job; one row per written output with its row count."""
    src = table_path(folder, "service_requests")
    return jobs.run_exploration(spark, src, job_dir(spark, "run_exploration", src))


def publish_insight_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The report job over the raw snapshot; one row per output with its row count."""
    src = table_path(folder, "service_requests")
    return jobs.publish_insight_reports(spark, [src], job_dir(spark, "publish_insight_reports", src))


def convert_export_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the export lines into typed rows written as Parquet."""
    src = table_path(folder, "request_export_lines")
    return jobs.convert_export_to_parquet(spark, src, job_dir(spark, "convert_export_to_parquet", src))


def refresh_snapshot_with_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot refreshed with the latest valid export rows."""
    snap, lines = table_path(folder, "service_requests"), table_path(folder, "request_export_lines")
    return jobs.refresh_snapshot_with_exports(spark, snap, lines, job_dir(spark, "refresh_snapshot", snap, lines))


def apply_request_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot with the change feed merged in."""
    snap, updates = table_path(folder, "service_requests"), table_path(folder, "request_updates")
    return jobs.apply_request_updates(spark, snap, updates, job_dir(spark, "apply_request_updates", snap, updates))


def publish_monthly_release(spark: SparkSession, folder: str) -> DataFrame:
    """The whole monthly run, published as one release; returns what changed per agency."""
    inputs = [table_path(folder, name) for name in ("service_requests", "request_export_lines", "request_updates")]
    return publish_release(spark, *inputs, job_dir(spark, "publish_monthly_release", *inputs))


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The refreshed snapshot as a fact table with five dimension tables; returns the fact table."""
    snap, lines = table_path(folder, "service_requests"), table_path(folder, "request_export_lines")
    return publish_star(spark, snap, lines, job_dir(spark, "build_star_schema", snap, lines))


# Streams, run until the available input is processed.


def _run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_latest_request_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every changed request, kept by a checkpointed stream."""
    src = table_path(folder, "request_updates")
    base = job_dir(spark, "stream_latest_request_state", src)
    _run_stream(start_latest_state(spark, src, f"{base}/table", f"{base}/checkpoint"))
    return read_latest_state(spark, f"{base}/table")


def stream_hourly_agency_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per agency name in hourly windows, counted by a checkpointed stream."""
    src = table_path(folder, "service_requests")
    base = job_dir(spark, "stream_hourly_agency_counts", src)
    _run_stream(start_hourly_counts(spark, src, f"{base}/table", f"{base}/checkpoint"))
    return read_hourly_counts(spark, f"{base}/table")


def incremental_export_load(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines loaded file by file into a table keyed by request."""
    src = table_path(folder, "request_export_lines")
    base = job_dir(spark, "incremental_export_load", src)
    _run_stream(start_export_loader(spark, src, f"{base}/table", f"{base}/checkpoint"))
    return read_loaded_exports(spark, f"{base}/table")


def stream_changes_with_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every change with its request's agency, topic and borough, joined by a checkpointed stream."""
    changes, snapshot = table_path(folder, "request_updates"), table_path(folder, "service_requests")
    base = job_dir(spark, "stream_changes_with_requests", changes, snapshot)
    _run_stream(start_change_details(spark, changes, snapshot, f"{base}/table", f"{base}/checkpoint"))
    return read_change_details(spark, f"{base}/table")


def stream_complaint_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per complaint type, borough and day, marked where they are far above the weeks before."""
    src = table_path(folder, "service_requests")
    base = job_dir(spark, "stream_complaint_surges", src)
    _run_stream(start_daily_counts(spark, src, f"{base}/table", f"{base}/checkpoint"))
    return read_surges(spark, f"{base}/table")

"""Structured Streaming jobs.

Each job reads a folder where files arrive, keeps its progress and state in a
checkpoint, and publishes every micro-batch's output as a committed version of its
own folder keyed by the batch id. A replayed batch (after a crash) has the same id
and the same input, and its new version replaces the earlier attempt: restarts
neither lose nor double rows. The keyed
output table is read by taking the latest row per key across batch folders
(merge on read), which keeps each batch's write proportional to its own size.
``compact_*`` folds all committed batches into one table from time to time, so reads
only merge that table with the batches written since.
"""

from civicpulse.streaming.change_details import compact_change_details, read_change_details, start_change_details
from civicpulse.streaming.change_state import compact_latest_state, read_latest_state, start_latest_state
from civicpulse.streaming.export_loader import compact_loaded_exports, read_loaded_exports, start_export_loader
from civicpulse.streaming.hourly_counts import compact_hourly_counts, read_hourly_counts, start_hourly_counts
from civicpulse.streaming.surges import compact_daily_counts, read_surges, start_daily_counts

__all__ = [
    "compact_change_details",
    "compact_daily_counts",
    "compact_hourly_counts",
    "compact_latest_state",
    "compact_loaded_exports",
    "read_change_details",
    "read_hourly_counts",
    "read_latest_state",
    "read_loaded_exports",
    "read_surges",
    "start_change_details",
    "start_daily_counts",
    "start_export_loader",
    "start_hourly_counts",
    "start_latest_state",
]

"""Readers and writers: Parquet tables, CSV exports and raw export lines."""

from civicpulse.sources.csv_files import csv_to_parquet, read_csv, read_export_files
from civicpulse.sources.exports import (
    EXPORT_LINE_PATTERN,
    check_export_lines,
    parse_export_lines,
    parse_export_time,
    split_checked,
    split_csv_fields,
)
from civicpulse.sources.tables import (
    normalize_names,
    read_padded,
    read_requests,
    read_table,
    write_parquet,
)

__all__ = [
    "EXPORT_LINE_PATTERN",
    "check_export_lines",
    "csv_to_parquet",
    "normalize_names",
    "parse_export_lines",
    "parse_export_time",
    "read_csv",
    "read_export_files",
    "read_padded",
    "read_requests",
    "read_table",
    "split_checked",
    "split_csv_fields",
    "write_parquet",
]

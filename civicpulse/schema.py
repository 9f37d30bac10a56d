"""Declared schemas and value conventions of service-request tables.

Schemas are declared, never inferred: every reader in this package passes one of
these ``StructType`` objects so that a file with missing columns is padded with
nulls instead of silently changing the shape of the table.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

STRING = T.StringType()
TIMESTAMP = T.TimestampNTZType()
DOUBLE = T.DoubleType()

# The 41 columns of a raw request, in export order.
REQUEST_COLUMNS: list[tuple[str, T.DataType]] = [
    ("unique_key", STRING),
    ("created_date", TIMESTAMP),
    ("closed_date", TIMESTAMP),
    ("agency", STRING),
    ("agency_name", STRING),
    ("complaint_type", STRING),
    ("descriptor", STRING),
    ("location_type", STRING),
    ("incident_zip", STRING),
    ("incident_address", STRING),
    ("street_name", STRING),
    ("cross_street_1", STRING),
    ("cross_street_2", STRING),
    ("intersection_street_1", STRING),
    ("intersection_street_2", STRING),
    ("address_type", STRING),
    ("city", STRING),
    ("landmark", STRING),
    ("facility_type", STRING),
    ("status", STRING),
    ("due_date", TIMESTAMP),
    ("resolution_description", STRING),
    ("resolution_action_updated_date", TIMESTAMP),
    ("community_board", STRING),
    ("bbl", STRING),
    ("borough", STRING),
    ("x_coordinate", DOUBLE),
    ("y_coordinate", DOUBLE),
    ("open_data_channel_type", STRING),
    ("park_facility_name", STRING),
    ("park_borough", STRING),
    ("vehicle_type", STRING),
    ("taxi_company_borough", STRING),
    ("taxi_pick_up_location", STRING),
    ("bridge_highway_name", STRING),
    ("bridge_highway_direction", STRING),
    ("road_ramp", STRING),
    ("bridge_highway_segment", STRING),
    ("latitude", DOUBLE),
    ("longitude", DOUBLE),
    ("location", STRING),
]

REQUEST_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REQUEST_COLUMNS])
REQUEST_COLUMN_NAMES = [n for n, _ in REQUEST_COLUMNS]
TIMESTAMP_COLUMNS = [n for n, t in REQUEST_COLUMNS if t == TIMESTAMP]
DOUBLE_COLUMNS = [n for n, t in REQUEST_COLUMNS if t == DOUBLE]

# Columns an upsert in the change feed may overwrite.
UPDATABLE_COLUMNS = ["status", "closed_date", "resolution_description", "resolution_action_updated_date"]

UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("unique_key", STRING, True),
        T.StructField("change_ts", TIMESTAMP, True),
        T.StructField("op", STRING, True),
        T.StructField("status", STRING, True),
        T.StructField("closed_date", TIMESTAMP, True),
        T.StructField("resolution_description", STRING, True),
        T.StructField("resolution_action_updated_date", TIMESTAMP, True),
    ]
)

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", STRING, True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", STRING, True),
    ]
)

# The five submission channels a clean request may carry (case-sensitive).
VALID_CHANNELS = ["PHONE", "ONLINE", "MOBILE", "UNKNOWN", "OTHER"]

# Stand-in for a missing string, both as written by the source and by cleaning.
UNSPECIFIED = "Unspecified"

# Stand-in for a statistic that cannot be shown (a negative or missing minimum).
UNDEFINED = "Undefined"

# Status of a finished request.
CLOSED = "Closed"

# Share of null values above which cleaning drops a column.
SPARSE_FRACTION = 0.1


def normalize_name(header: str) -> str:
    """Turn an export header such as ``X Coordinate (State Plane)`` into ``x_coordinate``.

    Lower-cases, drops parenthesised qualifiers, trims, and joins words with ``_``.
    """
    name = re.sub(r"\([^)]*\)", " ", header).strip().lower()
    return re.sub(r"\s+", "_", name)


def request_schema_for(columns: list[str]) -> T.StructType:
    """The request schema restricted to ``columns``, in the given order."""
    types = dict(REQUEST_COLUMNS)
    return T.StructType([T.StructField(c, types[c], True) for c in columns])

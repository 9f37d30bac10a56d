"""Build small request tables for tests: every column null unless given."""

from __future__ import annotations

import datetime as dt

from civicpulse.schema import REQUEST_COLUMN_NAMES, REQUEST_SCHEMA


def ts(text: str) -> dt.datetime:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]`` as a naive datetime."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


def requests(spark, rows: list[dict]):
    """A request DataFrame under the declared schema from partial rows."""
    data = [tuple(r.get(c) for c in REQUEST_COLUMN_NAMES) for r in rows]
    return spark.createDataFrame(data, REQUEST_SCHEMA)


def request(**values) -> dict:
    """One request with sensible defaults for the never-null columns."""
    base = {
        "unique_key": "1",
        "created_date": ts("2020-01-01 10:00:00"),
        "agency": "DEP",
        "agency_name": "Department of Water",
        "status": "Closed",
        "open_data_channel_type": "PHONE",
        "complaint_type": "Noise - Residential",
        "borough": "NORTHGATE",
    }
    base.update(values)
    return base

"""Column expressions shared by the operators and reports.

Every function here returns a ``pyspark.sql.Column`` built from native Spark
expressions, so it stays inside whole-stage code generation.
"""

from civicpulse.functions.expressions import (
    SECONDS_PER_DAY,
    day_units,
    days_from_units,
    duration_days,
    duration_seconds,
    epoch_seconds,
    fixed4_text,
    format_percent,
    label_negative,
    rounded_ratio,
    time_part,
)

__all__ = [
    "SECONDS_PER_DAY",
    "day_units",
    "days_from_units",
    "duration_days",
    "duration_seconds",
    "epoch_seconds",
    "fixed4_text",
    "format_percent",
    "label_negative",
    "rounded_ratio",
    "time_part",
]

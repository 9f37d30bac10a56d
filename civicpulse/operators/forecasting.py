"""Forecast daily volumes per group from the days before.

Rows are counted per group and day first, so a group's history is one short series however many rows it
has, and all groups are fitted in parallel. A forecast is a level times a pattern. The pattern of weekdays and
seasons is learned from the whole history, each day relative to the year around it. The level is a mean in
which recent days weigh more; how much more is chosen per group by what would have forecast its latest months
best.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.operators.changes import dedupe_copies

# Days after which an observation counts half; each group takes the best of these on its latest TRIAL_DAYS.
HALF_LIVES = (60, 180, 540, 1620)
TRIAL_DAYS = 180
# Counts that speak for a flat pattern before any are seen; keeps small groups from following noise.
PRIOR_COUNTS = 30.0
SEASONAL_WAVES = 3


def forecast_daily_counts(
    df: DataFrame, cutoff: dt.date, days: int = 90, group: str = "agency_name", time: str = "created_date", key: str = "unique_key"
) -> DataFrame:
    """``group, day, requests, low, high``: the expected count of each group on each of the ``days`` from ``cutoff`` on.

    Only rows before ``cutoff`` are learned from; days without rows count as 0. ``low`` and ``high`` are whole
    numbers around ``requests``, wide enough for nine in ten past days. Copies of a key count once; a null
    group is a group of its own.
    """
    end = (cutoff - dt.date(1970, 1, 1)).days
    half_lives, trial_days, prior, waves = HALF_LIVES, TRIAL_DAYS, PRIOR_COUNTS, SEASONAL_WAVES

    def fit(history):
        import numpy as np
        import pandas as pd

        first = int(history["day"].min())
        counts = np.zeros(end - first)
        counts[history["day"].to_numpy() - first] = history["n"].to_numpy()
        day = np.arange(first, end + days)
        year = 2 * np.pi * day[:, None] * np.arange(1, waves + 1) / 365.25
        inputs = np.hstack([np.ones((len(day), 1)), np.eye(7)[day % 7], np.sin(year), np.cos(year)])
        flat = np.eye(inputs.shape[1])[0]

        def expected(n_past, half_life):
            """Counts of all days, learned from the first ``n_past``."""
            past, seen = inputs[:n_past], counts[:n_past]
            so_far, at = np.concatenate([[0], np.cumsum(seen)]), np.arange(n_past)
            # The mean of the year around each day; at both ends, of the first and the last whole year.
            since = np.clip(at - 182, 0, max(n_past - 365, 0))
            until = np.minimum(since + 365, n_past)
            around = (so_far[until] - so_far[since]) / (until - since)
            ridge = prior * np.eye(len(flat))
            pattern = inputs @ np.linalg.solve((past.T * around) @ past + ridge, past.T @ seen + prior * flat)
            pattern = np.maximum(pattern, 0.01)
            weight = 0.5 ** (np.arange(n_past, 0, -1) / half_life)
            return pattern * (weight @ seen) / (weight @ pattern[:n_past])

        known = max(len(counts) - trial_days, 1)
        errors = [np.square(expected(known, h)[known : len(counts)] - counts[known:]).sum() for h in half_lives]
        fitted = expected(len(counts), half_lives[int(np.argmin(errors))])
        low, high = np.quantile(counts - fitted[: len(counts)], [0.05, 0.95])
        ahead = fitted[len(counts) :]
        bounds = {"low": np.floor(np.maximum(ahead + low, 0)), "high": np.ceil(ahead + high)}
        return pd.DataFrame({"group": history["group"].iloc[0], "day": day[len(counts) :], "requests": ahead, **bounds})

    rows = dedupe_copies(df.select(key, group, time), key).where(F.to_date(time) < F.lit(cutoff))
    history = rows.groupBy(F.col(group).alias("group"), F.unix_date(F.to_date(time)).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    ahead = history.groupBy("group").applyInPandas(fit, "group string, day int, requests double, low double, high double")
    return ahead.select(F.col("group").alias(group), F.date_from_unix_date("day").alias("day"), "requests", "low", "high")

"""Find words that repeat periodically, such as stuck generators and copied boilerplate, and collapse them.

A run is a stretch of consecutive words that repeats with a smallest period of ``q`` words, at least
``min_repeats`` times and over at least ``min_length`` words, and that no neighbouring word
extends. Two steps find all runs of all texts of a batch together:

1. *Recursive frequency splitting.* Each word of a run occurs at least ``min_repeats`` times in it. So words
   rarer than that within their segment belong to no run and split the segment; counting starts
   again in the parts until nothing splits any more. Ordinary prose disappears here.
2. *Lag scan.* In the segments that are left, every window of words gets its lag: the distance to
   the next equal window. Inside a run of period ``q``, windows of ``q`` to ``2q - 1`` words have lag ``q``, and the lag
   changes exactly where the run ends. Windows double in length from scan to scan, so the
   work grows with n log n even if one text is a single long run.

Words are separated by ASCII white space; case and punctuation count. A null, empty or blank text has
no words and no runs. Texts are handled one by one, whatever their length, so repeated rows, extra
columns and empty tables need no special care.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.slices import in_slices

MIN_LENGTH = 6
MIN_REPEATS = 4

RUN_TYPE = "struct<start: bigint, length: bigint, period: bigint>"


def _names(*keys: np.ndarray) -> np.ndarray:
    """A number for each combination of two keys, equal for equal combinations."""
    first, second = keys
    return np.unique(first * (int(second.max(initial=0)) + 1) + second, return_inverse=True)[1]


def _segments(places: np.ndarray, owner: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Number the stretches of consecutive places of one owner, without those below ``min_length``."""
    starts = np.ones(len(places), bool)
    starts[1:] = (np.diff(places) != 1) | (np.diff(owner) != 0)
    segment = np.cumsum(starts) - 1
    long_enough = np.bincount(segment)[segment] >= min_length if len(places) else starts
    return places[long_enough], segment[long_enough]


def frequent_segments(
    words: np.ndarray, texts: np.ndarray, min_length: int, min_repeats: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places that may belong to a run, and the number of the segment of each.

    ``words`` holds a number per word and ``texts`` that of its text.
    """
    places, segment = _segments(np.arange(len(words)), texts, min_length)
    settled: list[np.ndarray] = []
    while len(places):
        names = _names(segment, words[places])
        rare = np.bincount(names)[names] < min_repeats
        split = np.bincount(segment, rare)[segment] > 0
        settled.append(places[~split])
        places, segment = _segments(places[~rare & split], segment[~rare & split], min_length)
    places = np.sort(np.concatenate(settled)) if settled else places
    return _segments(places, texts[places], min_length)


def lag_scan(
    words: np.ndarray, places: np.ndarray, segment: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(first places, lengths, periods)`` of the runs in the given segments, for one range of periods at a time."""
    names = _names(segment, words[places]) if len(places) else places
    size = 1  # of the windows, which find the periods above size / 2 and up to size
    while len(places):
        # Equal windows side by side, in the order of their places.
        order = np.argsort(names, kind="stable")
        equal = np.flatnonzero(np.diff(names[order]) == 0)
        lag = np.zeros(len(places), np.int64)
        lag[order[equal]] = places[order[equal + 1]] - places[order[equal]]
        # Stretches of constant lag; the last window and its equal reach beyond the stretch.
        change = np.flatnonzero((np.diff(lag) != 0) | (np.diff(places) != 1)) + 1
        first, last = np.concatenate([[0], change]), np.concatenate([change, [len(places)]]) - 1
        period = lag[first]
        length = last - first + period + size
        found = (period > size // 2) & (period <= size) & (length >= np.maximum(min_length, min_repeats * period))
        yield places[first[found]], length[found], period[found]
        # Windows of twice the size, in segments that can hold a run of the next periods.
        left = np.bincount(segment)[segment] + size - 1 >= min_repeats * (size + 1)
        follower = np.searchsorted(places, places + size)
        follower[follower == len(places)] = 0
        whole = left & (places[follower] == places + size) & (segment[follower] == segment)
        names = _names(names[whole], names[follower[whole]])
        places, segment = places[whole], segment[whole]
        size *= 2


def _collapse(texts: pa.Array, min_length: int, min_repeats: int) -> pa.Array:
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    text = pc.list_parent_indices(split).to_numpy()
    words = split.flatten()
    real = pc.not_equal(words, "")  # white space at either end of a text leaves an empty string
    words, text = words.filter(real), text[real.to_numpy(zero_copy_only=False)]
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    first_word = np.searchsorted(text, np.arange(len(texts) + 1))

    places, segment = frequent_segments(numbers, text, min_length, min_repeats)
    runs = list(lag_scan(numbers, places, segment, min_length, min_repeats))
    start, length, period = (np.concatenate([r[k] for r in runs] or [places]).astype(np.int64) for k in range(3))
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]

    inside = np.zeros(len(words) + 1, np.int64)  # how many runs repeat each word
    np.add.at(inside, start + period, 1)
    np.add.at(inside, start + length, -1)
    kept = np.cumsum(inside[:-1]) == 0
    kept_before = np.concatenate([[0], np.cumsum(kept)])
    kept_words = pa.ListArray.from_arrays(pa.array(kept_before[first_word], pa.int32()), words.filter(pa.array(kept)))

    structs = pa.StructArray.from_arrays(
        [pa.array(start - first_word[text[start]]), pa.array(length), pa.array(period)], names=["start", "length", "period"]
    )
    run_lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first_word), pa.int32()), structs)
    return pa.StructArray.from_arrays([run_lists, pc.binary_join(kept_words, " ")], names=["runs", "collapsed"])


def periodic_runs(min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> Callable[[Column], Column]:
    """A column function from a text to a struct of ``runs`` and ``collapsed``.

    ``runs`` lists ``start`` (a word number from 0), ``length`` and ``period`` of each run, by start, then
    period. ``collapsed`` is the text with single spaces and only the first period of every run.
    ``min_repeats`` must be at least 3.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")

    def collapse(texts: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.binary_length(texts), 0)
        return in_slices(texts, sizes, lambda part: _collapse(part, min_length, min_repeats))

    return F.arrow_udf(collapse, f"runs array<{RUN_TYPE}>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its most repeated run, and digests of all runs and of the collapsed text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (a thousand times length by period, rounded down) describe the
    run that repeats most often; the first one wins a tie. They are null without a run. ``runs_sha256``
    covers the lines ``start,length,period`` of all runs.
    """
    found = docs.select("doc_id", periodic_runs()(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Compared by cross multiplication, as quotients could round to the same value.
    best = F.reduce(
        "runs",
        F.try_element_at("runs", F.lit(1)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    rows = found.select("doc_id", "runs", "collapsed", best.alias("best"), text.alias("lines"))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.call_function("div", 1000 * F.col("best.length"), F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )

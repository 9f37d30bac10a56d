"""Toxicity scores from a linear classifier over character n-grams.

A feature is the presence of a 3-, 4- or 5-byte string in the lower-cased text. Features are
scaled by their naive Bayes log-count ratio (how much more often toxic texts contain them
than clean ones), and a logistic regression is fitted on the scaled features. The ratio
makes rare but telling strings count at once, the regression corrects for strings that
occur together.

Fitting reads a bounded sample of the labelled texts: at most ``max_per_class`` of each
class, chosen by a hash of the id. Scoring reads whole texts. A null text scores like an
empty one. Labels that are null are not used, and repeated labels of a document count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm import storage

GRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 20
MAX_FEATURES = 2_048

_EDGE = b"\0" * (max(GRAM_SIZES) - 1)  # keeps n-grams within their text
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """``slots`` maps a hashed n-gram to its feature (0: none); ``weights`` has one per feature."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts of a batch as lower-cased bytes, in runs of bounded size."""
    run, size = [], 0
    for text in texts:
        data = (text.as_py() or "").encode().lower()
        run.append(data)
        size += len(data)
        if size >= _SLICE_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def features(texts: list[bytes], slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, feature)`` of every distinct feature in every text, sorted.

    Without ``slots`` a feature is the hash bucket of its n-gram.
    """
    joined = np.frombuffer(_EDGE + _EDGE.join(texts) + _EDGE, np.uint8).astype(np.uint64)
    starts = np.cumsum([0] + [len(t) + len(_EDGE) for t in texts])
    key = joined
    pairs = []
    for n in range(2, max(GRAM_SIZES) + 1):
        key = (key[:-1] << np.uint64(8)) | joined[n - 1 :]
        if n not in GRAM_SIZES:
            continue
        bucket = ((key + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
        if slots is None:
            found, feature = np.arange(len(bucket)), bucket.astype(np.int64)
        else:
            slot = slots[bucket.astype(np.int64)]
            found = np.flatnonzero(slot)
            feature = slot[found].astype(np.int64)
        text = np.minimum(np.searchsorted(starts, found, side="right") - 1, len(texts) - 1)
        pairs.append((text.astype(np.int64) << BUCKET_BITS) | feature)
    distinct = np.unique(np.concatenate(pairs))
    return distinct >> BUCKET_BITS, distinct & ((1 << BUCKET_BITS) - 1)


def _sample(docs: DataFrame, labels: DataFrame, max_per_class: int) -> DataFrame:
    """``text`` and ``toxic`` of the labelled sample."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    one, zero = (known.where(F.col("toxic") == c).orderBy(*order).limit(max_per_class) for c in (1, 0))
    chosen = F.broadcast(one.unionByName(zero))  # two bounded lists of ids
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))


def _class_counts(batches):
    """How many toxic and clean texts of this task have each n-gram bucket."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    texts = np.zeros(2, np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        done = 0
        for run in _slices(batch.column("text")):
            text, feature = features(run)
            label = toxic[done : done + len(run)]
            done += len(run)
            texts += np.bincount(label, minlength=2)
            for c in (0, 1):
                counts[c] += np.bincount(feature[label[text] == c], minlength=1 << BUCKET_BITS)
    used = np.flatnonzero(counts.sum(axis=0))
    buckets = np.concatenate([[-1], used])  # bucket -1 counts the texts
    clean, toxic = (np.concatenate([[texts[c]], counts[c][used]]) for c in (0, 1))
    yield pa.record_batch([pa.array(buckets), pa.array(clean), pa.array(toxic)], names=["bucket", "clean", "toxic"])


def _fit_logistic(
    row: np.ndarray, feature: np.ndarray, scale: np.ndarray, label: np.ndarray, l2: float, steps: int
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on sparse rows, by Adam over all rows."""
    value = scale[feature]
    weights = np.zeros(len(scale) + 1)  # the last one is the bias
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        score = np.bincount(row, weights[feature] * value, minlength=len(label)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label) / len(label)
        gradient = np.append(np.bincount(feature, error[row] * value, minlength=len(scale)), error.sum())
        gradient[:-1] += l2 * weights[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, max_per_class: int = 5_000, l2: float = 1e-4, steps: int = 200
) -> ToxicityModel:
    """Fit the classifier on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``).

    Without labelled texts every score is 0.
    """
    sample = storage.written(_sample(docs, labels, max_per_class), "toxicity-sample")
    totals = sample.mapInArrow(_class_counts, "bucket long, clean long, toxic long")
    # At most one row per hash bucket reaches the driver.
    counts = totals.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    slots = np.zeros(1 << BUCKET_BITS, np.int32)
    texts = counts[counts["bucket"] < 0]
    if not len(texts) or not int(texts["toxic"].iloc[0] + texts["clean"].iloc[0]):
        return ToxicityModel(slots, np.zeros(1), -np.inf)
    n_clean, n_toxic = int(texts["clean"].iloc[0]), int(texts["toxic"].iloc[0])
    counts = counts[(counts["bucket"] >= 0) & (counts["clean"] + counts["toxic"] >= 3)].sort_values("bucket")
    ratio = np.log((counts["toxic"] + 1) / (n_toxic + 2)) - np.log((counts["clean"] + 1) / (n_clean + 2))
    # Strings whose share differs most between the classes, weighed by how often they occur.
    strength = (ratio.abs() * np.sqrt(counts["clean"] + counts["toxic"])).to_numpy()
    chosen = np.argsort(-strength, kind="stable")[: MAX_FEATURES - 1]
    slots[counts["bucket"].to_numpy(np.int64)[chosen]] = np.arange(1, len(chosen) + 1)
    scale = np.concatenate([[0.0], ratio.to_numpy()[chosen]])
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def rows(batches):
        for batch in batches:
            toxic, done = batch.column("toxic"), 0
            for run in _slices(batch.column("text")):
                text, feature = features(run, shared.value)
                cuts = np.searchsorted(text, np.arange(1, len(run)))
                found = [part.astype("<u2").tobytes() for part in np.split(feature, cuts)]
                yield pa.record_batch([toxic.slice(done, len(run)), pa.array(found, pa.binary())], names=["toxic", "features"])
                done += len(run)

    table = sample.mapInArrow(rows, "toxic int, features binary").toPandas().sort_values(["toxic", "features"])
    found = [np.frombuffer(f, "<u2") for f in table["features"]]
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    weights, bias = _fit_logistic(row, np.concatenate(found).astype(np.int64), scale, table["toxic"].to_numpy(float), l2, steps)
    return ToxicityModel(slots, weights * scale, bias)


def toxicity(spark, model: ToxicityModel):
    """A column function ``text -> score`` between 0 and 1; higher means toxic is likelier."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        scores = []
        for run in _slices(texts):
            text, feature = features(run, model.slots)
            total = np.bincount(text, model.weights[feature], minlength=len(run)) + model.bias
            with np.errstate(over="ignore"):
                scores.append(1 / (1 + np.exp(-total)))
        return pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())

    column = F.arrow_udf(score, "double")

    def apply(text: Column) -> Column:
        return column(text)

    return apply

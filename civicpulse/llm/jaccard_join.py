"""Exact Jaccard join of texts on their distinct word n-grams.

Two texts link when their sets of n-grams overlap by at least ``percent`` per cent of their
union. All n-grams have one global order. It serves three steps:

* *Candidates.* Texts that overlap this much share an n-gram among the first few of their
  sets (the prefix filter). The order puts n-grams that many texts share last, so that
  common passages rarely make candidates.
* *Counts.* Each set has a histogram of its hashes. Histograms differ by no more than the
  sets do, which rules out most candidates without reading their sets.
* *Verification.* The order is cut into fragments. Overlaps are counted fragment by
  fragment, each in its own task, and summed per pair.

Equal sets are joined once, as a class. Candidates in a group are first compared with the
group's smallest set only; texts that this already connects are not compared with each other,
so a large family of near copies costs about one comparison each. All other candidate pairs
are then compared, which keeps the result exact.

Texts without words have an empty set and link with nothing; a null text counts as empty.
Rows without an id are not compared. If an id is repeated, its rows count as one document
with the set of one of them, and each row is returned.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm import storage
from civicpulse.llm.components import connected_components

FRAGMENTS = 8
# N-grams repeated this often within one task's texts count as common; at most MAX_COMMON of
# them, the most frequent, move to the end of the order. This only saves candidates.
COMMON_IN_TASK = 8
MAX_COMMON = 200_000

_REMEMBERED_WORDS = 250_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


_word_hashes = _WordHashes()


def forget_words() -> None:
    """Free the remembered words at the end of a task: a worker may go on with other work for hours."""
    _word_hashes.clear()


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word ``n``-grams of a text.

    Words are runs between ASCII white space, with A-Z lower-cased. A text of fewer than
    ``n`` words has its whole word sequence as its only n-gram.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(_word_hashes) > _REMEMBERED_WORDS:
        _word_hashes.clear()
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    n = min(n, len(words))
    grams = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        grams = (grams ^ hashes[k : len(words) - n + 1 + k]) * np.uint64(0x9FB21C651E98DF25)
        grams ^= grams >> np.uint64(28)
    return np.unique(grams)


def _common_ngrams(docs: DataFrame, n: int) -> np.ndarray:
    """The most frequent n-grams, as far as single tasks see them repeated."""

    def count(batches):
        held, size = [], 0
        for batch in batches:
            for text in batch.column("text"):
                grams = ngram_set(text.as_py(), n)
                held.append(grams)
                size += len(grams)
                if size > 2_000_000:
                    yield repeated(held)
                    held, size = [], 0
        if held:
            yield repeated(held)
        forget_words()

    def repeated(held):
        grams, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts >= COMMON_IN_TASK
        return pa.record_batch([pa.array(grams[often].view(np.int64)), pa.array(counts[often])], names=["gram", "n"])

    counts = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "gram").limit(MAX_COMMON).select("gram").toPandas()
    return np.sort(rows["gram"].to_numpy(np.int64).view(np.uint64))


def _sketches(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document the size of its set, a hash of the set, and the first n-grams in global order."""
    common = docs.sparkSession.sparkContext.broadcast(_common_ngrams(docs, n))

    def sketch(batches):
        late = common.value
        for batch in batches:
            sizes, digests, firsts, counts = [], [], [], []
            for text in batch.column("text"):
                grams = ngram_set(text.as_py(), n)
                sizes.append(len(grams))
                digests.append(int.from_bytes(blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True))
                histogram = np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=256)
                counts.append(np.minimum(histogram, 255).astype(np.uint8).tobytes())
                length = len(grams) - -(-percent * len(grams) // 100) + 1 if len(grams) else 0
                if len(late) and length:
                    at = np.minimum(np.searchsorted(late, grams), len(late) - 1)
                    is_late = late[at] == grams
                    grams = np.concatenate([grams[~is_late], grams[is_late]])
                firsts.append(grams[:length].view(np.int64))
            values = np.concatenate(firsts) if firsts else np.empty(0, np.int64)
            ends = np.cumsum([0] + [len(f) for f in firsts])
            prefix = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            values = [pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), prefix, pa.array(counts, pa.binary())]
            yield pa.record_batch([batch.column("doc_id"), *values], names=["doc_id", "n", "digest", "prefix", "counts"])
        forget_words()

    columns = "doc_id long, n long, digest long, prefix array<long>, counts binary"
    return storage.written(docs.select("doc_id", "text").mapInArrow(sketch, columns), "ngram-sketches")


def _distances(left: pa.Array, right: pa.Array) -> pa.Array:
    """Sum of the differences between two histograms."""
    a, b = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, 256).astype(np.int16) for c in (left, right))
    return pa.array(np.abs(a - b).sum(axis=1, dtype=np.int64))


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs whose histograms allow an overlap of ``percent``. Capped counts only differ less."""
    counts = sketches.where("n > 0").dropDuplicates(["doc_id"])
    left = counts.select(F.col("doc_id").alias("a"), F.col("counts").alias("counts_a"))
    right = counts.select(F.col("doc_id").alias("b"), F.col("counts").alias("counts_b"))
    distance = F.arrow_udf(_distances, "long")("counts_a", "counts_b")
    near = distance * (100 + percent) <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    possible = pairs.join(left, "a").join(right, "b").where(near).select("a", "n_a", "b", "n_b")
    return storage.written(possible, "ngram-pairs")


def _fragments(docs: DataFrame, pairs: DataFrame, n: int) -> DataFrame:
    """The sets of the documents in ``pairs``, cut into fragments of the n-gram order."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    bounds = np.array([(k << 64) // FRAGMENTS for k in range(1, FRAGMENTS)], np.uint64)

    def cut(batches):
        for batch in batches:
            ids, numbers, parts = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                grams = ngram_set(text.as_py(), n)
                for number, part in enumerate(np.split(grams, np.searchsorted(grams, bounds))):
                    if len(part):
                        ids.append(doc_id)
                        numbers.append(number)
                        parts.append(part.view(np.int64))
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(parts, pa.list_(pa.int64()))],
                names=["doc_id", "fragment", "grams"],
            )
        forget_words()

    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return storage.written(texts.mapInArrow(cut, "doc_id long, fragment int, grams array<long>"), "ngram-fragments")


def _linked(docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``n_a``, ``b``, ``n_b``) that overlap enough, by overlaps summed over fragments."""
    fragments = _fragments(docs, pairs, n)
    left = fragments.select(F.col("doc_id").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    right = fragments.select(F.col("doc_id").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "n_a", "n_b", common.alias("common"))
    shared = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    linked = shared.where(f"100 * common >= {percent} * (n_a + n_b - common)").select("a", "b")
    return storage.written(linked, "ngram-links")


def similar_documents(docs: DataFrame, *, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_ngrams`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id that links lead to, the document itself included.
    """
    sketches = _sketches(docs, n, percent)
    known = sketches.where("doc_id is not null and n > 0")
    classes = known.groupBy("digest", "n").agg(F.min("doc_id").alias("class_id"))
    members = sketches.select("doc_id", "n", "digest").join(classes, ["digest", "n"], "left")
    members = storage.written(members.select("doc_id", "n", "class_id"), "ngram-classes")

    # One row per class and prefix n-gram; those that only one class has are dropped at once.
    firsts = known.join(classes.select(F.col("class_id").alias("doc_id"), "digest", "n"), ["doc_id", "digest", "n"], "left_semi")
    firsts = firsts.select("doc_id", "n", F.explode("prefix").alias("gram")).repartition("gram")
    repeated = firsts.groupBy("gram").agg(F.count("*").alias("texts")).where("texts > 1").select("gram")
    # Sizes of linked sets differ by one size band at most, so a text joins its own band and the next.
    band = F.floor(F.log("n") / float(np.log(100 / percent)) + 1e-9)
    grouped = firsts.join(repeated, "gram").select(
        "gram",
        "doc_id",
        "n",
        F.explode(F.array(band, band + 1)).alias("band"),
    )
    grouped = storage.written(grouped.distinct(), "ngram-candidates")

    near = f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    least = grouped.groupBy("gram", "band").agg(F.min(F.struct("n", "doc_id")).alias("first"), F.count("*").alias("texts"))
    least = least.where("texts > 1").select("gram", "band", "first")
    stars = grouped.join(least, ["gram", "band"]).where("doc_id <> first.doc_id").select(
        F.col("first.doc_id").alias("a"), F.col("first.n").alias("n_a"), F.col("doc_id").alias("b"), F.col("n").alias("n_b")
    )
    stars = storage.written(stars.where(near).distinct(), "ngram-stars")
    links = _linked(docs, _possible(stars, sketches, percent), n, percent)
    found = connected_components(links)

    # What is left: candidates that the first comparisons did not connect.
    apart = grouped.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    apart = apart.withColumn("component", F.coalesce("component", "doc_id"))
    mixed = apart.groupBy("gram", "band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = apart.join(mixed.where("low <> high"), ["gram", "band"], "left_semi")
    a = apart.select("gram", "band", F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("component").alias("c_a"))
    b = apart.select("gram", "band", F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("component").alias("c_b"))
    rest = a.join(b, ["gram", "band"]).where("a < b and c_a <> c_b").where(near).select("a", "n_a", "b", "n_b").distinct()
    tested = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = rest.join(tested, ["a", "b"], "left_anti")
    more = _linked(docs, _possible(rest, sketches, percent), n, percent)
    found = connected_components(links.unionByName(more))
    return members.join(found, members["class_id"] == found["node"], "left").select(
        "doc_id", F.col("n").alias("n_ngrams"), F.coalesce("component", "class_id", "doc_id").alias("component_id")
    )

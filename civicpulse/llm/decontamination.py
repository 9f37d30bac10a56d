"""Find benchmark items in documents, also when they were reworded in part.

An exact filter narrows the search, so that nothing is lost however many items there are:

1. Documents are cut into blocks of ``BLOCK`` words. Runs of neighbouring blocks are compared with
   all pieces of items, in runs of one to ``MAX_RUN`` blocks.
2. A run that holds a share of a piece's words leaves out only the rest of them. So of the piece's rarest
   words (by their count over all documents), a few more than may be left out, it holds at least these few.
   Runs with the rarest word of the answer are candidates as well.
3. For a candidate, the longest common subsequence of words tells how much of the piece the
   run holds in order. It is a match from ``min_share`` on, or from the lower ``min_reworded``
   on if the run also holds the answer.

The benchmark is a small table that is kept in memory; the documents may be of any size.
Items longer than ``PIECE`` words are searched in pieces. The answer is the column ``answer`` of
the benchmark if there is one, else the last ``ANSWER_WORDS`` words of a piece. Documents or
items that are null or have no words match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm import storage
from civicpulse.llm.words import spaced_words

BLOCK = 32
PIECE = 64
MAX_RUN = 4  # blocks; a piece has at most 96 words, so it lies inside some run wherever it starts
ANSWER_WORDS = 5

_HITS = 4  # rare words that a run must hold to be compared with a piece
_STEP = 4096  # blocks compared at a time
_CANDIDATES = 1 << 16  # checked at a time


@dataclass(frozen=True)
class _Piece:
    item_id: int
    codes: np.ndarray
    answer: np.ndarray


def _pieces(benchmark: DataFrame) -> tuple[dict[bytes, int], list[_Piece]]:
    """The words of the benchmark, numbered from 1, and its items in pieces."""
    with_answer = "answer" in benchmark.columns
    vocabulary: dict[bytes, int] = {}
    pieces = []

    def code(words):
        return np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words], np.int64)

    columns = ["item_id", "text"] + ["answer"] * with_answer
    for row in benchmark.select(*columns).where("item_id is not null").distinct().orderBy("item_id", "text").collect():
        words = spaced_words(row.text).split()
        count = max(1, len(words) // PIECE + (len(words) % PIECE > PIECE // 2)) if words else 0
        for part in np.array_split(np.arange(len(words)), count) if count else []:
            own = words[part[0] : part[-1] + 1]
            answer = spaced_words(row.answer).split() if with_answer and row.answer else own[-ANSWER_WORDS:]
            pieces.append(_Piece(row.item_id, code(own), code(answer)))
    return vocabulary, pieces


def _coded(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Documents as numbers of benchmark words, 0 for all other words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        number = shared.value.get
        coded = []
        for text in texts:
            words = spaced_words(text.as_py()).split()
            coded.append(np.fromiter(map(number, words, repeat(0)), "<u4", len(words)).tobytes())
        return pa.array(coded, pa.binary())

    coded = docs.where("doc_id is not null").select("doc_id", F.arrow_udf(encode, "binary")("text").alias("codes"))
    return storage.written(coded, "benchmark-words")


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(document number, block of it, codes)``: codes in rows of ``BLOCK``, padded with 0."""
    held, size, first = [], 0, 0
    for k, codes in enumerate(batch.column("codes")):
        codes = np.frombuffer(codes.as_py() or b"", "<u4")
        held.append(np.pad(codes, (0, -len(codes) % BLOCK)).reshape(-1, BLOCK))
        size += len(held[-1])
        if size >= _STEP or k == len(batch) - 1:
            counts = [len(h) for h in held]
            number = np.repeat(np.arange(first, k + 1), counts)
            place = np.arange(size) - np.repeat(np.cumsum(counts) - counts, counts)
            yield number, place, np.concatenate(held).astype(np.int64)
            held, size, first = [], 0, k + 1


def _block_counts(coded: DataFrame, n_words: int) -> np.ndarray:
    """In how many blocks each benchmark word stands; at 0, the number of blocks."""

    def count(batches):
        total = np.zeros(n_words + 1, np.int64)
        for batch in batches:
            for _, _, codes in _blocks(batch):
                ordered = np.sort(codes, axis=1)
                new = np.pad(ordered[:, 1:] != ordered[:, :-1], ((0, 0), (1, 0)), constant_values=True)
                total += np.bincount(ordered[new & (ordered > 0)], minlength=n_words + 1)
                total[0] += len(codes)
        yield pa.record_batch([pa.array(np.arange(n_words + 1)), pa.array(total)], names=["word", "n"])

    rows = coded.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(n_words + 1, np.int64)
    counts[rows["word"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


class _Filter:
    """Which runs may hold which pieces. A piece has two tests: for its words, and for its answer."""

    def __init__(self, pieces: list[_Piece], counts: np.ndarray, min_share: float, min_reworded: float):
        n, self.n_words = len(pieces), len(counts)
        lengths = np.array([len(p.codes) for p in pieces])
        shares = np.repeat([min_share, min(min_share, min_reworded)], n)
        self.least = np.maximum(np.ceil(shares * np.tile(lengths, 2) - 1e-9), 1).astype(np.int64)
        self.hits = np.append(np.minimum(self.least[:n], _HITS), np.ones(n, np.int64))
        words, tests = [], []
        for k, piece in enumerate(pieces):
            rarest = piece.codes[np.lexsort((piece.codes, counts[piece.codes]))]
            own = np.unique(rarest[: lengths[k] - self.least[k] + self.hits[k]])
            answer = piece.answer[np.argsort(counts[piece.answer], kind="stable")][:1]
            words += [own, answer]
            tests += [np.full(len(own), k), np.full(len(answer), n + k)]
        words, tests = np.concatenate(words), np.concatenate(tests)
        self.tests = tests[np.argsort(words, kind="stable")]
        self.starts = np.append(0, np.cumsum(np.bincount(words, minlength=self.n_words)))
        self.members = np.unique(np.concatenate([k * self.n_words + p.codes for k, p in enumerate(pieces)]))
        self.n_pieces = n

    def block_hits(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(block, test, number of words)`` for all blocks that hold words of a test."""
        block, column = np.nonzero((self.starts[1:] > self.starts[:-1])[codes])
        word = codes[block, column]
        each = self.starts[word + 1] - self.starts[word]
        at = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each - self.starts[word], each)
        return self._summed(np.repeat(block, each), self.tests[at], np.ones(len(at), np.int64))

    def _summed(self, run: np.ndarray, test: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, place = np.unique(run * len(self.least) + test, return_inverse=True)
        return (*np.divmod(keys, len(self.least)), np.bincount(place, hits, len(keys)).astype(np.int64))

    def candidates(
        self, found: tuple[np.ndarray, ...], number: np.ndarray, codes: np.ndarray, length: int
    ) -> list[tuple[int, int]]:
        """``(first block, piece)`` of the runs of ``length`` blocks that may hold a piece."""
        run, test, hits = (np.tile(column, length) for column in found)
        run -= np.repeat(np.arange(length), len(found[0]))
        inside = np.flatnonzero((run >= 0) & (run + length <= len(codes)))
        inside = inside[number[run[inside]] == number[run[inside] + length - 1]]
        run, test, hits = self._summed(run[inside], test[inside], hits[inside])
        run, test = (column[hits >= self.hits[test]] for column in (run, test))
        pairs = []
        for first in range(0, len(run), _CANDIDATES):
            r, t = run[first : first + _CANDIDATES], test[first : first + _CANDIDATES]
            piece = t % self.n_pieces
            # A common subsequence has at most as many words as the run takes from the piece.
            taken = np.zeros(len(r), np.int64)
            for k in range(length):
                wanted = piece[:, None] * self.n_words + codes[r + k]
                at = np.minimum(np.searchsorted(self.members, wanted), len(self.members) - 1)
                taken += (self.members[at] == wanted).sum(axis=1)
            enough = taken >= self.least[t]
            pairs += zip(r[enough].tolist(), piece[enough].tolist())
        return sorted(set(pairs))


def common_subsequence(piece: np.ndarray, run: np.ndarray) -> int:
    """Length of the longest common subsequence, all rows of the table at once as bits."""
    where: dict[int, int] = {}
    for k, word in enumerate(piece.tolist()):
        where[word] = where.get(word, 0) | 1 << k
    full = (1 << len(piece)) - 1
    state = full
    for word in run.tolist():
        if match := where.get(word):
            step = state & match
            state = ((state + step) | (state - step)) & full
    return len(piece) - state.bit_count()


def _holds(run: np.ndarray, answer: np.ndarray) -> bool:
    width = run.dtype.itemsize
    text, wanted = run.tobytes(), answer.astype(run.dtype).tobytes()
    at = text.find(wanted)
    while at % width and at >= 0:
        at = text.find(wanted, at + 1)
    return bool(len(answer)) and at >= 0


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, *, min_share: float = 0.7, min_reworded: float = 0.5
) -> DataFrame:
    """Benchmark items found in ``docs`` (``doc_id``, ``text``), one row per document and item.

    ``share`` is the largest part of a piece found in order, ``first_word`` the start of the shortest
    run of blocks that holds it, and ``has_answer`` whether that run holds the answer.
    """
    schema = "doc_id long, item_id long, share double, has_answer boolean, first_word long"
    vocabulary, pieces = _pieces(benchmark)
    if not pieces:
        return docs.sparkSession.createDataFrame([], schema)
    coded = _coded(docs, vocabulary)
    counts = _block_counts(coded, len(vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast((pieces, _Filter(pieces, counts, min_share, min_reworded)))

    def search(batches):
        pieces, narrow = shared.value
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            found = []
            for number, place, codes in _blocks(batch):
                hits = narrow.block_hits(codes)
                for length in range(1, MAX_RUN + 1):
                    for r, p in narrow.candidates(hits, number, codes, length):
                        words = codes[r : r + length].ravel()
                        answer = _holds(words, pieces[p].answer)
                        share = common_subsequence(pieces[p].codes, words) / len(pieces[p].codes)
                        if share >= min_share or (share >= min_reworded and answer):
                            found.append((ids[number[r]], pieces[p].item_id, share, answer, length, int(place[r]) * BLOCK))
            types = (pa.int64(), pa.int64(), pa.float64(), pa.bool_(), pa.int64(), pa.int64())
            columns = zip(*found) if found else [[]] * len(types)
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "item_id", "share", "has_answer", "blocks", "first_word"],
            )

    matches = coded.mapInArrow(search, schema.replace("first_word", "blocks long, first_word"))
    tightest = F.struct("share", "has_answer", (-F.col("blocks")).alias("short"), (-F.col("first_word")).alias("before"))
    return matches.groupBy("doc_id", "item_id").agg(F.max(tightest).alias("best")).select(
        "doc_id", "item_id", "best.share", "best.has_answer", (-F.col("best.before")).alias("first_word")
    )

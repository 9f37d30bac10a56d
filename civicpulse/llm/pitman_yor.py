"""Log probability of texts under a hierarchical Pitman-Yor language model.

Tokens are lower-cased words (``A-Z`` only) between blanks, and an end token after each text. A token is
predicted from the one before. Every previous token is a restaurant of its own, whose tables are customers
of one shared parent restaurant, which itself falls back on equal chances for all words.

All state is in distributed tables that grow with the corpus: restaurants by context, words, and pairs of both.

1. ``token_blocks`` turns texts into rows of one block of documents and one pair of context and word, with
   the place of each occurrence: ``document * 2``, plus 1 if the document may be learned from.
2. Occurrences are counted by pair.
3. Gibbs sweeps seat the customers of each pair anew, given the tables of all others as of the sweep
   before. A single customer always has one table, so only pairs seen more than once are joined to
   the totals of their restaurant and their word.
4. ``score_blocks`` joins the blocks to the pairs' predictive probabilities, averaged over the samples, and adds
   up their logarithms by document. A block has one row per pair, so frequent pairs are no hot keys.

Null texts count as empty; an empty text is one end token. Repeated rows and null ids are
scored like any other row. Without texts to learn from, all tokens are equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm import storage

END = 0  # the end token's id; the ids of words are 64-bit hashes

_SLICE_BYTES = 4 << 20
_BATCH_ROWS = 1 << 15
_SLICE_ROWS = 1 << 20  # so that a place fits 32 bits
_PENDING = 2_000_000

_BLOCKS = (
    "block long, context long, word long, n long, places array<int>, "
    "doc_ids array<long>, learned array<boolean>, n_tokens array<long>"
)
_SEATS = "context long, word long, n long, tables long, past long"
_WORDS = "word long, count long, single long, own long, top long, kept array<double>"
_SUMS = "block long, docs array<int>, known array<int>, base array<double>, score array<float>"


def _word_ids(words: list[bytes]) -> np.ndarray:
    """64-bit ids of words, END for None."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    ids = np.array([xxhash.xxh64_intdigest(w) or 1 for w in coded.dictionary.to_pylist()] + [END], np.uint64).view(np.int64)
    return ids[coded.indices.fill_null(len(ids) - 1).to_numpy(zero_copy_only=False)]


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """``values`` cut into one list for each start."""
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "float": pa.float32(), "double": pa.float64(), "boolean": pa.bool_()}
    fields = []
    for field in ddl.split(", "):
        name, kind = field.split()
        inner = kind.removeprefix("array<").removesuffix(">")
        fields.append(pa.field(name, kinds[inner] if inner == kind else pa.list_(kinds[inner])))
    return pa.schema(fields)


def _batch(ddl: str, rows: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """A batch of the given columns; those left out are null."""
    schema = _schema(ddl)
    arrays = [pa.array(columns[f.name]) if f.name in columns else pa.nulls(rows, f.type) for f in schema]
    return pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, schema)], schema=schema)


def token_blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """The occurrences of each pair of words in blocks of documents, and one row per block that lists its documents.

    ``learn`` tells which documents the model may learn from.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts, learned = (batch.column(k) for k in range(3))
            first = 0
            while first < len(texts):
                words: list[bytes | None] = []
                lengths, size, last = [], 0, first
                while last < len(texts) and size < _SLICE_BYTES and last - first < _SLICE_ROWS:
                    text = (texts[last].as_py() or "").encode()
                    found = text.lower().split()
                    words += found
                    words.append(None)
                    lengths.append(len(found) + 1)
                    size += len(text)
                    last += 1
                yield from block_rows(block, words, np.array(lengths), ids[first:last], learned[first:last])
                block, first = block + 1, last

    def block_rows(block, words, lengths, ids, learned) -> Iterator[pa.RecordBatch]:
        word = _word_ids(words)
        context = np.append(END, word[:-1])
        doc = np.repeat(np.arange(len(lengths)), lengths)
        may_learn = np.repeat(learned.to_numpy(zero_copy_only=False).astype(bool), lengths)
        order = np.lexsort((context, word))
        word, context, may_learn = word[order], context[order], may_learn[order]
        starts = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (context[1:] != context[:-1])))
        pairs = _batch(
            _BLOCKS,
            len(starts),
            block=np.full(len(starts), block),
            context=context[starts],
            word=word[starts],
            n=np.add.reduceat(may_learn.astype(np.int64), starts),
            places=_lists((doc[order] * 2 + may_learn).astype(np.int32), starts),
        )
        yield from (pairs.slice(first, _BATCH_ROWS) for first in range(0, len(starts), _BATCH_ROWS))
        offsets = pa.array([0, len(ids)], pa.int32())
        yield _batch(
            _BLOCKS,
            1,
            block=np.array([block]),
            doc_ids=pa.ListArray.from_arrays(offsets, ids),
            learned=pa.ListArray.from_arrays(offsets, learned),
            n_tokens=_lists(lengths, np.array([0])),
        )

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)))
    return rows.mapInArrow(blocks, _BLOCKS)


def _seat(n: np.ndarray, strength: np.ndarray, discount: float, chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables opened by ``n`` customers of one word who enter a restaurant one after the other.

    ``strength`` is the restaurant's concentration plus the discount of all tables of other words, and
    ``chance`` the parent's probability of the word. Once many are seated, an eighth as many enter at once.
    """
    tables = np.minimum(n, 1)
    seated = tables.copy()
    waiting = np.flatnonzero(seated < n)
    while len(waiting):
        t, j = tables[waiting], seated[waiting]
        entering = np.minimum(np.maximum(j // 8, 1), n[waiting] - j)
        new = (strength[waiting] + discount * t) * chance[waiting]
        tables[waiting] += rng.binomial(entering, new / (new + j - discount * t))
        seated[waiting] += entering
        waiting = waiting[seated[waiting] < n[waiting]]
    return tables


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column and the row of each."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(lengths)), lengths)


@dataclass(frozen=True)
class PitmanYor:
    """A learned model.

    The chance of ``word`` after ``context`` is the mean over the samples of ``fallback`` (of the context)
    times ``parent`` (of the word), plus ``seated`` of the pair.
    """

    contexts: DataFrame  # context, customers, fallback: probability left to the parent, per sample
    words: DataFrame  # word, count, parent: the parent's probability, per sample
    pairs: DataFrame  # context, word, seated; also the pairs that occur only in texts not learned from, with 0
    n_tokens: int
    n_words: int
    unknown: list[float]  # per sample: the parent's probability of a word never seen


def fit(
    blocks: DataFrame,
    *,
    discounts: tuple[float, float] = (0.5, 0.8),
    concentrations: tuple[float, float] = (1.0, 200.0),
    burn_in: int = 1,
    samples: int = 3,
    seed: int = 1,
) -> PitmanYor:
    """Learn from the documents of ``token_blocks`` that may be learned from.

    ``discounts`` and ``concentrations`` are those of the parent restaurant and of the contexts.
    """
    (top_discount, discount), (top_concentration, concentration) = discounts, concentrations
    counted = blocks.where("word is not null").groupBy("context", "word").agg(F.sum("n").alias("n"))
    pairs = storage.written(counted, "word-pairs")
    single = F.count_if(F.col("n") == 1).alias("single")
    learned = pairs.where("n > 0")
    nothing = F.array().cast("array<double>")
    contexts = learned.groupBy("context").agg(F.sum("n").alias("customers"), single).withColumn("fallback", nothing)
    words = learned.groupBy("word").agg(F.sum("n").alias("count"), single, F.lit(1).cast("long").alias("top"))
    words = words.withColumn("kept", nothing)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    seats = pairs.where("n > 1").withColumns({"tables": one, "past": none})

    def with_tables(totals: DataFrame, key: str, name: str) -> DataFrame:
        """``totals`` with the number of tables of all pairs of each key."""
        more = seats.groupBy(key).agg(F.sum("tables").alias("more"))
        joined = totals.join(more, key, "left")
        return joined.withColumn(name, F.col("single") + F.coalesce("more", none)).drop("more")

    def seat_words(number: int, top_tables: int, n_words: int, keep: bool):
        """Seat the customers of the parent restaurant: the tables of all others."""

        def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng([seed, number, 0, TaskContext.get().partitionId()])
            for batch in batches:
                own, top = (batch.column(name).to_numpy() for name in ("own", "top"))
                if number:
                    strength = top_concentration + top_discount * (top_tables - top)
                    top = _seat(own, strength, top_discount, np.full(len(own), 1 / (n_words + 1)), rng)
                kept = np.array(batch.column("kept").to_pylist(), np.float64).reshape(len(own), -1)
                if keep:
                    kept = np.column_stack([kept, own - top_discount * top])
                same = {name: batch.column(name) for name in ("word", "count", "single", "own")}
                lists = _lists(kept.ravel(), np.arange(len(own)) * kept.shape[1])
                yield _batch(_WORDS, len(own), **same, top=top, kept=lists)

        return seat

    def seat_pairs(number: int, rest: float, total: float, keep: bool):
        """Seat the customers of each pair, given the tables of its restaurant and its word."""

        def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng([seed, number, 1, TaskContext.get().partitionId()])
            for batch in batches:
                names = ("n", "tables", "past", "all_tables", "own", "top")
                n, tables, past, all_tables, own, top = (batch.column(name).to_numpy() for name in names)
                parent = (own - top_discount * top + rest) / total
                seated = _seat(n, concentration + discount * (all_tables - tables), discount, parent, rng)
                same = {name: batch.column(name) for name in ("context", "word", "n")}
                yield _batch(_SEATS, len(n), **same, tables=seated, past=past + tables * keep)

        return seat

    n_words = top_tables = 0
    rests, totals = [], []
    for number in range(burn_in + samples):
        keep = number >= burn_in
        contexts = with_tables(contexts, "context", "tables")
        if keep:
            left = (concentration + discount * F.col("tables")) / (concentration + F.col("customers"))
            contexts = contexts.withColumn("fallback", F.array_append("fallback", left))
        contexts = storage.written(contexts, "restaurants")
        columns = [field.split()[0] for field in _WORDS.split(", ")]
        own = with_tables(words, "word", "own").select(columns)
        words = storage.written(own.mapInArrow(seat_words(number, top_tables, n_words, keep), _WORDS), "seated-words")
        sums = words.agg(F.count("*"), F.sum("top"), F.sum("own"), F.sum("count")).first()
        n_words, top_tables, tables, n_tokens = (value or 0 for value in sums)
        rest, total = (top_concentration + top_discount * top_tables) / (n_words + 1), top_concentration + tables
        if keep:
            rests.append(rest)
            totals.append(total)
        if number < burn_in + samples - 1:
            joined = seats.join(contexts.select("context", F.col("tables").alias("all_tables")), "context")
            joined = joined.join(words.select("word", "own", "top"), "word")
            seats = storage.written(joined.mapInArrow(seat_pairs(number, rest, total, keep), _SEATS), "seated-pairs")

    past = seats.select("context", "word", "n", (F.col("past") + F.col("tables")).alias("past"))
    past = past.unionByName(pairs.where("n < 2").withColumn("past", F.col("n") * samples))
    seated = (F.col("n") - discount / samples * F.col("past")).alias("seated")
    parent = F.array(*[(F.col("kept")[k] + rests[k]) / totals[k] for k in range(samples)])
    return PitmanYor(
        contexts.select("context", "customers", "fallback"),
        words.select("word", "count", parent.alias("parent")),
        past.join(contexts.select("context", "customers"), "context", "left").select(
            "context", "word", (seated / (concentration + F.coalesce("customers", none))).alias("seated")
        ),
        n_tokens,
        n_words,
        [rest / total for rest, total in zip(rests, totals)],
    )


def pair_chances(model: PitmanYor) -> DataFrame:
    """``context``, ``word``, ``count`` of the word, and ``chance`` of the word after the context, for all pairs."""
    samples = range(len(model.unknown))
    parts = [F.coalesce(F.col("fallback")[k], F.lit(1.0)) * F.coalesce(F.col("parent")[k], F.lit(model.unknown[k])) for k in samples]
    chance = F.col("seated") + sum(parts[1:], parts[0]) / len(parts)
    joined = model.pairs.join(model.contexts.drop("customers"), "context", "left").join(model.words, "word", "left")
    count = F.coalesce("count", F.lit(0).cast("long"))
    return joined.select("context", "word", count.alias("count"), chance.alias("chance"))


def score_blocks(blocks: DataFrame, chances: DataFrame, n_tokens: int, n_words: int) -> DataFrame:
    """Scores of the documents in ``blocks``, given the ``chances`` of all their pairs as from ``pair_chances``.

    Returns ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens the model has seen), ``base_score``
    (log10 probability from single-word counts, each raised by one half), and ``score`` (the model's).
    """
    def sums(pending: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        """Occurrences added up by document, one row per block."""
        block, doc, known, base, score = (np.concatenate(column) for column in zip(*pending))
        _, block_no = np.unique(block, return_inverse=True)
        _, first, place = np.unique(block_no.astype(np.int64) << 32 | doc, return_index=True, return_inverse=True)
        block, doc = block[first], doc[first]
        starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        total = lambda values: np.bincount(place, values, len(first))
        return _batch(
            _SUMS,
            len(starts),
            block=block[starts],
            docs=_lists(doc, starts),
            known=_lists(total(known).astype(np.int32), starts),
            base=_lists(total(base), starts),
            score=_lists(total(score), starts),
        )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for batch in batches:
            if not len(batch):
                continue
            place, row = _flat(batch.column("places"))
            doc = place // 2
            count, chance = (batch.column(name).to_numpy() for name in ("count", "chance"))
            base = np.log10((count + 0.5) / (n_tokens + 0.5 * (n_words + 1)))
            block = batch.column("block").to_numpy()
            pending.append((block[row], doc, (count > 0)[row], base[row], np.log10(chance)[row]))
            size += len(doc)
            if size >= _PENDING:
                yield sums(pending)
                pending, size = [], 0
        if pending:
            yield sums(pending)

    occurrences = blocks.where("word is not null").select("context", "word", "block", "places")
    found = occurrences.join(chances, ["context", "word"]).select("block", "places", "count", "chance")
    scored = found.mapInArrow(score, _SUMS)
    listed = blocks.where("doc_ids is not null").select("block", "doc_ids", "learned", "n_tokens")

    def add_up(table: pa.Table) -> pa.Table:
        """The documents of one block with the sums of all their words."""
        index = next(k for k, ids in enumerate(table.column("doc_ids")) if ids.is_valid)
        ids, learned, lengths = (table.column(name)[index].values for name in ("doc_ids", "learned", "n_tokens"))
        flat = lambda name: table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        docs = flat("docs")
        known, base, score = (np.bincount(docs, flat(name), len(ids)) for name in ("known", "base", "score"))
        names = ["doc_id", "learned", "n_tokens", "n_known", "base_score", "score"]
        return pa.table([ids, learned, lengths, pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)], names)

    parts = scored.unionByName(listed, allowMissingColumns=True)
    result = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"
    return parts.groupBy("block").applyInArrow(add_up, result)


def text_scores(docs: DataFrame, learn: Column, **settings) -> tuple[DataFrame, PitmanYor]:
    """Scores of all ``docs`` under a model of those where ``learn`` is true, and that model."""
    blocks = storage.written(token_blocks(docs, learn), "token-blocks")
    model = fit(blocks, **settings)
    return score_blocks(blocks, pair_chances(model), model.n_tokens, model.n_words), model

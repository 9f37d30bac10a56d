"""Remove byte strings of a fixed length that already occurred earlier in the corpus.

A byte is removed if it is covered by a string of ``LENGTH`` bytes that also starts earlier:
in a document with a smaller id, or earlier in the same document. Matches never cross
documents. This is what neighbours in a suffix array of the whole corpus would show, but only
suffixes that can have an equal neighbour are ever sorted:

1. Every string of ``LENGTH`` bytes has one *anchor*: the ``GRAM`` bytes in it with the
   smallest hash. Equal strings have equal anchors at the same place. About one position
   in 35 is an anchor; those that occur only once in the corpus are dropped.
2. Repeated anchors are sent to a task per anchor, with the bytes of those strings around them
   that have this anchor. Contexts that are equal as a whole are settled before that, so a
   passage in very many documents costs one row per task, not one per copy.
3. There the suffixes that start around the anchor are sorted to ``LENGTH`` bytes by
   deep-shallow sorting: a multikey sort on eight bytes at a time down to ``SHALLOW`` bytes, then
   blind tries for groups that still agree. A trie compares a suffix with one leaf only and
   branches where they first differ. Suffixes that end up together are equal strings.

A null text counts as empty. Documents without an id are left as they are and not compared.
Ids should be unique; rows that share an id share the spans found for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LENGTH = 100
GRAM = 32
REACH = LENGTH - GRAM  # how far a string can stretch to either side of its anchor
CONTEXT = REACH + LENGTH
SHALLOW = 32

_PAD = 255  # never occurs in UTF-8
_SLICE_BYTES = 1 << 20
# Hashes are moved without their low bits. Strings are compared byte by byte, so anchors that then share
# a hash only meet in one task.
_ANCHOR_BITS = np.uint64((1 << 64) - (1 << 16))
_CONTEXT_BITS = np.uint64((1 << 64) - (1 << 24))
_HELD_ANCHORS = 1_000_000
_HELD_CONTEXTS = 20_000

_BYTE_VALUES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_tables = (_powers(_BASE, 1024), _powers(pow(_BASE, -1, 1 << 64), 1024))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """``(text number, position, gram hash, first, n)`` of all anchors of the texts, in order.

    The ``n`` strings that start from ``first`` on are those with this anchor.
    """
    global _tables
    data = np.frombuffer(b"".join(texts), np.uint8)
    size = len(data)
    if size < LENGTH:
        none = np.empty(0, np.int64)
        return none, none, np.empty(0, np.uint64), none, none
    if len(_tables[0]) < size:
        _tables = (_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size))
    # Hash of every gram from differences of one running sum.
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * _tables[0][:size])])
    grams = _mix((running[GRAM:] - running[:-GRAM]) * _tables[1][: size - GRAM + 1])
    # Smallest hash in every window; the position in its low bits tells where it stands. Equal high bits
    # leave the choice to the order of positions, which is the same in equal strings.
    bits = np.uint64(32)
    least = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)
    width, step = REACH + 1, 1
    while step * 2 <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[: len(least) - (width - step)], least[width - step :])
    lengths = np.array([len(text) for text in texts])
    ends = np.cumsum(lengths)
    starts = ends - lengths
    inside = np.zeros(size + 1, np.int32)
    long = lengths >= LENGTH
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - LENGTH + 1, -1)
    string = np.flatnonzero(np.cumsum(inside)[: len(least)] > 0)
    at = (least[string] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    run = np.flatnonzero(np.diff(at, prepend=-1))
    n = np.diff(run, append=len(at))
    at = at[run]
    text = np.searchsorted(ends, at, side="right")
    return text, at - starts[text], grams[at], string[run] - starts[text], n


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
        ids.append(doc_id)
        texts.append((text.as_py() or "").encode())
        size += len(texts[-1])
        if size >= _SLICE_BYTES:
            yield np.array(ids, np.int64), texts
            ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids, np.int64), texts


def _anchor_rows(batches):
    """One row per anchor; ``salt`` is 0 unless this task already knows that it is repeated."""

    def rows(held):
        doc_id, at, gram = (np.concatenate(column) for column in zip(*held))
        order = np.argsort(gram, kind="stable")
        doc_id, at, gram = doc_id[order], at[order], gram[order]
        same = gram[1:] == gram[:-1]
        again = np.concatenate([[False], same])
        first = np.flatnonzero(~again)
        salt = np.arange(len(gram)) - np.repeat(first, np.diff(first, append=len(gram)))
        repeated = again | np.concatenate([same, [False]])
        columns = [gram.view(np.int64), salt.astype(np.int32), repeated, doc_id, at.astype(np.int32)]
        return pa.record_batch([pa.array(c) for c in columns], names=["gram", "salt", "repeated", "doc_id", "at"])

    held, size = [], 0
    for batch in batches:
        for ids, texts in _slices(batch):
            text, at, gram, _, _ = anchors(texts)
            held.append((ids[text], at, gram & _ANCHOR_BITS))
            size += len(at)
            if size >= _HELD_ANCHORS:
                yield rows(held)
                held, size = [], 0
    if size:
        yield rows(held)


def _words(contexts: np.ndarray) -> np.ndarray:
    """The eight bytes from every position of every context as one big-endian number."""
    words = np.zeros((len(contexts), CONTEXT - 7), np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | contexts[:, k : CONTEXT - 7 + k]
    return words


def _context_rows(batches):
    """Contexts to compare, earliest of equals only; the others are reported as settled runs.

    A settled run has no context: ``n`` repeated strings start at ``at``.
    """

    def rows(held):
        doc_id, at, first, n, contexts = (np.concatenate(column) for column in zip(*held))
        eights = np.ascontiguousarray(contexts).view("<u8")
        key = np.zeros(len(contexts), np.uint64)
        gram = np.zeros(len(contexts), np.uint64)
        for column in range(eights.shape[1]):
            key = _mix(key + eights[:, column] + np.uint64(column + 1))
        middle = np.ascontiguousarray(contexts[:, REACH : REACH + GRAM]).view("<u8")
        for column in range(middle.shape[1]):
            gram = _mix(gram + middle[:, column] + np.uint64(column + 1))
        order = np.lexsort((at, doc_id, key))
        same = (key[order][1:] == key[order][:-1]) & (eights[order[1:]] == eights[order[:-1]]).all(axis=1)
        settled = np.zeros(len(key), bool)
        settled[order[1:]] = same
        gram = np.where(settled, _mix(doc_id.astype(np.uint64) + at.astype(np.uint64)), gram) & _CONTEXT_BITS
        return pa.record_batch(
            [
                pa.array(gram.view(np.int64)),
                pa.array(doc_id),
                pa.array(np.where(settled, first, at).astype(np.int32)),
                pa.array(np.where(settled, n, 0).astype(np.int32)),
                pa.array([None if s else c.tobytes() for s, c in zip(settled, contexts)], pa.binary()),
            ],
            names=["gram", "doc_id", "at", "n", "context"],
        )

    column = np.arange(CONTEXT)
    held, count = [], 0
    for batch in batches:
        done = 0
        for ids, texts in _slices(batch):
            places = batch.column("places").slice(done, len(texts))
            done += len(texts)
            text, at, _, first, n = anchors(texts)
            owner = np.repeat(np.arange(len(texts)), pc.list_value_length(places).to_numpy())
            wanted = np.isin((text << 32) | at, (owner << 32) | places.flatten().to_numpy())
            starts = np.cumsum([0] + [len(t) for t in texts])
            padded = np.frombuffer(b"".join([b"\xff" * REACH, *texts, b"\xff" * REACH]), np.uint8)
            windows = np.lib.stride_tricks.sliding_window_view(padded, CONTEXT)
            chosen = np.flatnonzero(wanted)
            for part in np.array_split(chosen, -(-len(chosen) // _HELD_CONTEXTS)) if len(chosen) else ():
                contexts = windows[starts[text[part]] + at[part]]
                # Only the strings with this anchor are compared here; bytes around them are blanked.
                left = (first[part] - at[part] + REACH)[:, None]
                contexts[(column < left) | (column >= left + n[part][:, None] + LENGTH - 1)] = _PAD
                held.append((ids[text[part]], at[part], first[part], n[part], contexts))
                count += len(part)
                if count >= _HELD_CONTEXTS:
                    yield rows(held)
                    held, count = [], 0
    if held:
        yield rows(held)


def _regroup(group: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort within groups by ``keys``; the order and new group numbers, groups of one left out."""
    order = np.lexsort((*keys[::-1], group))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in (group, *keys):
        new[1:] |= key[order][1:] != key[order][:-1]
    number = np.cumsum(new) - 1
    several = np.bincount(number)[number] > 1 if len(number) else new
    return order[several], number[several]


def repeated_starts(contexts: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """For contexts in document order: which of the strings in them also start in an earlier one.

    ``contexts`` has a row of ``CONTEXT`` bytes per anchor. The result has a column for each of the
    ``REACH + 1`` places where a string around the anchor can start.
    """
    found = np.zeros((len(contexts), REACH + 1), bool)
    # An anchor whose contexts are all one and the same row has nothing to compare.
    rows, number = _regroup(gram)
    if not len(rows):
        return found
    words = _words(contexts[rows]).ravel()
    width = CONTEXT - 7
    left = (contexts[rows][:, :REACH] == _PAD).sum(axis=1)
    right = (contexts[rows][:, LENGTH:] == _PAD).sum(axis=1)
    start = np.arange(REACH + 1)
    row, offset = np.nonzero((start >= left[:, None]) & (start <= REACH - right[:, None]))
    # Equal strings have their anchor at the same place, so only these are compared.
    group = number[row] * (REACH + 1) + offset
    suffix = row * width + offset
    order = np.lexsort((row, group))
    group, suffix = group[order], suffix[order]
    for depth in range(0, SHALLOW, 8):
        order, group = _regroup(group, words[suffix + depth])
        suffix = suffix[order]
    deeper = [*range(SHALLOW, LENGTH - 8, 8), LENGTH - 8]
    while len(suffix):
        leaf = suffix[np.concatenate([[True], group[1:] != group[:-1]])]
        leaf = leaf[np.cumsum(np.concatenate([[0], group[1:] != group[:-1]]))]
        branch = np.full(len(suffix), len(deeper))
        byte = np.zeros(len(suffix), np.uint64)
        for k in reversed(range(len(deeper))):
            own = words[suffix + deeper[k]]
            differs = own != words[leaf + deeper[k]]
            branch[differs] = k
            byte[differs] = own[differs]
        same = (branch == len(deeper)) & (suffix != leaf)
        found[rows[suffix[same] // width], suffix[same] % width] = True
        other = np.flatnonzero(branch < len(deeper))
        order, group = _regroup(group[other], branch[other], byte[other])
        suffix = suffix[other][order]
    return found


def _runs(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first column and length of every run of true values."""
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edges == 1)
    return row, first, np.nonzero(edges == -1)[1] - first


def _compare_rows(batches):
    """Runs of repeated starts, from context rows that arrive sorted by anchor."""

    def runs(table: pa.Table):
        settled = table.filter(pc.is_null(table["context"])).select(["doc_id", "at", "n"])
        yield from settled.rename_columns(["doc_id", "start", "n"]).to_batches()
        table = table.filter(pc.is_valid(table["context"]))
        if len(table):
            contexts = np.frombuffer(b"".join(table["context"].to_pylist()), np.uint8).reshape(-1, CONTEXT)
            doc_id, at, gram = (table[c].to_numpy() for c in ("doc_id", "at", "gram"))
            order = np.lexsort((at, doc_id))
            row, first, n = _runs(repeated_starts(contexts[order], gram[order]))
            values = [doc_id[order][row], (at[order][row] - REACH + first).astype(np.int32), n.astype(np.int32)]
            yield pa.record_batch([pa.array(v) for v in values], names=["doc_id", "start", "n"])

    held, size = [], 0
    for batch in batches:
        if not len(batch):
            continue
        if size >= _HELD_CONTEXTS:
            # Everything before the last anchor of this batch is complete.
            table = pa.Table.from_batches([*held, batch])
            gram = table["gram"].to_numpy()
            complete = int(np.flatnonzero(gram != gram[-1])[-1]) + 1 if gram[0] != gram[-1] else 0
            yield from runs(table.slice(0, complete))
            held = table.slice(complete).to_batches()
        else:
            held.append(batch)
        size = sum(map(len, held))
    if held:
        yield from runs(pa.Table.from_batches(held))


def _cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
    """Spans to remove and the bytes left, from the runs of repeated starts of each text."""
    spans, kept = [], []
    for text, runs in zip(texts, starts):
        data = (text.as_py() or "").encode()
        merged: list[list[int]] = []
        for first, end in sorted((r["start"], r["start"] + r["n"] - 1 + LENGTH) for r in runs.as_py() or ()):
            if merged and first <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([first, end])
        edges = [0, *(edge for span in merged for edge in span), len(data)]
        spans.append([{"first": a, "end": min(b, len(data))} for a, b in merged if a < len(data)])
        kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
    kind = pa.struct([("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])
    return pa.array([{"spans": s, "kept": k} for s, k in zip(spans, kept)], kind)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` (removed, from first to before end) and ``kept`` (bytes) per document."""
    texts = docs.select("doc_id", "text")
    known = texts.where("doc_id is not null")
    found = known.mapInArrow(_anchor_rows, "gram long, salt int, repeated boolean, doc_id long, at int")
    # Rows a task knows to be repeated have a salt of their own, so a key has a row per task.
    count = F.count("*").over(Window.partitionBy("gram", "salt"))
    places = found.withColumn("tasks", count).where("repeated or tasks > 1")
    places = places.groupBy("doc_id").agg(F.collect_list("at").alias("places"))
    contexts = known.join(places, "doc_id").mapInArrow(
        _context_rows, "gram long, doc_id long, at int, n int, context binary"
    )
    by_anchor = contexts.repartition("gram").sortWithinPartitions("gram")
    runs = by_anchor.mapInArrow(_compare_rows, "doc_id long, start int, n int")
    runs = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    cut = F.arrow_udf(_cut, "spans array<struct<first long, end long>>, kept binary")
    # Both joins read the texts in the same form, so that Spark moves them only once.
    without_id = texts.where("doc_id is null").withColumn("runs", F.lit(None).cast(runs.schema["runs"].dataType))
    result = known.join(runs, "doc_id", "left").unionByName(without_id)
    result = result.select("doc_id", F.octet_length("text"), cut("text", "runs").alias("cut"))
    return result.toDF("doc_id", "n_bytes", "cut").select(
        "doc_id", F.coalesce(F.col("n_bytes").cast("long"), F.lit(0)).alias("n_bytes"), "cut.spans", "cut.kept"
    )


def _decode(kept: pa.Array) -> pa.Array:
    return pa.array([(k.as_py() or b"").decode("utf-8", "ignore") for k in kept], pa.string())


def as_text(kept: str) -> Column:
    """The column ``kept`` as text. Cuts fall on bytes; a split character's leftover bytes go too."""
    return F.arrow_udf(_decode, "string")(kept)

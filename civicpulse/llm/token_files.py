"""Token ids of documents as compact files: canonical Huffman codes in independent blocks.

Writing takes three passes that grow with the corpus: tokenize, count every id, and code.
The code is built once from the global counts (one count per vocabulary entry) with
codes of at most ``MAX_CODE_BITS`` bits, so a decoder needs a single lookup table. Documents
are stored in ascending ``doc_id`` order in blocks of about ``BLOCK_TOKENS`` tokens. A block
can be decoded on its own: it lists the bit offset of every ``RUN_TOKENS``-th token of each
document, and all of these runs are decoded side by side.

The files are Parquet tables: ``blocks`` (the bits and their index) and ``code`` (one row per
used id with the length of its code; lengths determine a canonical code completely).

A null text has no ids of its own. Documents with a null ``doc_id`` come first; rows with
equal ids are all kept, in the order of their codes. An empty table gives empty files.
"""

from __future__ import annotations

import functools
import json
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.llm.chunks import LONGEST_REMEMBERED, ChunkMemory

MAX_CODE_BITS = 16
RUN_TOKENS = 128
BLOCK_TOKENS = 1_000_000
FILE_TOKENS = 4 * BLOCK_TOKENS

BLOCK_SCHEMA = (
    "file_no int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<int>, run_offsets binary, bits binary"
)


# --- Tokenizing ----------------------------------------------------------------------------

# Latin words and ASCII marks on one or more lines. A byte-level tokenizer splits them between letters, marks and line
# ends; only an apostrophe may belong to the letters after it.
_LETTERS, _MARKS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", r"!-&(-/:-@\[-`{-~"
_PLAIN_CHUNK = re.compile(rf" ?[{_LETTERS}{_MARKS}]+(?:\n[{_LETTERS}{_MARKS}]+)*")
_PLAIN_PIECE = re.compile(rf" ?(?:[{_LETTERS}]+|[{_MARKS}]+)|\n")

REMEMBERED_PIECES = 1 << 18  # bounds a worker's memory, not the result


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=2)
def _tokenizer(content: str):
    """Encodes texts to ids as little-endian unsigned 32-bit integers, for a tokenizer's JSON."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True  # special strings inside a text are ordinary text

    def encode_whole(text: str) -> bytes:
        return _as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_chunk(text: str) -> bytes:
        """The pieces of a chunk, each given to the model directly."""
        if _PLAIN_CHUNK.fullmatch(text):
            encode = remembered_piece if len(text) <= LONGEST_REMEMBERED else encode_piece
            return b"".join(map(encode, _PLAIN_PIECE.findall(text)))
        return b"".join([encode_split(piece) for piece, _ in split_pieces(text)])

    def encode_piece(piece: str) -> bytes:
        return encode_split(piece.translate(written))

    def encode_split(piece: str) -> bytes:
        return _as_bytes([token.id for token in model_tokens(piece)])

    settings = json.loads(content)
    split = settings.get("pre_tokenizer") or {}
    by_chunk = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    if by_chunk and not settings.get("normalizer"):
        if not all(token["special"] for token in settings.get("added_tokens") or ()):
            return ChunkMemory(encode_whole)
        split_pieces, model_tokens = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        # How the model's vocabulary writes the characters of plain pieces.
        plain = [c for c in map(chr, range(0x250)) if c in " \n" or _PLAIN_CHUNK.fullmatch(c)]
        written = {ord(c): split_pieces(c)[0][0] for c in plain}
        remembered_piece = functools.lru_cache(REMEMBERED_PIECES)(encode_piece)
        return ChunkMemory(encode_chunk)
    return ChunkMemory(encode_whole, whole=True)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids``: the ids of each whole text, then ``end_id``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    end = int(end_id).to_bytes(4, "little")

    def encode(texts: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(_tokenizer(content.value).encode_texts(texts), end, b"")

    return docs.select("doc_id", F.arrow_udf(encode, "binary")("text").alias("ids"))


# --- The code ------------------------------------------------------------------------------


def code_lengths(counts: np.ndarray, max_bits: int = MAX_CODE_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for symbol counts (package-merge).

    Symbols that never occur get length 0; a single symbol gets length 1.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols do not fit codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    # At each level, leaves are merged with pairs ("packages") of the level below.
    is_leaf = []
    packages = np.empty(0)
    for _ in range(max_bits):
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        is_leaf.append(rank < len(leaves))
        merged = merged[rank]
        even = len(merged) // 2 * 2
        packages = merged[0:even:2] + merged[1:even:2]
    # The cheapest 2n-2 items at the top level are taken, with all that their packages hold.
    take = 2 * len(used) - 2
    depth = np.zeros(len(used), np.int64)
    for level in reversed(is_leaf):
        taken_leaves = int(level[:take].sum())
        depth[:taken_leaves] += 1
        take = 2 * (take - taken_leaves)
    lengths[order] = depth
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol: each is the previous one plus one, shifted."""
    codes = np.zeros(len(lengths), np.uint32)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.uint64(1) << (np.uint64(MAX_CODE_BITS) - lengths[order].astype(np.uint64))
    starts = np.concatenate([[0], np.cumsum(steps)[:-1]]).astype(np.uint64) if len(order) else steps
    codes[order] = starts >> (np.uint64(MAX_CODE_BITS) - lengths[order].astype(np.uint64))
    return codes


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and code length for every possible next ``MAX_CODE_BITS`` bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    repeat = 1 << (MAX_CODE_BITS - lengths[order].astype(np.int64))
    free = (1 << MAX_CODE_BITS) - int(repeat.sum())
    symbols = np.concatenate([np.repeat(order, repeat), np.zeros(free, np.int64)])
    return symbols.astype("<u4"), np.concatenate([np.repeat(lengths[order], repeat), np.ones(free, np.uint8)])


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of a document's codes, and the bit offset of every ``RUN_TOKENS``-th token."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    n_bytes = (int(ends[-1]) + 7) // 8 if len(ids) else 0
    # A code touches at most three bytes; bits never overlap, so adding them sets them.
    window = codes[ids].astype(np.int64) << (24 - size - (starts & 7))
    first = starts >> 3
    packed = np.zeros(n_bytes + 3)
    for k in range(3):
        packed[k : k + n_bytes] += np.bincount(first, (window >> (16 - 8 * k)) & 255, minlength=n_bytes)
    return packed[:n_bytes].astype(np.uint8).tobytes(), starts[::RUN_TOKENS].astype("<u4")


def unpack(bits: bytes, offsets: np.ndarray, run_lengths: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids of a block: every run is decoded at the same time, one token per step."""
    symbols, lengths = table
    data = np.frombuffer(bits + b"\0\0\0", np.uint8)
    ids = np.empty(int(run_lengths.sum()), "<u4")
    order = np.argsort(-run_lengths, kind="stable")
    at = offsets[order].astype(np.int64)
    out = (np.cumsum(run_lengths) - run_lengths)[order]
    remaining = run_lengths[order]
    for step in range(int(remaining[0]) if len(remaining) else 0):
        active = int(np.searchsorted(-remaining, -step, side="left"))  # runs longer than step
        at, out = at[:active], out[:active]
        byte = at >> 3
        three = (data[byte].astype(np.int64) << 16) | (data[byte + 1].astype(np.int64) << 8) | data[byte + 2]
        bits16 = (three >> (8 - (at & 7))) & 0xFFFF
        ids[out + step] = symbols[bits16]
        at = at + lengths[bits16]
    return ids


# --- Files ---------------------------------------------------------------------------------


def _count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs, over all documents."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for first in range(0, len(batch), 256):
                runs = batch.column("ids").slice(first, 256).to_pylist()
                found = np.bincount(np.frombuffer(b"".join(runs), "<u4"), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write ``tokens`` (``doc_id``, ``ids``) as a new set of token files under ``path``.

    ``tokens`` is read several times, so pass a table that was written before.
    """
    spark = tokens.sparkSession
    counts = _count_ids(tokens)
    lengths = code_lengths(counts)
    # Ranges of ids are found from the ids alone, so that documents are coded only once.
    n_files = 1 + int(counts.sum()) // FILE_TOKENS
    shares = [k / n_files for k in range(1, n_files)]
    last_ids = tokens.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * n_files))).first()[0] if shares else None
    last_ids = np.array(last_ids or [], np.int64)
    code_rows = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(code_rows, "id int, bits int").coalesce(1).write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast(lengths)

    def encode(batches):
        lengths = code.value
        codes = canonical_codes(lengths)
        for batch in batches:
            documents = [pack(np.frombuffer(run.as_py(), "<u4"), lengths, codes) for run in batch.column("ids")]
            n_tokens = [len(run.as_buffer()) // 4 for run in batch.column("ids")]
            known_ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(n_tokens, pa.int32()),
                    pa.array([offsets.tobytes() for _, offsets in documents], pa.binary()),
                    pa.array([bits for bits, _ in documents], pa.binary()),
                    pa.array(np.searchsorted(last_ids, known_ids).astype(np.int32)),
                ],
                names=["doc_id", "n_tokens", "run_offsets", "bits", "range"],
            )

    def block(batches):
        from pyspark import TaskContext

        file_no, start = TaskContext.get().partitionId(), 0
        doc_ids, doc_tokens, run_offsets, bits, size = [], [], [], [], 0

        def row():
            values = [[file_no], [start], [sum(doc_tokens)], [doc_ids], [doc_tokens]]
            values += [[b"".join(run_offsets)], [b"".join(bits)]]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, fields)], schema=fields)

        fields = pa.schema(
            [
                ("file_no", pa.int32()),
                ("start", pa.int64()),
                ("n_tokens", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())),
                ("doc_tokens", pa.list_(pa.int32())),
                ("run_offsets", pa.binary()),
                ("bits", pa.binary()),
            ]
        )
        for batch in batches:
            for doc_id, n, offsets, coded in zip(*(column.to_pylist() for column in batch.columns)):
                doc_ids.append(doc_id)
                doc_tokens.append(n)
                run_offsets.append((np.frombuffer(offsets, "<u4") + np.uint32(8 * size)).tobytes())
                bits.append(coded)
                size += len(coded)
                if sum_tokens := (len(doc_tokens) % 64 == 0 or n > BLOCK_TOKENS // 64) and sum(doc_tokens):
                    if sum_tokens >= BLOCK_TOKENS:
                        yield row()
                        start += sum_tokens
                        doc_ids, doc_tokens, run_offsets, bits, size = [], [], [], [], 0
        if doc_ids:
            yield row()

    coded = tokens.select("doc_id", "ids").mapInArrow(
        encode, "doc_id long, n_tokens int, run_offsets binary, bits binary, range int"
    )
    in_order = coded.repartitionById(n_files, "range").drop("range").sortWithinPartitions("doc_id", "n_tokens", "bits")
    in_order.mapInArrow(block, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document."""
    rows = spark.read.parquet(f"{path}/code").collect()  # one row per vocabulary entry at most
    lengths = np.zeros(max((r.id for r in rows), default=0) + 1, np.uint8)
    lengths[[r.id for r in rows]] = [r.bits for r in rows]
    code = spark.sparkContext.broadcast(lengths)

    def decode(batches):
        table = decoding_table(code.value)
        for batch in batches:
            for block in batch.to_pylist():
                n = np.array(block["doc_tokens"], np.int64)
                runs = -(-n // RUN_TOKENS)
                run_lengths = np.full(int(runs.sum()), RUN_TOKENS, np.int64)
                last = np.cumsum(runs)[n > 0] - 1
                run_lengths[last] = (n[n > 0] - 1) % RUN_TOKENS + 1
                ids = unpack(block["bits"], np.frombuffer(block["run_offsets"], "<u4"), run_lengths, table)
                ends = np.cumsum(n)
                starts = ends - n
                texts = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.record_batch(
                    [
                        pa.array(block["doc_ids"], pa.int64()),
                        pa.array(starts + block["start"]),
                        pa.array(texts, pa.binary()),
                        pa.array([block["file_no"]] * len(n), pa.int32()),
                    ],
                    names=["doc_id", "start", "ids", "file_no"],
                )

    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per file: the ids of all files before it.
    totals = blocks.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    documents = blocks.mapInArrow(decode, "doc_id long, start long, ids binary, file_no int")
    return documents.join(F.broadcast(offsets), "file_no").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "ids"
    )

"""Byte-level BPE by forced boundaries: encode texts to token ids and decode ids to text.

Merging can only join two bytes that stand side by side inside some token of the vocabulary. All
other pairs of bytes mark certain cuts: the tokens of a text are the tokens of the fragments between
the cuts, in order. So no merge ever looks at more than one fragment, and a fragment that
occurs a thousand times in a batch is merged once.

Cuts come from three places, each safe by itself:

- tokens added to the vocabulary, such as an end-of-text mark, stand alone;
- a space before a visible character starts a new piece of the tokenizer's split pattern,
  whatever stands around it, and so do the pattern's other pieces;
- inside a piece, every pair of bytes that no token holds.

A null text encodes like an empty one: no ids. Rows are handled one by one, so repeated rows,
extra columns and empty tables need no special care. A text of any length is encoded whole.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.slices import in_slices

# The split pattern of byte-level pre-tokenizers. White space is spelled out, as engines differ on it.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_BLANK}\p{{L}}\p{{N}}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+"
)

# Bytes after which a space may not start a piece: white space, or the first byte of some wide white space.
_MAYBE_BLANK = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3])

# Bounds of a worker's memory; they change its speed, never the ids.
REMEMBERED_BYTES = 48 << 20
LONGEST_REMEMBERED = 64

# Fragments of up to so many bytes are merged side by side, longer ones each on its own.
SIDE_BY_SIDE = 48
_NEVER = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, for those from U+0100.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


class BoundaryCodec:
    """Encoder and decoder for the contents of a ``tokenizer.json`` file of a byte-level BPE."""

    def __init__(self, content: str):
        settings = json.loads(content)
        model = settings["model"]
        splitter = settings.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
            raise ValueError("not a byte-level BPE without a prefix space")
        if settings.get("normalizer") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings["added_tokens"]):
            raise ValueError("normalizers and added tokens that take in their surroundings are not supported")
        to_byte = {c: b for b, c in enumerate(byte_characters())}
        ids, added = model["vocab"], {t["content"].encode(): t["id"] for t in settings["added_tokens"]}
        tokens = {i: bytes(to_byte[c] for c in token) for token, i in ids.items() if set(token) <= to_byte.keys()}
        tokens |= {i: token for token, i in added.items()}
        self.tokens = pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary())
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        self._merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self._byte_ids = np.array([ids[c] for c in byte_characters()], np.int32)
        keys = np.array([(a << 32) | b for a, b in self._merges], np.int64)
        self._pair_rank = np.argsort(keys)  # ranks in the order of the pairs
        self._pair_keys = keys[self._pair_rank]
        self._merged = np.array([merged for _, merged in self._merges.values()], np.int32)  # by rank
        # joined[a * 256 + b] tells whether some token holds byte a directly before byte b.
        self.joined = np.zeros(1 << 16, bool)
        for token in tokens.values():
            codes = np.frombuffer(token, np.uint8).astype(np.int64)
            self.joined[codes[:-1] * 256 + codes[1:]] = True
        self._added = {token: np.array([i], "<i4").tobytes() for token, i in added.items()}
        self._added_pattern = re.compile(b"|".join(re.escape(t) for t in sorted(added, key=len, reverse=True)) or b"(?!)")
        self._known: dict[bytes, bytes] = dict(self._added)
        self._known_bytes = 0

    def merge(self, fragment: bytes) -> list[int]:
        """Ids of one fragment: join the adjacent pair of lowest rank, the leftmost first, until none is left."""
        ids = [int(self._byte_ids[b]) for b in fragment]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merges, waiting = self._merges, []
        for at, pair in enumerate(zip(ids, ids[1:])):
            if pair in merges:
                waiting.append((merges[pair][0], at, pair))
        heapq.heapify(waiting)
        while waiting:
            _, at, pair = heapq.heappop(waiting)
            gone = after[at]
            if gone == len(ids) or (ids[at], ids[gone]) != pair:
                continue  # one of the two was joined with another neighbour since
            ids[at], ids[gone] = merges[pair][1], -1
            follower = after[at] = after[gone]
            if follower < len(ids):
                before[follower] = at
                if found := merges.get((ids[at], ids[follower])):
                    heapq.heappush(waiting, (found[0], at, (ids[at], ids[follower])))
            if (previous := before[at]) >= 0 and (found := merges.get((ids[previous], ids[at]))):
                heapq.heappush(waiting, (found[0], previous, (ids[previous], ids[at])))
        return [i for i in ids if i >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or ``_NEVER``."""
        keys = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        return np.where(self._pair_keys[at] == keys, self._pair_rank[at], _NEVER).astype(np.int32)

    def _merge_rows(self, ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge fragments of equal length, one per row: ``(row numbers, their ids)`` for each final length.

        Each step joins one pair in every row that is left, so that all rows stay equally long.
        """
        rows, done = np.arange(len(ids)), []
        ranks = self._ranks(ids[:, :-1], ids[:, 1:])
        while ids.shape[1] > 1:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(ids)), at]
            final = best == _NEVER
            if final.any():
                done.append((rows[final], ids[final]))
                rows, ids, ranks, at, best = rows[~final], ids[~final], ranks[~final], at[~final], best[~final]
            if not len(rows):
                return done
            every, width = np.arange(len(ids)), ids.shape[1] - 1
            stay = np.arange(width) <= at[:, None]
            ids = np.where(stay, ids[:, :-1], ids[:, 1:])
            ids[every, at] = self._merged[best]
            ranks = np.where(stay[:, :-1], ranks[:, :-1], ranks[:, 1:])
            for place, inside in ((at - 1, at > 0), (at, at < width - 1)):
                row, left = every[inside], place[inside]
                ranks[row, left] = self._ranks(ids[row, left], ids[row, left + 1])
        return [*done, (rows, ids)]

    def _encode_fragments(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lengths = pc.binary_length(fragments).to_numpy()
        starts = np.frombuffer(fragments.buffers()[1], np.int32)[fragments.offset :]
        data = np.frombuffer(fragments.buffers()[2], np.uint8)
        merged = []
        for length in np.unique(lengths).tolist():
            same = np.flatnonzero(lengths == length)
            if length <= SIDE_BY_SIDE:
                rows = self._byte_ids[data[starts[same][:, None] + np.arange(length)]]
                merged += [(same[done], ids) for done, ids in self._merge_rows(rows)]
            else:
                merged += [(np.array([k]), np.array([self.merge(fragments[k].as_py())], np.int32)) for k in same.tolist()]
        counts = np.zeros(len(fragments), np.int64)
        for rows, ids in merged:
            counts[rows] = ids.shape[1]
        first = np.cumsum(counts) - counts
        out = np.empty(int(counts.sum()), np.int32)
        for rows, ids in merged:
            out[first[rows][:, None] + np.arange(ids.shape[1])] = ids
        return out, counts

    def _encode_chunks(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each chunk, remembered for later batches."""
        chunks = distinct.to_pylist()
        known = list(map(self._known.get, chunks))
        if new := [chunk for chunk, ids in zip(chunks, known) if ids is None]:
            encoded = self._encode_new(new)
            known = [encoded[chunk] if ids is None else ids for chunk, ids in zip(chunks, known)]
            if self._known_bytes > REMEMBERED_BYTES:
                self._known = dict(self._added)
                self._known_bytes = 0
            kept = {chunk: ids for chunk, ids in encoded.items() if len(chunk) <= LONGEST_REMEMBERED}
            self._known |= kept
            # Each entry takes two objects and a place in the table besides its bytes.
            self._known_bytes += sum(map(len, kept)) + sum(map(len, kept.values())) + 150 * len(kept)
        counts = np.fromiter(map(len, known), np.int64, len(known)) // 4
        return np.frombuffer(b"".join(known), "<i4"), counts

    def _encode_new(self, chunks: list[bytes]) -> dict[bytes, bytes]:
        """Encode chunks side by side: pieces, and pairs that no token holds, bound the fragments."""
        data = np.frombuffer(b"".join(chunks), np.uint8)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ~self.joined[data[:-1].astype(np.int64) * 256 + data[1:]]
        pieces = [piece for chunk in chunks for piece in _PIECES.findall(chunk.decode())]
        cut[np.cumsum([0, *(len(p) if p.isascii() else len(p.encode()) for p in pieces)])] = True
        starts = np.flatnonzero(cut)
        ids, counts = _by_distinct(data, starts, self._encode_fragments)
        bounds = np.searchsorted(starts, np.cumsum([0, *map(len, chunks)]))
        ends = (4 * np.concatenate([[0], np.cumsum(counts)])[bounds]).tolist()
        encoded = ids.astype("<i4").tobytes()
        return {chunk: encoded[a:b] for chunk, a, b in zip(chunks, ends, ends[1:])}

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("").cast(pa.binary())
        offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))]).astype(np.int64)
        joined = b"".join(texts.to_pylist())
        if not joined:
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        data = np.frombuffer(joined, np.uint8)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 0x20) & ~_MAYBE_BLANK[data[1:]]
        cut[offsets] = True
        for a, b in self._added_places(joined, offsets):
            cut[a + 1 : b] = False
            cut[[a, b]] = True
        starts = np.flatnonzero(cut)
        ids, counts = _by_distinct(data, starts, self._encode_chunks)
        ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

    def _added_places(self, joined: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Start and end of every added token in the texts; texts are searched one by one where one might occur."""
        if not self._added_pattern.search(joined):
            return []
        bounds = offsets.tolist()
        return [m.span() for a, b in zip(bounds, bounds[1:]) for m in self._added_pattern.finditer(joined, a, b)]

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as lists of 32-bit integers."""
        return in_slices(texts, pc.fill_null(pc.binary_length(texts), 0), self._encode_slice)

    def _decode_slice(self, ids: pa.Array) -> pa.Array:
        tokens = pa.ListArray.from_arrays(_offsets(ids), self.tokens.take(ids.flatten()))
        return pa.array(
            [text.decode("utf-8", "replace") for text in pc.binary_join(tokens, b"").to_pylist()], pa.string()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text that each list of ids stands for; bytes that are no UTF-8 become U+FFFD."""
        sizes = pc.fill_null(pc.list_value_length(ids), 0)
        return in_slices(ids, pc.multiply(sizes, 4), self._decode_slice)


def _offsets(lists: pa.Array) -> pa.Array:
    """Where each list begins in the flattened values, and where the last one ends."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())


def _by_distinct(
    data: np.ndarray, starts: np.ndarray, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the parts of ``data`` between ``starts``, equal parts once.

    ``encode`` and this function both return the ids of all parts in order and the number of ids of each part.
    """
    buffers = [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers).dictionary_encode()
    ids, counts = encode(parts.dictionary)
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids))
    return lists.take(parts.indices).flatten().to_numpy(), counts[parts.indices.to_numpy()]


@functools.lru_cache(maxsize=2)
def _codec(content: str) -> BoundaryCodec:
    return BoundaryCodec(content)


def boundary_bpe(spark: SparkSession, tokenizer_path: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions ``(encode, decode)`` for the vocabulary in a ``tokenizer.json`` file.

    ``encode(text)`` gives an array of ids, without any that the text doesn't call for;
    ``decode(ids)`` gives the text back, added tokens included. The file is read once, where the job is
    submitted, and sent to the executors (a vocabulary has a fixed size).
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())

    def encode_batch(texts: pa.Array) -> pa.Array:
        return _codec(content.value).encode(texts)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _codec(content.value).decode(ids)

    return F.arrow_udf(encode_batch, "array<int>"), F.arrow_udf(decode_batch, "string")

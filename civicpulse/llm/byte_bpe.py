"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

The encoder never runs the merge loop over a text. An Aho-Corasick automaton over the
vocabulary (bytes mapped to Latin-1 characters) finds the longest token at every position
in one pass. Tokens are then taken from the left; a token may follow its neighbour only if
the two are *compatible*, that is, if merging their joint bytes gives exactly these two
tokens. When no compatible token fits, the last one is taken back and a shorter one tried.
Positions that failed are never tried again, so the work is linear in the text, and the
result equals that of the merge loop. Compatibility is remembered per pair of tokens.

A null text encodes like an empty one: no ids. Rows are handled one by one, so repeated
rows, extra columns and empty tables need no special care.
"""

from __future__ import annotations

import base64
import functools
import struct
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.chunks import ChunkMemory
from civicpulse.llm.slices import in_slices

# The split pattern published with the GPT-2 family of byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pairs of tokens whose compatibility a worker remembers; bounds its memory, not the result.
REMEMBERED_PAIRS = 300_000


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file: base64 and rank per line."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class BytePairCodec:
    """Encoder and decoder for one rank file. ``ranks`` must hold all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern)
        self._compatible: dict[tuple[int, int], bool] = {}
        # The longest token that is a proper prefix of each token; None for single bytes.
        self._shorter = {
            rank: next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), None)
            for token, rank in ranks.items()
        }
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self._automaton.make_automaton()
        self.memory = ChunkMemory(self._encode_chunk)

    def merge(self, piece: bytes) -> list[int]:
        """Tokens of ``piece`` by the merge loop: always merge the adjacent pair of lowest rank."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            joined = [self.ranks.get(a + b, len(self.ranks) + 1) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best > len(self.ranks):
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joint bytes of two tokens gives back these two tokens."""
        known = self._compatible.get((left, right))
        if known is None:
            if len(self._compatible) > REMEMBERED_PAIRS:
                self._compatible.clear()
            known = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
            self._compatible[left, right] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens of one piece of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        # The longest token that starts at each position: matches arrive by their end.
        longest = [0] * len(piece)
        for end, (before_end, rank) in self._automaton.iter(piece.decode("latin-1")):
            longest[end - before_end] = rank
        taken: list[int] = []
        dead = bytearray(len(piece) + 1)  # positions from which the rest cannot be completed
        position = 0
        option: int | None = longest[0]
        while position < len(piece):
            while option is not None:
                end = position + len(self.tokens[option])
                if not dead[end] and (not taken or self.compatible(taken[-1], option)):
                    taken.append(option)
                    position = end
                    option = longest[end] if end < len(piece) else None
                    break
                option = self._shorter[option]
            else:
                dead[position] = 1
                last = taken.pop()
                position -= len(self.tokens[last])
                option = self._shorter[last]
        return taken

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = [i for piece in self._split.findall(chunk) for i in self.encode_piece(piece.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return self.memory.encode_text(text)

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that a run of ids stands for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids or b"").cast("I")))


@functools.lru_cache(maxsize=2)
def _codec(content: bytes, pattern: str) -> BytePairCodec:
    return BytePairCodec(parse_ranks(content), pattern)


def _sliced(function: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    def apply(values: pa.Array) -> pa.Array:
        return in_slices(values, pc.fill_null(pc.binary_length(values), 0), function)

    return apply


def checked_encoding(spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Callable[[Column], Column]:
    """A column function from texts to a struct of ``ids`` and ``decodes``: whether the ids give back the text.

    The decoded texts never leave the worker.
    """
    with open(ranks_path, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())

    def check(texts: pa.Array) -> pa.Array:
        codec = _codec(content.value, pattern)
        ids = codec.memory.encode_texts(texts)
        decodes = [codec.decode(run.as_py()) == (text.as_py() or "").encode() for run, text in zip(ids, texts)]
        return pa.StructArray.from_arrays([ids, pa.array(decodes, pa.bool_())], names=["ids", "decodes"])

    column = F.arrow_udf(_sliced(check), "ids binary, decodes boolean")
    return lambda text: column(text)


def bpe_functions(spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
    """Column functions ``(encode, decode, round_trip)`` for the vocabulary in ``ranks_path``.

    ``encode(text)`` gives the ids as a binary column of little-endian unsigned 32-bit
    integers; ``decode(ids)`` gives the bytes back. ``round_trip(text)`` does both in one worker
    and gives a struct of ``ids`` and ``decoded``. The file is read once, where the job is
    submitted, and sent to the executors (a vocabulary has a fixed size).
    """
    with open(ranks_path, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())

    def encode_slice(texts: pa.Array) -> pa.Array:
        return _codec(content.value, pattern).memory.encode_texts(texts)

    def decode_slice(ids: pa.Array) -> pa.Array:
        codec = _codec(content.value, pattern)
        return pa.array([codec.decode(run.as_py()) for run in ids], pa.binary())

    def round_trip_slice(texts: pa.Array) -> pa.Array:
        ids = encode_slice(texts)
        return pa.StructArray.from_arrays([ids, decode_slice(ids)], names=["ids", "decoded"])

    encode_column = F.arrow_udf(encode_slice, "binary")
    round_trip_column = F.arrow_udf(_sliced(round_trip_slice), "ids binary, decoded binary")
    decode_column = F.arrow_udf(_sliced(decode_slice), "binary")

    def encode(text: Column) -> Column:
        return encode_column(text)

    def decode(ids: Column) -> Column:
        return decode_column(ids)

    def round_trip(text: Column) -> Column:
        return round_trip_column(text)

    return encode, decode, round_trip

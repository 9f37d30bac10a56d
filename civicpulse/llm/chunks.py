"""Cut a text where a byte-level pre-tokenizer can never join characters.

Byte-level tokenizers attach one space to the word after it. A space followed by a visible
character therefore always starts a new piece, whatever stands around it, so the tokens of
a text are the tokens of these chunks in order. Chunks repeat far more often than texts,
which makes remembering their tokens worthwhile.

Texts are encoded many at a time: their distinct chunks are found and looked up together in Arrow
arrays, which take far less memory than a dictionary of as many strings.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicpulse.llm.slices import in_slices

_SPACE_BEFORE_BLANK = re.compile(r" (?:\s|\Z)")
_CHUNK_START = re.compile(r" (?=\S)")

# What a worker remembers before it forgets the half used least of late; bounds its memory, not the result.
# Long chunks, such as texts without spaces, hardly ever repeat and are not kept.
REMEMBERED_BYTES = 48 << 20
LONGEST_REMEMBERED = 64

_SLICE_BYTES = 16 << 20


def _cut(texts: pa.Array) -> pa.Array:
    """The chunks of every text, without the space that starts all but the first."""
    chunks = pc.split_pattern(texts, " ")
    spaced = [row for row, text in enumerate(texts.to_pylist()) if _SPACE_BEFORE_BLANK.search(text)]
    if spaced:
        again = pa.array([_CHUNK_START.split(texts[row].as_py()) for row in spaced], chunks.type)
        rows = np.arange(len(texts))
        rows[spaced] = len(texts) + np.arange(len(spaced))
        chunks = pa.concat_arrays([chunks, again]).take(pa.array(rows))
    return chunks


class ChunkMemory:
    """Encodes texts by their chunks. ``encode`` turns a string into its encoded bytes.

    With ``whole``, texts are not cut and nothing is remembered, for tokenizers that may join any characters.
    """

    def __init__(self, encode: Callable[[str], bytes], *, whole: bool = False):
        self._encode = encode
        self._whole = whole
        self._chunks = pa.array([], pa.string())
        self._encoded = pa.array([], pa.binary())
        self._last_use = np.zeros(0, np.int64)  # number of the look-up
        self._number = 0

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """The encoded bytes of distinct chunks, given without their leading space."""
        found = pc.index_in(chunks, value_set=self._chunks)
        new = chunks.filter(found.is_null())
        encoded = pa.array([self._encode(" " + chunk) for chunk in new.to_pylist()], pa.binary())
        place = found.fill_null(-1).to_numpy().copy()
        self._number += 1
        self._last_use[place[place >= 0]] = self._number
        place[place < 0] = len(self._chunks) + np.arange(len(new))
        result = pa.concat_arrays([self._encoded, encoded]).take(pa.array(place))
        short = pc.less_equal(pc.utf8_length(new), LONGEST_REMEMBERED)
        self._chunks = pa.concat_arrays([self._chunks, new.filter(short)])
        self._encoded = pa.concat_arrays([self._encoded, encoded.filter(short)])
        self._last_use = np.append(self._last_use, np.full(len(self._chunks) - len(self._last_use), self._number))
        if self._chunks.nbytes + self._encoded.nbytes > REMEMBERED_BYTES:
            kept = self._last_use > np.median(self._last_use)
            self._chunks, self._encoded = (values.filter(pa.array(kept)) for values in (self._chunks, self._encoded))
            self._last_use = self._last_use[kept]
        return result

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        if self._whole:
            return pa.array([self._encode(text) if text else b"" for text in texts.to_pylist()], pa.binary())
        chunks = _cut(texts.fill_null(""))
        starts = chunks.offsets.to_numpy() - chunks.offsets[0].as_py()
        coded = chunks.flatten().dictionary_encode()
        place = coded.indices.to_numpy().copy()
        # The first chunk of a text has no space before it.
        firsts = [self._encode(chunk) if chunk else b"" for chunk in coded.dictionary.take(pa.array(place[starts[:-1]])).to_pylist()]
        place[starts[:-1]] = len(coded.dictionary) + np.arange(len(texts))
        number = np.zeros(len(coded.dictionary) + len(texts), np.int32)
        number[place] = 1
        used = np.flatnonzero(number[: len(coded.dictionary)])
        number = np.cumsum(number) - 1
        encoded = pa.concat_arrays([self._look_up(coded.dictionary.take(pa.array(used))), pa.array(firsts, pa.binary())])
        parts = encoded.take(pa.array(number[place]))
        # The parts stand in order, so the bytes of a text reach from its first part to that of the next.
        _, offsets, data = parts.buffers()
        ends = np.frombuffer(offsets, np.int32)[parts.offset : parts.offset + len(parts) + 1][starts]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), data])

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """The encoded bytes of whole texts. A null text counts as empty."""
        if not len(texts):
            return pa.array([], pa.binary())
        return in_slices(texts, pc.fill_null(pc.binary_length(texts), 0), self._encode_slice, _SLICE_BYTES)

    def encode_text(self, text: str | None) -> bytes:
        """The encoded bytes of one text."""
        return self._encode_slice(pa.array([text], pa.string()))[0].as_py()

    __call__ = encode_text

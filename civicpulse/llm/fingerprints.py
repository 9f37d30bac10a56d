"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches.

A text is cut into pieces: paragraphs, and long ones cut again about every 200 characters, where a
sentence ends if possible. The 64-bit digest of each distinct piece is added to three of ``CELLS`` cells. A cell
keeps the number of its digests, their exclusive or, and the exclusive or of their checksums.

Subtracting the sketches of two versions cancels the pieces they share. What remains is
peeled: a cell that holds a single digest gives it away, which frees other cells. If
cells remain that hold several digests each, the sketch was too small for the difference. The digests
are then dealt over four sketches by two of their bits, again and again until all are recovered.

Null and empty texts, and texts without any piece, have an empty sketch. Equal texts have equal
sketches; repeating or reordering pieces does not change a sketch. Everything is computed
within a row by built-in functions, so nothing is shuffled or collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# At least 150 characters if the paragraph has them, then up to the end of the sentence or 100 more.
PIECE = r"\S[^\n]{0,149}[^\n.!?]{0,100}[.!?]*"

CELLS = 24  # three groups of eight; three bits of a digest choose its cell in each group
_CELL_BITS = 9
_RETRIES = 26  # each uses two more bits of the digests


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _xor(digests: Column, of: Callable[[Column], Column] = lambda digest: digest) -> Column:
    return F.aggregate(digests, _long(0), lambda total, digest: total.bitwiseXOR(of(digest)))


def piece_digests(text: Column) -> Column:
    """Digests of the distinct pieces of a text."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda piece: F.xxhash64(piece)))


def sketch(digests: Column) -> Column:
    """The cells of a set of digests.

    A digest belongs to a cell if its bits under ``mask`` equal ``bits``.
    """
    places = [(7 << 3 * group, place << 3 * group) for group in range(3) for place in range(8)]
    cells = F.array(*[F.struct(_long(mask).alias("mask"), _long(bits).alias("bits")) for mask, bits in places])

    def fill(cell: Column) -> Column:
        own = F.filter(digests, lambda digest: digest.bitwiseAND(cell["mask"]) == cell["bits"])
        return _let(own, lambda held: _cell(cell, F.size(held), _xor(held), _xor(held, F.xxhash64)))

    return F.transform(cells, fill)


def _cell(place: Column, n: Column, digests: Column, checks: Column) -> Column:
    return F.struct(
        place["mask"].alias("mask"), place["bits"].alias("bits"), n.alias("n"), digests.alias("digests"), checks.alias("checks")
    )


def _minus(a: Column, b: Column) -> Column:
    return _cell(a, a["n"] - b["n"], a["digests"].bitwiseXOR(b["digests"]), a["checks"].bitwiseXOR(b["checks"]))


def _single(cells: Column) -> Column:
    """Digests that are alone in a cell; ``n`` is 1 or -1 and tells which side has them."""
    alone = F.filter(cells, lambda c: (F.abs(c["n"]) == 1) & (c["checks"] == F.xxhash64(c["digests"])))
    return F.array_distinct(
        F.transform(alone, lambda c: F.struct(c["n"].alias("n"), c["digests"].alias("digests"), c["checks"].alias("checks")))
    )


def _peel(difference: Column) -> Column:
    """``left`` (digests only the first side has), ``right``, and ``complete``."""

    def state(cells: Column, single: Column, found: Column) -> Column:
        return F.struct(cells.alias("cells"), single.alias("single"), found.alias("found"))

    def take(cell: Column, single: Column) -> Column:
        own = F.filter(single, lambda s: s["digests"].bitwiseAND(cell["mask"]) == cell["bits"])
        return F.aggregate(own, cell, _minus)

    def step(now: Column, _: Column) -> Column:
        cells = F.transform(now["cells"], lambda cell: take(cell, now["single"]))
        after = _let(cells, lambda left: state(left, _single(left), F.concat(now["found"], now["single"])))
        return F.when(F.size(now["single"]) == 0, now).otherwise(after)

    start = _let(difference, lambda cells: _let(_single(cells), lambda single: state(cells, single, F.slice(single, 1, 0))))
    side = lambda found, n: F.transform(F.filter(found, lambda s: s["n"] == n), lambda s: s["digests"])
    return _let(
        F.aggregate(F.sequence(F.lit(1), F.lit(CELLS)), start, step),
        lambda end: F.struct(
            side(end["found"], 1).alias("left"),
            side(end["found"], -1).alias("right"),
            F.forall(end["cells"], lambda c: (c["n"] == 0) & (c["digests"] == 0)).alias("complete"),
        ),
    )


def differing_pieces(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """``left`` and ``right``: digests of the pieces that only one of two texts has.

    ``a`` and ``b`` are the digests behind the two sketches. They are read only if the
    difference does not fit the sketches.
    """

    def outcome(peeled: Column, a: Column, b: Column) -> Column:
        """What a sketch gave, or the digests to try again with."""
        none = F.slice(a, 1, 0)
        whole = peeled["complete"]
        return F.struct(
            F.when(whole, peeled["left"]).otherwise(none).alias("left"),
            F.when(whole, peeled["right"]).otherwise(none).alias("right"),
            F.when(whole, none).otherwise(a).alias("a"),
            F.when(whole, none).otherwise(b).alias("b"),
        )

    def compare(a: Column, b: Column) -> Column:
        return _let(_peel(F.zip_with(sketch(a), sketch(b), _minus)), lambda peeled: outcome(peeled, a, b))

    def state(unit: Column, left: Column, right: Column, tried: Column) -> Column:
        failed = F.filter(tried, lambda t: (F.size(t["a"]) > 0) | (F.size(t["b"]) > 0))
        return F.struct(
            unit.alias("unit"),
            F.concat(left, F.flatten(F.transform(tried, lambda t: t["left"]))).alias("left"),
            F.concat(right, F.flatten(F.transform(tried, lambda t: t["right"]))).alias("right"),
            failed.alias("failed"),
        )

    def retry(now: Column, _: Column) -> Column:
        unit = now["unit"]

        def part(digests: Column, k: Column) -> Column:
            return F.filter(digests, lambda digest: digest.bitwiseAND(unit * 3) == unit * k)

        quarters = F.sequence(_long(0), _long(3))
        tried = F.flatten(
            F.transform(now["failed"], lambda f: F.transform(quarters, lambda k: compare(part(f["a"], k), part(f["b"], k))))
        )
        larger = _let(tried, lambda t: state(unit * 4, now["left"], now["right"], t))
        return F.when(F.size(now["failed"]) == 0, now).otherwise(larger)

    first = _let(_peel(F.zip_with(sketch_a, sketch_b, _minus)), lambda peeled: outcome(peeled, a, b))
    start = _let(F.array(first), lambda tried: state(_long(1 << _CELL_BITS), F.slice(a, 1, 0), F.slice(a, 1, 0), tried))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(_RETRIES)), start, retry)
    return _let(end, lambda e: F.struct(e["left"].alias("left"), e["right"].alias("right")))


def likeness(a: Column, b: Column, difference: Column) -> Column:
    """Share of the pieces of two texts that both have, from what differs; 1 if neither has any."""
    both = F.size(a) + F.size(b)
    apart = F.size(difference["left"]) + F.size(difference["right"])
    return F.when(both == 0, 1.0).otherwise((both - apart) / (both + apart))


def as_text(cells: Column) -> Column:
    """A sketch as text: count, digests and checksums of each cell in hexadecimal digits."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws("-", F.hex(c["n"]), F.hex(c["digests"]), F.hex(c["checks"]))), ".")

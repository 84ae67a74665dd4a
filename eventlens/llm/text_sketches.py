"""Fingerprints of texts that tell how much two versions have in common.

A text is cut into passages: sentences, and pieces of 200 characters where a sentence is longer. Its
fingerprint is an invertible Bloom lookup table of the passages' digests. Every digest is added (by
exclusive or) to three cells that its hash picks. Subtracting two tables leaves the digests that only
one of the texts has. A cell with a single one of them shows it, which its check sum proves; taking
it out of its other cells uncovers more. If some cells never clear, more digests differ than the
table can tell apart. The comparison then tries again with eight times as many cells, and so on.

Order and number of equal passages do not count, but equal texts always have equal fingerprints. Null
texts are treated as empty, and two texts without passages are alike. Everything is an expression of
one row, so repeated rows and empty tables need no care, and memory is bounded by the longest text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.llm.quality import let

PASSAGE = r"[^\s.!?][^\n.!?]{0,199}+[.!?]*+"
PARTS = 3
CELLS = 8
"""Cells in each part of a table. A digest falls into one cell of every part."""
TABLES = 8
"""Tables that take the digests of one that could not be read."""
GROWTHS = 12
PEELINGS = 12


def digests(text: Column) -> Column:
    """Digests of a text's distinct passages: 32 bits of their hash, followed by a check sum."""
    passages = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PASSAGE), F.lit(0))
    return F.array_distinct(F.transform(passages, lambda p: _checked(F.shiftrightunsigned(F.xxhash64(p), 32))))


def _checked(half: Column) -> Column:
    return F.shiftleft(half, 32).bitwiseOR(F.hash(half).cast("long").bitwiseAND(0xFFFFFFFF))


def _is_digest(cell: Column) -> Column:
    return (cell != 0) & (_checked(F.shiftrightunsigned(cell, 32)) == cell)


def _add(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _placed(found: Column, growth: Column) -> Column:
    """Each digest with its cell in every part of the table, and its table among ``TABLES``.

    Every growth draws them anew.
    """
    width = CELLS.bit_length() - 1

    def place(e: Column) -> Column:
        bits = lambda first, among: F.shiftright(e["hash"], first).bitwiseAND(among - 1)
        parts = (bits(part * width, CELLS).alias(f"part{part}") for part in range(PARTS))
        return F.struct(e["digest"].alias("digest"), *parts, bits(PARTS * width, TABLES).alias("table"))

    return F.transform(F.transform(found, lambda d: F.struct(d.alias("digest"), F.hash(d, growth).alias("hash"))), place)


def _cells(placed: Column) -> Column:
    """Every cell's sum of the digests that fall into it."""

    def total(placed: Column, part: int, place: int) -> Column:
        inside = F.filter(placed, lambda e: e[f"part{part}"] == place)
        return F.aggregate(inside, F.lit(0).cast("long"), lambda total, e: _add(total, e["digest"]))

    return let(placed, lambda p: F.array(*(total(p, part, place) for part in range(PARTS) for place in range(CELLS))))


def fingerprint(found: Column) -> Column:
    """The table of some digests as hexadecimal text."""
    return F.array_join(F.transform(_cells(_placed(found, F.lit(0))), lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")), "")


def _peel(cells: Column, growth: Column) -> Column:
    """Read the digests off a table of differences: how many were found, and the cells left."""
    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"), F.lit(False).alias("done"))

    def peel(state: Column, _: Column) -> Column:
        def without(clear: Column) -> Column:
            left = F.zip_with(state["cells"], _cells(_placed(clear, growth)), _add)
            return F.struct(left.alias("cells"), (state["found"] + F.size(clear)).alias("found"), (F.size(clear) == 0).alias("done"))

        return F.when(state["done"], state).otherwise(let(F.array_distinct(F.filter(state["cells"], _is_digest)), without))

    return F.aggregate(F.sequence(F.lit(1), F.lit(PEELINGS)), start, peel)


def n_different(a: Column, b: Column) -> Column:
    """How many digests only one of two sets has.

    A table of both sets is the difference of their tables, as what both have cancels out.
    """
    both = F.concat(a, b)
    start = F.struct(F.array(F.struct(both.alias("digests"))).alias("left"), F.lit(0).alias("found"))

    def attempt(state: Column, growth: Column) -> Column:
        def split(placed: Column) -> Column:
            return F.transform(F.sequence(F.lit(0), F.lit(TABLES - 1)), lambda t: F.filter(placed, lambda e: e["table"] == t))

        def tables(one: Column) -> Column:
            placed = _placed(one["digests"], growth)
            return F.when(growth == 0, F.array(placed)).otherwise(let(placed, split))

        def read(placed: Column) -> Column:
            found = let(_peel(_cells(placed), growth), lambda p: F.when(F.forall(p["cells"], lambda c: c == 0), p["found"]))
            return F.struct(placed["digest"].alias("digests"), found.alias("found"))

        def add_up(done: Column) -> Column:
            unread = F.transform(F.filter(done, lambda t: t["found"].isNull()), lambda t: F.struct(t["digests"].alias("digests")))
            found = F.aggregate(done, state["found"], lambda total, t: total + F.coalesce(t["found"], F.lit(0)))
            return F.struct(unread.alias("left"), found.alias("found"))

        return F.when(F.size(state["left"]) == 0, state).otherwise(let(F.transform(F.flatten(F.transform(state["left"], tables)), read), add_up))

    return F.aggregate(F.sequence(F.lit(0), F.lit(GROWTHS)), start, attempt)["found"]


def likeness(a: Column, b: Column) -> Column:
    """The share of two texts' passages that both have, from 0 to 1, given their digests."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(let(n_different(a, b), lambda n: (total - n) / (total + n)))

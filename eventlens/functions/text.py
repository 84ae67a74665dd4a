"""Text expressions: whitespace tokenising and strict field parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One ASCII white-space character: space, tab, line feed, vertical tab, form feed, carriage
# return. Java's \s is ASCII-only by default, so the no-break space is not a separator.
WHITESPACE = r"\s"


def line_tokens(value: Column | str) -> Column:
    """Tokens of a line split at every single white-space character.

    Empty tokens between adjacent separators and at the start are kept, empty tokens at the
    end are dropped: an empty line gives one empty token and a line of only white space gives
    none. Spark's ``split`` keeps trailing empties, so trailing white space is cut first.
    """
    v = F.col(value) if isinstance(value, str) else value
    trimmed = F.regexp_replace(v, WHITESPACE + r"+\z", "")
    return (
        F.when((F.length(v) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE, -1))
    )


def split_fields(value: Column | str, separator: str = " ") -> Column:
    """Fields of a line split at every single occurrence of ``separator``, empties kept."""
    v = F.col(value) if isinstance(value, str) else value
    return F.split(v, _regex_literal(separator), -1)


def strict_long(text: Column) -> Column:
    """``text`` as a long when it is an optional sign and ASCII digits within 64-bit range.

    Anything else (spaces, fractions, letters, an empty string, overflow) gives null.
    """
    well_formed = text.rlike(r"\A[+-]?[0-9]+\z")
    return F.when(well_formed, text.try_cast("bigint"))


def _regex_literal(text: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)

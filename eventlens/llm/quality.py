"""Quality rules for texts, applied as a short-circuit cascade of SQL expressions.

Each rule rejects texts by one property, such as symbols per word. A small sample shows what
each rule costs and how much it rejects. The cascade tries the rules in order of rejections
per second and stops at a text's first failure. The order changes the speed alone, never the
verdict.

Words are runs without ASCII white space. Null and empty texts have no words, and are
rejected as too short. Repeated rows are judged alike, and an empty table stays empty. Figures are
64-bit integers, so that texts may be as long as a column can hold.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5

Figure = Callable[[Column], Column]
"""A number that describes a text, such as ``n_words``."""


class Rule(NamedTuple):
    """``fails(of)`` is true for texts the rule rejects; ``of(n_words)`` is a text's number of words."""

    name: str
    fails: Callable[[Callable[[Figure], Column]], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def count_of(text: Column, characters: str) -> Column:
    """Code points of ``text`` that match a regular expression for runs of characters."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, characters, ""))


def n_words(text: Column) -> Column:
    return F.size(words(text))


def word_chars(text: Column) -> Column:
    return F.char_length(F.regexp_replace(text, SPACE, ""))


def n_symbols(text: Column) -> Column:
    return count_of(text, r"[#*$%&|<>]+")


def lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x)))


def n_repeat_words(text: Column) -> Column:
    """Words inside five-word windows that the text has more than once, the first included."""

    def covered(places: Column) -> Column:
        step = lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)))
        return F.aggregate(F.transform(places, step), F.lit(0), lambda total, n: total + n)

    def repeated(found: Column) -> Column:
        same = lambda x, i, by: F.coalesce(F.get(found, i + by)["hash"] == x["hash"], F.lit(False))
        again = F.filter(found, lambda x, i: same(x, i, -1) | same(x, i, 1))
        return let(F.sort_array(F.transform(again, lambda x: x["place"])), covered)

    def of_hashes(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
        unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(unique, 0).otherwise(let(F.sort_array(placed), repeated))

    def of_words(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        window = lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW)))
        return F.when(F.size(w) <= WINDOW, 0).otherwise(let(F.transform(starts, window), of_hashes))

    return let(words(text), of_words)


def n_stutters(text: Column) -> Column:
    """Words equal to the word before them."""
    return let(words(text), lambda w: F.size(F.filter(w, lambda x, i: (i > 0) & (F.get(w, i - 1) == x))))


def n_lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.size(lines(text))


def n_capitals(text: Column) -> Column:
    return count_of(text, r"\p{Lu}+")


BASE_RULES = (
    Rule("too_short", lambda of: of(n_words) < 10),
    Rule("repeated_passages", lambda of: 100 * of(n_repeat_words) > 20 * of(n_words)),
)
"""Texts of a few words, and texts that largely repeat themselves."""

STYLE_RULES = (
    Rule("symbols", lambda of: 10 * of(n_symbols) > of(n_words)),
    Rule("capitals", lambda of: 100 * of(n_capitals) > 60 * of(word_chars)),
    Rule("repeated_lines", lambda of: 100 * of(n_dup_lines) > 40 * of(n_lines)),
    Rule("stutter", lambda of: 100 * of(n_stutters) > 30 * of(n_words)),
)
"""Texts full of symbols, in capitals, with the same lines again and again, or stuttering."""


def with_figures(df: DataFrame, figures: tuple[Figure, ...]) -> DataFrame:
    """Add a column with each figure of the column ``text``, which holds no nulls."""
    return df.select("*", *(figure(F.col("text")).cast("long").alias(figure.__name__) for figure in figures))


def figures_of(df: DataFrame) -> Callable[[Figure], Column]:
    """Look a figure up in the columns of ``df``, or else derive it from the column ``text``."""
    return lambda f: F.col(f.__name__) if f.__name__ in df.columns else f(F.col("text")).cast("long")


def by_rejection_per_cost(
    df: DataFrame, rules: tuple[Rule, ...], known: tuple[Figure, ...] = (), *, text_col: str = "text", sample_rows: int = 500
) -> tuple[Rule, ...]:
    """Order rules by the texts they reject per second on about ``sample_rows`` random rows.

    Figures that are ``known`` anyway cost a rule nothing.
    """
    share = min(1.0, sample_rows / max(df.count(), 1))
    texts = df.select(F.coalesce(text_col, F.lit("")).alias("text")).sample(share, 1)
    sample = with_figures(texts, known).persist()
    try:
        sample.count()

        def measured(fails: Column) -> tuple[int, float]:
            began = time.perf_counter()
            rejected = sample.select(F.count_if(fails)).first()[0]
            return rejected, time.perf_counter() - began

        idle = min(measured(F.col("text").isNull())[1] for _ in range(2))
        runs = {rule.name: min((measured(rule.fails(figures_of(sample))) for _ in range(2)), key=lambda r: r[1]) for rule in rules}
    finally:
        sample.unpersist()
    gain = lambda rule: runs[rule.name][0] / max(runs[rule.name][1] - idle, 1e-3)
    return tuple(sorted(rules, key=gain, reverse=True))


def passes(df: DataFrame, rules: tuple[Rule, ...]) -> Column:
    """Whether the text of a row passes all rules, tried in this order up to the first failure."""
    return reduce(lambda rest, rule: F.when(rule.fails(figures_of(df)), False).otherwise(rest), reversed(rules), F.lit(True))


def keep_good(df: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + STYLE_RULES, *, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text passes every rule."""
    ordered = by_rejection_per_cost(df, rules, (n_words,), text_col=text_col)
    texts = df.select(F.struct(*df.columns).alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    counted = with_figures(texts, (n_words,))
    return counted.where(passes(counted, ordered)).select("row.*")


def judge(df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Figures and verdict for every text.

    Returns one row per input row: the id column, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (by ``BASE_RULES``) and ``kept``
    (passes these and ``STYLE_RULES``).
    """
    figures = (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)
    ordered = by_rejection_per_cost(df, STYLE_RULES, figures, text_col=text_col)
    texts = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    counted = with_figures(texts, figures)
    good = passes(counted, BASE_RULES)
    return counted.select(
        F.col("id").alias(id_col), *(f.__name__ for f in figures), (~good).alias("base_failed"), (good & passes(counted, ordered)).alias("kept")
    )

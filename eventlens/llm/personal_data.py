"""Find personal data in texts: by form, and by the company that known finds keep.

Emails, IP addresses, card numbers and phone numbers of regular form are found by their
patterns. They also serve as seeds. The words before a seed are a lexical pattern; looser forms
of the same kinds, such as ``jane at example dot org`` or a phone number without its country
code, are candidates. Spark links patterns with the values they precede and scores both in turn:
a pattern is trusted once known values after it far outnumber those that contradict the kind, such
as dates and small numbers where a phone number would stand. Undecided candidates count neither
way. Those after a trusted pattern become known themselves, until nothing new is found.

Offsets count code points. Null and empty texts hold nothing. Repeated rows get equal finds; equal
values count once in the scores. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.frames import kind_of, materialise

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SPELLED_EMAIL = re.compile(r"\b[\w.+-]{1,64} ?[\[(]?\b(?:at|AT)\b[\])]? ?[\w-]{1,64}(?: ?[\[(]?\b(?:dot|DOT)\b[\])]? ?[\w-]{1,24}\b)+")
LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?[0-9]{2,5}\)?(?:[ .-]?[0-9]{2,4}){2,3}(?![\w-])")
DATE = re.compile(
    r"(?:1[0-9]|20)[0-9]{2}([ .-]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12][0-9]|3[01])"
    r"|(?:[0-2][0-9]|3[01])([ .-])(?:[0-2][0-9]|3[01])\2(?:1[0-9]|20)[0-9]{2}"
    r"|(?:1[0-9]|20)[0-9]{2}[ -](?:1[0-9]|20)[0-9]{2}"
)
"""Days and spans of years, which look like local phone numbers."""
SMALL_NUMBER = re.compile(r"(?<![\w.,:/+(-])(?<![0-9)] )[0-9]{1,4}(?![\w-]|[.,:/ ]?[0-9])")
PROSE = re.compile(r"\bat (?:the|a|an|this|that|these|those|each|every|any|its|his|her|their|our|my|your)\b", re.IGNORECASE)
"""Phrases such as "look at the dot product", which look like spelled addresses."""
HAS_ANY = re.compile(r"[0-9@]|\b(?:dot|DOT)\b")

CONTEXT_CHARS = 60
MIN_KNOWN = 5
MIN_SHARE = 0.8

SPAN = "array<struct<kind: int, start: int, end: int>>"
CANDIDATE = "array<struct<kind: int, start: int, end: int, value: string, known: boolean, patterns: array<string>>>"


def digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def passes_luhn(number: str) -> bool:
    doubled = (int(c) * 2 for c in number[-2::-2])
    return (sum(int(c) for c in number[::-2]) + sum(n - 9 * (n > 9) for n in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of email addresses. Starting from each ``@`` keeps long words cheap."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def regular_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all data of regular form, by start and kind."""
    spans = [(0, *span) for span in emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    spans += [(2, *m.span()) for m in CARD.finditer(text) if 12 <= len(n := digits(m[0])) <= 19 and passes_luhn(n)]
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def loose_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(kind, start, end) of looser forms that do not overlap the spans already taken."""
    spans = [(0, *m.span()) for m in SPELLED_EMAIL.finditer(text)] if "dot" in text or "DOT" in text else []
    spans += [(2, *m.span()) for m in CARD.finditer(text) if 12 <= len(digits(m[0])) <= 19]
    spans += [(3, *m.span()) for m in LOCAL_PHONE.finditer(text) if 7 <= len(digits(m[0])) <= 11]
    free, end, i = [], 0, 0
    edges = sorted((a, b) for _, a, b in taken)
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], s[0])):
        while i < len(edges) and edges[i][1] <= start:
            i += 1
        if start >= end and not any(a < stop and start < b for a, b in edges[i : i + 4]):
            free.append((kind, start, stop))
            end = stop
    return free


def contradicts(kind: int, value: str) -> bool:
    """Whether a loose form speaks against its kind: prose, a wrong check digit, or a date."""
    return bool(PROSE.search(value) if kind == 0 else kind == 2 or DATE.fullmatch(value))


def patterns_before(text: str, start: int) -> list[str]:
    """The last word before a place, and the last two."""
    words = text[max(0, start - CONTEXT_CHARS) : start].lower().split()[-2:]
    return [" ".join(words[-n:]) for n in range(1, len(words) + 1)]


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    more = pa.struct([*span.value_type, ("value", pa.string()), ("known", pa.bool_()), ("patterns", pa.list_(pa.string()))])
    for batch in batches:
        regular, candidates = [], []
        for text in batch.column("text").to_pylist():
            base = regular_spans(text) if HAS_ANY.search(text) else []
            loose = loose_spans(text, base) if HAS_ANY.search(text) else []
            small = [(3, *m.span()) for m in SMALL_NUMBER.finditer(text)]
            regular.append([dict(zip(("kind", "start", "end"), s)) for s in base])
            candidates.append(
                [
                    {"kind": k, "start": a, "end": b, "value": text[a:b].lower(), "known": known, "patterns": patterns_before(text, a)}
                    for k, a, b, known in (
                        *((*s, True) for s in base),
                        *((k, a, b, False if contradicts(k, text[a:b]) else None) for k, a, b in loose),
                        *((*s, False) for s in small),
                    )
                ]
            )
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("id"), pa.array(regular, span), pa.array(candidates, pa.list_(more))],
            ["row", "id", "regular", "candidates"],
        )


def trusted_values(seen: DataFrame, *, min_known: int, min_share: float) -> DataFrame:
    """Candidates (``kind``, ``value``) that follow a trusted pattern.

    ``seen`` has a row for each find: ``kind``, ``value``, one ``pattern``, and ``known``, which
    is false for a value that contradicts the kind and null for an undecided one.
    """
    links = materialise(seen.groupBy("kind", "pattern", "value").agg(F.max("known").alias("known")))
    # A trusted pattern reveals mistyped card numbers too, though each counts against a pattern until then.
    open_links = links.where(F.col("known").isNull() | ~F.col("known") & (F.col("kind") == KINDS.index("card")))
    found, size = links.select("kind", "value").limit(0), 0
    while True:
        marked = links.join(found.withColumn("new", F.lit(True)), ["kind", "value"], "left")
        known = F.coalesce("new", "known")
        trusted = marked.groupBy("kind", "pattern").agg(F.count_if(known).alias("n"), F.avg(known.cast("double")).alias("share"))
        trusted = trusted.where((F.col("n") >= min_known) & (F.col("share") >= min_share)).select("kind", "pattern")
        found = materialise(open_links.join(trusted, ["kind", "pattern"], "left_semi").select("kind", "value").distinct())
        before, size = size, found.count()
        if size == before:
            return found


def find_personal_data(
    df: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_known: int = MIN_KNOWN,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Find personal data in every text.

    Returns one row per input row: the id column and two arrays of ``kind`` (its number in
    ``KINDS``), ``start`` and ``end``: ``regular``, found by form, and ``added``, found by
    context. A pattern is trusted if ``min_known`` different values after it are known, and
    ``min_share`` of those that are known or contradict the kind.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    schema = f"row long, id {kind_of(rows, 'id')}, regular {SPAN}, candidates {CANDIDATE}"
    found = materialise(rows.mapInArrow(_spans, schema))
    finds = found.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
    seen = finds.select("kind", "value", "known", F.explode("patterns").alias("pattern"))
    trusted = trusted_values(seen, min_known=min_known, min_share=min_share)
    added = (
        finds.where(~F.coalesce("known", F.lit(False)))
        .join(trusted, ["kind", "value"], "left_semi")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("added"))
    )
    none = F.array().cast(SPAN)
    return found.join(added, "row", "left").select(F.col("id").alias(id_col), "regular", F.coalesce("added", none).alias("added"))


def _masked(place: int):
    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for i, spans in enumerate(batch.column("spans")):
                if spans.is_valid:
                    done, parts = 0, []
                    for start, kind, end in sorted((s["start"], s["kind"], s["end"]) for s in spans.as_py()):
                        if start >= done:
                            parts += [texts[i][done:start], f"<{KINDS[kind]}>"]
                        done = max(done, end)
                    texts[i] = "".join([*parts, texts[i][done:]])
            columns = batch.columns[: batch.num_columns - 1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return masked


def mask(df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows with all their columns, personal data in the text replaced by its kind, as in
    ``<email>``. Null texts stay null. ``options`` go to ``find_personal_data``."""
    key = F.xxhash64(id_col, text_col).alias("key")
    found = find_personal_data(df.select(key, F.col(text_col).alias("text")), id_col="key", text_col="text", **options)
    spans = found.select("key", F.concat("regular", "added").alias("spans")).where(F.size("spans") > 0).dropDuplicates(["key"])
    names = [f"column{i}" for i in range(len(df.columns))]
    rows = df.select(key, *(F.col(c).alias(n) for c, n in zip(df.columns, names)))
    schema = ", ".join(f"{n} {kind_of(rows, n)}" for n in names)
    out = rows.join(spans, "key", "left").select(*names, "spans").mapInArrow(_masked(df.columns.index(text_col)), schema)
    return out.toDF(*df.columns)

"""Tokenising and line parsing against plain-Python statements of their rules, on many
random lines built from separators, no-break spaces, letters, digits and signs."""

from __future__ import annotations

import random

from eventlens.functions.text import line_tokens
from eventlens.operators.parsing import parse_key_time

ASCII_WS = " \t\n\r\x0b\x0c"


def model_tokens(line: str) -> list[str]:
    """Split at every single ASCII white-space character; drop trailing empty tokens."""
    parts, cur = [], ""
    for ch in line:
        if ch in ASCII_WS:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


def model_parse(channel: str, line: str):
    fields = line.split(" ")
    if len(fields) < 2:
        return None
    f = fields[1]
    body = f[1:] if f[:1] in ("+", "-") else f
    if not body or not all("0" <= c <= "9" for c in body):
        return None
    n = int(f)
    ms = {"sec-a": n * 1000, "sec-b": n * 1000, "ms-a": n}.get(channel)
    # A timestamp counts microseconds in 64 bits; a later time is no instant.
    return (fields[0], ms) if ms is not None and abs(ms) <= (2**63 - 1) // 1000 else None


def random_line(rnd: random.Random) -> str:
    alphabet = ["a", "B", "é", "7", "0", "-", "+", ".", " ", " ", "\t", "\n", "\r", "\x0b", "\x0c", "\xa0", "字"]
    return "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12)))


def test_tokens_match_rule(spark):
    rnd = random.Random(11)
    lines = [random_line(rnd) for _ in range(600)] + ["", " ", "\xa0", "a\xa0b", "  a", "a  "]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, v string")
    got = {r["i"]: r["t"] for r in df.select("i", line_tokens("v").alias("t")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == model_tokens(s), repr(s)


def test_parse_matches_rule(spark):
    rnd = random.Random(12)
    lines = []
    for _ in range(600):
        key = rnd.choice(["k", "K", "", "node-1"])
        num = rnd.choice(["1", "+2", "-3", "007", "1.5", "x1", "", "99999999999999999999", "9223372036854775807",
                          "9223372036854775"])
        sep = rnd.choice([" ", " ", "  ", "\t"])
        tail = rnd.choice(["", " retry=1", "\r", " "])
        lines.append((rnd.choice(["sec-a", "sec-b", "ms-a", "other"]), key + sep + num + tail))
    df = spark.createDataFrame([(i, c, s) for i, (c, s) in enumerate(lines)], "i int, channel string, line string")
    got = {
        r["i"]: ((r["key"], r["ts_ms"]) if r["valid"] else None)
        for r in parse_key_time(df).select("i", "key", "ts_ms", "valid").collect()
    }
    for i, (channel, line) in enumerate(lines):
        want = model_parse(channel, line)
        assert got[i] == want, (channel, repr(line))

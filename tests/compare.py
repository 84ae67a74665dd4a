"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("reading_deliveries", "readings", "gate_commands", "text_lines", "event_lines", "user_actions", "person_attributes")


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        return _norm_value(pd.Timestamp(v))
    if isinstance(v, bool):
        return v
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    out = Counter()
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_norm_value(v) for v in rec)] += 1
    return out


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


def assert_same(df, sql: str, root: str, name: str = "") -> None:
    got = spark_rows(df)
    want = duck(sql, root)
    cols = list(df.columns)
    assert list(want.columns) == cols, f"{name}: columns {list(want.columns)} != {cols}"
    g, w = rows(got, cols), rows(want, cols)
    if g != w:
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(
            f"{name}: {sum(g.values())} rows vs {sum(w.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )

"""Column expressions shared by the operators: text splitting, line parsing and time math.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage code
generation and never call back into Python.
"""

from eventlens.functions.text import line_tokens, split_fields, strict_long
from eventlens.functions.time import (
    floor_ms,
    ts_from_ms,
)

__all__ = [
    "floor_ms",
    "line_tokens",
    "split_fields",
    "strict_long",
    "ts_from_ms",
]

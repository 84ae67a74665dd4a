"""Table readers with declared schemas, stream readers and result sinks."""

from eventlens.sources.tables import (
    EVENT_LINES_SCHEMA,
    GATE_COMMANDS_SCHEMA,
    PERSON_ATTRIBUTES_SCHEMA,
    READINGS_SCHEMA,
    TEXT_LINES_SCHEMA,
    USER_ACTIONS_SCHEMA,
    read_table,
    stream_table,
)

__all__ = [
    "EVENT_LINES_SCHEMA",
    "GATE_COMMANDS_SCHEMA",
    "PERSON_ATTRIBUTES_SCHEMA",
    "READINGS_SCHEMA",
    "TEXT_LINES_SCHEMA",
    "USER_ACTIONS_SCHEMA",
    "read_table",
    "stream_table",
]

"""Table schemas, schema-checked readers, ingestion and the intraday merge."""

from clickpath.sources.tables import (
    CHANNEL_MAP_SCHEMA,
    EVENT_COLUMNS,
    FUNNEL_STEPS_SCHEMA,
    INTRADAY_EVENTS_SCHEMA,
    RAW_EVENTS_SCHEMA,
    SchemaMismatch,
    check_schema,
    event_scan,
    read_channel_map,
    read_funnel_steps,
    read_intraday_events,
    read_raw_events,
    table_path,
)

__all__ = [
    "CHANNEL_MAP_SCHEMA",
    "EVENT_COLUMNS",
    "FUNNEL_STEPS_SCHEMA",
    "INTRADAY_EVENTS_SCHEMA",
    "RAW_EVENTS_SCHEMA",
    "SchemaMismatch",
    "check_schema",
    "event_scan",
    "read_channel_map",
    "read_funnel_steps",
    "read_intraday_events",
    "read_raw_events",
    "table_path",
]

"""Column expressions used by the operators and jobs."""
from tideway.functions.records import (
    KEY_COLUMNS,
    event_text,
    generated_text,
    is_empty_key,
    key_value_text,
    mean,
)
from tideway.functions.time import (
    NO_TIMESTAMP,
    duration_ms,
    epoch_ms,
    event_time,
    require_timestamp,
    timestamp_guard,
    window_end,
    window_start,
    zoned_window_end,
)

__all__ = [
    "KEY_COLUMNS",
    "NO_TIMESTAMP",
    "duration_ms",
    "epoch_ms",
    "event_text",
    "event_time",
    "generated_text",
    "is_empty_key",
    "key_value_text",
    "mean",
    "require_timestamp",
    "timestamp_guard",
    "window_end",
    "window_start",
    "zoned_window_end",
]

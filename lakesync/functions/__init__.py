"""Column expressions shared by the operators."""

from lakesync.functions.columns import (
    day_partition,
    is_soft_deleted,
    money,
    normalized_text,
    ntz_epoch_micros,
    ntz_hour,
    ntz_literal,
    ntz_millis_between,
    text_to_timestamp,
    timestamp_text,
)

__all__ = [
    "day_partition",
    "is_soft_deleted",
    "money",
    "normalized_text",
    "ntz_epoch_micros",
    "ntz_hour",
    "ntz_literal",
    "ntz_millis_between",
    "text_to_timestamp",
    "timestamp_text",
]

"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation; only name folding needs a
vectorized pandas UDF, because Spark has no Unicode normalization."""

from solweave.functions.timecols import (
    bucket_start,
    day_number,
    epoch_ms,
    epoch_us,
    hour_start,
    utc_day,
    window_start,
)

__all__ = [
    "bucket_start",
    "day_number",
    "epoch_ms",
    "epoch_us",
    "hour_start",
    "utc_day",
    "window_start",
]

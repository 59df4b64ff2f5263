"""Time arithmetic on epoch milliseconds.

Everything here is plain integer arithmetic or instant conversion, so results
do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts_ms, period_ms: int) -> Column:
    """Start of the epoch-aligned tumbling bucket of ``period_ms``.

    ``t - t % P`` with the remainder taking the sign of ``t``: a negative time
    truncates toward zero, so -1 falls in bucket 0 (not -P as ``floor`` would).
    """
    if period_ms <= 0:
        raise ValueError("period must be positive")
    t = _col(ts_ms)
    return t - t % F.lit(int(period_ms))


def window_start(ts_ms, width_ms: int) -> Column:
    """Start, as a TIMESTAMP, of the epoch-aligned window holding ``ts_ms``
    (floored, as Spark's ``window`` does)."""
    t = _col(ts_ms)
    return F.timestamp_millis(t - F.pmod(t, F.lit(int(width_ms))))


def utc_day(ts_ms) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.date_from_unix_date(F.floor(_col(ts_ms) / F.lit(MS_PER_DAY)).cast("int"))


def day_number(ts_ms) -> Column:
    """Whole UTC days since the epoch, also for times outside the calendar."""
    return F.floor(_col(ts_ms) / F.lit(MS_PER_DAY))


def hour_start(ts_ms) -> Column:
    """UTC start of the hour of an epoch-millisecond time, as a TIMESTAMP."""
    return window_start(ts_ms, MS_PER_HOUR)


def epoch_ms(ts) -> Column:
    """Epoch milliseconds of a TIMESTAMP, microseconds truncated."""
    return F.unix_millis(_col(ts))


def epoch_us(ts) -> Column:
    """Epoch microseconds of a TIMESTAMP."""
    return F.unix_micros(_col(ts))

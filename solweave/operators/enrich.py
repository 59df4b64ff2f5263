"""The enrichment join: panel readings left-joined to weather observations.

Match rule.  With ``P = period_s * 1000`` and ``bucket(t) = t - t % P``
(remainder with the sign of ``t``), a reading matches an observation when

1. ``location`` equals ``location_name`` exactly (null never matches),
2. ``bucket(ts_ms)`` is the same on both sides, and
3. their ``record_ts`` differ by at most ``band_s`` seconds, inclusive.

Rules 1 and 2 are an equi-join key, so Spark hash-partitions both sides on
(location, bucket) and never falls back to a nested loop; rule 3 is a residual
condition evaluated within a key.  A hot location is spread over its time
buckets, so no single key holds a location's whole history, and AQE splits
what skew remains.

Four operators share the rule:

* :func:`enrich` - the left join itself, one row per matching pair and one
  row with -1 measures per reading without a match;
* :func:`match_pairs` - only the matching pairs, with both sides' columns;
* :func:`flag_matched` - every reading once, with a ``matched`` flag, via an
  EXISTS subquery that Spark runs as an existence join (no fan-out);
* :func:`match_histogram` - how many readings have exactly ``k`` matches,
  counted by binary search in time-sorted observations, so pairs are never
  materialized even when a long period puts thousands of observations into
  one bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solweave import schemas
from solweave.functions import bucket_start, epoch_us
from solweave.operators.spread import by_key

BAND_S = 300
DEFAULT_PERIOD_S = 5


def _period_ms(period_s: int) -> int:
    if period_s is None or period_s <= 0:
        raise ValueError("period_s must be positive")
    return int(period_s) * 1000


def keyed_readings(readings: DataFrame, period_s: int, keep: list[str] | None = None) -> DataFrame:
    """Readings with the join key ``_loc``, ``_bucket`` and record time
    ``_rec`` (a TIMESTAMP), plus the ``keep`` columns (default: all)."""
    cols = readings.columns if keep is None else keep
    return readings.select(
        F.col("location").alias("_loc"),
        bucket_start("ts_ms", _period_ms(period_s)).alias("_bucket"),
        F.col("record_ts").alias("_rec"),
        *cols,
    )


def keyed_observations(obs: DataFrame, period_s: int, keep: list[str] | None = None) -> DataFrame:
    """Observations with ``_wloc``, ``_wbucket``, ``_wrec`` and the ``keep``
    columns renamed with a ``w_`` prefix."""
    cols = obs.columns if keep is None else keep
    return obs.select(
        F.col("location_name").alias("_wloc"),
        bucket_start("ts_ms", _period_ms(period_s)).alias("_wbucket"),
        F.col("record_ts").alias("_wrec"),
        *[F.col(c).alias(f"w_{c}") for c in cols],
    )


def match_condition(band_s: int = BAND_S) -> Column:
    band = F.expr(f"INTERVAL {int(band_s)} SECONDS")
    return (
        (F.col("_loc") == F.col("_wloc"))
        & (F.col("_bucket") == F.col("_wbucket"))
        & (F.col("_wrec") >= F.col("_rec") - band)
        & (F.col("_wrec") <= F.col("_rec") + band)
    )


def enriched_columns(matched: Column | None, measure_prefix: str = "w_") -> list[Column]:
    """The 11 output columns.  Time, ids, location and panel measures come
    from the reading; weather measures from the observation with null read as
    the record default 0; -1 in all four when unmatched.  ``matched=None``
    builds the row of a reading known to have no match (no weather columns
    needed)."""
    out = [F.col("panel_id"), F.col("plant_id"), F.col("ts_ms"), F.col("location").alias("location_name")]
    for m in schemas.WEATHER_MEASURES:
        dtype = "float" if m == "location_temperature" else "int"
        missing = F.lit(-1).cast(dtype)
        if matched is None:
            out.append(missing.alias(m))
            continue
        out.append(
            F.when(matched, F.coalesce(F.col(measure_prefix + m), F.lit(0).cast(dtype)))
            .otherwise(missing)
            .alias(m)
        )
    out += [F.col("panel_voltage"), F.col("panel_current"), F.col("panel_temperature")]
    return out


def enrich(
    readings: DataFrame,
    observations: DataFrame,
    period_s: int = DEFAULT_PERIOD_S,
    band_s: int = BAND_S,
    with_match_flag: bool = False,
    with_key: bool = False,
) -> DataFrame:
    """Left-join readings to observations under the match rule.

    Every reading row counts, repeats included: ``k`` matches give ``k`` rows
    and no match gives one row with -1 weather measures.  Observations
    without readings give nothing.  ``with_match_flag`` adds ``weather_matched``
    (a real temperature of -1 is otherwise indistinguishable from the
    sentinel); ``with_key`` adds ``msg_key = location:bucket``.
    """
    r = keyed_readings(readings, period_s, keep=["ts_ms", "location", "panel_id", "plant_id",
                                                 "panel_voltage", "panel_current", "panel_temperature"])
    w = keyed_observations(observations, period_s, keep=schemas.WEATHER_MEASURES).withColumn(
        "_hit", F.lit(True)
    )
    joined = r.join(w, match_condition(band_s), "left")
    matched = F.coalesce(F.col("_hit"), F.lit(False))
    cols = enriched_columns(matched)
    if with_key:
        cols = [join_key(F.col("_loc"), F.col("_bucket")).alias("msg_key")] + cols
    if with_match_flag:
        cols.append(matched.alias("weather_matched"))
    return joined.select(*cols)


def join_key(location: Column, bucket: Column) -> Column:
    """Key of an enriched record: ``location:bucket`` (null with no location)."""
    return F.concat(location, F.lit(":"), bucket.cast("string"))


def match_pairs(
    readings: DataFrame,
    observations: DataFrame,
    period_s: int = DEFAULT_PERIOD_S,
    band_s: int = BAND_S,
    reading_cols: list[str] | None = None,
    obs_cols: list[str] | None = None,
) -> DataFrame:
    """Only the matching (reading, observation) pairs: reading columns as
    they are, observation columns prefixed ``w_``."""
    r = keyed_readings(readings, period_s, keep=reading_cols)
    w = keyed_observations(observations, period_s, keep=obs_cols)
    return r.join(w, match_condition(band_s), "inner").drop(
        "_loc", "_bucket", "_rec", "_wloc", "_wbucket", "_wrec"
    )


def flag_matched(
    readings: DataFrame,
    observations: DataFrame,
    period_s: int = DEFAULT_PERIOD_S,
    band_s: int = BAND_S,
    keep: list[str] | None = None,
) -> DataFrame:
    """Every reading row once, with ``matched`` true when at least one
    observation matches.  Planned as an existence join: the observation side
    is hashed per key and each reading stops at its first match."""
    r = keyed_readings(readings, period_s, keep=keep).alias("r")
    w = keyed_observations(observations, period_s, keep=[]).alias("w")
    band = F.expr(f"INTERVAL {int(band_s)} SECONDS")
    sub = w.where(
        (F.col("w._wloc") == F.col("r._loc").outer())
        & (F.col("w._wbucket") == F.col("r._bucket").outer())
        & (F.col("w._wrec") >= F.col("r._rec").outer() - band)
        & (F.col("w._wrec") <= F.col("r._rec").outer() + band)
    ).select(F.lit(1))
    return r.withColumn("matched", sub.exists()).drop("_loc", "_bucket", "_rec")


def match_histogram(
    readings: DataFrame,
    observations: DataFrame,
    period_s: int | list[int] = DEFAULT_PERIOD_S,
    band_s: int = BAND_S,
    group_cols: list[str] | None = None,
) -> DataFrame:
    """``(group_cols..., matches, readings)``: how many reading rows have
    exactly ``matches`` matching observation rows, per value of
    ``group_cols`` (columns of ``readings``).  Given a list of periods, the
    match rule is applied once per period in the same pass and ``period_s``
    joins the grouping columns.

    Each row is shuffled once, by location and the shortest bucket that whole
    buckets of every period fit into, and sorted so that the observations of such
    a group come before its readings.  :func:`_count_matches` then counts by
    binary search in the sorted observations.  Rows are never multiplied, by
    periods or by pairs, and only the observations of one group are held.
    """
    group_cols = list(group_cols or [])
    many = isinstance(period_s, (list, tuple))
    periods = [int(p) for p in (period_s if many else [period_s])]
    span_ms = math.lcm(*map(_period_ms, periods))
    c = F.col
    out_groups = (["period_s"] if many else []) + group_cols
    no_loc = readings.where(c("location").isNull()).select(F.explode(F.lit(periods)).alias("period_s"), *group_cols).groupBy(
        "period_s", *group_cols).agg(F.count("*").alias("readings")).withColumn("matches", F.lit(0).cast("bigint"))

    def rows(df: DataFrame, place: str, is_reading: bool) -> DataFrame:
        kept = [c(g) if is_reading else F.lit(None).cast(t).alias(g) for g, t in readings.select(*group_cols).dtypes]
        span = bucket_start("ts_ms", span_ms)
        return df.where(c(place).isNotNull()).select(
            c(place).alias("_loc"), span.alias("_span"), (c("ts_ms") - span).alias("_offset"),
            epoch_us("record_ts").alias("_at"), F.lit(is_reading).alias("_reading"), *kept)

    every = rows(readings, "location", True).unionByName(rows(observations, "location_name", False))
    dealt = by_key(every, "_loc", "_span").sortWithinPartitions("_loc", "_span", "_reading")
    counts = T.StructType([*readings.select(*group_cols).schema.fields, *T.StructType.fromDDL("period_s int, matches long, readings long").fields])
    counted = dealt.mapInArrow(lambda batches: _count_matches(batches, group_cols, periods, span_ms, int(band_s) * 1_000_000), counts)
    hist = counted.groupBy("period_s", *group_cols, "matches").agg(F.sum("readings").alias("readings"))
    return hist.unionByName(no_loc.select("period_s", *group_cols, "matches", "readings")).select(
        *out_groups, "matches", "readings"
    )


def _count_matches(batches, group_cols: list[str], periods: list[int], span_ms: int, band_us: int):
    """Counts of readings by their matches, for each batch of sorted rows.
    The observations of a group that goes on in the next batch are kept for it."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        differs = [pc.not_equal(rows[k].slice(1), rows[k].slice(0, len(rows) - 1)).to_numpy() for k in ("_loc", "_span")]
        group = np.cumsum(np.r_[0, differs[0] | differs[1]])[: len(rows)]
        offset, at, reading = (rows[k].to_numpy() for k in ("_offset", "_at", "_reading"))
        times = np.sort(at[~reading])
        seen = np.searchsorted(times, at[~reading])
        low = np.searchsorted(times, at[reading] - band_us)
        high = np.searchsorted(times, at[reading] + band_us, "right")
        kept = {g: rows[g].filter(pa.array(reading)) for g in group_cols}
        for period in periods:
            # Buckets are numbered so that time within a bucket comes after them in one sorted number.
            inside = span_ms // (period * 1000)
            bucket = group * (2 * inside) + inside + np.sign(offset) * (np.abs(offset) // (period * 1000))
            bucket *= len(times) + 1
            observed = np.sort(bucket[~reading] + seen)
            matches = np.searchsorted(observed, bucket[reading] + high) - np.searchsorted(observed, bucket[reading] + low)
            found = pa.table({**kept, "matches": pa.array(matches, pa.int64())}).group_by([*group_cols, "matches"]).aggregate([([], "count_all")])
            yield from pa.table(
                [*(found[g] for g in group_cols), pa.array(np.full(len(found), period, np.int32)), found["matches"], found["count_all"]],
                names=[*group_cols, "period_s", "matches", "readings"]).to_batches()
        held = rows.filter(pa.array(~reading & (group == group[-1:]))) if len(rows) else None

"""Why readings find no weather, and what resolving place names would bring.

Each reading is tested for observations that meet part of the match rule.  Names
are first put in groups, by their folded or their canonical form, and all tests
ask for the same group and time bucket: readings are shuffled once for all of
them, and none is ever paired with its observations.  The names with their
groups are stored first, so Spark knows their size and can broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solweave.functions import utc_day
from solweave.functions.names import fold_name
from solweave.operators import enrich as E
from solweave.plans import common
from solweave.plans.names import location_alias_components
from solweave.settings import run_folder
from solweave.sources.tables import save_table

IN_BAND, SAME_NAME, OTHER_NAME = "in_band", "same_name", "other_name"


def grouped(df: DataFrame, name: str, groups: DataFrame, group: str) -> DataFrame:
    """``df`` with the ``group`` of its place name from ``groups`` (``name``,
    ``group``), null for a null name."""
    return df.join(groups.select(F.col("name").alias(name), F.col("group").alias(group)), name, "left")


def has_observation(observations: DataFrame, *conditions: str) -> Column:
    """Whether a reading has an observation in its group and bucket that meets
    all ``conditions``.  Readings carry the alias ``r``."""
    r, w = (lambda c: F.col(f"r.{c}").outer()), (lambda c: F.col(f"w.{c}"))
    found = observations.alias("w").where((w("_wgroup") == r("_group")) & (w("_wbucket") == r("_bucket")))
    band = F.expr(f"INTERVAL {E.BAND_S} SECONDS")
    # Written as a range, equal names do not become a join key, which would shuffle readings again.
    meets = {IN_BAND: (w("_wrec") >= r("_rec") - band) & (w("_wrec") <= r("_rec") + band),
             SAME_NAME: (w("_wloc") <= r("_loc")) & (w("_wloc") >= r("_loc")), OTHER_NAME: w("_wloc") != r("_loc")}
    for condition in conditions:
        found = found.where(meets[condition])
    return found.select(F.lit(1)).exists()


def missing_weather_causes(spark: SparkSession, data_dir: str, period_s: int = E.DEFAULT_PERIOD_S) -> DataFrame:
    """Readings without weather per location, UTC day and cause: the first of

    * ``no_location``: the reading has none;
    * ``name``: there is weather for it under another spelling;
    * ``record_time``: weather for its bucket reached the log too long before or after it;
    * ``never_polled``: its place has no weather at all under that name;
    * ``no_observation``: none in its bucket."""
    readings, obs = common.readings(spark, data_dir), common.observations(spark, data_dir)
    polled = common.located(obs, "location_name").select(F.col("location_name").alias("name")).distinct().withColumn("polled", F.lit(True))
    names = common.located(readings).select(F.col("location").alias("name")).distinct().join(polled, "name", "full")
    names = save_table(names.select("name", "polled", fold_name("name").alias("group")), run_folder(spark, "names"))
    r = grouped(E.keyed_readings(readings, period_s, keep=["ts_ms"]), "_loc", names, "_group").alias("r")
    w = grouped(E.keyed_observations(common.located(obs, "location_name"), period_s, keep=[]), "_wloc", names, "_wgroup")
    tested = r.withColumns({
        "_matched": has_observation(w, SAME_NAME, IN_BAND), "_renamed": has_observation(w, OTHER_NAME, IN_BAND),
        "_in_bucket": has_observation(w, SAME_NAME)})
    cause = F.when(F.col("_loc").isNull(), "no_location").when(F.col("_renamed"), "name").when(F.col("_in_bucket"), "record_time")
    missing = tested.where(~F.col("_matched")).groupBy(F.col("_loc").alias("location"), utc_day("ts_ms").alias("day"), cause.alias("cause"))
    counts = missing.agg(F.count("*").alias("readings")).join(names.select(F.col("name").alias("location"), "polled"), "location", "left")
    other = F.when(F.col("polled"), "no_observation").otherwise("never_polled")
    return counts.select("location", "day", F.coalesce("cause", other).alias("cause"), "readings")


def alias_coverage(readings: DataFrame, observations: DataFrame, aliases: DataFrame, period_s: int = E.DEFAULT_PERIOD_S) -> DataFrame:
    """Per location and UTC day: readings, those that find weather under their
    exact name, those that find it under any of the names with the same
    ``canonical`` in ``aliases`` (``name``, ``canonical``), and the difference."""
    groups = save_table(aliases.select("name", F.col("canonical").alias("group")), run_folder(readings.sparkSession, "names"))
    r = grouped(E.keyed_readings(readings, period_s, keep=["ts_ms"]), "_loc", groups, "_group").alias("r")
    w = grouped(E.keyed_observations(common.located(observations, "location_name"), period_s, keep=[]), "_wloc", groups, "_wgroup")
    tested = r.withColumns({"_matched": has_observation(w, SAME_NAME, IN_BAND), "_resolved": has_observation(w, IN_BAND)})
    found = tested.groupBy(F.col("_loc").alias("location"), utc_day("ts_ms").alias("day")).agg(
        F.count("*").alias("readings"), F.count_if("_matched").alias("matched"), F.count_if("_resolved").alias("matched_resolved"))
    return found.withColumn("recovered", F.col("matched_resolved") - F.col("matched"))


def weather_alias_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather coverage before and after resolving place names."""
    return alias_coverage(common.readings(spark, data_dir), common.observations(spark, data_dir), location_alias_components(spark, data_dir))

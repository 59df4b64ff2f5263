"""Reports without a SQL statement, checked against their stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from solweave.functions import utc_day
from solweave.plans import common, enrichment, readings


def test_approx_distinct_panels_bounds(spark, sf001):
    got = readings.approx_distinct_panels(spark, sf001)
    r = common.located(common.readings(spark, sf001))
    exact = r.groupBy("location", utc_day("ts_ms").alias("day")).agg(
        F.count_distinct(F.struct("plant_id", "panel_id")).alias("exact"))
    for row in got.join(exact, ["location", "day"]).collect():
        if row.exact < 100:
            assert row.approx_panels == row.exact
        else:
            assert abs(row.approx_panels - row.exact) <= 0.05 * row.exact


def test_top_locations_are_the_largest(spark, sf001):
    got = readings.approx_top_locations(spark, sf001).collect()
    exact = sorted(
        ((r["count"], r.location) for r in common.readings(spark, sf001).groupBy("location").count().collect()),
        key=lambda x: -x[0])
    assert len(got) == min(10, len(exact))
    assert sorted(r.approx_readings for r in got) == sorted(c for c, _ in exact[:10])


def test_eager_join_reads_each_reading_once(spark, sf001):
    """One scan of the readings, and one of the weather for either join."""
    plan = enrichment.enrich_eager(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3, plan

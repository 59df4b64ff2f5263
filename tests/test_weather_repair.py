"""Lost weather records are published once; resolved names only add matches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from solweave import schemas
from solweave.plans import coverage, enrichment, names, replay

AT = dt.datetime(2026, 11, 3, 12, tzinfo=dt.timezone.utc)
T = int(AT.timestamp() * 1000)


def test_a_second_run_finds_nothing_lost(spark, sf001, tmp_path):
    topic = str(tmp_path / "topics")
    first = {r.response_id: r for r in replay.weather_replay_check(spark, sf001, topic).collect()}
    lost = {(r.location_name, r.ts_ms) for r in first.values() if r.outcome == "lost"}
    assert lost
    published = replay.republished(spark, topic).collect()
    assert len(published) == len(lost) and {(r.location_name, r.ts_ms) for r in published} == lost
    second = {r.response_id: r.outcome for r in replay.weather_replay_check(spark, sf001, topic).collect()}
    assert second == {k: "stored" if r.outcome == "lost" else r.outcome for k, r in first.items()}
    assert replay.republished(spark, topic).count() == len(published)


def test_alias_coverage_counts_each_reading_once(spark):
    """Made-up names: two spellings of one place, and a place of its own."""
    def rows(schema, key, places):
        made = [{"record_ts": AT + dt.timedelta(seconds=late), "ts_ms": T + ms, key: place} for place, ms, late in places]
        return spark.createDataFrame([tuple(m.get(f) for f in schema.fieldNames()) for m in made], schema)

    readings = rows(schemas.PANEL_READINGS, "location", [
        ("Here", 0, 0), ("Here", 0, 0), ("Here", 5000, 0), ("here", 0, 0), ("There", 0, 0), (None, 0, 0), ("Here", 0, 400)])
    weather = rows(schemas.WEATHER_OBS, "location_name", [("here", 1, 0), ("here", 2, 0), ("Here", 5001, 0), (None, 0, 0)])
    aliases = spark.createDataFrame([("Here", "Here"), ("here", "Here"), ("There", "There")], "name string, canonical string")
    got = {r.location: tuple(r)[2:] for r in coverage.alias_coverage(readings, weather, aliases).collect()}
    assert got == {"Here": (4, 1, 3, 2), "here": (1, 1, 1, 0), "There": (1, 0, 0, 0), None: (1, 0, 0, 0)}


def test_alias_coverage_agrees_with_coverage(spark, sf001):
    got = {(r.location, r.day): r for r in coverage.weather_alias_coverage(spark, sf001).collect()}
    plain = {(r.location, r.day): (r.readings, r.matched) for r in enrichment.weather_coverage(spark, sf001).collect()}
    assert {k: (r.readings, r.matched) for k, r in got.items()} == plain
    alone = {r.name for r in names.location_alias_components(spark, sf001).where("members = 1").collect()}
    for r in got.values():
        assert r.matched <= r.matched_resolved <= r.readings and r.recovered == r.matched_resolved - r.matched
        assert r.recovered == 0 or r.location not in alone
    assert sum(r.recovered for r in got.values()) > 0


def test_causes_explain_all_readings_without_weather(spark, sf001):
    causes = coverage.missing_weather_causes(spark, sf001).groupBy("location", "day").agg(F.sum("readings").alias("n"))
    missing = enrichment.weather_coverage(spark, sf001).where("readings > matched").select("location", "day", (F.col("readings") - F.col("matched")).alias("n"))
    assert sorted(map(str, causes.collect())) == sorted(map(str, missing.collect()))

"""Input that is nearly right must not pass for right, and extremes must not fail."""

from __future__ import annotations

import datetime as dt

from solweave import schemas
from solweave.plans import readings, registry
from solweave.sources.registry import parse_plant_lines

NOW = dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc)


def test_line_ends_inside_a_registry_line(spark):
    lines = ["A, 1, 3, 1000,\r", "A, 1, 3\r, 1000", "A, 1, 3, 1000\n, ", "A, 1, 3\n, 1000"]
    got = parse_plant_lines(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")).collect()
    assert [r.line_id for r in got if r.error is None] == [0]


def test_panel_id_with_a_line_end_is_not_registered(spark):
    plants = spark.createDataFrame([("A", "1", 9)], "location_name string, plant_id string, panel_number int")
    seen = spark.createDataFrame([("A", "1", p) for p in ("7", "7\n", "10", "07")], "location string, plant_id string, panel_id string")
    assert [r.panel_id for r in registry.registration_flags(seen, plants).where("registered").collect()] == ["7"]


def test_largest_panel_count(spark):
    plants = spark.createDataFrame([(1, "A", "1", 2**31 - 1, 1000)],
                                   "line_id long, location_name string, plant_id string, panel_number int, message_period_ms long")
    assert registry.panels_of(plants).limit(5).count() == 5


def reading(seq, ts_ms, record_ts=NOW, location="A"):
    return (seq, record_ts, None, ts_ms, location, "1", "1", 2.0, 3.0, 4.0)


def test_longest_period(spark, tmp_path):
    lines = [(0, f"A, 1, 1, {2**63 - 1}"), (1, "B, 1, 1, 1000")]
    spark.createDataFrame(lines, schemas.PLANT_LINES).write.parquet(f"{tmp_path}/plant_lines.parquet")
    rows = [reading(k, 1000 * t, location=p) for k, (p, t) in enumerate([("A", 1), ("A", 9), ("B", 1), ("B", 4), ("B", 5)])]
    spark.createDataFrame(rows, schemas.PANEL_READINGS).write.parquet(f"{tmp_path}/panel_readings.parquet")
    got = readings.reading_gaps(spark, str(tmp_path)).collect()
    assert [(r.location, r.gap_start_ms, r.missing_reports) for r in got] == [("B", 1000, 2)]

"""Edge cases of the match rule, parsing and decoding, on rows built here."""

from __future__ import annotations

import datetime as dt

from solweave import schemas
from solweave.operators import enrich as E
from solweave.sources.registry import parse_plant_lines

T0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def ts(ms: int) -> dt.datetime:
    return T0 + dt.timedelta(milliseconds=ms)


def readings_df(spark, rows):
    """rows: (ts_ms, location, record_ms, measure, arrival_seq)"""
    data = [(seq, ts(rec), None, t, loc, "1", "1", float(m), float(m), float(m)) for t, loc, rec, m, seq in rows]
    return spark.createDataFrame(data, schemas.PANEL_READINGS)


def weather_df(spark, rows):
    data = [(seq, ts(rec), None, t, loc, float(m), m, m, m) for t, loc, rec, m, seq in rows]
    return spark.createDataFrame(data, schemas.WEATHER_OBS)


def test_golden_join(spark):
    w = weather_df(spark, [(100001, "Lviv", 100001, 1, 1), (90002, "Lviv", 90002, 2, 2),
                           (80003, "Lviv", 80003, 3, 3), (70004, "Lviv", 70004, 4, 4)])
    r = readings_df(spark, [(100001, "Lviv", 100001, 1, 5), (90002, "Lviv", 90002, 2, 6),
                            (85003, "Lviv", 85003, 3, 7), (80004, "Lviv", 80004, 3, 8),
                            (60005, "Lviv", 60005, 5, 9)])
    out = {(row.ts_ms, row.location_temperature) for row in E.enrich(r, w, period_s=10).collect()}
    assert out == {(100001, 1.0), (90002, 2.0), (85003, 3.0), (80004, 3.0), (60005, -1.0)}


def k_of(spark, reading, weather, period_s=10):
    r = readings_df(spark, reading)
    w = weather_df(spark, weather)
    return E.enrich(r, w, period_s=period_s, with_match_flag=True).collect()


def test_bucket_and_band_edges(spark):
    cases = [
        ([(19999, "Lviv", 19999, 1, 1)], [(10000, "Lviv", 10000, 2, 2)], 10, 1),   # ends of one bucket
        ([(19999, "Lviv", 19999, 1, 1)], [(20000, "Lviv", 20000, 2, 2)], 10, 0),   # adjacent buckets
        ([(10001, "Lviv", 10001, 1, 1)], [(19000, "Lviv", 19000, 2, 2)], 10, 1),   # weather later in bucket
        ([(15000, "Lviv", 15000, 1, 1)], [(15000, "lviv", 15000, 2, 2)], 10, 0),   # letter case
        ([(15000, None, 15000, 1, 1)], [(15000, None, 15000, 2, 2)], 10, 0),       # null location
        ([(-1, "Lviv", 0, 1, 1)], [(1, "Lviv", 1, 2, 2)], 10, 1),                  # negative time, bucket 0
        ([(0, "Lviv", 0, 1, 1)], [(300000, "Lviv", 300000, 2, 2)], 600, 1),        # on the band edge
        ([(0, "Lviv", 0, 1, 1)], [(300001, "Lviv", 300001, 2, 2)], 600, 0),        # past the band edge
        ([(15000, "Lviv", 15000, 1, 1)], [(11000, "Lviv", 400000, 2, 2)], 10, 0),  # clocks differ
    ]
    for reading, weather, period, want in cases:
        rows = k_of(spark, reading, weather, period)
        assert len(rows) == 1
        assert rows[0].weather_matched == bool(want), (reading, weather)


def test_fan_out_and_repeats(spark):
    rows = k_of(spark, [(15000, "Lviv", 15000, 1, 1)], [(11000, "Lviv", 11000, 2, 2), (12000, "Lviv", 12000, 3, 3)])
    assert len(rows) == 2
    rows = k_of(spark, [(15000, "Lviv", 15000, 1, 1), (15000, "Lviv", 15000, 1, 1)], [(11000, "Lviv", 11000, 2, 2)])
    assert len(rows) == 2


def test_real_minus_one_stays(spark):
    rows = k_of(spark, [(15000, "Lviv", 15000, 1, 1)], [(11000, "Lviv", 11000, -1, 2)])
    assert rows[0].weather_matched and rows[0].location_temperature == -1.0


def test_histogram_equals_brute_force(spark):
    import random

    rnd = random.Random(3)
    places = ["A", "B", None]
    reading = [(rnd.randrange(0, 200_000), rnd.choice(places), rnd.randrange(0, 900_000), 1, i) for i in range(300)]
    weather = [(rnd.randrange(0, 200_000), rnd.choice(places), rnd.randrange(0, 900_000), 1, 1000 + i)
               for i in range(120)]
    weather += weather[:10]  # exact repeats count separately
    for period in (5, 60, 600):
        pms = period * 1000
        brute = {}
        for t, loc, rec, _, _ in reading:
            k = sum(1 for wt, wl, wr, _, _ in weather
                    if loc is not None and wl == loc and wt - wt % pms == t - t % pms and abs(wr - rec) <= 300_000)
            brute[(loc, k)] = brute.get((loc, k), 0) + 1
        hist = E.match_histogram(readings_df(spark, reading), weather_df(spark, weather), period,
                                 group_cols=["location"])
        got = {(r.location, r.matches): r.readings for r in hist.collect()}
        assert got == brute


def test_histogram_of_many_periods_keeps_rows_single(spark):
    import random

    rnd = random.Random(5)
    rows = lambda n, first: [(rnd.randrange(-700_000, 700_000), rnd.choice("AB"), rnd.randrange(0, 900_000), 1, first + i) for i in range(n)]
    reading, weather, periods = rows(300, 0), rows(90, 1000), [5, 60, 600]
    brute = {}
    bucket = lambda t, ms: int(t / ms)  # towards zero
    for ms in (p * 1000 for p in periods):
        for t, loc, rec, _, _ in reading:
            k = sum(wl == loc and bucket(wt, ms) == bucket(t, ms) and abs(wr - rec) <= 300_000 for wt, wl, wr, _, _ in weather)
            brute[ms // 1000, k] = brute.get((ms // 1000, k), 0) + 1
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # groups go on in the next batch
    try:
        hist = E.match_histogram(readings_df(spark, reading), weather_df(spark, weather), periods)
        assert {(r.period_s, r.matches): r.readings for r in hist.collect()} == brute
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    plan = hist.where("matches > 0")._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "_events" not in plan


def test_registry_lines(spark):
    lines = [
        (1, "London, 1, 3, 1000,"), (2, " London,\t4, 3,  1000,\r"), (3, ""), (4, "# comment"),
        (5, "location, plant_id, panel_number, message_period_ms"), (6, "Oskilton, 115, 22 panels, 5000,"),
        (7, "Norinfell;116;2;5000"), (8, "Lviv, 5, 0, 1000"), (9, "Lviv, 6, -2, 1000,"), (10, "Lviv, 7, 3, 0,"),
        (11, "Lviv, 8, 3,"), (12, "Kélay hurst, 9, 99999999999, 1000,"), (13, "Lviv, 10, 2, 5s,"),
        (14, "Lviv, , 2, 1000,"), (15, "Lviv, 11, 2, 1000,,"),
    ]
    out = {r.line_id: r for r in parse_plant_lines(spark.createDataFrame(lines, schemas.PLANT_LINES)).collect()}
    assert (out[1].location_name, out[1].plant_id, out[1].panel_number, out[1].message_period_ms) == \
        ("London", "1", 3, 1000)
    assert out[2].plant_id == "4" and out[2].error is None
    assert out[8].panel_number == 0 and out[9].panel_number == -2
    for bad in (3, 4, 5, 6, 7, 10, 11, 12, 13, 14, 15):
        assert out[bad].error is not None and out[bad].location_name is None, bad


def envelopes(spark, values, topic="weather"):
    rows = [(topic, 0, i, None, None if v is None else bytearray(v), T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC_RECORDS)

"""Jobs whose results plain Python can work out row by row."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from solweave import schemas
from solweave.functions.names import fold_text
from solweave.operators.provider import apply_provider, fetch
from solweave.plans import common, readings, registry, weather
from tests.plain import record, response

DAY_MS = 86_400_000


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_readings_validate(spark, tables):
    def reason(r):
        if not r.location:
            return "null_location"
        if any(v is None or math.isnan(v) for v in (r.panel_voltage, r.panel_current, r.panel_temperature)):
            return "bad_measure"
        return "bad_time" if r.ts_ms < 946_684_800_000 else None

    want = sorted(((r.arrival_seq, reason(r)) for r in common.readings(spark, tables).collect()), key=str)
    assert rows(readings.readings_validate(spark, tables)) == want


def test_reconcile_weather(spark, tables):
    history = Counter(tuple(0 if v is None and i > 1 else v for i, v in enumerate(r))
                      for r in common.observations(spark, tables).select(*schemas.WEATHER_RECORD).collect())
    log = common.topic_log(spark, tables).where("topic = 'weather'").collect()
    topic = Counter(r for r in (record("weather", r.value) for r in log) if r is not None)
    got = weather.reconcile_weather(spark, tables).collect()
    assert len(got) == len(history | topic)
    assert {tuple(r)[:6]: tuple(r)[6:] for r in got} == {k: (history[k], topic[k]) for k in history | topic}


def test_weather_response_reports(spark, tables):
    health, mismatches = defaultdict(Counter), Counter()
    for r in common.responses(spark, tables).collect():
        found = response(r.status, r.body)
        day = dt.date(1970, 1, 1) + dt.timedelta(days=r.fetched_ms // DAY_MS)
        outcome = ("ok" if found else "transport" if r.status is None else "parse" if 200 <= r.status <= 299 else "http")
        health[r.requested_location, day][outcome] += 1
        if found and found[0] != r.requested_location:
            mismatches[r.requested_location, found[0]] += 1
    want = [(*k, c.total(), c["ok"], c["transport"], c["http"], c["parse"]) for k, c in health.items()]
    assert rows(weather.weather_response_health(spark, tables)) == sorted(want, key=str)
    want = [(*k, n, fold_text(k[0]) == fold_text(k[1])) for k, n in mismatches.items()]
    assert rows(weather.weather_name_mismatches(spark, tables)) == sorted(want, key=str)


def test_delivery_lag_approx(spark, sf001):
    """Ranks lie within the stated error of the exact ones."""
    lags = defaultdict(list)
    for r in readings.delivery_lags(spark, sf001).collect():
        lags[r.source, r.day].append(r.lag_ms)
    got = {(r.source, r.day): r for r in readings.delivery_lag_approx(spark, sf001, accuracy=1000).collect()}
    assert set(got) == set(lags)
    for key, values in lags.items():
        values.sort()
        r, n = got[key], len(values)
        assert (r.records, r.max_lag_ms) == (n, values[-1])
        for found, p in ((r.p50_lag_ms, 0.5), (r.p99_lag_ms, 0.99)):
            assert values[max(0, math.floor(p * n - n / 1000) - 1)] <= found <= values[min(n - 1, math.ceil(p * n + n / 1000))]


def test_schedules(spark, tmp_path):
    """Made-up registry lines, one listed twice and one without panels."""
    lines = ["Here, 1, 2, 1000", "Here, 1, 2, 1000", "There, 7, 1, 2500,", "Nowhere, 1, 0, 1000", "broken"]
    spark.createDataFrame(list(enumerate(lines)), schemas.PLANT_LINES).write.parquet(f"{tmp_path}/plant_lines.parquet")
    due = [(line, "Here", "1", panel, t) for line in (0, 1) for panel in "12" for t in (10, 1010, 2010)]
    due += [(2, "There", "7", "1", 10), (2, "There", "7", "1", 2510)]
    assert rows(registry.expected_readings(spark, str(tmp_path), 10, 3010)) == sorted(due[:-1] + [(2, "There", "7", "1", 2510)], key=str)
    assert registry.expected_readings(spark, str(tmp_path), 10, 10).count() == 0
    asked = [(place, t) for place in ("Here", "There", "Nowhere") for t in (1010, 3010)]
    assert rows(registry.weather_request_grid(spark, str(tmp_path), 10, 5010, period_s=2)) == sorted(asked, key=str)


def test_providers_and_transports_turn_errors_into_rows(spark):
    def provider(place):  # made up, as is the transport
        return place.upper(), {"location_humidity": {"Here": 5}[place]}

    places = spark.createDataFrame([("Here",), ("There",), ("Here",)], "location string")
    schema = schemas.T.StructType([f for f in schemas.WEATHER_FIELDS if f.name == "location_humidity"])
    assert rows(apply_provider(places, provider, schema, partitions=2)) == [
        ("Here", "HERE", 5, None), ("Here", "HERE", 5, None), ("There", None, None, "KeyError: 'There'")]

    def transport(place):
        if place == "Here":
            return 404, "unknown"
        raise TimeoutError

    asked = spark.createDataFrame([("Here", 7), ("There", 8)], "requested_location string, request_ms long")
    before = dt.datetime.now().timestamp() * 1000 - 1
    got = fetch(asked, transport).collect()
    assert sorted((r.requested_location, r.request_ms, r.status, r.body) for r in got) == [("Here", 7, 404, "unknown"), ("There", 8, None, None)]
    assert all(r.fetched_ms >= before for r in got)

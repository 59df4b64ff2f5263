"""Operators checked against brute force on rows built here."""

from __future__ import annotations

import math
import random
from solweave.operators import sequences
from solweave.operators.components import connected_components
from solweave.operators.percentiles import nearest_rank


def test_nearest_rank_equals_sorting(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([rnd.randrange(-10**6, 10**6), rnd.randrange(0, 50),
                                                        rnd.randrange(-2**40, 2**40)])) for _ in range(3000)]
    rows += [("c", 7)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: (r.p50, r.p99) for r in nearest_rank(df, ["g"], "v", {"p50": 50, "p99": 99}).collect()}
    for g in {"a", "b", None, "c"}:
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)
        want = (vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.99 * n) - 1])
        assert got[g] == want, g


def test_components_equal_union_find(spark):
    rnd = random.Random(9)
    nodes = [f"n{i}" for i in range(60)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(45)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(groups[find(n)]) for n in nodes}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    ).collect()
    assert {r.node: r.component for r in got} == want


def test_gaps_and_sessions_cross_midnight(spark):
    rnd = random.Random(3)
    hour, spread = 3_600_000, {"busy": 400, "quiet": 12, None: 5}
    rows = [(p, rnd.randrange(-60, 240) * hour // 2) for p, n in spread.items() for _ in range(n)]
    df = spark.createDataFrame([*rows, *rows[:20], ("busy", 2**62), ("once", 0)], "place string, ts_ms long")
    want_gaps, want_sessions = [], []
    for place in [*spread, "once"]:
        times = sorted({r.ts_ms for r in df.collect() if r.place == place})
        want_gaps += [(place, a, b) for a, b in zip(times, times[1:])]
        starts = [k for k, t in enumerate(times) if not k or t - times[k - 1] > hour]
        want_sessions += [(place, times[a], times[b - 1], b - a) for a, b in zip(starts, [*starts[1:], len(times)])]
    assert sorted(map(tuple, sequences.gaps(df, ["place"]).collect()), key=str) == sorted(want_gaps, key=str)
    assert sorted(map(tuple, sequences.sessions(df, ["place"], hour).collect()), key=str) == sorted(want_sessions, key=str)

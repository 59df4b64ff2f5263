"""Cheapest repairs against trying every edit."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from solweave.llm import conversation_repair
from solweave.llm.queries import conversation_repairs

TURNS = "conv_id long, turn long, role string, text string, fault string, audit string"


def plain_repair(rows):
    """The cheapest repair of ordered (role, text), by Dijkstra's search over what is left and the roles so far."""
    faults, seen = [], set()
    for role, text in rows:
        left = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not left else "duplicate" if (role, text) in seen else "truncated" if left[-1] not in ".!?" else "")
        seen.add((role, text))
    todo, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, initials, out = heapq.heappop(todo)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return faults, cost, audit, "\n".join(out)
        if (at, initials[-1:]) in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add((at, initials[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(todo, (cost + 2, audit + "I", at, initials + role[0], (*out, f"{role}:")))
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            heapq.heappush(todo, (cost + 3, audit + "D", at + 1, initials, out))
            if fault not in ("blank", "duplicate"):
                for new, edit, price in ((role, "K", 0), ("user", "R", 2), ("assistant", "R", 2)):
                    if new:
                        heapq.heappush(todo, (cost + price + (fault == "truncated"), audit + edit, at + 1, initials + new[0], (*out, f"{new}:{text}")))


@pytest.fixture(scope="module")
def rows():
    """Made-up turns, many of them faulty on purpose."""
    rng = random.Random(5)
    texts = ["Yes.", "No?", "Well", "", " \t", "So!  ", "ends with a no-break space. ", "x" * 50_000 + "."]
    roles = ["user", "user", "assistant", "assistant", "system", "tool", ""]
    out = [(conv, turn * rng.choice([1, 1, 2]) if rng.random() < 0.95 else None, rng.choice(roles), rng.choice(texts))
           for conv in range(120) for turn in range(rng.randrange(1, 9))]
    out += [(500, n, ("user", "assistant")[n % 2], f"{n}.") for n in range(300) if n % 7]  # a long one
    out += [(501, n, "user", "the same.") for n in range(40)] + [(502, 1, None, None)] + [(None, 1, "user", "of no known conversation.")]
    return out


@pytest.mark.parametrize("batch", ["10000", "3"])
def test_equals_search_over_all_edits(spark, rows, batch):
    """Also where conversations are parsed in pieces."""
    turns = spark.createDataFrame([(*r, "?", "?") for r in rows], TURNS).repartition(5)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        ids = turns.select("conv_id").unionByName(spark.createDataFrame([(900,)], "conv_id long")).distinct()
        got = {r.conv_id: r for r in conversation_repairs(turns, ids).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    groups: dict = {900: []}
    for conv, turn, role, text in rows:
        role, text = role or "", text or ""
        order = (turn is not None, turn or 0, role.encode(), hashlib.sha256(text.encode()).digest())
        groups.setdefault(conv, []).append((order, turn, role, text))
    assert set(got) == set(groups)
    for conv, found in groups.items():
        found.sort()
        faults, cost, audit, text = plain_repair([(role, text) for _, _, role, text in found])
        turns_seen = {turn for _, turn, _, _ in found if turn is not None}
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(found, found[1:]))
        want = (max(turns_seen) - min(turns_seen) + 1 - len(turns_seen) if turns_seen else 0, faults.count("blank"), faults.count("duplicate"),
                faults.count("truncated"), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert tuple(got[conv])[1:] == want, conv


def test_repaired_turns_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Made up."), (1, 2, "user", "Again?")], "conv_id long, turn int, role string, text string")
    found = conversation_repair.repairs(turns)
    assert [tuple(r) for r in conversation_repair.repaired_turns(turns, found).select("role", "text").collect()] == [
        ("user", "Made up."), ("assistant", "Again?")]
    assert conversation_repairs(turns.where(F.lit(False)), turns.where(F.lit(False)).select("conv_id")).count() == 0

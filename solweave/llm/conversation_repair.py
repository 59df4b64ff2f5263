"""Repair of conversations whose turns are missing, doubled or misattributed.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  Every row is kept, given another role or deleted,
turns may be inserted, and each edit has its cost.  The cheapest repair is
found by parsing: a nonterminal names what precedes its part of the
conversation and how the part ends, and the grammar is in Chomsky normal form,

    Part(before, after)  ->  Part(before, between)  Part(between, after)
    Part(before, after)  ->  one row with its edit, and turns inserted around it.

A span of rows has a cell with the cheapest derivation of each nonterminal, as
its cost and its *audit*: the initials of its edits in order.  Cells are joined
from the bottom up, to spans of two rows, of four, and so on.  Which split of a
span is taken does not matter, since both halves name the same point between
them, so the middle one is enough and the work grows with the rows alone.

Only marks of a few bytes for each row are parsed.  They are sorted over the
cluster, and a long conversation is parsed in pieces by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
BLANKS = " \t\n\x0b\f\r"
#: What the last turn was.  A repaired conversation ends as it began or after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turns that may follow, by their role's initial.
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
LEGAL = {"su", "ua", "au"}

Cell = dict[tuple[int, int], tuple[int, str]]


def cheapest(derivations: Iterable[tuple[tuple[int, int], int, str]]) -> Cell:
    """The least cost of each nonterminal, and of equal costs the least audit.

    Equal costs over the same rows have no audit that begins with another, as
    what the longer one has in addition would cost more.  So the least audits
    of two parts make up the least of both."""
    cell: Cell = {}
    for part, cost, audit in derivations:
        if part not in cell or (cost, audit) < cell[part]:
            cell[part] = cost, audit
    return cell


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans taken together."""
    return cheapest(((before, after), a + c, b + d)
                    for (before, between), (a, b) in left.items()
                    for (start, after), (c, d) in right.items() if start == between)


def insertions() -> Cell:
    """Nothing, or the inserted turns that lead from one state to another."""
    one = [((before, after), INSERT, "I") for before, turns in FOLLOWS.items() for role, after in turns.items() if role != "s"]
    cell = cheapest([((state, state), 0, "") for state in FOLLOWS] + one)
    while (closed := joined(cell, cell)) != cell:
        cell = closed
    return cell


def row_cell(initial: str, unusable: bool, truncated: bool) -> Cell:
    """The cell of a single row with turns inserted before and after it."""
    edits = [((state, state), DELETE, "D") for state in FOLLOWS]
    if not unusable:
        for before, turns in FOLLOWS.items():
            edits += [((before, after), REROLE + TRUNCATED * truncated, "R") for role, after in turns.items() if role != "s"]
            if initial in turns:
                edits.append(((before, turns[initial]), KEEP + TRUNCATED * truncated, "K"))
    return joined(joined(insertions(), cheapest(edits)), insertions())


#: The cells of all kinds of rows; any other initial is as good as none.
ROW_CELLS = {(initial, unusable, truncated): row_cell(initial, unusable, truncated)
             for initial in ("s", "u", "a", "") for unusable in (False, True) for truncated in (False, True)}


def parsed(cells: list[Cell]) -> Cell:
    """The cell of all spans together, from the bottom up."""
    while len(cells) > 1:
        pairs = [joined(*cells[at:at + 2]) for at in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[len(pairs) * 2:]
    return cells[0]


# ---------------------------------------------------------------- on tables

def usable_turns(turns: DataFrame) -> DataFrame:
    """The rows with missing roles and texts as empty ones, and what orders
    them.  Rows of the same turn are taken by role and a digest of the text."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))


def marks(turns: DataFrame) -> DataFrame:
    """Each row's first fault, without its text."""
    end = F.rtrim("text", F.lit(BLANKS))
    found = turns.select("conv", "turn", "role", "digest", (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(*".!?")).alias("truncated"))
    nth = F.expr("row_number() over (partition by conv, role, digest order by turn nulls first)")
    return found.withColumn("nth", nth).withColumn(
        "fault", F.expr("case when blank then 'blank' when nth > 1 then 'duplicate' when truncated then 'truncated' end")
    ).select("conv", "turn", "role", "digest", "nth", F.left("role", F.lit(1)).alias("initial"), "fault")


SUMMED = ["blank", "duplicate", "truncated", "illegal", "turns"]
EDGES = ["first_initial", "last_initial", "first_turn", "last_turn"]
PIECE = pa.schema([("conv", pa.string()), ("place", pa.int64()), *[(c, pa.int64()) for c in SUMMED],
                   ("first_initial", pa.string()), ("last_initial", pa.string()), ("first_turn", pa.int64()), ("last_turn", pa.int64()),
                   ("parts", pa.list_(pa.int32())), ("costs", pa.list_(pa.int64())), ("audits", pa.list_(pa.string()))])
PIECE_COLUMNS = ("conv string, place long, blank long, duplicate long, truncated long, illegal long, turns long, first_initial string, "
                 "last_initial string, first_turn long, last_turn long, parts array<int>, costs array<long>, audits array<string>")


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse the part of each conversation that lies in a batch of sorted rows."""
    place = TaskContext.get().partitionId() << 32
    for batch in batches:
        out = []
        for conv, rows in groupby(batch.to_pylist(), key=lambda r: r["conv"]):
            place, rows = place + 1, list(rows)
            initials, faults = [r["initial"] for r in rows], [r["fault"] for r in rows]
            times = [r["turn"] for r in rows if r["turn"] is not None]
            cell = parsed([ROW_CELLS[i if i in ("s", "u", "a") else "", f in ("blank", "duplicate"), f == "truncated"] for i, f in zip(initials, faults)])
            out.append({
                "conv": conv, "place": place, "turns": len(set(times)), **{f: faults.count(f) for f in SUMMED[:3]},
                "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
                "first_initial": initials[0], "last_initial": initials[-1],
                "first_turn": times[0] if times else None, "last_turn": times[-1] if times else None,
                "parts": [before * 4 + after for before, after in cell],
                "costs": [cost for cost, _ in cell.values()], "audits": [audit for _, audit in cell.values()]})
        yield pa.RecordBatch.from_pylist(out, PIECE)


REPORT = pa.schema([("conv", pa.string()), ("gaps", pa.int64()), *[(c, pa.int64()) for c in SUMMED[:4]], ("cost", pa.int64()), ("audit", pa.string())])
REPORT_COLUMNS = "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def whole(found: pa.Table) -> pa.Table:
    """Join the pieces of a conversation and choose its cheapest repair."""
    rows = sorted(found.to_pylist(), key=lambda r: r["place"])
    total = {c: sum(r[c] for r in rows) for c in SUMMED}
    total["illegal"] += sum(a["last_initial"] + b["first_initial"] not in LEGAL for a, b in zip(rows, rows[1:]))
    timed = [r for r in rows if r["turns"]]
    distinct = total.pop("turns") - sum(a["last_turn"] == b["first_turn"] for a, b in zip(timed, timed[1:]))
    cell = parsed([{divmod(p, 4): (c, a) for p, c, a in zip(r["parts"], r["costs"], r["audits"])} for r in rows])
    cost, audit = min(cell[START, end] for end in (START, ASSISTANT) if (START, end) in cell)
    gaps = timed[-1]["last_turn"] - timed[0]["first_turn"] + 1 - distinct if timed else 0
    return pa.Table.from_pylist([{"conv": rows[0]["conv"], "gaps": gaps, **total, "cost": cost, "audit": audit}], REPORT)


def repairs(turns: DataFrame) -> DataFrame:
    """``(conv, gaps, blank, duplicate, truncated, illegal, cost, audit)`` for
    each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``),
    with its id as text.

    Rows are taken by turn, those without one first.  The counts are of missing
    turn numbers, of rows by their first fault, and of neighbours whose roles
    must not follow each other.  Blank and repeated rows must go.  A null id is
    that of one more conversation; other columns of ``turns`` are ignored."""
    order = ["conv", "turn", "role", "digest", "nth"]
    ordered = marks(usable_turns(turns)).repartitionByRange(*order).sortWithinPartitions(*order)
    found = ordered.select("conv", "turn", "initial", "fault").mapInArrow(pieces, PIECE_COLUMNS)
    return found.groupBy("conv").applyInArrow(whole, REPORT_COLUMNS)


TURN = pa.schema([("conv", pa.string()), ("role", pa.string()), ("text", pa.string())])


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the audit that precedes each conversation's rows."""
    conv, audit, at, last = None, "", 0, ""
    out: list[dict] = []

    def add(role: str | None, text: str) -> None:
        nonlocal last
        role = role or ("assistant" if last == "u" else "user")
        last = role[:1]
        out.append({"conv": conv, "role": role, "text": text})

    def insert() -> None:
        nonlocal at
        while audit[at:at + 1] == "I":
            add(None, "")
            at += 1

    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is not None:
                insert()  # what the conversation before still lacks
                conv, audit, at, last = row["conv"], row["audit"], 0, ""
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit != "D":
                add(row["role"] if edit == "K" else None, row["text"])
        yield pa.RecordBatch.from_pylist(out, TURN)
        out.clear()
    insert()
    yield pa.RecordBatch.from_pylist(out, TURN)


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """``(conv, role, text)``: the turns after the repairs ``found`` by
    :func:`repairs`.  Those of a conversation lie together and in order.  They
    stream through one task and are never held there as a whole."""
    order = ["conv", "audit", "turn", "role", "digest"]
    rows = usable_turns(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(
        found.select("conv", "audit"), allowMissingColumns=True)
    in_order = rows.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), *order[2:])
    return in_order.select("conv", "role", "text", "audit").mapInArrow(edited, "conv string, role string, text string")


def digests(turns: DataFrame) -> DataFrame:
    """``(conv, sha256)`` of ``role:text`` lines, for turns as
    :func:`repaired_turns` returns them."""
    schema = pa.schema([("conv", pa.string()), ("sha256", pa.string())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if state is None or row["conv"] != conv:
                    if state is not None:
                        out.append({"conv": conv, "sha256": state.hexdigest()})
                    conv, state = row["conv"], hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{row['role']}:{row['text']}".encode())
            yield pa.RecordBatch.from_pylist(out, schema)
        if state is not None:
            yield pa.RecordBatch.from_pylist([{"conv": conv, "sha256": state.hexdigest()}], schema)

    return turns.mapInArrow(hashed, "conv string, sha256 string")

"""Repair the structure of conversations by weighted interval parsing.

A well-formed conversation is an optional system turn and then pairs of a user
and an assistant turn, or nothing. Turns can be kept, given another role or
deleted, and missing turns inserted; each edit has a cost, and the cheapest
edits that give a well-formed conversation are found.

The repair grammar is in Chomsky normal form. Its symbols [p, q] stand for
turns that lead from one state of a conversation to another, and its rules are
[p, q] -> [p, r] [r, q]. A cell holds for every symbol over a span of turns the
smallest (cost, edits), with the best insertions before each turn included.
Since a symbol says where it begins and ends, every way to halve a span gives
the same cell. So spans are built bottom-up, each from its two halves, and a
long conversation is parsed in pieces by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wardhouse.sources.layers import stored

START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_COMPLETE = (START, ASSISTANT)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
_FOLLOWS = {"su", "ua", "au"}
_SPACES = " \t\n\v\f\r"
_SPAN_TURNS, _SPAN_CHARACTERS = 256, 1 << 18

Cell = list[dict[int, tuple[int, str]]]  # by first state, then by last state


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of a span from those of its two halves: the cheapest edits, the first in ASCII order on a tie.

    Edits of equal cost over the same turns never continue each other, so the
    first in order stays first whatever is added.
    """
    cell: Cell = []
    for halves in left:
        best: dict[int, tuple[int, str]] = {}
        for middle, (cost, edits) in halves.items():
            for last, (more, after) in right[middle].items():
                new = (cost + more, edits + after)
                if last not in best or new < best[last]:
                    best[last] = new
        cell.append(best)
    return cell


def _insertions() -> Cell:
    """The cheapest insertions that lead from one state to another."""
    nothing: Cell = [{s: (0, "")} for s in range(4)]
    closed = nothing
    for _ in range(4):
        one_more = [
            {s: (0, "")} | {to: (COSTS[INSERT], INSERT) for role in "ua" if (to := _NEXT.get((s, role))) is not None} for s in range(4)
        ]
        closed = combined(closed, one_more)
    return closed


INSERTIONS = _insertions()


@lru_cache
def turn_cell(initial: str, fault: str) -> Cell:
    """The cell of one turn by the initial of its role and its fault ('' for none)."""
    cell: Cell = []
    for state in range(4):
        edits = {state: (COSTS[DELETE], DELETE)}
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault else 0
            # A turn that can stay as it is takes the place of the same turn with another role.
            for edit, role in ((REROLE, "u"), (REROLE, "a"), (KEEP, initial)):
                if (to := _NEXT.get((state, role))) is not None:
                    edits[to] = (COSTS[edit] + extra, edit)
        cell.append(edits)
    return combined(INSERTIONS, cell)


def parse(cells: list[Cell]) -> Cell:
    """The cell of neighbouring spans together, built from shorter to longer spans."""
    while len(cells) > 1:
        cells = [combined(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


def text_fault(text: str) -> str:
    """'blank', 'truncated' (the last character ends no sentence) or ''."""
    last = text.rstrip(_SPACES)[-1:]
    return "blank" if not last else "" if last in ".!?" else "truncated"


def _as_rows(cell: Cell) -> list[dict]:
    return [{"first": p, "last": q, "cost": c, "edits": e} for p, ends in enumerate(cell) for q, (c, e) in ends.items()]


_CELLS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_SPANS = pa.schema([
    ("turns", _TURNS), ("cells", _CELLS), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()),
    ("initials", pa.string()), ("low", pa.int64()), ("high", pa.int64()), ("distinct_turns", pa.int64()),
])
_SPAN_COLUMNS = (
    "turns array<struct<role string, text string>>, cells array<struct<first int, last int, cost long, edits string>>, "
    "blank long, duplicate long, truncated long, illegal long, initials string, low long, high long, distinct_turns long"
)


def _span(rows: list[tuple]) -> dict:
    """One span of (turn, role, text, fault) rows."""
    initials = [role[:1] for _, role, _, _ in rows]
    faults = [fault for *_, fault in rows]
    turns = {turn for turn, *_ in rows if turn is not None}
    gone = ("blank", "duplicate")
    return {
        "turns": [{"role": role, "text": None if fault in gone else text} for _, role, text, fault in rows],
        "cells": _as_rows(parse([turn_cell(i, f) for i, f in zip(initials, faults, strict=True)])),
        "blank": faults.count("blank"), "duplicate": faults.count("duplicate"), "truncated": faults.count("truncated"),
        "illegal": sum(a + b not in _FOLLOWS for a, b in zip(initials, initials[1:])),
        "initials": (initials[0] or " ") + (initials[-1] or " "),
        "low": min(turns, default=None), "high": max(turns, default=None), "distinct_turns": len(turns),
    }


def parse_spans(turns: DataFrame, *, conversation: str = "conv_id") -> DataFrame:
    """Stored spans of up to 256 neighbouring turns of a conversation, in order of ``place``, with their cells.

    ``turns`` has the conversation's id, turn, role and text. Turns are taken by
    number, nulls first, and then by role and text. A null role or text counts
    as one space. A turn is blank without a visible character, else a duplicate
    if its role and text came before, else truncated if its last visible
    character is no full stop, exclamation or question mark.
    """
    named = turns.select(
        F.col(conversation).alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    rows = named.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("said", F.unhex(F.sha2(F.concat_ws(":", "role", "text"), 256)))
    # Only what is said at several places of a conversation needs to be looked up.
    repeated = rows.groupBy("conv_id", "said").agg(F.count("*").alias("n"), F.min(F.struct("turn")).alias("earliest")).where("n > 1").drop("n")
    marked = rows.join(repeated, ["conv_id", "said"], "left").withColumn("repeats", F.col("earliest").isNotNull() & ~F.col("turn").eqNullSafe(F.col("earliest.turn")))
    # Ranges cut a long conversation into several tasks; the text's beginning also parts turns without a number.
    ordered = marked.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions("conv_id", "turn", "role", "text")

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def expanded() -> Iterator[tuple]:
            for batch in batches:
                for conv, turn, role, text, copies, repeats in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    fault = text_fault(text)
                    yield conv, (turn, role, text, "duplicate" if repeats and fault != "blank" else fault)
                    for _ in range(copies - 1):
                        yield conv, (turn, role, text, fault if fault == "blank" else "duplicate")

        def built() -> Iterator[tuple]:
            for conv, rows in groupby(expanded(), key=lambda r: r[0]):
                part, size = [], 0
                for _, row in rows:
                    if len(part) == _SPAN_TURNS or size > _SPAN_CHARACTERS:
                        yield conv, _span(part)
                        part, size = [], 0
                    part.append(row)
                    size += len(row[2])
                yield conv, _span(part)

        for some in _in_batches(built()):
            found = pa.RecordBatch.from_pylist([s for _, s in some], _SPANS)
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in some], key_type), *found.columns], ["conv_id", *_SPANS.names])

    conv_id, key_type = _id_type(turns, conversation)
    found = ordered.select("conv_id", "turn", "role", "text", "copies", "repeats").mapInArrow(spans, f"conv_id {conv_id}, {_SPAN_COLUMNS}")
    return stored(found.withColumn("place", F.monotonically_increasing_id()), "spans")


def _id_type(df: DataFrame, column: str = "conv_id") -> tuple[str, pa.DataType]:
    """The type of a column for Spark and for Arrow."""
    kind = df.schema[column].dataType
    return kind.simpleString(), to_arrow_type(kind)


def _in_batches(rows: Iterator, most: int = 256) -> Iterator[list]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == most:
            yield part
            part = []
    if part:
        yield part


def choose_edits(spans: DataFrame) -> DataFrame:
    """(conv_id, place, state, edits, cost, illegal, shared): what to do with each span.

    The spans of a conversation are parsed together without their texts, at
    most 16 letters for a turn. ``state`` is the state before the span,
    ``illegal`` counts a wrong order of roles between it and the span before,
    ``shared`` a turn number that both have.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (r for batch in batches for r in batch.to_pylist())
        chosen = (r for _, own in groupby(found, key=lambda r: r["conv_id"]) for r in _chosen(list(own)))
        for some in _in_batches(chosen, 1024):
            yield pa.RecordBatch.from_pylist(some, schema)

    conv_id, key_type = _id_type(spans)
    schema = pa.schema([
        ("conv_id", key_type), ("place", pa.int64()), ("state", pa.int32()), ("edits", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64()), ("shared", pa.int64()),
    ])
    narrow = spans.select("conv_id", "place", "cells", "initials", "low", "high").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return narrow.mapInArrow(rows, f"conv_id {conv_id}, place long, state int, edits string, cost long, illegal long, shared long")


def _chosen(spans: list[dict]) -> Iterator[dict]:
    cells = []
    for s in spans:
        cell: Cell = [{} for _ in range(4)]
        for x in s["cells"]:
            cell[x["first"]][x["last"]] = (x["cost"], x["edits"])
        cells.append(cell)
    whole = combined(parse(cells), INSERTIONS)[START]
    _, edits = min(whole[state] for state in _COMPLETE if state in whole)
    state, at, before = START, 0, None
    for s, cell in zip(spans, cells, strict=True):
        # From one state, different edits of the same turns never begin with each other.
        last, (cost, own) = next((q, x) for q, x in cell[state].items() if edits.startswith(x[1], at))
        at += len(own)
        if s is spans[-1]:
            cost += COSTS[INSERT] * (len(edits) - at)
            own += edits[at:]
        yield {
            "conv_id": s["conv_id"], "place": s["place"], "state": state, "edits": own, "cost": cost,
            "illegal": int(before is not None and before["initials"][1] + s["initials"][0] not in _FOLLOWS),
            "shared": int(before is not None and s["low"] is not None and before["high"] == s["low"]),
        }
        state, before = last, s


def repair_report(spans: DataFrame, edits: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cost and letters of its cheapest repair.

    (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit); gaps are
    turn numbers missing between the first and the last, illegal counts
    neighbouring roles in a wrong order.
    """
    counts = ["blank", "duplicate", "truncated"]
    both = spans.select("conv_id", "place", *counts, F.col("illegal").alias("inner"), "low", "high", "distinct_turns").join(edits, ["conv_id", "place"])
    in_order = F.array_sort(F.collect_list(F.struct("place", "edits")))
    return both.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum(F.col("distinct_turns") - F.col("shared")), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in counts], F.sum(F.col("inner") + F.col("illegal")).alias("illegal"),
        F.sum("cost").alias("cost"), F.array_join(F.transform(in_order, lambda s: s.edits), "").alias("audit"),
    )


def repaired_turns(spans: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, place, turns) with the (role, text) of the repaired turns, in order of ``place``.

    Inserted turns have an empty text.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state, edits, turns = (batch.column(c).to_pylist() for c in ("state", "edits", "turns"))
            found = [edited(*x) for x in zip(state, edits, turns, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("place"), pa.array(found, _TURNS)], ["conv_id", "place", "turns"])

    both = spans.select("conv_id", "place", "turns").join(edits.select("conv_id", "place", "state", "edits"), ["conv_id", "place"])
    conv_id, _ = _id_type(spans)
    return both.mapInArrow(apply, f"conv_id {conv_id}, place long, turns array<struct<role string, text string>>")


def edited(state: int, edits: str, turns: list[dict]) -> list[dict]:
    """The turns after their edits, beginning in ``state``."""
    found, left = [], iter(turns)
    for edit in edits:
        turn = {"role": "", "text": ""} if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        if edit == KEEP:
            state = _NEXT[state, turn["role"][:1]]
        else:
            state = _NEXT.get((state, "u"), ASSISTANT)
            turn = {"role": _ROLES[state], "text": turn["text"]}
        found.append(turn)
    return found


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, digest): SHA-256 of each conversation's lines ``role:text``.

    The hash needs its input in order, so the turns of one conversation pass
    through one task, a batch at a time.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = (s for batch in batches for s in zip(batch.column("conv_id").to_pylist(), batch.column("turns"), strict=True))
        digests = ((conv, _digest(t for _, turns in own for t in turns.as_py())) for conv, own in groupby(spans, key=lambda s: s[0]))
        for some in _in_batches(digests, 1024):
            ids, found = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids, key_type), pa.array(found)], ["conv_id", "digest"])

    conv_id, key_type = _id_type(repaired)
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(rows, f"conv_id {conv_id}, digest string")


def _digest(turns: Iterator[dict]) -> str:
    whole = hashlib.sha256()
    for i, turn in enumerate(turns):
        whole.update(f"{chr(10) * bool(i)}{turn['role']}:{turn['text']}".encode())
    return whole.hexdigest()


def repair_summary(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Report and digest of every conversation of ``turns``.

    (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256). Ids of ``conversations`` (conv_id) without any turn have
    zeros, no edits and the digest of an empty text.
    """
    spans = parse_spans(turns)
    edits = stored(choose_edits(spans), "edits")
    found = repair_report(spans, edits).join(conversation_digests(repaired_turns(spans, edits)), "conv_id")
    if conversations is not None:
        found = conversations.select("conv_id").distinct().join(found, "conv_id", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest)

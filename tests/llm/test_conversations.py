"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from wardhouse.llm import conversations as C

WELL_FORMED = re.compile(r"(s?(ua)+)?\Z")
COLUMNS = "conv_id long, turn long, role string, text string, cost string"


def faults(turns):
    """(role, text, fault) in order, as the definition says."""
    seen, found = set(), []
    for _, role, text in turns:
        visible = [c for c in text if c not in " \t\n\v\f\r"]
        found.append((role, text, "blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    return found


def cheapest(turns):
    """(cost, audit, repaired turns): all edits in order of cost and letters until a well-formed conversation appears."""
    heap = [(0, "", 0, ())]
    while heap:
        cost, audit, at, out = heapq.heappop(heap)
        roles = "".join(r[:1] for r, _ in out)
        if at == len(turns) and WELL_FORMED.match(roles):
            return cost, audit, out
        if not any(WELL_FORMED.match(roles + end) for end in ("", "a", "ua")):
            continue
        if audit.count("I") < 6:
            for role in ("user", "assistant"):
                heapq.heappush(heap, (cost + 3, audit + "I", at, (*out, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, out))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, (*out, (new, text))))
    raise AssertionError("no repair")


def expected(turns):
    turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    found = faults(turns)
    cost, audit, out = cheapest(found)
    numbers = {t for t, *_ in turns if t is not None}
    roles = [r[:1] for r, *_ in found]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{f: sum(x == f for *_, x in found) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False)),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
    }


def made_up(seed: int, most: int):
    rng = random.Random(seed)
    roles = ["user", "assistant", "system", "tool", None]
    texts = ["Hello.", "Why?", "cut off", "", " \n", None, "Fine! \t", "née"]
    return [(rng.choice([None, *range(6)]), rng.choices(roles, [6, 6, 2, 1, 1])[0], rng.choices(texts, [5, 5, 3, 1, 1, 1, 3, 3])[0]) for _ in range(rng.randint(1, most))]


@pytest.mark.parametrize("span", [1, 2, 256])
def test_repairs_are_the_cheapest(spark, monkeypatch, span):
    monkeypatch.setattr(C, "_SPAN_TURNS", span)
    every = {i: made_up(i, 6) for i in range(150)}
    rows = [(i, t, r, x, "an extra column") for i, turns in every.items() for t, r, x in turns]
    ids = spark.createDataFrame([(i,) for i in [*every, 1000]], "conv_id long")
    found = {r["conv_id"]: r.asDict() for r in C.repair_summary(spark.createDataFrame(rows, COLUMNS), ids).collect()}
    empty = found.pop(1000)
    assert empty["audit"] == "" and empty["cost"] == 0 and empty["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert found.keys() == every.keys()
    for i, turns in every.items():
        assert {k: v for k, v in found[i].items() if k != "conv_id"} == expected(turns), turns


def test_a_long_conversation_is_parsed_in_pieces(spark):
    turns = [(i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000)]
    turns[1500:1502] = []
    turns.append((40, "user", "Turn 0."))
    spans = C.parse_spans(spark.createDataFrame([(7, *t, "") for t in turns], COLUMNS))
    assert spans.count() >= 12
    report = C.repair_report(spans, C.choose_edits(spans)).first()
    assert (report["gaps"], report["duplicate"], report["cost"], report["illegal"]) == (2, 1, 4, 1)
    assert sorted(report["audit"]) == ["D"] + ["K"] * 2998


def test_no_conversations(spark):
    assert C.repair_summary(spark.createDataFrame([], COLUMNS)).count() == 0

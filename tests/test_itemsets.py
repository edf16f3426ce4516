"""Most frequent item pairs against counting every pair by brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from wardhouse.operators.itemsets import top_pairs


def brute_force(rows, k):
    held = {(b, i) for b, i in rows if b is not None and i is not None}
    per_basket: dict[int, set[str]] = {}
    for b, i in held:
        per_basket.setdefault(b, set()).add(i)
    counts = Counter()
    for items in per_basket.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:k]
    return [(r + 1, a, b, n) for r, ((a, b), n) in enumerate(ranked)]


def run(spark, rows, k, **kwargs):
    df = spark.createDataFrame(rows, "basket long, item string")
    out = top_pairs(df, "basket", "item", k, **kwargs).orderBy("rank").collect()
    return [(r["rank"], r["item_a"], r["item_b"], r["baskets"]) for r in out]


def skewed_rows(seed, baskets=300, items=60):
    rng = random.Random(seed)
    weights = [1.0 / (j + 1) for j in range(items)]
    rows = []
    for b in range(baskets):
        size = rng.randint(0, 9)
        for _ in range(size):
            rows.append((b, f"i{rng.choices(range(items), weights)[0]:02d}"))
    # one basket holding most items, repeated rows, and rows with NULLs
    rows += [(9999, f"i{j:02d}") for j in range(items)] * 2
    rows += [(None, "i00"), (5, None), (None, None)]
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("first", [1, 4, 64])
def test_matches_brute_force(spark, seed, first):
    rows = skewed_rows(seed)
    assert run(spark, rows, 20, first_candidates=first) == brute_force(rows, 20)


def test_ties_at_the_cut_are_broken_by_items(spark):
    # every pair of four items once, so all six pairs tie
    rows = [(1, "d"), (1, "c"), (1, "b"), (1, "a")]
    assert run(spark, rows, 3, first_candidates=1) == [(1, "a", "b", 1), (2, "a", "c", 1), (3, "a", "d", 1)]


def test_fewer_pairs_than_wanted_and_no_pairs(spark):
    assert run(spark, [(1, "a"), (1, "b"), (2, "a")], 10) == [(1, "a", "b", 1)]
    assert run(spark, [(1, "a"), (2, "b")], 10) == []

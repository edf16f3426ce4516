"""Items that occur together: the most frequent pairs, counted exactly.

Counting every pair of items within every basket grows with the square of
the basket size and is what a naive self-join does. The most frequent pairs
do not need it: a pair is found in no more baskets than either of its items,
so once ``k`` pairs of frequent items reach a support threshold, no pair
with an item below the threshold can enter the top ``k``. Pairs are formed
only among candidate items (those at or above the threshold); the candidate
set widens geometrically (a handful of times even for a large vocabulary)
until that condition holds or every item is a candidate, so the result is
exact for any data.

Per basket, at most ``c * (c - 1) / 2`` pairs are formed for ``c`` candidate
items in it, and baskets are grouped after the (basket, item) rows have been
made distinct, so a basket's list never holds more than the candidate set.
Pair counts combine map-side before their shuffle. The distinct (basket,
item) rows are checkpointed once, so each widening reads them rather than
the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.sources.layers import checkpoint_dir

FIRST_CANDIDATES = 64
GROWTH = 4


def pair_support(held: DataFrame, basket: str, item: str) -> DataFrame:
    """Baskets holding each pair of items, from distinct (basket, item) rows.

    Returns ``item_a``, ``item_b`` (``item_a < item_b``) and ``baskets``. The
    first item of a pair becomes a row before the second does, so a row never
    holds more than the items of its basket.
    """
    lists = (
        held.groupBy(basket)
        .agg(F.array_sort(F.collect_list(item)).alias("__items"))
        .where(F.size("__items") >= 2)
    )
    firsts = lists.select("__items", F.posexplode("__items").alias("__i", "item_a"))
    later = F.slice("__items", F.col("__i") + 2, F.size("__items"))
    return firsts.select("item_a", F.explode(later).alias("item_b")).groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("baskets")
    )


def top_pairs(
    baskets: DataFrame,
    basket: str,
    item: str,
    k: int,
    first_candidates: int = FIRST_CANDIDATES,
    growth: int = GROWTH,
) -> DataFrame:
    """The ``k`` item pairs found together in the most baskets, with their rank.

    Ties are broken by ``item_a`` then ``item_b`` ascending. Returns ``rank``,
    ``item_a``, ``item_b`` and ``baskets``. Runs a small job per widening of
    the candidate set to decide whether the threshold is reached.
    """
    if k < 1 or first_candidates < 1 or growth < 2:
        raise ValueError("k and first_candidates must be positive and growth at least 2")
    checkpoint_dir(baskets.sparkSession)
    held = (
        baskets.select(basket, item)
        .where(F.col(basket).isNotNull() & F.col(item).isNotNull())
        .distinct()
        .checkpoint()
    )
    support = held.groupBy(item).agg(F.count(F.lit(1)).alias("__n"))
    items_total = None
    wanted = first_candidates
    while True:
        threshold = (
            support.orderBy(F.col("__n").desc()).limit(wanted).agg(F.min("__n").alias("t")).first()["t"]
        )
        if threshold is None:
            counted = pair_support(held, basket, item)
            break
        candidates = support.where(F.col("__n") >= threshold).select(item)
        counted = pair_support(held.join(candidates, item, "left_semi"), basket, item)
        if counted.where(F.col("baskets") >= threshold).limit(k).count() >= k:
            break
        if items_total is None:
            items_total = support.count()
        if wanted >= items_total:
            break
        wanted *= growth
    order = [F.col("baskets").desc(), F.col("item_a").asc(), F.col("item_b").asc()]
    top = counted.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "item_a", "item_b", "baskets")

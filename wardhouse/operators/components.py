"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.sources.layers import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; a component is named by its smallest node.

    Alternates two steps until the links no longer change: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours. Each
    step keeps the components and the number of links, and the links end as one
    star around the smallest node of each component. A hub is never gathered in
    one row: its minimum is a partial aggregate and its links are joined back.
    Links with a null end and links of a node to itself are ignored.
    """
    current = stored(
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct(),
        "links",
    )
    state = _fingerprint(current)
    while True:
        current = stored(_hand_down_smaller(_hand_over_larger(current)), "links")
        last, state = state, _fingerprint(current)
        if state == last:
            break
    members = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return members.unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def _hand_over_larger(links: DataFrame) -> DataFrame:
    both = links.select(F.explode(F.array(
        F.struct(F.col("hi").alias("node"), F.col("lo").alias("other")),
        F.struct(F.col("lo").alias("node"), F.col("hi").alias("other")),
    )).alias("x")).select("x.*")
    least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("hi"), F.col("m").alias("lo")).distinct()


def _hand_down_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    return (
        links.join(least, "hi")
        .select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("x"))
        .select("x.*")
        .where("hi != lo")
        .distinct()
    )

"""Mixing documents of several sources towards target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.sources.layers import stored


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, *, budget: float, most: float = 2.0) -> DataFrame:
    """(source, source_size, target): how many words to take from each source.

    ``sizes`` has source and size of every document, ``weights`` source and
    weight. Sources share ``budget`` times all words by weight, none above
    ``most`` times its own; what is left over is shared again by weight until
    none is above. The target is the smaller of ``most`` times the size and one
    common level times the weight, so only that level is searched for, by sums
    over the sources. Null is a source of its own. Empty tables give no rows.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    w = weights.select(F.col("source").alias("w_source"), "weight")
    sources = stored(totals.join(w, F.col("source").eqNullSafe(F.col("w_source"))).drop("w_source"), "sources")
    limit = F.col("source_size") * most
    words, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, last = (budget * words / weight if weight else 0.0), None
    while level != last:
        above = F.col("weight") * level > limit
        spent, weight = sources.agg(F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)), F.sum(F.when(~above, F.col("weight")))).first()
        level, last = ((budget * words - spent) / weight if weight else level), level
    return sources.select("source", "source_size", F.least(limit, F.col("weight") * level).cast("double").alias("target"))


def copies(rate: Column, key: Column, seed: int = 0) -> Column:
    """How often to take a document: the whole part of ``rate``, and once more with its fraction as probability.

    The draw depends on ``key`` and ``seed`` alone, so a rerun takes the same.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def with_rates(docs: DataFrame, targets: DataFrame, *, source_col: str = "source") -> DataFrame:
    """``docs`` joined to source_size, target and rate of their source."""
    rates = stored(
        targets.select(
            F.col("source").alias("__source"), "source_size", "target",
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0).alias("rate"),
        ),
        "rates",
    )
    return docs.join(rates, docs[source_col].eqNullSafe(rates["__source"])).drop("__source")


def mix(docs: DataFrame, targets: DataFrame, *, id_col: str = "doc_id", source_col: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` with every row repeated or left out so that each source comes near its target.

    Rows keep their columns. A source without words is taken once.
    """
    names = [F.col(f"d.`{c}`") for c in docs.columns]
    rates = with_rates(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("d"), docs[source_col].alias("source")), targets)
    times = copies(F.col("rate"), F.col(f"d.`{id_col}`"), seed)
    return rates.select("d", times.alias("times")).where("times > 0").select("d", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select(*names)

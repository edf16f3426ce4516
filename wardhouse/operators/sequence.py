"""Ordered counts within a key without sending a whole key to one task.

A window partitioned by an entity (an admission, a patient) sends every row of
that entity to one task, which fails to scale when one entity holds a large
share of the rows. These helpers split the ordering in two levels: rows are
windowed within (key, day) slices, and what precedes a slice is carried in
from a per-(key, day) aggregate that is itself windowed per key - a table of
at most one row per day of the entity, not one row per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_counts(
    points: DataFrame, key: list[str], ts: str, counted: dict[str, Column], order: list[Column]
) -> DataFrame:
    """Add a column per entry of ``counted``: the sum of its values up to and including each row.

    Rows of the same key are ordered by ``order`` (which must start with
    ``ts``; a NULL ``ts`` comes first). A condition counts 1 where it holds, a
    number counts as itself. Callers place ties so that the inequality they
    need (strict or not) comes out of the order.
    """
    rows = points.withColumns(
        {"__day": F.to_date(F.col(ts))} | {f"__w_{n}": c.cast("bigint") for n, c in counted.items()}
    )
    daily = rows.groupBy(*key, "__day").agg(*[F.sum(f"__w_{n}").alias(f"__d_{n}") for n in counted])
    past = Window.partitionBy(*key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = daily.select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(key)],
        F.col("__day").alias("__on"),
        *[F.coalesce(F.sum(f"__d_{n}").over(past), F.lit(0)).alias(f"__b_{n}") for n in counted],
    )
    within = Window.partitionBy(*key, "__day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.withColumns({f"__r_{n}": F.sum(f"__w_{n}").over(within) for n in counted})
    same_day = F.col("__day").eqNullSafe(F.col("__on"))
    for i, k in enumerate(key):
        same_day = same_day & (F.col(k) == F.col(f"__k{i}"))
    return running.join(earlier, same_day, "inner").select(
        *points.columns, *[(F.col(f"__b_{n}") + F.col(f"__r_{n}")).alias(n) for n in counted]
    )


def count_before(
    points: DataFrame, key: list[str], ts: str, counted: Column, order: list[Column], name: str
) -> DataFrame:
    """Add ``name``: how many ``counted`` rows of the key precede each row, itself included if counted."""
    return running_counts(points, key, ts, {name: counted}, order)


def neighbour(
    df: DataFrame,
    key: list[str],
    ts: str,
    order: list[Column],
    values: list[str],
    prefix: str,
    direction: str = "next",
) -> DataFrame:
    """Add ``<prefix><value>`` columns: the values of the next (or previous) row of the key.

    Rows are ordered ascending by the ``order`` expressions (which must start
    with ``ts`` and break all ties; NULLs sort first, rows with a NULL ``ts``
    before all others). The neighbour is looked up within (key, day)
    slices with ``lead``/``lag``; a row at the edge of its slice takes the
    first (or last) row of the nearest non-empty day, found with a window
    over a per-(key, day) table. No window ever holds more than one day of
    one key or one row per day of one key.
    """
    if direction not in ("next", "previous"):
        raise ValueError(f"unknown direction {direction!r}")
    day = "__nb_day"
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], *[F.col(v) for v in values])
    rows = df.withColumn(day, F.to_date(F.col(ts))).withColumn("__nb_row", packed)
    within = Window.partitionBy(*key, day).orderBy(*order)
    shift = F.lead if direction == "next" else F.lag
    rows = rows.withColumn("__nb_in", shift("__nb_row").over(within))
    edge = F.min("__nb_row") if direction == "next" else F.max("__nb_row")
    days = rows.groupBy(*key, day).agg(edge.alias("__nb_edge"))
    across = Window.partitionBy(*key).orderBy(F.col(day).asc_nulls_first())
    days = days.select(
        *[F.col(k).alias(f"__nb_k{i}") for i, k in enumerate(key)],
        F.col(day).alias("__nb_d"),
        shift("__nb_edge").over(across).alias("__nb_carry"),
    )
    cond = F.col(day).eqNullSafe(F.col("__nb_d"))
    for i, k in enumerate(key):
        cond = cond & (F.col(k) == F.col(f"__nb_k{i}"))
    joined = rows.join(days, cond, "inner")
    chosen = F.coalesce(F.col("__nb_in"), F.col("__nb_carry"))
    return joined.select(*df.columns, *[chosen.getField(v).alias(f"{prefix}{v}") for v in values])

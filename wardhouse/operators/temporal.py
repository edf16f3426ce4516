"""Interval, look-back and as-of joins expressed with built-in joins.

Spark has no native range or as-of join. A range join is an equi-join on the
entity key plus a residual time predicate, which plans as a sort-merge (or
broadcast) join with a filter; adaptive execution splits a hot key on the
large side. Where only the latest match matters, the candidate side is first
reduced to distinct (key, time) points. The as-of lookup forms no candidate
pairs at all: it carries the last known history row forward in time order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.time import at_midnight, years_before


def lookback_window(admittime: Column | str, dischtime: Column | str, years: int = 2):
    """Bounds of the measurement look-back of a stay: ``years`` before admission to discharge."""
    lo = years_before(admittime, years)
    hi = F.col(dischtime) if isinstance(dischtime, str) else dischtime
    return lo, hi


def interval_join(
    spans: DataFrame,
    points: DataFrame,
    on: Sequence[str],
    point_ts: Column,
    lo: Column,
    hi: Column,
    how: str = "inner",
) -> DataFrame:
    """Pair each span with the points of the same key whose time lies in ``[lo, hi]``.

    ``spans`` and ``points`` share only the ``on`` columns; ``lo`` and ``hi``
    refer to span columns and ``point_ts`` to a point column. Both ends are
    included. Every matching pair is returned; repeated points stay repeated.
    """
    joined = spans.join(points, list(on), "inner").where(point_ts.between(lo, hi))
    if how == "inner":
        return joined
    raise ValueError(f"unsupported interval join type {how!r}")


def latest_in_window(
    spans: DataFrame,
    points: DataFrame,
    on: Sequence[str],
    span_id: Sequence[str],
    point_time: str,
    lo: Column,
    hi: Column,
    as_timestamp=at_midnight,
) -> DataFrame:
    """For each span, the latest point time of its key within ``[lo, hi]``.

    Returns ``span_id`` columns plus ``latest_<point_time>``. Spans with no
    point in their window are left out. The last point up to ``hi`` is looked
    up without forming pairs and kept if it is not before ``lo``. Every row on
    the latest time can be recovered with an equi-join on (key, latest time).
    """
    instants = points.select(*on, point_time, as_timestamp(F.col(point_time)).alias("__at")).distinct()
    ends = spans.withColumns({"__lo": lo, "__end": hi})
    found = asof_backward(ends, instants, on, "__end", "__at", [F.col(point_time)], [point_time])
    inside = found.where(as_timestamp(F.col(point_time)) >= F.col("__lo"))
    return inside.groupBy(*span_id).agg(F.max(point_time).alias(f"latest_{point_time}"))


def asof_backward(
    events: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    event_ts: str,
    history_ts: str,
    tie_break: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """Backward as-of lookup: the latest history row at or before each event time.

    Linear in the input, with no candidate pairs: history is reduced to the
    best row per (key, instant) (``tie_break`` orders rows sharing an
    instant, larger wins), merged with the distinct event probes in time
    order (history before probes at equal times), and each probe takes the
    last history row seen so far. That running value is computed in two
    levels - within (key, day) slices, and across days from a per-(key, day)
    table carrying each day's last history row - so no window holds more
    than one day of one key or one row per day of one key. Probes with no
    history get NULL payload. The result has the event columns plus
    ``payload``. ``event_ts`` and ``history_ts`` must have the same type.
    """
    on = list(on)
    points = history.select(
        *on, F.col(history_ts).alias("__t"), F.lit(0).alias("__kind"),
        F.struct(*[F.col(p) for p in payload]).alias("__h"), F.struct(*tie_break).alias("__o"),
    )
    # Grouped together with history, so that probes are spread over as many tasks as all rows need.
    probes = events.select(*on, F.col(event_ts).alias("__t"), F.lit(1).alias("__kind"))
    merged = (
        points.unionByName(probes, allowMissingColumns=True)
        .groupBy(*on, "__t", "__kind").agg(F.max_by("__h", "__o").alias("__h"))
        .withColumn("__day", F.to_date("__t"))
    )
    in_day = Window.partitionBy(*on, "__day").orderBy("__t", "__kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged = merged.withColumn("__seen", F.last("__h", ignorenulls=True).over(in_day))
    days = merged.groupBy(*on, "__day").agg(F.max_by("__h", F.when(F.col("__kind") == 0, F.col("__t"))).alias("__last"))
    earlier = Window.partitionBy(*on).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*on, "__day", F.last("__last", ignorenulls=True).over(earlier).alias("__carry"))
    chosen = (
        merged.where(F.col("__kind") == 1)
        .join(days, [*on, "__day"], "inner")
        .select(*on, F.col("__t").alias(event_ts), F.coalesce("__seen", "__carry").alias("__h"))
    )
    out = events.join(chosen, [*on, event_ts], "left")
    return out.select(*events.columns, *[F.col(f"__h.{p}").alias(p) for p in payload])

"""Dense surrogate keys that scale.

A global ``row_number()`` runs in one partition and ``monotonically_increasing_id``
is neither dense nor stable. Instead rows are cut into ranges of the sort key
whose boundaries come from approximate quantiles (a bounded list of numbers),
each range is counted, running offsets are taken over that small table, and
keys are numbered within each range in parallel. Many ranges are found in two
steps, first over all rows and then within each of the first ranges, so no
task merges quantiles that grow with the table. Any monotone cut gives the
same numbering as a global sort, so the result does not depend on the
quantiles, on the file layout or on the partitioning of the input.

Exact copies (rows equal in every column) are first collapsed into one row
with a count, so a hot group of repeated rows costs one row in the shuffle
and is expanded again by a generator after numbering.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_BUCKET = "__key_bucket"
_COPIES = "__key_copies"
_LEAD = "__key_lead"

MIN_RANGES = 256


def common_start(df: DataFrame, name: str) -> int:
    """Number of leading UTF-8 bytes that all texts of a column share."""
    ends = df.agg(F.min(name).alias("low"), F.max(name).alias("high")).first()
    return len(os.path.commonprefix([(ends[e] or "").encode() for e in ("low", "high")]))


def sortable_number(df: DataFrame, name: str, skip: int = 0) -> Column:
    """A double that never decreases as ``name`` increases (for range cuts only).

    Times map to seconds since 1970 with their fraction (no time zone involved),
    dates to days, strings to seven UTF-8 bytes read as a big-endian number, which
    follows the code-point order Spark compares strings in. ``skip`` leaves out
    that many leading bytes, which must be the same in all strings.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        num = (c - epoch).cast("interval second").cast("decimal(20,6)")
    elif isinstance(dtype, TimestampType):
        num = F.unix_micros(c)
    elif isinstance(dtype, DateType):
        num = F.unix_date(c)
    elif isinstance(dtype, StringType):
        hexed = F.rpad(F.substring(F.hex(F.encode(c, "UTF-8")), 1 + 2 * skip, 14), 14, "0")
        num = F.conv(hexed, 16, 10).cast("bigint")
    elif isinstance(dtype, (IntegralType, DoubleType, FloatType, DecimalType)):
        num = c
    else:
        raise TypeError(f"cannot range-cut a {dtype.simpleString()} key")
    return F.coalesce(num.cast("double"), F.lit(float("-inf")))


def surrogate_key(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    *,
    buckets: int | None = None,
    rows_per_range: int = 1_000_000,
    relative_error: float = 1e-3,
    copies: bool = False,
    start: int = 1,
) -> DataFrame:
    """Add ``name``: dense keys ``start, start + 1, ...`` in ascending ``order``.

    ``order`` lists sort columns; nulls sort first. Rows tied on ``order`` are
    ordered by their remaining columns, so the numbering is deterministic.
    With ``copies=True`` exact duplicate rows are counted once in the shuffle
    and each copy still receives its own key.

    Unless ``buckets`` fixes it, the number of ranges grows with the input: one
    for each ``rows_per_range`` rows, at least ``MIN_RANGES``. Only the range
    boundaries are brought to the driver; the per-range counts are a table of
    one row per range, broadcast back by that proven size.
    """
    order = list(order)
    data_cols = df.columns
    rest = [c for c in data_cols if c not in order]
    sort_cols = [F.col(c).asc_nulls_first() for c in order + rest]

    if copies:
        base = df.groupBy(*data_cols).agg(F.count(F.lit(1)).alias(_COPIES))
    else:
        base = df.withColumn(_COPIES, F.lit(1).cast("bigint"))

    # A fixed number of ranges is for few keys, which need no even cuts.
    skip = common_start(df, order[0]) if buckets is None and isinstance(df.schema[order[0]].dataType, StringType) else 0
    base = base.withColumn(_LEAD, sortable_number(df, order[0], skip))
    base = _in_ranges(base, _range_cuts(base, buckets, rows_per_range, relative_error)).drop(_LEAD)

    sizes = base.groupBy(_BUCKET).agg(F.sum(_COPIES).alias("__n"))
    offsets = sizes.select(
        _BUCKET,
        (
            F.coalesce(
                F.sum("__n").over(
                    Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
            + F.lit(start - 1)
        ).alias("__offset"),
    )
    within = Window.partitionBy(_BUCKET).orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = (
        base.withColumn("__last", F.sum(_COPIES).over(within))
        .join(F.broadcast(offsets), _BUCKET)
        .withColumn("__last", F.col("__last") + F.col("__offset"))
    )
    if copies:
        keyed = numbered.withColumn(
            name,
            F.explode(F.sequence(F.col("__last") - F.col(_COPIES) + 1, F.col("__last"))),
        )
    else:
        keyed = numbered.withColumn(name, F.col("__last"))
    return keyed.select(F.col(name).cast("bigint").alias(name), *data_cols)


def _in_ranges(df: DataFrame, cuts: list[float]) -> DataFrame:
    """Add the number of the range that each row falls into."""
    if not cuts:
        return df.withColumn(_BUCKET, F.lit(0))
    cut = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol=_LEAD, outputCol=_BUCKET)
    return cut.transform(df).withColumn(_BUCKET, F.col(_BUCKET).cast("int"))


def _range_cuts(df: DataFrame, buckets: int | None, rows_per_range: int, relative_error: float) -> list[float]:
    """Strictly increasing cuts from approximate quantiles.

    Beyond ``MIN_RANGES`` ranges each first range is cut again by quantiles of
    its own rows. Each quantile summary then has the size that a range's share
    of the cuts needs, and the summaries of different ranges merge in parallel.
    """

    def quantiles(rows: DataFrame, ranges: int, *within: str) -> list:
        probs = [i / ranges for i in range(1, ranges)]
        accuracy = max(10 * ranges, int(1 / relative_error))
        return rows.groupBy(*within).agg(F.percentile_approx(_LEAD, probs, accuracy).alias("q"), F.count(F.lit(1)).alias("n")).collect()

    def distinct(found: list) -> list[float]:
        return sorted({float(v) for r in found for v in r["q"] or [] if v is not None and abs(v) != float("inf")})

    if buckets is not None and buckets <= 1:
        return []
    first = quantiles(df, buckets or MIN_RANGES)
    cuts = distinct(first)
    more = -(-first[0]["n"] // (rows_per_range * MIN_RANGES))
    if buckets is None and more > 1:
        cuts = sorted({*cuts, *distinct(quantiles(_in_ranges(df, cuts), more, _BUCKET))})
    return cuts

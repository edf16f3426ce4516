"""Wall-clock time expressions.

All clinical times are ``timestamp_ntz``: wall-clock values with no zone. The
expressions here use only interval arithmetic and ``make_ym_interval`` so that
they never depend on the session time zone (``timestamp_diff`` and
``date_format`` do, and would shift values inside a daylight-saving gap).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rebased calendar compresses each block of 25 source years onto one year:
# rebased year = floor(year / 25) + 1927, so 2150-2174 become 2013.
REBASE_BLOCK_YEARS = 25
REBASE_YEAR_OFFSET = 1927


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def at_midnight(date_col: Column | str) -> Column:
    """A ``date`` as the ``timestamp_ntz`` of its midnight."""
    return F.to_timestamp_ntz(_col(date_col).cast("string"))


def fold_leap_day(ts: Column | str) -> Column:
    """Move February 29 back one day, keeping the time of day."""
    t = _col(ts)
    leap = (F.month(t) == 2) & (F.dayofmonth(t) == 29)
    return F.when(leap, t - F.expr("INTERVAL 1 DAY")).otherwise(t)


def rebase(
    ts: Column | str,
    block_years: int = REBASE_BLOCK_YEARS,
    year_offset: int = REBASE_YEAR_OFFSET,
) -> Column:
    """Rebase a wall-clock time onto the compressed calendar.

    February 29 is folded first, then the year is replaced by
    ``floor(year / block_years) + year_offset``; month, day and time (to the
    microsecond) are kept. Because the folded value is never February 29,
    shifting by whole years can never clamp a day. NULL stays NULL.
    """
    corrected = fold_leap_day(ts)
    year = F.year(corrected)
    new_year = F.floor(year / F.lit(block_years)).cast("int") + F.lit(year_offset)
    return corrected + F.make_ym_interval(new_year - year, F.lit(0))


def years_before(ts: Column | str, years: int) -> Column:
    """``ts`` minus whole calendar years; February 29 clamps to February 28."""
    return _col(ts) - F.make_ym_interval(F.lit(years), F.lit(0))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (bigint)."""
    return (_col(end) - _col(start)).cast("interval minute").cast("bigint")


def _seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact seconds from ``start`` to ``end`` as a decimal, microseconds kept."""
    delta = _col(end) - _col(start)
    return (
        F.extract(F.lit("DAY"), delta).cast("decimal(20,6)") * 86400
        + F.extract(F.lit("HOUR"), delta).cast("decimal(20,6)") * 3600
        + F.extract(F.lit("MINUTE"), delta).cast("decimal(20,6)") * 60
        + F.extract(F.lit("SECOND"), delta).cast("decimal(20,6)")
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end`` (double, may be negative)."""
    return (_seconds_between(start, end) / 3600).cast("double")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end`` (double, may be negative)."""
    return (_seconds_between(start, end) / 86400).cast("double")

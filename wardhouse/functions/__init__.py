"""Column expressions used across the warehouse."""

from wardhouse.functions.text import fold_text
from wardhouse.functions.time import (
    REBASE_BLOCK_YEARS,
    REBASE_YEAR_OFFSET,
    at_midnight,
    fold_leap_day,
    hours_between,
    minutes_between,
    rebase,
    years_before,
)

__all__ = [
    "REBASE_BLOCK_YEARS",
    "REBASE_YEAR_OFFSET",
    "at_midnight",
    "fold_leap_day",
    "fold_text",
    "hours_between",
    "minutes_between",
    "rebase",
    "years_before",
]

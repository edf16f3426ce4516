"""Conforming frames to a declared schema and stamping audit columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.sources.schemas import columns


def conform(df: DataFrame, ddl: str, defaults: dict[str, Column] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    Columns absent from ``df`` take their value from ``defaults`` or are NULL
    of the declared type. Columns in ``keep`` follow if ``df`` has them; other
    columns of ``df`` are dropped. Casts use the
    session's ANSI semantics, so a value that does not fit fails the job.
    """
    defaults = defaults or {}
    present = set(df.columns)
    out = []
    for name, type_ in columns(ddl):
        if name in present:
            expr = F.col(name)
        elif name in defaults:
            expr = defaults[name]
        else:
            expr = F.lit(None)
        out.append(expr.cast(type_).alias(name))
    return df.select(*out, *[c for c in keep if c in present])

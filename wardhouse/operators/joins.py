"""Broadcasts that are checked for size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables whose rows take at most this many bytes as text are sent to every task.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` marked for broadcast only if its rows take at most ``max_bytes``.

    Meant for stored tables, since their rows are read once to measure them.
    Past the limit the frame is returned unchanged and the join is planned as
    a shuffle join. Frames that are still being computed need no hint:
    adaptive execution broadcasts a side that turns out small.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df

"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_text(c: Column | str) -> Column:
    """Case-blind, trailing-space-blind form of a text value.

    Unicode lower case with trailing U+0020 spaces removed. Leading spaces and
    other white space are kept, so ``'Medicine '`` and ``'MEDICINE'`` fold to
    the same value while ``' Medicine'`` does not.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.rtrim(F.lower(col))

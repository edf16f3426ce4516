"""Reusable DataFrame operators for dimensional modelling."""

from wardhouse.operators.conform import conform
from wardhouse.operators.joins import BROADCAST_BYTE_LIMIT, broadcast_if_small
from wardhouse.operators.keys import surrogate_key
from wardhouse.operators.temporal import (
    asof_backward,
    interval_join,
    latest_in_window,
    lookback_window,
)

__all__ = [
    "BROADCAST_BYTE_LIMIT",
    "asof_backward",
    "broadcast_if_small",
    "conform",
    "interval_join",
    "latest_in_window",
    "lookback_window",
    "surrogate_key",
]

"""Broadcast hints behind a check of the table's size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 1_000_000
"""Tables of narrow rows are broadcast up to this length."""


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has few rows; else Spark picks the join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df

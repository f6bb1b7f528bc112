"""Joins with tables whose size is checked before they are sent to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


def small(stored: DataFrame) -> DataFrame:
    """A stored table of short rows, marked for broadcast if its count is small; else it joins by shuffle."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored

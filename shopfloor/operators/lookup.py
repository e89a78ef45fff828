"""Joins to small lookup tables.

A lookup is broadcast only after its size is checked: counting at most
``max_rows + 1`` rows is a bounded probe, and a lookup that turns out larger
falls back to an ordinary shuffled join that Spark (and AQE) plans by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound for broadcasting a lookup (rows). Lookups here are a few dozen rows.
MAX_BROADCAST_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else ``df``."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df

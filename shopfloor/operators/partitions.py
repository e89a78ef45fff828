"""How many partitions a shuffle needs.

Adaptive execution sizes partitions by their compressed bytes. Repetitive rows compress so well that one task would get many
millions of them, and its sorts and aggregations the memory to match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_A_PARTITION = 200_000


def partitions_for(*tables: DataFrame, rows: int = ROWS_A_PARTITION) -> int:
    """Partitions for shuffling ``tables`` together, so that a task gets about ``rows`` rows of the largest.

    The tables should be stored ones, which Spark counts without reading their columns.
    """
    return max(1, -(-max(table.count() for table in tables) // rows))

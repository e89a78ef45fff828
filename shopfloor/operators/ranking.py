"""Top-k reports and list rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank_no") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must be a total order), numbered 1..k.

    ``orderBy().limit()`` plans as a single TakeOrderedAndProject: each partition
    keeps its own k best rows and only those reach the final task, so nothing
    large is sorted. The numbering window then runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sorted_multiset_text(name_col: str, count_col: str, sep: str = ", ") -> Column:
    """Aggregate rendering ``name`` repeated ``count`` times, in binary order, joined by ``sep``.

    The aggregation buffer holds one (name, count) pair per distinct name, so its
    size is bounded by the number of names, not by the number of units; the units
    are only spelled out in the final string.
    """
    pairs = F.array_sort(F.collect_list(F.struct(F.col(name_col).alias("n"),
                                                 F.col(count_col).cast("int").alias("c"))))
    return F.array_join(F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["n"], p["c"]))), sep)


def repeat_rows(count_col: str) -> Column:
    """Generator giving ``count`` copies of a row (use in ``select`` and drop the result)."""
    return F.explode(F.array_repeat(F.lit(1), F.col(count_col).cast("int")))

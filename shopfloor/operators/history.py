"""Change logs: each row starts a state that lasts until the customer's next row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_history(log: DataFrame, key: str = "customer_id",
                    order: tuple[str, ...] = ("start_date", "plan_id")) -> DataFrame:
    """Distinct log rows with their position and neighbours per ``key``.

    Adds ``seq`` (1..n in ``order``), ``prev_<c>`` and ``next_<c>`` for every order
    column. Copies are removed first with map-side partial aggregation, so even a
    huge group of identical rows collapses before any shuffle; the window then
    shuffles the distinct history by ``key``. A key's distinct rows are its own
    change history (bounded by plans x days), however large the log grows.
    """
    rows = log.select(key, *order).distinct()
    w = Window.partitionBy(key).orderBy(*order)
    out = rows.withColumn("seq", F.row_number().over(w))
    for c in order:
        out = (out.withColumn(f"prev_{c}", F.lag(c).over(w))
                  .withColumn(f"next_{c}", F.lead(c).over(w)))
    return out


def latest_by(df: DataFrame, key: str, order: list[str], value_cols: list[str]) -> DataFrame:
    """Per ``key``, the values of the greatest row by ``order`` (one aggregate, no window)."""
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in value_cols]))
    agg = df.groupBy(key).agg(best.alias("_best"))
    return agg.select(key, *[F.col("_best")[f"_v_{c}"].alias(c) for c in value_cols])

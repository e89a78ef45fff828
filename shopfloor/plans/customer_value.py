"""How much each loyalty customer is going to spend.

The forecast is a customer's mean spend per period over the latest periods. How many periods to look back is decided by a backtest:
each candidate forecasts the latest known period from those before it, and the one with the smallest sum of
absolute errors wins. Purchases are reduced to one row per customer and period first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.lookup import checked_broadcast

# Periods behind a mean; where the purchases don't reach back as far, all whole periods they cover.
SPANS = (1, 2, 4, 8, 16, 32)


def customer_value_forecast(purchases: DataFrame, menu: DataFrame, as_of: dt.date | str = dt.date(2023, 10, 2),
                            days: int = 90) -> DataFrame:
    """Expected spend in the ``days`` days after ``as_of`` of every customer who bought anything until then.

    Later purchases have no influence. Units without a known price count as 0.
    """
    day = F.lit(str(as_of)).cast("date")
    known = purchases.filter(F.col("order_date") <= day)
    period = F.floor(F.datediff(day, "order_date") / days).cast("int")  # 0 is the latest
    prices = checked_broadcast(menu.select("product_id", "price"))
    spent = known.join(prices, "product_id", "left").groupBy("customer_id", period.alias("period")) \
        .agg(F.coalesce(F.sum("price"), F.lit(0)).alias("spent"))
    covered = F.floor((F.datediff(day, known.agg(F.min("order_date")).scalar()) + 1) / days)

    def mean_spend(first: int, span: int):
        """Mean spend per period over ``span`` periods from ``first`` on."""
        periods = F.greatest(F.least(covered - first, F.lit(span)), F.lit(1))
        inside = (F.col("period") >= first) & (F.col("period") < first + periods)
        return F.coalesce(F.sum(F.when(inside, F.col("spent"))), F.lit(0)) / periods

    customers = spent.groupBy("customer_id").agg(
        F.array(*[mean_spend(0, span) for span in SPANS]).alias("forecasts"),
        F.array(*[mean_spend(1, span) for span in SPANS]).alias("backtests"),
        mean_spend(0, 1).alias("latest"), F.max("period").alias("oldest"))
    errors = customers.filter("oldest > 0").agg(*[
        F.sum(F.abs(F.col("backtests")[i] - F.col("latest"))).alias(f"error_{i}") for i in range(len(SPANS))])
    # Equal errors go to the longer span, whose mean is the steadier one.
    ranked = F.array(*[F.struct(F.col(f"error_{i}").alias("error"), F.lit(-i).alias("minus_i")) for i in range(len(SPANS))])
    best = errors.select((-F.array_min(ranked)["minus_i"]).alias("i")).scalar()
    return customers.select("customer_id", F.greatest(F.get("forecasts", best), F.lit(0.0)).alias("expected_spend"))

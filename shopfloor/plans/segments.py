"""Customer segments by recency, frequency and spend.

Each measure is scored by the exact share of all customers who do worse. No customer is ranked in one big
sorted partition: customers are counted per value, the counts are added up block by block, and only the few values at
which a score begins (at most five a measure) are then compared with every customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.lookup import checked_broadcast

SCORES = 5
# Neighbouring values whose counts one task adds up; the totals of these blocks are few and added up first.
BLOCK = 1024


def customer_measures(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Per customer: latest purchase date, number of purchase dates and money spent.

    Days come first, so that a customer with a large share of all purchases is spread over as many groups.
    """
    prices = checked_broadcast(menu.select("product_id", "price"))
    days = purchases.join(prices, "product_id", "left").groupBy("customer_id", "order_date") \
        .agg(F.sum("price").alias("spent"))
    return days.groupBy("customer_id").agg(
        F.max("order_date").alias("latest"), F.count(F.lit(1)).alias("visits"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("long").alias("spent"))


def score_starts(values: DataFrame, scores: int = SCORES) -> DataFrame:
    """Per ``measure``, the smallest ``value`` of each score from 1 to ``scores`` that any row gets.

    ``values`` has the columns ``measure`` and ``value`` (a long, higher is better). A row's score is
    1 + floor(scores * rows with a smaller value / all rows), so equal values share a score.
    """
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("block", F.floor(F.col("value") / BLOCK))
    blocks = counts.groupBy("measure", "block").agg(F.sum("n").alias("in_block"))
    of_measure = Window.partitionBy("measure")
    before = of_measure.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.select("measure", "block", F.coalesce(F.sum("in_block").over(before), F.lit(0)).alias("before"),
                           F.sum("in_block").over(of_measure).alias("rows"))
    within = Window.partitionBy("measure", "block").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    worse = F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0))
    score = (F.floor(worse * scores / F.col("rows")) + 1).cast("int")
    return counts.join(totals, ["measure", "block"]).select("measure", "value", score.alias("score")) \
        .groupBy("measure", "score").agg(F.min("value").alias("value"))


def customer_segments(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every customer with recency, visits and spend, their scores from 1 to 5 and the segment these spell."""
    last_day = purchases.agg(F.max("order_date")).scalar()
    customers = customer_measures(purchases, menu).select(
        "customer_id", F.datediff(last_day, "latest").alias("recency_days"), "visits", "spent")
    merits = {"recency": -F.col("recency_days").cast("long"), "visits": F.col("visits"), "spent": F.col("spent")}
    values = customers.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), merit.alias("value")) for name, merit in merits.items()])).alias("v")).select("v.*")
    starts = score_starts(values).agg(F.collect_list(F.struct("measure", "score", "value"))).scalar()

    def score(measure: str, merit: Column) -> Column:
        reached = F.filter("_starts", lambda s: (s["measure"] == measure) & (s["value"] <= merit))
        return F.array_max(F.transform(reached, lambda s: s["score"]))

    scored = customers.withColumn("_starts", starts).select(
        "customer_id", "recency_days", "visits", "spent",
        *[score(name, merit).alias(f"{name}_score") for name, merit in merits.items()])
    return scored.withColumn("segment", F.concat("recency_score", "visits_score", "spent_score"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CUSTOMER_SEGMENTS_SQL = """
WITH c AS (
  SELECT customer_id, date_diff('day', max(order_date), (SELECT max(order_date) FROM purchases)) AS recency_days,
         count(DISTINCT order_date) AS visits, coalesce(sum(price), 0)::BIGINT AS spent
  FROM purchases LEFT JOIN menu USING (product_id) GROUP BY 1),
s AS (
  SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
         (1 + 5 * (rank() OVER (ORDER BY visits) - 1) // count(*) OVER ())::INTEGER AS visits_score,
         (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INTEGER AS spent_score
  FROM c)
SELECT customer_id, recency_days, visits, spent, recency_score, visits_score, spent_score,
       concat(recency_score, visits_score, spent_score) AS segment
FROM s
"""

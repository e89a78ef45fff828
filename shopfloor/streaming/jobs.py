"""Streaming queries over the raw feeds.

Every stream appends typed rows of its feed to a Parquet table with Spark's own file sink, which commits each row exactly
once across failures and restarts. The keyed tables (current dispatches, points, hourly volumes, plans, order status) are plain
aggregations of these rows: neither the order of arrival nor how late a row comes can change them, and no stream
keeps state. With ``available_now`` a query takes what has arrived and stops (the scheduled form); otherwise it keeps
running on a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopfloor.functions import cleaning as C
from shopfloor.operators.lookup import checked_broadcast
from shopfloor.plans.delivery import DISPATCH_COLUMNS, dispatch_rows
from shopfloor.plans.loyalty import menu_lookup


def append_rows(rows: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                interval: str = "1 minute") -> StreamingQuery:
    """Append the rows of a stream to the Parquet table at ``table``, each exactly once.

    The file sink commits each micro-batch in its metadata log together with the checkpointed offsets, so a
    replayed batch never adds rows twice and readers of the folder never see a half-written batch.
    """
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", table).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


# ---------------------------------------------------------------- rows to append, and the tables made of them

def typed_dispatches(runner_orders: DataFrame) -> DataFrame:
    """Dispatch rows of the feed with parsed measures, re-sent copies included."""
    return dispatch_rows(runner_orders).select(*DISPATCH_COLUMNS)


def current_dispatches(rows: DataFrame) -> DataFrame:
    """One row per order; copies are equal, so any of them stands for all."""
    values = [c for c in DISPATCH_COLUMNS if c != "order_id"]
    return rows.groupBy("order_id").agg(F.max(F.struct(*values)).alias("row")).select("order_id", "row.*")


def unit_points(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Customer and points of every unit with a known, priced product (stream joined to the static menu)."""
    lookup = menu_lookup(menu).filter(F.col("points_per_unit").isNotNull()).select("product_id", "points_per_unit")
    return purchases.join(lookup, "product_id").select("customer_id", "points_per_unit")


def points_by_customer(rows: DataFrame) -> DataFrame:
    """Points per customer over all units so far."""
    return rows.groupBy("customer_id").agg(F.sum("points_per_unit").cast("long").alias("total_points"))


def volume_by_hour(rows: DataFrame) -> DataFrame:
    """Lines and distinct orders per clock hour; late lines count in their own hour."""
    timed = rows.filter(F.col("order_time").isNotNull())
    return timed.groupBy(F.date_trunc("hour", "order_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("units"), F.count_distinct("order_id").alias("orders"))


def latest_plans(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Each customer's plan by their latest row (start_date, plan_id), with its name."""
    latest = rows.groupBy("customer_id").agg(F.max(F.struct("start_date", "plan_id")).alias("latest")) \
        .select("customer_id", "latest.plan_id", F.col("latest.start_date").alias("since"))
    names = checked_broadcast(plans.select("plan_id", "plan_name"))
    return latest.join(names, "plan_id", "left").select("customer_id", "plan_id", "plan_name", "since")


def order_events(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Order lines and dispatch rows of both feeds in one stream: lines have ``ordered_at``, dispatches ``dispatch``."""
    lines = customer_orders.select("order_id", F.lit(1).alias("units"), F.col("order_time").alias("ordered_at"))
    dispatch = F.struct("runner_id", C.pickup_time("pickup_time").alias("picked_up_at"),
                        C.is_delivered("cancellation").alias("delivered"))
    dispatches = runner_orders.select("order_id", F.lit(0).alias("units"), dispatch.alias("dispatch"))
    return lines.unionByName(dispatches, allowMissingColumns=True)


def order_status(events: DataFrame) -> DataFrame:
    """One row per order seen in either feed: its size, courier, times and whether it waits, went out or was cancelled.

    Both feeds were appended to one table, so one aggregation on the order brings them together, whichever came first.
    """
    orders = events.groupBy("order_id").agg(
        F.sum("units").cast("long").alias("units"), F.min("ordered_at").alias("ordered_at"), F.max("dispatch").alias("dispatch"))
    status = F.when(F.col("dispatch").isNull(), "waiting").when(F.col("dispatch.delivered"), "delivered").otherwise("cancelled")
    wait = F.timestamp_diff("SECOND", F.col("ordered_at"), F.col("picked_up_at"))
    return orders.select("order_id", status.alias("status"), "units", "ordered_at", "dispatch.runner_id", "dispatch.picked_up_at") \
        .withColumn("wait_seconds", wait)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The maintained tables, once the whole feed has been processed, equal these batch results.

HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', order_time) AS window_start, count(*) AS units, count(DISTINCT order_id) AS orders
FROM customer_orders GROUP BY 1
"""

CURRENT_PLAN_SQL = """
SELECT c.customer_id, c.plan_id, p.plan_name, c.start_date AS since
FROM (SELECT customer_id, plan_id, start_date,
             row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn
      FROM subscriptions) c
LEFT JOIN plans p ON c.plan_id = p.plan_id
WHERE c.rn = 1
"""

ORDER_STATUS_SQL = """
WITH l AS (SELECT order_id, count(*) AS units, min(order_time) AS ordered_at FROM customer_orders GROUP BY 1),
d AS (SELECT DISTINCT order_id, runner_id, coalesce(cancellation, '') IN ('', 'null') AS delivered,
             TRY_STRPTIME(nullif(nullif(pickup_time, ''), 'null'), '%Y-%m-%d %H:%M:%S') AS picked_up_at
      FROM runner_orders)
SELECT order_id, CASE WHEN delivered IS NULL THEN 'waiting' WHEN delivered THEN 'delivered' ELSE 'cancelled' END AS status,
       coalesce(units, 0) AS units, ordered_at, runner_id, picked_up_at, date_diff('second', ordered_at, picked_up_at) AS wait_seconds
FROM l FULL JOIN d USING (order_id)
"""

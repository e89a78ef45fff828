"""How many orders the kitchen and the couriers have in hand at once.

Every order adds one when it arrives at a place and takes one away when it leaves. Changes are added up per moment
and then within each clock hour, so no task ever sorts the whole feed; only one row per place and hour, as few as the calendar
has, is added up over all time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.plans.delivery import dispatch_facts

KITCHEN, ROAD = "kitchen", "road"


def order_spans(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """When each delivered order was at a ``place``: from ``arrived`` until just before ``left``.

    An order is in the kitchen from its earliest line until the pickup, and on the road for the delivery minutes after it.
    Spans that lack an end, or don't end after they start, are left out.
    """
    ordered = customer_orders.groupBy("order_id").agg(F.min("order_time").alias("ordered"))
    sent = dispatch_facts(runner_orders).filter(F.col("delivered") & F.col("pickup_time").isNotNull()) \
        .select("order_id", "pickup_time", (F.col("pickup_time") + F.make_dt_interval(mins="duration_min")).alias("dropped_off"))
    spans = F.array(F.struct(F.lit(KITCHEN).alias("place"), F.col("ordered").alias("arrived"), F.col("pickup_time").alias("left")),
                    F.struct(F.lit(ROAD).alias("place"), F.col("pickup_time").alias("arrived"), F.col("dropped_off").alias("left")))
    return sent.join(ordered, "order_id", "left").select(F.explode(spans).alias("s")).select("s.*") \
        .filter(F.col("left") > F.col("arrived"))


def hourly_peaks(spans: DataFrame) -> DataFrame:
    """Per ``place`` and ``hour_start``, the largest number of ``spans`` (see ``order_spans``) that hold at one moment.

    Hours without any are left out; hours in which nothing changes keep what the hour before left.
    """
    changes = F.array(F.struct(F.col("arrived").alias("moment"), F.lit(1).alias("change")),
                      F.struct(F.col("left").alias("moment"), F.lit(-1).alias("change")))
    moments = spans.select("place", F.explode(changes).alias("c")).groupBy("place", "c.moment").agg(F.sum("c.change").alias("change")) \
        .withColumn("hour_start", F.date_trunc("hour", "moment"))
    in_hour = Window.partitionBy("place", "hour_start").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    hours = moments.withColumn("level", F.sum("change").over(in_hour)).groupBy("place", "hour_start").agg(
        F.sum("change").alias("change"), F.max("level").alias("rise"), F.min("moment").alias("first"))
    # What an hour takes over counts in it only if nothing changes at its very first moment.
    rise = F.when(F.col("first") > F.col("hour_start"), F.greatest("rise", F.lit(0))).otherwise(F.col("rise"))
    by_hour = Window.partitionBy("place").orderBy("hour_start")
    after = F.sum("change").over(by_hour.rowsBetween(Window.unboundedPreceding, 0))
    levels = hours.select("place", "hour_start", rise.alias("rise"), "change", after.alias("after"),
                          F.lead("hour_start").over(by_hour).alias("next"))
    hour = F.expr("INTERVAL 1 HOUR")
    quiet = F.when((F.col("after") > 0) & (F.col("next") > F.col("hour_start") + hour),
                   F.sequence(F.col("hour_start") + hour, F.col("next") - hour, hour))
    busy = F.struct("hour_start", (F.col("after") - F.col("change") + F.col("rise")).alias("peak"))
    carried = F.transform(F.coalesce(quiet, F.array().cast("array<timestamp>")),
                          lambda h: F.struct(h.alias("hour_start"), F.col("after").alias("peak")))
    return levels.select("place", F.explode(F.concat(F.array(busy), carried)).alias("h")).select("place", "h.*").filter("peak > 0")


def peak_workload(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per clock hour, the most orders in the kitchen and on the road at any one moment."""
    peaks = hourly_peaks(order_spans(customer_orders, runner_orders))

    def peak(place: str):
        return F.coalesce(F.max(F.when(F.col("place") == place, F.col("peak"))), F.lit(0)).cast("long")

    return peaks.groupBy("hour_start").agg(peak(KITCHEN).alias("kitchen_peak"), peak(ROAD).alias("road_peak"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PEAK_WORKLOAD_SQL = """
WITH sent AS (
  SELECT DISTINCT order_id, TRY_STRPTIME(pickup_time, '%Y-%m-%d %H:%M:%S') AS pickup,
         TRY_CAST(trim(split_part(duration, 'min', 1)) AS INTEGER) AS minutes
  FROM runner_orders WHERE coalesce(cancellation, '') IN ('', 'null')),
spans AS (
  SELECT 'kitchen' AS place, min(order_time) AS a, any_value(pickup) AS z FROM sent JOIN customer_orders USING (order_id) GROUP BY order_id
  UNION ALL SELECT 'road', pickup, pickup + to_minutes(minutes) FROM sent),
kept AS (SELECT * FROM spans WHERE z > a),
hours AS (SELECT unnest(generate_series(date_trunc('hour', min(a)), max(z), INTERVAL 1 HOUR)) AS t FROM kept),
changes AS (
  SELECT place, a AS t, 1 AS n FROM kept UNION ALL SELECT place, z, -1 FROM kept
  UNION ALL SELECT place, t, 0 FROM hours, (VALUES ('kitchen'), ('road')) p(place)),
levels AS (SELECT place, t, sum(sum(n)) OVER (PARTITION BY place ORDER BY t) AS level FROM changes GROUP BY place, t)
SELECT date_trunc('hour', t)::TIMESTAMP AS hour_start, max(level) FILTER (place = 'kitchen')::BIGINT AS kitchen_peak,
       max(level) FILTER (place = 'road')::BIGINT AS road_peak
FROM levels GROUP BY 1 HAVING max(level) > 0
"""

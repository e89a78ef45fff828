"""Checks of the raw delivery feeds, before anything is built from them.

Every check is a condition on a stored row, copies included. ``failed_rows`` keeps the rows that fail any check together
with the names of these checks; the feeds themselves stay as they are. Feeds meet each other on keys that are reduced to one row first,
so no join multiplies rows, and small lookups of products and components arrive as one array.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import cleaning as C
from shopfloor.operators.lookup import checked_broadcast
from shopfloor.operators.partitions import partitions_for

CHECKS = {
    "customer_orders": ("unknown product", "unreadable modifier", "unknown component", "no dispatch"),
    "runner_orders": ("unreadable pickup_time", "unreadable distance", "unreadable duration", "no order", "unknown courier"),
    "runner_ratings": ("invalid rating", "not delivered", "other courier"),
}


def _with_known(feed: DataFrame, key: str, known: DataFrame, flag: str, small: bool = False) -> DataFrame:
    """``feed`` with ``flag`` true where ``key`` is in ``known`` and NULL elsewhere."""
    if small:
        return feed.join(checked_broadcast(known.select(key).distinct().withColumn(flag, F.lit(True))), key, "left")
    parts = partitions_for(feed, known)
    keys = known.select(key).repartition(parts, key).distinct().withColumn(flag, F.lit(True))
    return feed.repartition(parts, key).join(keys, key, "left")


def _failing(feed: DataFrame, checks: dict[str, Column], columns: list[str]) -> DataFrame:
    failed = F.filter(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks.items()]), lambda name: name.isNotNull())
    return feed.withColumn("failed_checks", failed).filter(F.size("failed_checks") > 0).select(*columns, "failed_checks")


def faulty_order_lines(customer_orders: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame,
                       pizza_toppings: DataFrame) -> DataFrame:
    """Order lines with an unknown product or component, an unreadable modifier or no dispatch."""
    def pieces(column: str) -> Column:
        texts = F.split(C.blank_to_null(column), ",")
        return F.coalesce(F.transform(texts, lambda piece: F.trim(piece).try_cast("int")), F.array().cast("array<int>"))

    known = pizza_toppings.agg(F.collect_set("topping_id")).scalar()
    feed = _with_known(customer_orders, "order_id", runner_orders, "_dispatch")
    feed = _with_known(feed, "pizza_id", pizza_names, "_product", small=True) \
        .withColumn("_ids", F.concat(pieces("exclusions"), pieces("extras"))).withColumn("_known", known)
    return _failing(feed, {
        "unknown product": F.col("_product").isNull(),
        "unreadable modifier": F.exists("_ids", lambda i: i.isNull()),
        "unknown component": F.size(F.array_except(F.array_compact("_ids"), "_known")) > 0,
        "no dispatch": F.col("_dispatch").isNull()}, customer_orders.columns)


def faulty_dispatches(runner_orders: DataFrame, customer_orders: DataFrame, runners: DataFrame) -> DataFrame:
    """Dispatch rows with an unreadable text, no order or an unknown courier."""
    feed = _with_known(_with_known(runner_orders, "order_id", customer_orders, "_order"), "runner_id", runners, "_courier", small=True)
    readers = {"pickup_time": C.pickup_time, "distance": C.distance_km, "duration": C.duration_min}
    checks = {f"unreadable {name}": C.blank_to_null(name).isNotNull() & read(name).isNull() for name, read in readers.items()}
    return _failing(feed, checks | {"no order": F.col("_order").isNull(), "unknown courier": F.col("_courier").isNull()},
                    runner_orders.columns)


def faulty_ratings(runner_ratings: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Ratings with an impossible value, for an order that wasn't delivered or that another courier took."""
    parts = partitions_for(runner_ratings, runner_orders)
    dispatches = runner_orders.repartition(parts, "order_id").groupBy("order_id").agg(
        F.max(C.is_delivered("cancellation")).alias("_delivered"), F.max("runner_id").alias("_runner"))
    feed = runner_ratings.repartition(parts, "order_id").join(dispatches, "order_id", "left")
    return _failing(feed, {
        "invalid rating": ~F.coalesce(F.col("rating").between(1, 5), F.lit(False)),
        "not delivered": ~F.coalesce("_delivered", F.lit(False)),
        "other courier": F.coalesce(F.col("_runner") != F.col("runner_id"), F.lit(False))}, runner_ratings.columns)


def failed_rows(customer_orders: DataFrame, runner_orders: DataFrame, runner_ratings: DataFrame, runners: DataFrame,
                pizza_names: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """All failing rows with their ``feed`` and ``failed_checks``; columns that a feed lacks are NULL."""
    faulty = {
        "customer_orders": faulty_order_lines(customer_orders, runner_orders, pizza_names, pizza_toppings),
        "runner_orders": faulty_dispatches(runner_orders, customer_orders, runners),
        "runner_ratings": faulty_ratings(runner_ratings, runner_orders)}
    tagged = [rows.withColumn("feed", F.lit(feed)) for feed, rows in faulty.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def audit_summary(failed: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per check of each feed with its failing rows, 0 if there are none, and all rows of the feed."""
    bad = failed.select("feed", F.explode("failed_checks").alias("check")).groupBy("feed", "check").agg(F.count(F.lit(1)).alias("bad_rows"))
    lists = [rows.agg(F.count(F.lit(1)).alias("total_rows")).select(
        F.lit(feed).alias("feed"), F.explode(F.array(*map(F.lit, CHECKS[feed]))).alias("check"), "total_rows")
        for feed, rows in feeds.items()]
    every = reduce(DataFrame.unionByName, lists)
    return every.join(bad, ["feed", "check"], "left").select(
        "feed", "check", F.coalesce("bad_rows", F.lit(0)).alias("bad_rows"), "total_rows")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PIECES = """list_transform(CASE WHEN {c} IS NULL OR {c} IN ('', 'null') THEN [] ELSE string_split({c}, ',') END,
                          lambda x: trim(x))"""

DELIVERY_FEED_AUDIT_SQL = f"""
WITH l AS (SELECT *, list_concat({_PIECES.format(c='exclusions')}, {_PIECES.format(c='extras')}) AS pieces FROM customer_orders),
d AS (SELECT order_id, runner_id, nullif(nullif(pickup_time, ''), 'null') AS p, nullif(nullif(distance, ''), 'null') AS k,
             nullif(nullif(duration, ''), 'null') AS m, nullif(nullif(cancellation, ''), 'null') IS NULL AS delivered
      FROM runner_orders),
checks AS (
  SELECT 'customer_orders' AS feed, 'unknown product' AS "check",
         count(*) FILTER (pizza_id NOT IN (SELECT pizza_id FROM pizza_names)) AS bad_rows, count(*) AS total_rows FROM l
  UNION ALL SELECT 'customer_orders', 'unreadable modifier',
         count(*) FILTER (len(list_filter(pieces, lambda x: TRY_CAST(x AS INTEGER) IS NULL)) > 0), count(*) FROM l
  UNION ALL SELECT 'customer_orders', 'unknown component',
         count(*) FILTER (len(list_filter(pieces, lambda x: TRY_CAST(x AS INTEGER) IS NOT NULL AND NOT list_contains(
           known, TRY_CAST(x AS INTEGER)))) > 0), count(*)
         FROM l, (SELECT list(topping_id) AS known FROM pizza_toppings)
  UNION ALL SELECT 'customer_orders', 'no dispatch',
         count(*) FILTER (order_id NOT IN (SELECT order_id FROM runner_orders)), count(*) FROM l
  UNION ALL SELECT 'runner_orders', 'unreadable pickup_time',
         count(*) FILTER (p IS NOT NULL AND TRY_STRPTIME(p, '%Y-%m-%d %H:%M:%S') IS NULL), count(*) FROM d
  UNION ALL SELECT 'runner_orders', 'unreadable distance',
         count(*) FILTER (k IS NOT NULL AND TRY_CAST(trim(split_part(k, 'km', 1)) AS DOUBLE) IS NULL), count(*) FROM d
  UNION ALL SELECT 'runner_orders', 'unreadable duration',
         count(*) FILTER (m IS NOT NULL AND TRY_CAST(trim(split_part(m, 'min', 1)) AS INTEGER) IS NULL), count(*) FROM d
  UNION ALL SELECT 'runner_orders', 'no order',
         count(*) FILTER (order_id NOT IN (SELECT order_id FROM customer_orders)), count(*) FROM d
  UNION ALL SELECT 'runner_orders', 'unknown courier',
         count(*) FILTER (runner_id NOT IN (SELECT runner_id FROM runners)), count(*) FROM d
  UNION ALL SELECT 'runner_ratings', 'invalid rating',
         count(*) FILTER (rating IS NULL OR rating NOT BETWEEN 1 AND 5), count(*) FROM runner_ratings
  UNION ALL SELECT 'runner_ratings', 'not delivered',
         count(*) FILTER (order_id NOT IN (SELECT order_id FROM d WHERE delivered)), count(*) FROM runner_ratings
  UNION ALL SELECT 'runner_ratings', 'other courier',
         count(*) FILTER (x.other IS NOT NULL AND x.other <> r.runner_id), count(*)
         FROM runner_ratings r LEFT JOIN (SELECT DISTINCT order_id, runner_id AS other FROM d) x USING (order_id))
SELECT feed, "check", bad_rows, total_rows FROM checks
"""

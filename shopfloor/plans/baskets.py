"""Market baskets: which menu products are bought together on one visit.

A basket is everything one customer bought on one date, reduced to its different product names. Names come
from the menu, so a basket never holds more of them than the menu has, whatever a customer buys in a day.
Equal baskets are merged and counted before any pair is formed: pairs then depend on the number of different
baskets, not on the number of visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.lookup import checked_broadcast
from shopfloor.operators.partitions import partitions_for


def distinct_baskets(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Different baskets as sorted arrays of names (``products``) and how often each was bought (``baskets``)."""
    names = checked_broadcast(menu.select("product_id", "product_name"))
    spread = purchases.repartition(partitions_for(purchases), "customer_id", "order_date")
    visits = spread.join(names, "product_id").groupBy("customer_id", "order_date") \
        .agg(F.array_sort(F.collect_set("product_name")).alias("products"))
    return visits.groupBy("products").agg(F.count(F.lit(1)).alias("baskets"))


def pair_counts(kinds: DataFrame) -> DataFrame:
    """Baskets that hold both ``product_a`` and ``product_b``, where a is not after b.

    Products count on their own as pairs with themselves, so one aggregation gives the counts of pairs and products.
    """
    pairs = F.flatten(F.transform("products", lambda a, i: F.transform(
        F.slice("products", i + 1, F.size("products")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return kinds.select(F.explode(pairs).alias("p"), "baskets") \
        .groupBy(F.col("p.a").alias("product_a"), F.col("p.b").alias("product_b")).agg(F.sum("baskets").alias("baskets"))


def product_affinity(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of products found in one basket, with both confidences and the lift."""
    kinds = distinct_baskets(purchases, menu)
    counts = pair_counts(kinds)
    single = counts.filter(F.col("product_a") == F.col("product_b"))
    with_a = single.select("product_a", F.col("baskets").alias("n_a"))
    with_b = single.select("product_b", F.col("baskets").alias("n_b"))
    everything = kinds.agg(F.sum("baskets")).scalar()
    both = counts.filter(F.col("product_a") != F.col("product_b")).join(with_a, "product_a").join(with_b, "product_b")
    lift = F.col("baskets").cast("double") * everything / (F.col("n_a").cast("double") * F.col("n_b"))
    return both.select("product_a", "product_b", "baskets", (F.col("baskets") / F.col("n_a")).alias("a_to_b"),
                       (F.col("baskets") / F.col("n_b")).alias("b_to_a"), lift.alias("lift"))


def product_closeness(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """For each product, the products it shares baskets with (``because_of``), numbered by ``place`` from the closest on.

    ``score`` is the share of baskets with either product that hold both. Place 0 is the product itself. ``turn`` numbers the
    same pairs the other way round: 1 is the product closest to ``because_of``.
    """
    counts = pair_counts(distinct_baskets(purchases, menu))
    single = counts.filter(F.col("product_a") == F.col("product_b"))
    both = counts.join(single.select("product_a", F.col("baskets").alias("n_a")), "product_a") \
        .join(single.select("product_b", F.col("baskets").alias("n_b")), "product_b") \
        .withColumn("score", F.col("baskets") / (F.col("n_a") + F.col("n_b") - F.col("baskets")))
    ways = F.array_distinct(F.array(*[F.struct(F.col(x).alias("product_name"), F.col(y).alias("because_of"))
                                      for x, y in (("product_a", "product_b"), ("product_b", "product_a"))]))
    itself = F.col("product_name") == F.col("because_of")
    closest = Window.partitionBy("product_name").orderBy(itself.desc(), F.desc("score"), "because_of")
    reaches = Window.partitionBy("because_of").orderBy(itself.desc(), F.desc("score"), "product_name")
    return both.select(F.explode(ways).alias("w"), "score").select("w.*", "score") \
        .withColumn("place", F.row_number().over(closest) - 1).withColumn("turn", F.row_number().over(reaches) - 1)


def product_recommendations(purchases: DataFrame, menu: DataFrame, closeness: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` products per customer that they never bought, closest first to something they did buy.

    ``closeness`` comes from ``product_closeness``. Purchases meet by customer once; all later steps keep that partitioning.
    """
    names = checked_broadcast(menu.select("product_id", "product_name"))
    near = checked_broadcast(closeness)
    # Every product bought brings dozens of candidates, so the size of a task follows from the number of purchases.
    spread = purchases.repartition(partitions_for(purchases), "customer_id")
    bought = spread.join(names, "product_id").groupBy("customer_id").agg(F.collect_set("product_name").alias("products")) \
        .select("customer_id", F.size("products").alias("owned"), F.explode("products").alias("because_of"))
    # The smallest place is the closest product bought; place 0 means that the customer has the product already.
    # Of what is closest to a product, at most the other products bought are passed over, so later turns can't win.
    candidates = bought.join(near.select("because_of", "product_name", "place", "turn"), "because_of") \
        .filter(F.col("turn") < F.col("owned") + k).groupBy("customer_id", "product_name").agg(F.min("place").alias("place")).filter("place > 0") \
        .join(near.drop("turn"), ["product_name", "place"])
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_name"))
    return candidates.withColumn("rank_no", rank).filter(F.col("rank_no") <= k) \
        .select("customer_id", "rank_no", "product_name", "score", "because_of")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PRODUCT_AFFINITY_SQL = """
WITH items AS (SELECT DISTINCT customer_id, order_date, product_name FROM purchases JOIN menu USING (product_id)),
single AS (SELECT product_name, count(*) AS n FROM items GROUP BY 1),
every AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM items)),
pairs AS (
  SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS baskets
  FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.order_date = b.order_date
                           AND a.product_name < b.product_name
  GROUP BY 1, 2)
SELECT product_a, product_b, baskets, baskets / x.n AS a_to_b, baskets / y.n AS b_to_a,
       baskets::DOUBLE * every.n / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN single x ON product_a = x.product_name JOIN single y ON product_b = y.product_name, every
"""

PRODUCT_RECOMMENDATIONS_SQL = """
WITH items AS (SELECT DISTINCT customer_id, order_date, product_name AS p FROM purchases JOIN menu USING (product_id)),
single AS (SELECT p, count(*) AS n FROM items GROUP BY 1),
pairs AS (
  SELECT a.p AS a, b.p AS b, count(*) AS n FROM items a JOIN items b USING (customer_id, order_date) WHERE a.p <> b.p GROUP BY 1, 2),
near AS (SELECT a, b, pairs.n / (x.n + y.n - pairs.n) AS score FROM pairs JOIN single x ON a = x.p JOIN single y ON b = y.p),
bought AS (SELECT DISTINCT customer_id, p FROM items),
best AS (
  SELECT customer_id, b AS product_name, score, a AS because_of FROM bought JOIN near ON p = a
  WHERE (customer_id, b) NOT IN (SELECT (customer_id, p) FROM bought)
  QUALIFY row_number() OVER (PARTITION BY customer_id, b ORDER BY score DESC, a) = 1)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_name)::INTEGER AS rank_no,
       product_name, score, because_of
FROM best QUALIFY rank_no <= 3
"""

"""Restaurant loyalty analyses over ``purchases``, ``menu`` and ``members``.

A purchase row is one unit sold; identical rows are separate units and are never
merged. A *unit* below is a purchase row whose product is on the menu.

Scale: one customer may hold a large share of all purchases. Additive
per-customer totals (spend, points, units) are plain ``groupBy`` aggregates:
map-side partial aggregation leaves one row per customer per partition, so the
hot customer never concentrates raw rows. Per-customer windows and joins to
members never run on raw rows: purchases are first reduced to the coarsest
grain the question needs, (customer, date) or (customer, date, product), which
bounds every customer by days (x products) however much they buy. The
member-flagged ledger joins members with ``operators.skew.skew_safe_join``: a
checked broadcast while members fit, else a join that salts the hot customers.
The ranked ledger is computed entirely on daily counts and spelled out into one
row per unit only at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.lookup import checked_broadcast
from shopfloor.operators.ranking import repeat_rows, sorted_multiset_text, top_k
from shopfloor.operators.skew import MAX_BROADCAST_ROWS, hot_keys, skew_safe_join

# Default points rules: 10 points per currency unit, doubled for this product name.
POINTS_RATE = 10
POINTS_MULTIPLIERS = {"salmon nigiri": 2}


# ---------------------------------------------------------------- building blocks

def menu_lookup(menu: DataFrame, rate: int = POINTS_RATE,
                multipliers: dict[str, int] | None = None) -> DataFrame:
    """Menu with ``points_per_unit`` (price x rate x multiplier; NULL when unpriced)."""
    mult = multiplier_of(F.col("product_name"), POINTS_MULTIPLIERS if multipliers is None else multipliers)
    return checked_broadcast(menu.select(
        "product_id", "product_name", "price",
        (F.col("price").cast("long") * rate * mult).alias("points_per_unit"),
        mult.alias("multiplier")))


def multiplier_of(name: Column, multipliers: dict[str, int]) -> Column:
    """Points multiplier for an exact product name; 1 for every other name."""
    out = F.lit(1)
    for product, factor in multipliers.items():
        out = F.when(name == F.lit(product), F.lit(factor)).otherwise(out)
    return out


def daily_counts(purchases: DataFrame) -> DataFrame:
    """Units per (customer_id, order_date, product_id) as ``n``; every row counts."""
    return purchases.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("n"))


def daily_units(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Daily counts of products on the menu, with name, price and points per unit."""
    lookup = menu if "points_per_unit" in menu.columns else menu_lookup(menu)
    return daily_counts(purchases.filter(F.col("product_id").isNotNull())).join(lookup, "product_id")


def units(purchases: DataFrame, lookup: DataFrame) -> DataFrame:
    """Purchase rows of products on the menu, with the lookup's columns (broadcast join)."""
    return purchases.join(lookup, "product_id")


def customer_days(purchases: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per (customer_id, order_date): units ``n``, ``spend`` and ``points`` of products on the menu."""
    return units(purchases, lookup).groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("spend"),
        F.sum("points_per_unit").alias("points"))


def member_since(members: DataFrame) -> DataFrame:
    """One row per member with the earliest of their join dates."""
    return members.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))


# ---------------------------------------------------------------- analyses

def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total price of every priced unit each customer bought."""
    priced = units(purchases, menu_lookup(menu)).filter(F.col("price").isNotNull())
    return priced.groupBy("customer_id").agg(F.sum("price").cast("long").alias("total_spent"))


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase dates per customer, whatever the product."""
    return purchases.groupBy("customer_id").agg(F.count_distinct("order_date").alias("visits"))


def first_basket(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every unit of each customer's first purchase day, duplicates kept, names sorted."""
    daily = daily_units(purchases, menu)
    first = daily.withColumn("_r", F.rank().over(Window.partitionBy("customer_id").orderBy("order_date"))) \
                 .filter("_r = 1")
    return first.groupBy("customer_id", "order_date").agg(
        sorted_multiset_text("product_name", "n").alias("products"))


def top_products(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """Best-selling product names by units; ties go to the smaller name."""
    per_product = purchases.filter(F.col("product_id").isNotNull()) \
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    per_name = per_product.join(menu_lookup(menu), "product_id") \
        .groupBy("product_name").agg(F.sum("n").cast("long").alias("times_bought"))
    ranked = top_k(per_name, [F.desc("times_bought"), F.asc("product_name")], k)
    return ranked.select("rank_no", "product_name", "times_bought")


def favourite_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most-bought product names (all ties) and that count."""
    per_name = units(purchases, menu_lookup(menu)).groupBy("customer_id", "product_name") \
        .agg(F.count(F.lit(1)).alias("n"))
    per_customer = per_name.groupBy("customer_id").agg(
        F.max("n").alias("times_bought"),
        F.collect_list(F.struct("n", "product_name")).alias("_items"))
    best = F.filter("_items", lambda x: x["n"] == F.col("times_bought"))
    return per_customer.select(
        "customer_id",
        F.array_join(F.array_sort(F.transform(best, lambda x: x["product_name"])), ", ").alias("products"),
        F.col("times_bought").cast("long").alias("times_bought"))


def _member_days(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    return daily_units(purchases, menu).join(member_since(members), "customer_id")


def first_after_joining(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                        inclusive: bool = False) -> DataFrame:
    """Units of each member's earliest purchase day after joining (on the day too if ``inclusive``)."""
    days = _member_days(purchases, menu, members)
    after = days.filter(F.col("order_date") >= F.col("join_date") if inclusive
                        else F.col("order_date") > F.col("join_date"))
    first = after.withColumn("_r", F.rank().over(Window.partitionBy("customer_id").orderBy("order_date"))) \
                 .filter("_r = 1")
    return first.select("customer_id", F.col("order_date").alias("first_order_date"),
                        "product_name", "join_date", repeat_rows("n").alias("_copy")).drop("_copy")


def last_before_joining(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's latest basket strictly before joining, units listed and sorted."""
    days = _member_days(purchases, menu, members).filter(F.col("order_date") < F.col("join_date"))
    last = days.withColumn("_r", F.rank().over(
        Window.partitionBy("customer_id").orderBy(F.desc("order_date")))).filter("_r = 1")
    return last.groupBy("customer_id", "order_date", "join_date").agg(
        sorted_multiset_text("product_name", "n").alias("products")) \
        .select("customer_id", "order_date", "products", "join_date")


def pre_membership_totals(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Units and spend of each member before their join date."""
    days = customer_days(purchases, menu_lookup(menu)).join(member_since(members), "customer_id") \
        .filter(F.col("order_date") < F.col("join_date"))
    return days.groupBy("customer_id").agg(
        F.sum("n").cast("long").alias("total_items"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("long").alias("total"))


def post_membership_totals(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Units, spend and active days of each member from their join date on.

    The counterpart of ``pre_membership_totals`` for judging what membership
    changed; members without purchases since joining are absent.
    """
    days = customer_days(purchases, menu_lookup(menu)).join(member_since(members), "customer_id") \
        .filter(F.col("order_date") >= F.col("join_date"))
    return days.groupBy("customer_id").agg(
        F.sum("n").cast("long").alias("total_items"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("long").alias("total"),
        F.count(F.lit(1)).alias("active_days"))


def loyalty_points(purchases: DataFrame, menu: DataFrame, rate: int = POINTS_RATE,
                   multipliers: dict[str, int] | None = None) -> DataFrame:
    """Points per customer: price x rate x product multiplier over priced units."""
    earning = units(purchases, menu_lookup(menu, rate, multipliers)).filter(F.col("points_per_unit").isNotNull())
    return earning.groupBy("customer_id").agg(F.sum("points_per_unit").cast("long").alias("total_points"))


def promo_points(purchases: DataFrame, menu: DataFrame, members: DataFrame, days: int = 7,
                 boost: int = 2, rate: int = POINTS_RATE, multipliers: dict[str, int] | None = None,
                 before: dt.date | str = dt.date(2021, 2, 1)) -> DataFrame:
    """Member points with ``boost`` in the first ``days`` days from joining, before a cutoff.

    In the boost window every priced unit earns ``boost`` instead of its product
    multiplier (they never stack); earlier purchases earn normally. The cutoff is
    pushed into the Parquet scan.
    """
    cutoff = F.lit(str(before)).cast("date")
    lookup = menu_lookup(menu, rate, multipliers).filter(F.col("price").isNotNull())
    recent = purchases.filter(F.col("order_date") < cutoff)
    daily = customer_days(recent, lookup).join(member_since(members), "customer_id")
    in_boost = (F.col("order_date") >= F.col("join_date")) & \
               (F.col("order_date") <= F.date_add("join_date", days - 1))
    earned = F.when(in_boost, F.col("spend") * rate * boost).otherwise(F.col("points"))
    return daily.groupBy("customer_id").agg(F.sum(earned).cast("long").alias("total_points"))


def membership_ledger(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                      max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Every unit with its product, price and 'Y' from the member's join date on, else 'N'.

    The row-level join to members is skew-safe: members are broadcast when their
    count is below ``max_broadcast_rows``, otherwise customers holding a large
    share of the purchases are salted (see ``operators.skew``). Hot customers
    are counted from the ``customer_id`` column alone.
    """
    units = purchases.join(menu_lookup(menu).select("product_id", "product_name", "price"), "product_id")
    hot = hot_keys(purchases.select("customer_id"), "customer_id")
    joined = skew_safe_join(units, member_since(members), "customer_id", "left", hot=hot,
                            max_broadcast_rows=max_broadcast_rows)
    member = F.when(F.col("order_date") >= F.col("join_date"), F.lit("Y")).otherwise(F.lit("N"))
    return joined.select("customer_id", "order_date", "product_name", "price", member.alias("member"))


def member_purchase_rank(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Ledger rows plus the dense rank of the member's purchase day (NULL for 'N' rows).

    Every ledger column is a function of (customer, date, product), so the whole
    ranked ledger is computed on daily unit counts, which are bounded per
    customer (days x products): the member flag, the dense rank over member days
    and the join of the two. Only the last step spells the counts out into one
    row per unit, in partitions keyed by (customer, date), so even the hottest
    customer is spread over its days and no join ever sees raw purchase rows.
    """
    daily = daily_units(purchases, menu)
    member = F.when(F.col("order_date") >= F.col("join_date"), F.lit("Y")).otherwise(F.lit("N"))
    flagged = daily.join(member_since(members), "customer_id", "left").withColumn("member", member)
    member_days = flagged.filter(F.col("member") == "Y").select("customer_id", "order_date").distinct()
    ranks = member_days.withColumn("ranking", F.dense_rank().over(
        Window.partitionBy("customer_id").orderBy("order_date")).cast("long"))
    ranked = flagged.join(ranks, ["customer_id", "order_date"], "left")
    return ranked.select("customer_id", "order_date", "product_name", "price", "member", "ranking",
                         repeat_rows("n").alias("_copy")).drop("_copy")


def customer_loyalty_profile(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                             rate: int = POINTS_RATE, multipliers: dict[str, int] | None = None) -> DataFrame:
    """One row per customer seen in purchases or members: spend, visits, units, favourite, points, join date."""
    lookup = menu_lookup(menu, rate, multipliers)
    rows = purchases.join(lookup, "product_id", "left")
    totals = rows.groupBy("customer_id").agg(
        F.sum("price").cast("long").alias("total_spent"),
        F.count_distinct("order_date").alias("visits"),
        F.count("product_name").alias("units"),
        F.sum("points_per_unit").cast("long").alias("points"))
    per_name = units(purchases, lookup).groupBy("customer_id", "product_name").agg(F.count(F.lit(1)).alias("n"))
    favourite = per_name.groupBy("customer_id").agg(
        F.min_by("product_name", F.struct(-F.col("n"), F.col("product_name"))).alias("favourite"))
    profile = totals.join(member_since(members), "customer_id", "full") \
        .join(favourite, "customer_id", "left")
    return profile.select(
        "customer_id",
        F.coalesce("total_spent", F.lit(0)).cast("long").alias("total_spent"),
        F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        "favourite",
        F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        "join_date")


def approx_monthly_active_customers(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct purchasing customers per calendar month (HyperLogLog++).

    Each partition keeps a fixed-size sketch per month, so memory does not grow
    with the number of customers; ``rsd`` 0.01 keeps estimates within a few percent.
    """
    return purchases.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("active_customers"))


def approx_top_products(purchases: DataFrame, k: int = 10) -> DataFrame:
    """Unit counts of the ``k`` most-sold product ids.

    Product ids form a small domain, so the counts are exact: partial aggregation
    leaves one row per product per partition and the final top-k keeps k rows.
    Exact counts meet any error bound an approximate sketch would promise.
    """
    counts = purchases.filter(F.col("product_id").isNotNull()) \
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("est_units"))
    return top_k(counts, [F.desc("est_units"), F.asc("product_id")], k).select("product_id", "est_units")


def approx_customer_spend_quantiles(purchases: DataFrame, menu: DataFrame,
                                    accuracy: int = 10_000) -> DataFrame:
    """Exact customer count and approximate quartiles of spend per customer."""
    spend = customer_spend(purchases, menu)
    q = F.percentile_approx("total_spent", [0.25, 0.5, 0.75], accuracy)
    return spend.agg(F.count(F.lit(1)).alias("customers"), q.alias("_q")).select(
        "customers", *[F.col("_q")[i].cast("long").alias(f"q{i + 1}") for i in range(3)])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_UNITS = """units AS (
  SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price
  FROM purchases p JOIN menu m ON p.product_id = m.product_id)"""

_MEMBER_SINCE = """mem AS (SELECT customer_id, min(join_date) AS join_date FROM members GROUP BY customer_id)"""

CUSTOMER_SPEND_SQL = f"""
WITH {_UNITS}
SELECT customer_id, CAST(sum(price) AS BIGINT) AS total_spent
FROM units WHERE price IS NOT NULL GROUP BY customer_id
"""

VISIT_DAYS_SQL = """
SELECT customer_id, count(DISTINCT order_date) AS visits FROM purchases GROUP BY customer_id
"""

FIRST_BASKET_SQL = f"""
WITH {_UNITS},
first AS (SELECT customer_id, min(order_date) AS d FROM units GROUP BY customer_id)
SELECT u.customer_id, u.order_date, array_to_string(list_sort(list(u.product_name)), ', ') AS products
FROM units u JOIN first f ON u.customer_id = f.customer_id AND u.order_date = f.d
GROUP BY u.customer_id, u.order_date
"""

TOP_PRODUCTS_SQL = f"""
WITH {_UNITS},
c AS (SELECT product_name, count(*) AS times_bought FROM units GROUP BY product_name)
SELECT CAST(row_number() OVER (ORDER BY times_bought DESC, product_name) AS INTEGER) AS rank_no,
       product_name, CAST(times_bought AS BIGINT) AS times_bought
FROM c ORDER BY times_bought DESC, product_name LIMIT 1
"""

FAVOURITE_PRODUCTS_SQL = f"""
WITH {_UNITS},
c AS (SELECT customer_id, product_name, count(*) AS n FROM units GROUP BY customer_id, product_name),
m AS (SELECT customer_id, max(n) AS mx FROM c GROUP BY customer_id)
SELECT c.customer_id, array_to_string(list_sort(list(c.product_name)), ', ') AS products,
       CAST(max(c.n) AS BIGINT) AS times_bought
FROM c JOIN m ON c.customer_id = m.customer_id AND c.n = m.mx
GROUP BY c.customer_id
"""

FIRST_AFTER_JOINING_SQL = f"""
WITH {_UNITS}, {_MEMBER_SINCE},
a AS (SELECT u.*, mem.join_date FROM units u JOIN mem ON u.customer_id = mem.customer_id
      WHERE u.order_date > mem.join_date),
f AS (SELECT customer_id, min(order_date) AS d FROM a GROUP BY customer_id)
SELECT a.customer_id, a.order_date AS first_order_date, a.product_name, a.join_date
FROM a JOIN f ON a.customer_id = f.customer_id AND a.order_date = f.d
"""

LAST_BEFORE_JOINING_SQL = f"""
WITH {_UNITS}, {_MEMBER_SINCE},
b AS (SELECT u.*, mem.join_date FROM units u JOIN mem ON u.customer_id = mem.customer_id
      WHERE u.order_date < mem.join_date),
l AS (SELECT customer_id, max(order_date) AS d FROM b GROUP BY customer_id)
SELECT b.customer_id, b.order_date, array_to_string(list_sort(list(b.product_name)), ', ') AS products,
       b.join_date
FROM b JOIN l ON b.customer_id = l.customer_id AND b.order_date = l.d
GROUP BY b.customer_id, b.order_date, b.join_date
"""

PRE_MEMBERSHIP_TOTALS_SQL = f"""
WITH {_UNITS}, {_MEMBER_SINCE}
SELECT u.customer_id, CAST(count(*) AS BIGINT) AS total_items,
       CAST(coalesce(sum(u.price), 0) AS BIGINT) AS total
FROM units u JOIN mem ON u.customer_id = mem.customer_id
WHERE u.order_date < mem.join_date
GROUP BY u.customer_id
"""

POST_MEMBERSHIP_TOTALS_SQL = f"""
WITH {_UNITS}, {_MEMBER_SINCE}
SELECT u.customer_id, CAST(count(*) AS BIGINT) AS total_items,
       CAST(coalesce(sum(u.price), 0) AS BIGINT) AS total, count(DISTINCT u.order_date) AS active_days
FROM units u JOIN mem ON u.customer_id = mem.customer_id
WHERE u.order_date >= mem.join_date
GROUP BY u.customer_id
"""

LOYALTY_POINTS_SQL = f"""
WITH {_UNITS}
SELECT customer_id,
       CAST(sum(price * 10 * CASE WHEN product_name = 'salmon nigiri' THEN 2 ELSE 1 END) AS BIGINT) AS total_points
FROM units WHERE price IS NOT NULL GROUP BY customer_id
"""

PROMO_POINTS_SQL = f"""
WITH {_UNITS}, {_MEMBER_SINCE}
SELECT u.customer_id,
       CAST(sum(u.price * 10 * CASE
             WHEN u.order_date BETWEEN mem.join_date AND mem.join_date + 6 THEN 2
             WHEN u.product_name = 'salmon nigiri' THEN 2 ELSE 1 END) AS BIGINT) AS total_points
FROM units u JOIN mem ON u.customer_id = mem.customer_id
WHERE u.price IS NOT NULL AND u.order_date < DATE '2021-02-01'
GROUP BY u.customer_id
"""

MEMBERSHIP_LEDGER_SQL = f"""
WITH {_UNITS}, {_MEMBER_SINCE}
SELECT u.customer_id, u.order_date, u.product_name, u.price,
       CASE WHEN mem.join_date IS NOT NULL AND u.order_date >= mem.join_date THEN 'Y' ELSE 'N' END AS member
FROM units u LEFT JOIN mem ON u.customer_id = mem.customer_id
"""

MEMBER_PURCHASE_RANK_SQL = f"""
WITH ledger AS ({MEMBERSHIP_LEDGER_SQL})
SELECT customer_id, order_date, product_name, price, member,
       CASE WHEN member = 'Y' THEN CAST(dense_rank() OVER (PARTITION BY customer_id, member ORDER BY order_date)
            AS BIGINT) END AS ranking
FROM ledger
"""

CUSTOMER_LOYALTY_PROFILE_SQL = f"""
WITH {_MEMBER_SINCE},
pm AS (SELECT p.customer_id, p.order_date, m.product_name, m.price,
              m.price * 10 * CASE WHEN m.product_name = 'salmon nigiri' THEN 2 ELSE 1 END AS pts
       FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id),
t AS (SELECT customer_id, sum(price) AS total_spent, count(DISTINCT order_date) AS visits,
             count(product_name) AS units, sum(pts) AS points
      FROM pm GROUP BY customer_id),
c AS (SELECT customer_id, product_name, count(*) AS n FROM pm WHERE product_name IS NOT NULL
      GROUP BY customer_id, product_name),
fav AS (SELECT customer_id, arg_min(product_name, (-n, product_name)) AS favourite FROM c GROUP BY customer_id),
ids AS (SELECT customer_id FROM purchases UNION SELECT customer_id FROM members)
SELECT ids.customer_id,
       CAST(coalesce(t.total_spent, 0) AS BIGINT) AS total_spent,
       CAST(coalesce(t.visits, 0) AS BIGINT) AS visits,
       CAST(coalesce(t.units, 0) AS BIGINT) AS units,
       fav.favourite,
       CAST(coalesce(t.points, 0) AS BIGINT) AS points,
       mem.join_date
FROM ids LEFT JOIN t ON ids.customer_id = t.customer_id
LEFT JOIN fav ON ids.customer_id = fav.customer_id
LEFT JOIN mem ON ids.customer_id = mem.customer_id
"""

"""Payments expanded from the plan change log.

Rules (per customer, history rows ordered by (start_date, plan_id)):

* a premium-monthly to annual change takes effect on the first monthly
  anniversary of the premium-monthly start on or after the change date; every
  other change takes effect on its date;
* each paid plan runs from its effective start until, excluding, the next
  row's effective start, and pays on start + k months (every 12 months for the
  annual plan), clamped to the month end, within the run and the year;
* trial and churn pay nothing;
* moving from starter monthly to a premium plan on a day that is not one of the
  starter plan's billing dates takes the starter price off the new plan's first
  payment.

Payment dates are always computed from the run start (``add_months(start, k)``),
never by adding a month repeatedly, which would drift after short months.
Every run pays at most a few dozen times in a year, so the per-run ``sequence``
is small; numbering is per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.calendar import month_start, year_start
from shopfloor.functions.numeric import div_half_up
from shopfloor.operators.history import ordered_history
from shopfloor.operators.lookup import checked_broadcast
from shopfloor.plans.subscriptions import ANNUAL, CHURN, PREMIUM, STARTER, month_series

PAID_MONTHLY = (STARTER, PREMIUM)
PAID_ANNUAL = (ANNUAL,)


def _first_anniversary_on_or_after(anchor, day):
    """Smallest add_months(anchor, k), k >= 0, that is on or after ``day``."""
    k = F.greatest(F.floor(F.months_between(day, anchor)), F.lit(0)).cast("int")
    candidates = [F.greatest(k - 1, F.lit(0)), k, k + 1]
    out = F.add_months(anchor, k + 2)
    for c in reversed(candidates):
        out = F.when(F.add_months(anchor, c) >= day, F.add_months(anchor, c)).otherwise(out)
    return out


def _is_billing_date(start, day):
    """True when ``day`` is start + k months for some k >= 0."""
    k = F.floor(F.months_between(day, start)).cast("int")
    return (day >= start) & ((F.add_months(start, k) == day) | (F.add_months(start, k + 1) == day)
                             | (F.add_months(start, F.greatest(k - 1, F.lit(0))) == day))


def payment_ledger(subscriptions: DataFrame, plans: DataFrame, year: int = 2020,
                   starter: int = STARTER, premium: int = PREMIUM, annual: int = ANNUAL,
                   monthly_plans=PAID_MONTHLY, annual_plans=PAID_ANNUAL) -> DataFrame:
    """Payments made in ``year``: customer, plan, date, amount and order 1.. per customer."""
    hist = ordered_history(subscriptions)
    w = Window.partitionBy("customer_id").orderBy("start_date", "plan_id")
    delayed = (F.col("prev_plan_id") == premium) & (F.col("plan_id") == annual)
    eff = F.when(delayed, _first_anniversary_on_or_after(F.col("prev_start_date"), F.col("start_date"))) \
        .otherwise(F.col("start_date"))
    runs = hist.withColumn("eff", eff).withColumn("next_eff", F.lead("eff").over(w)) \
        .withColumn("prev_eff", F.lag("eff").over(w))

    paid = list(monthly_plans) + list(annual_plans)
    step = F.when(F.col("plan_id").isin(list(annual_plans)), F.lit(12)).otherwise(F.lit(1))
    y0, y1 = year_start(year), F.date_sub(year_start(year + 1), 1)
    last_day = F.least(F.coalesce(F.date_sub("next_eff", 1), y1), y1)
    runs = runs.filter(F.col("plan_id").isin(paid)).withColumn("step", step).withColumn("last_day", last_day) \
        .filter((F.col("eff") <= F.col("last_day")) & (F.col("last_day") >= y0))
    k_lo = F.greatest(F.floor(F.months_between(y0, "eff") / F.col("step")) - 1, F.lit(0)).cast("int")
    k_hi = (F.floor(F.months_between("last_day", "eff") / F.col("step")) + 1).cast("int")
    credit = (F.col("prev_plan_id") == starter) & F.col("plan_id").isin(premium, annual) \
        & ~_is_billing_date(F.col("prev_eff"), F.col("eff"))
    dates = runs.withColumn("credit", credit).select(
        "customer_id", "plan_id", "eff", "last_day", "credit", "step",
        F.explode(F.sequence(k_lo, k_hi)).alias("k"))
    dates = dates.withColumn("payment_date", F.add_months("eff", F.col("k") * F.col("step"))) \
        .filter((F.col("payment_date") >= y0) & (F.col("payment_date") <= F.col("last_day")))

    prices = checked_broadcast(plans.select("plan_id", "plan_name", "price"))
    starter_price = plans.filter(F.col("plan_id") == starter).agg(F.max("price")).scalar()
    amount = F.when(F.col("credit") & (F.col("k") == 0), F.col("price") - starter_price) \
        .otherwise(F.col("price")).cast("decimal(18,2)")
    priced = dates.join(prices, "plan_id", "left").withColumn("amount", amount)
    order = Window.partitionBy("customer_id").orderBy("payment_date", "plan_id")
    return priced.select("customer_id", "plan_id", "plan_name", "payment_date", "amount",
                         F.row_number().over(order).cast("int").alias("payment_order"))


def monthly_payment_totals(payments: DataFrame) -> DataFrame:
    """Payments, payers and amount per calendar month of a payment ledger."""
    return payments.groupBy(month_start("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("customer_id").alias("payers"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"))


def plan_revenue_by_month(payments: DataFrame, annual_plans=PAID_ANNUAL) -> DataFrame:
    """Recognised revenue per plan and month of a payment ledger.

    A monthly payment is recognised in its own month. An annual payment covers
    twelve months from its payment month and is recognised in twelve parts
    split to the cent: every part is floor(cents / 12), and the first
    ``cents % 12`` months get one cent more, so the parts add up to the payment
    exactly. Each payment fans out to at most twelve rows, and the (plan, month)
    aggregate is partially combined before the shuffle.
    """
    cents = (F.col("amount") * 100).cast("long")
    months = F.when(F.col("plan_id").isin(list(annual_plans)), F.lit(12)).otherwise(F.lit(1))
    spread = payments.select("plan_id", "plan_name", "payment_date", cents.alias("cents"),
                             months.alias("months")) \
        .select("*", F.explode(F.sequence(F.lit(0), F.col("months") - 1)).alias("i"))
    part = F.floor(F.col("cents") / F.col("months")) + F.when(F.col("i") < F.col("cents") % F.col("months"), 1) \
        .otherwise(0)
    parts = spread.select("plan_id", "plan_name", F.add_months(month_start("payment_date"), F.col("i")).alias("month"),
                          part.alias("part"), (F.col("i") == 0).alias("paid_here"))
    return parts.groupBy("plan_id", "plan_name", "month").agg(
        (F.sum("part").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("recognised"),
        F.count_if("paid_here").alias("payments"),
        F.count(F.lit(1)).alias("contributing_payments"))


def recurring_revenue_bridge(subscriptions: DataFrame, plans: DataFrame, annual_plans=PAID_ANNUAL, churn: int = CHURN) -> DataFrame:
    """Per month, what leads from the opening to the closing recurring revenue.

    A customer is worth the monthly price of their plan at a month end. The value only changes in months with a
    row of theirs, so each customer adds at most one change a month with rows, and the months between are
    filled in for the totals alone. ``new``, ``returned`` and ``churned`` customers are told apart by whether they paid
    at the previous month end and at any earlier one.
    """
    cents = (F.col("price") * 100).cast("long")
    monthly = F.when(F.col("plan_id").isin(list(annual_plans)), div_half_up(cents, 12)).otherwise(cents)
    values = checked_broadcast(plans.filter(F.col("plan_id") != churn).select("plan_id", monthly.alias("value")))
    month_ends = subscriptions.groupBy("customer_id", month_start("start_date").alias("month")) \
        .agg(F.max(F.struct("start_date", "plan_id"))["plan_id"].alias("plan_id")) \
        .join(values, "plan_id", "left").select("customer_id", "month", F.coalesce("value", F.lit(0)).alias("value"))
    earlier = Window.partitionBy("customer_id").orderBy("month")
    before = F.coalesce(F.lag("value").over(earlier), F.lit(0))
    best = F.coalesce(F.max("value").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    changes = month_ends.select("month", "value", before.alias("before"), (best > 0).alias("paid_before")) \
        .withColumn("change", F.col("value") - F.col("before"))

    starts, stops = (F.col("before") == 0) & (F.col("value") > 0), (F.col("before") > 0) & (F.col("value") == 0)
    stays = (F.col("before") > 0) & (F.col("value") > 0)
    kinds = {"new_value": starts & ~F.col("paid_before"), "returned_value": starts & F.col("paid_before"),
             "expansion": stays & (F.col("change") > 0), "contraction": stays & (F.col("change") < 0), "churned_value": stops}
    heads = {"new_customers": "new_value", "returned_customers": "returned_value", "churned_customers": "churned_value"}
    per_month = changes.groupBy("month").agg(
        F.sum("change").alias("change"),
        *[F.sum(F.when(kind, F.abs("change"))).alias(name) for name, kind in kinds.items()],
        *[F.count_if(kinds[kind]).alias(name) for name, kind in heads.items()])
    series = month_series(subscriptions).join(per_month, "month", "left").na.fill(0)
    closing = F.sum("change").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    bridge = series.withColumn("closing", closing).withColumn("opening", F.col("closing") - F.col("change"))

    def money(name: str):
        return (F.col(name).cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias(name)

    return bridge.select("month", money("opening"), *[money(name) for name in kinds], money("closing"), *heads)


# ---------------------------------------------------------------- reference SQL (DuckDB)

PAYMENT_LEDGER_SQL = """
WITH h AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
o AS (SELECT *, lag(plan_id) OVER w AS prev_plan, lag(start_date) OVER w AS prev_start
      FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)),
e AS (SELECT *, CASE WHEN prev_plan = 2 AND plan_id = 3 THEN
                  (SELECT min(CAST(o.prev_start + to_months(CAST(k AS INTEGER)) AS DATE)) FROM range(0, 600) t(k)
                   WHERE CAST(o.prev_start + to_months(CAST(k AS INTEGER)) AS DATE) >= o.start_date)
                ELSE start_date END AS eff
      FROM o),
r AS (SELECT *, lead(eff) OVER w AS next_eff, lag(eff) OVER w AS prev_eff
      FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)),
pays AS (
  SELECT r.customer_id, r.plan_id, t.k, r.prev_plan, r.prev_eff, r.eff,
         CAST(r.eff + to_months(CAST(t.k * CASE WHEN r.plan_id = 3 THEN 12 ELSE 1 END AS INTEGER)) AS DATE)
           AS payment_date,
         r.next_eff
  FROM r, range(0, 60) t(k)
  WHERE r.plan_id IN (1, 2, 3)),
kept AS (
  SELECT * FROM pays
  WHERE payment_date >= DATE '2020-01-01' AND payment_date <= DATE '2020-12-31'
    AND (next_eff IS NULL OR payment_date < next_eff)),
priced AS (
  SELECT k.customer_id, k.plan_id, p.plan_name, k.payment_date,
         CAST(CASE WHEN k.k = 0 AND k.prev_plan = 1 AND k.plan_id IN (2, 3)
                        AND NOT EXISTS (SELECT 1 FROM range(0, 600) u(j)
                                        WHERE CAST(k.prev_eff + to_months(CAST(j AS INTEGER)) AS DATE) = k.eff)
                   THEN p.price - (SELECT price FROM plans WHERE plan_id = 1)
                   ELSE p.price END AS DECIMAL(18,2)) AS amount
  FROM kept k LEFT JOIN plans p ON k.plan_id = p.plan_id)
SELECT customer_id, plan_id, plan_name, payment_date, amount,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY payment_date, plan_id) AS INTEGER)
         AS payment_order
FROM priced
"""

MONTHLY_PAYMENT_TOTALS_SQL = f"""
WITH ledger AS ({PAYMENT_LEDGER_SQL})
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS payments,
       count(DISTINCT customer_id) AS payers, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM ledger GROUP BY 1
"""

PLAN_REVENUE_BY_MONTH_SQL = f"""
WITH ledger AS ({PAYMENT_LEDGER_SQL}),
c AS (SELECT plan_id, plan_name, payment_date, CAST(round(amount * 100) AS BIGINT) AS cents,
             CASE WHEN plan_id = 3 THEN 12 ELSE 1 END AS months FROM ledger),
parts AS (SELECT c.plan_id, c.plan_name,
                 CAST(date_trunc('month', c.payment_date) + to_months(CAST(t.i AS INTEGER)) AS DATE) AS month,
                 c.cents // c.months + CASE WHEN t.i < c.cents % c.months THEN 1 ELSE 0 END AS part,
                 t.i = 0 AS paid_here
          FROM c JOIN range(0, 12) t(i) ON t.i < c.months)
SELECT plan_id, plan_name, month, CAST(sum(part) / 100.0 AS DECIMAL(18,2)) AS recognised,
       count(*) FILTER (WHERE paid_here) AS payments, count(*) AS contributing_payments
FROM parts GROUP BY plan_id, plan_name, month
"""

RECURRING_REVENUE_BRIDGE_SQL = """
WITH months AS (
  SELECT unnest(range(date_trunc('month', min(start_date)), max(start_date) + INTERVAL 1 DAY, INTERVAL 1 MONTH))::DATE AS month
  FROM subscriptions),
latest AS (
  SELECT m.month, s.customer_id, max({'d': s.start_date, 'p': s.plan_id}).p AS plan_id
  FROM months m JOIN subscriptions s ON s.start_date < m.month + INTERVAL 1 MONTH GROUP BY 1, 2),
valued AS (
  SELECT month, customer_id, CASE WHEN l.plan_id = 4 THEN 0 WHEN l.plan_id = 3 THEN round(price / 12, 2)
                                  ELSE coalesce(price, 0) END::DECIMAL(18,2) AS v
  FROM latest l LEFT JOIN plans USING (plan_id)),
steps AS (
  SELECT month, coalesce(v, 0) AS v, coalesce(lag(v) OVER w, 0) AS b,
         coalesce(max(v) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS paid
  FROM valued WINDOW w AS (PARTITION BY customer_id ORDER BY month))
SELECT month, sum(b) AS opening, coalesce(sum(v) FILTER (b = 0 AND v > 0 AND NOT paid), 0) AS new_value,
       coalesce(sum(v) FILTER (b = 0 AND v > 0 AND paid), 0) AS returned_value,
       coalesce(sum(v - b) FILTER (b > 0 AND v > b), 0) AS expansion,
       coalesce(sum(b - v) FILTER (v > 0 AND v < b), 0) AS contraction,
       coalesce(sum(b) FILTER (b > 0 AND v = 0), 0) AS churned_value, sum(v) AS closing,
       count(*) FILTER (b = 0 AND v > 0 AND NOT paid) AS new_customers,
       count(*) FILTER (b = 0 AND v > 0 AND paid) AS returned_customers,
       count(*) FILTER (b > 0 AND v = 0) AS churned_customers
FROM steps GROUP BY 1
"""

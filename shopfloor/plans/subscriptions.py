"""Subscription lifecycle analyses over the plan change log.

``subscriptions`` is a change log: each row starts a plan that lasts until the
customer's next row. Rows are ordered per customer by (start_date, plan_id);
exact copies are collapsed where a query speaks of a customer's history and
counted where it speaks of rows. Plan roles follow the ids (0 trial, 1 starter
monthly, 2 premium monthly, 3 premium annual, 4 churn) and are parameters.

Scale: a customer's history is a handful of rows, so windows partitioned by
customer are cheap; global denominators are scalar subqueries (computed once
and used as a literal), and month-level series are bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.calendar import epoch_days, month_start, year_start
from shopfloor.functions.numeric import div_half_even, div_half_up, floor_div, percent_half_up, trunc_div
from shopfloor.operators.history import latest_by, ordered_history
from shopfloor.operators.lookup import checked_broadcast

TRIAL, STARTER, PREMIUM, ANNUAL, CHURN = 0, 1, 2, 3, 4


def _plan_names(plans: DataFrame) -> DataFrame:
    return checked_broadcast(plans.select("plan_id", "plan_name"))


def _all_customers(subscriptions: DataFrame):
    """Scalar subquery: distinct customers ever seen (the denominator of every share)."""
    return subscriptions.agg(F.count_distinct("customer_id")).scalar()


def customer_journeys(subscriptions: DataFrame, plans: DataFrame, ids=None) -> DataFrame:
    """Distinct history rows of the chosen customers with plan names, in date order.

    ``ids`` is a list of customer ids (pushed to the scan as an IN filter), a
    DataFrame with a ``customer_id`` column (a semi-join, for lists too long to
    inline), or None for every customer.
    """
    rows = subscriptions
    if isinstance(ids, DataFrame):
        rows = rows.join(ids.select("customer_id").distinct(), "customer_id", "left_semi")
    elif ids is not None:
        rows = rows.filter(F.col("customer_id").isin(list(ids)))
    rows = rows.distinct()
    return rows.join(_plan_names(plans), "plan_id", "left") \
        .select("customer_id", "plan_id", "plan_name", "start_date") \
        .orderBy("customer_id", "start_date", "plan_id")


def total_customers(subscriptions: DataFrame) -> DataFrame:
    """Distinct customers in the log."""
    return subscriptions.agg(F.count_distinct("customer_id").alias("customers"))


def monthly_starts(subscriptions: DataFrame, plan: int = TRIAL) -> DataFrame:
    """Rows of ``plan`` per calendar month (copies count as rows)."""
    return subscriptions.filter(F.col("plan_id") == plan) \
        .groupBy(month_start("start_date").alias("month")).agg(F.count(F.lit(1)).alias("customers"))


def plan_events_after(subscriptions: DataFrame, plans: DataFrame, year: int = 2020) -> DataFrame:
    """Rows per plan starting on or after January 1 of ``year + 1``."""
    later = subscriptions.filter(F.col("start_date") >= year_start(year + 1))
    counts = later.groupBy("plan_id").agg(F.count(F.lit(1)).alias("events"))
    return counts.join(_plan_names(plans), "plan_id", "left").select("plan_id", "plan_name", "events")


def churn_rate(subscriptions: DataFrame, churn: int = CHURN) -> DataFrame:
    """Churn rows and their share of all customers, e.g. '09.2%'."""
    totals = subscriptions.agg(F.count_if(F.col("plan_id") == churn).alias("churned"),
                               F.count_distinct("customer_id").alias("customers"))
    tenths = div_half_up(F.col("churned") * 1000, F.col("customers"))
    text = F.format_string("%02d.%d%%", trunc_div(tenths, 10), tenths % 10)
    return totals.select("churned", text.alias("percentage"))


def churn_after_trial(subscriptions: DataFrame, days: int = 7, trial: int = TRIAL,
                      churn: int = CHURN) -> DataFrame:
    """Pairs of (trial row, churn row) of a customer ``days`` apart, and their share, e.g. '9%'.

    Both sides are counted per (customer, date) before the equi-join, so copies
    multiply pairs without ever materialising them.
    """
    trials = subscriptions.filter(F.col("plan_id") == trial).groupBy(
        "customer_id", F.date_add("start_date", days).alias("d")).agg(F.count(F.lit(1)).alias("t"))
    churns = subscriptions.filter(F.col("plan_id") == churn).groupBy(
        "customer_id", F.col("start_date").alias("d")).agg(F.count(F.lit(1)).alias("c"))
    pairs = trials.join(churns, ["customer_id", "d"]).agg(
        F.coalesce(F.sum(F.col("t") * F.col("c")), F.lit(0)).cast("long").alias("churned"))
    pct = div_half_even(F.col("churned") * 100, _all_customers(subscriptions))
    return pairs.select("churned", F.concat(pct.cast("string"), F.lit("%")).alias("percentage"))


def plan_after_trial(subscriptions: DataFrame, plans: DataFrame, n: int = 2, trial: int = TRIAL) -> DataFrame:
    """Plan of the ``n``-th history row of customers who had a trial, with counts and shares."""
    hist = ordered_history(subscriptions)
    had_trial = F.max((F.col("plan_id") == trial).cast("int")).over(Window.partitionBy("customer_id"))
    nth = hist.withColumn("_trial", had_trial).filter((F.col("seq") == n) & (F.col("_trial") == 1))
    counts = nth.groupBy("plan_id").agg(F.count(F.lit(1)).alias("customers"))
    share = percent_half_up("customers", _all_customers(subscriptions), 1).cast("double")
    return counts.join(_plan_names(plans), "plan_id", "left") \
        .select("plan_id", "plan_name", "customers", share.alias("percentage"))


def plan_snapshot(subscriptions: DataFrame, plans: DataFrame,
                  as_of: dt.date | str = dt.date(2020, 12, 31)) -> DataFrame:
    """Customers per plan held on ``as_of`` (inclusive) and their share of all customers."""
    cutoff = F.lit(str(as_of)).cast("date")
    current = latest_by(subscriptions.filter(F.col("start_date") <= cutoff), "customer_id",
                        ["start_date", "plan_id"], ["plan_id"])
    counts = current.groupBy("plan_id").agg(F.count(F.lit(1)).alias("customers"))
    share = percent_half_up("customers", _all_customers(subscriptions), 1).cast("double")
    return counts.join(_plan_names(plans), "plan_id", "left") \
        .select("plan_id", "plan_name", "customers", share.alias("percentage"))


def conversions_in_year(subscriptions: DataFrame, plan: int = ANNUAL, year: int = 2020) -> DataFrame:
    """Rows of ``plan`` starting in calendar ``year`` (date range pushed into the scan)."""
    rows = subscriptions.filter((F.col("plan_id") == plan) & (F.col("start_date") >= year_start(year))
                                & (F.col("start_date") < year_start(year + 1)))
    return rows.agg(F.count(F.lit(1)).alias("conversions"))


def days_to_convert(subscriptions: DataFrame, plan: int = ANNUAL) -> DataFrame:
    """Mean days from a customer's first row to each of their ``plan`` rows, rounded half up.

    One aggregate per customer (first date, sum and count of ``plan`` dates) and
    one global sum: no join and no window.
    """
    is_plan = F.col("plan_id") == plan
    per_customer = subscriptions.groupBy("customer_id").agg(
        F.min(epoch_days("start_date")).alias("first"),
        F.sum(F.when(is_plan, epoch_days("start_date"))).alias("plan_days"),
        F.count_if(is_plan).alias("plan_rows"))
    totals = per_customer.agg(
        F.sum(F.col("plan_days") - F.col("plan_rows") * F.col("first")).alias("days"),
        F.sum("plan_rows").alias("rows"))
    return totals.select(div_half_up("days", "rows").alias("avg_days"))


def band_label(idx, width: int, bands: int):
    """'0-30 days', '31-60 days', ... and '+361 days' for the last, open band."""
    low = F.when(idx == 0, F.lit(0)).otherwise(idx * width + 1)
    closed = F.concat(low.cast("string"), F.lit("-"), ((idx + 1) * width).cast("string"), F.lit(" days"))
    return F.when(idx >= bands, F.lit(f"+{bands * width + 1} days")).otherwise(closed)


def days_to_convert_bands(subscriptions: DataFrame, plan: int = ANNUAL, width: int = 30,
                          bands: int = 12) -> DataFrame:
    """Mean days to ``plan`` per ``width``-day band (last band open-ended), with row counts."""
    first = F.min("start_date").over(Window.partitionBy("customer_id"))
    rows = subscriptions.withColumn("first", first).filter(F.col("plan_id") == plan) \
        .withColumn("days", F.datediff("start_date", "first"))
    idx = F.least(floor_div(F.greatest(F.col("days") - 1, F.lit(0)), width), F.lit(bands)).cast("int")
    per_band = rows.groupBy(idx.alias("band_no")).agg(
        F.sum("days").alias("_sum"), F.count(F.lit(1)).alias("customers"))
    return per_band.select("band_no", band_label(F.col("band_no"), width, bands).alias("days_label"),
                           div_half_up("_sum", "customers").alias("avg_days"), "customers")


def downgrades(subscriptions: DataFrame, src: int = PREMIUM, dst: int = STARTER, year: int = 2020) -> DataFrame:
    """Pairs (``dst`` row in ``year``, earlier ``src`` row of the same customer), over rows.

    A running count of earlier ``src`` rows per customer (range frame ending the
    day before) gives each ``dst`` row its number of partners without pairing rows.
    """
    rows = subscriptions.filter(F.col("plan_id").isin(src, dst))
    w = Window.partitionBy("customer_id").orderBy(epoch_days("start_date")) \
        .rangeBetween(Window.unboundedPreceding, -1)
    earlier = F.sum((F.col("plan_id") == src).cast("long")).over(w)
    in_year = (F.col("plan_id") == dst) & (F.col("start_date") >= year_start(year)) \
        & (F.col("start_date") < year_start(year + 1))
    counted = rows.withColumn("_earlier", earlier).filter(in_year)
    return counted.agg(F.coalesce(F.sum("_earlier"), F.lit(0)).cast("long").alias("downgrades"))


def plan_validity_intervals(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Each history row as [valid_from, valid_to) with its position; valid_to NULL when current."""
    hist = ordered_history(subscriptions)
    return hist.join(_plan_names(plans), "plan_id", "left").select(
        "customer_id", F.col("seq").cast("int").alias("seq"), "plan_id", "plan_name",
        F.col("start_date").alias("valid_from"), F.col("next_start_date").alias("valid_to"))


def plan_transition_matrix(subscriptions: DataFrame) -> DataFrame:
    """Moves between consecutive plans: number of moves and of customers making them."""
    moves = ordered_history(subscriptions).filter(F.col("next_plan_id").isNotNull())
    return moves.groupBy(F.col("plan_id").alias("from_plan"), F.col("next_plan_id").alias("to_plan")) \
        .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("customer_id").alias("customers"))


def active_changes(subscriptions: DataFrame, churn: int = CHURN) -> DataFrame:
    """History rows with ``change``: +1 when a customer becomes active, -1 when they churn, else 0.

    A row makes its customer active when its plan is not churn; the change is its
    active flag minus the previous row's (0 before the first row). Summing the
    changes up to a date gives the active customers on that date.
    """
    hist = ordered_history(subscriptions)
    active = (F.col("plan_id") != churn).cast("int")
    before = F.coalesce((F.col("prev_plan_id") != churn).cast("int"), F.lit(0))
    return hist.withColumn("change", active - before)


def month_series(subscriptions: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last month with rows (bounded by the calendar)."""
    bounds = subscriptions.agg(F.min("start_date").alias("lo"), F.max("start_date").alias("hi"))
    return bounds.select(F.explode(F.sequence(month_start("lo"), month_start("hi"),
                                              F.expr("INTERVAL 1 MONTH"))).alias("month"))


def monthly_growth(subscriptions: DataFrame, churn: int = CHURN) -> DataFrame:
    """Per month: customers becoming active (new), churning, active at month end, and growth rate."""
    changes = active_changes(subscriptions, churn).filter(F.col("change") != 0)
    per_month = changes.groupBy(month_start("start_date").alias("month")).agg(
        F.count_if(F.col("change") == 1).alias("new"),
        F.count_if(F.col("change") == -1).alias("churned"),
        F.sum("change").alias("net"))
    series = month_series(subscriptions).join(per_month, "month", "left").na.fill(0, ["new", "churned", "net"])
    w = Window.orderBy("month")
    running = series.withColumn("active", F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    prev = F.lag("active").over(w)
    growth = F.when(prev != 0, (F.col("active") - prev) / prev)
    return running.select("month", F.col("new").cast("long").alias("new"),
                          F.col("churned").cast("long").alias("churned"),
                          F.col("active").cast("long").alias("active"), growth.alias("growth_rate"))


def monthly_cohort_retention(subscriptions: DataFrame, churn: int = CHURN) -> DataFrame:
    """Share of each first-month cohort active at each month end, from month 0 to the last month.

    Active counts are running sums of per-(cohort, month) changes over a
    cohort x month grid, so no customer is expanded over months.
    """
    changes = active_changes(subscriptions, churn).withColumn(
        "cohort_month", month_start(F.min("start_date").over(Window.partitionBy("customer_id"))))
    sizes = changes.filter(F.col("seq") == 1).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"))
    per_month = changes.filter(F.col("change") != 0).groupBy(
        "cohort_month", month_start("start_date").alias("month")).agg(F.sum("change").alias("net"))
    last_month = subscriptions.agg(month_start(F.max("start_date"))).scalar()
    grid = sizes.select("cohort_month", "cohort_size", F.posexplode(F.sequence(
        F.col("cohort_month"), last_month, F.expr("INTERVAL 1 MONTH"))).alias("month_offset", "month"))
    w = Window.partitionBy("cohort_month").orderBy("month_offset") \
        .rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(per_month, ["cohort_month", "month"], "left") \
        .withColumn("active", F.sum(F.coalesce("net", F.lit(0))).over(w))
    return filled.select("cohort_month", F.col("month_offset").cast("int").alias("month_offset"),
                         "cohort_size", F.col("active").cast("long").alias("active"),
                         (F.col("active") / F.col("cohort_size")).alias("retention"))


def plan_steady_state(subscriptions: DataFrame) -> DataFrame:
    """Long-run share per plan under the observed plan-to-plan moves.

    Spark aggregates the moves, the first plans and the plan list (at most
    plans^2 rows whatever the log size); the limit of that small chain is solved
    with numpy in a single task. The solver is defined here so that it travels
    to the Python worker by value.
    """

    def _steady_state(pdf):
        """Limit of x0 P^k for one small chain (rows: kind, a, b, n)."""
        import math

        import numpy as np
        import pandas as pd

        plans = sorted(int(p) for p in pdf.loc[pdf["kind"] == "plan", "a"])
        index = {p: i for i, p in enumerate(plans)}
        size = len(plans)
        counts = np.zeros((size, size))
        for row in pdf[pdf["kind"] == "move"].itertuples():
            counts[index[int(row.a)], index[int(row.b)]] += row.n
        out_moves = counts.sum(axis=1)
        step = np.eye(size)
        moving = out_moves > 0
        step[moving] = counts[moving] / out_moves[moving, None]
        x = np.zeros(size)
        for row in pdf[pdf["kind"] == "start"].itertuples():
            x[index[int(row.a)]] += row.n
        if x.sum() > 0:
            x = x / x.sum()
        power = step.copy()
        for _ in range(64):                      # P^(2^64): far past any mixing time
            power = power @ power
            power = power / power.sum(axis=1, keepdims=True)
        limit = x @ power
        if not np.allclose(limit @ step, limit, atol=1e-9):
            period = math.lcm(*range(1, size + 1))   # periodic chain: average over a full cycle
            acc, cur = np.zeros(size), limit
            for _ in range(period):
                acc, cur = acc + cur, cur @ step
            limit = acc / period
        limit[np.abs(limit) < 1e-12] = 0.0
        return pd.DataFrame({"plan_id": plans, "share": limit})

    hist = ordered_history(subscriptions)
    moves = hist.filter(F.col("next_plan_id").isNotNull()).groupBy(
        F.col("plan_id").alias("a"), F.col("next_plan_id").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    starts = hist.filter(F.col("seq") == 1).groupBy(F.col("plan_id").alias("a")).agg(
        F.count(F.lit(1)).alias("n"))
    seen = subscriptions.select(F.col("plan_id").alias("a")).distinct()
    chain = moves.select(F.lit("move").alias("kind"), "a", "b", "n") \
        .unionByName(starts.select(F.lit("start").alias("kind"), "a", F.lit(None).cast("int").alias("b"), "n")) \
        .unionByName(seen.select(F.lit("plan").alias("kind"), "a", F.lit(None).cast("int").alias("b"),
                                 F.lit(0).cast("long").alias("n")))
    return chain.groupBy(F.lit(0).alias("_chain")).applyInPandas(
        lambda key, pdf: _steady_state(pdf), "plan_id int, share double")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_HISTORY = """h AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
hs AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS seq,
              lag(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS prev_plan,
              lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan,
              lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_start
       FROM h)"""

_TOTAL = "(SELECT count(DISTINCT customer_id) FROM subscriptions)"

CUSTOMER_JOURNEYS_SQL = """
SELECT DISTINCT s.customer_id, s.plan_id, p.plan_name, s.start_date
FROM subscriptions s LEFT JOIN plans p ON s.plan_id = p.plan_id
"""

TOTAL_CUSTOMERS_SQL = """SELECT count(DISTINCT customer_id) AS customers FROM subscriptions"""

MONTHLY_STARTS_SQL = """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, count(*) AS customers
FROM subscriptions WHERE plan_id = 0 GROUP BY 1
"""

PLAN_EVENTS_AFTER_SQL = """
SELECT s.plan_id, p.plan_name, count(*) AS events
FROM subscriptions s LEFT JOIN plans p ON s.plan_id = p.plan_id
WHERE s.start_date >= DATE '2021-01-01' GROUP BY s.plan_id, p.plan_name
"""

CHURN_RATE_SQL = """
WITH t AS (SELECT count(*) FILTER (WHERE plan_id = 4) AS churned, count(DISTINCT customer_id) AS customers
           FROM subscriptions),
r AS (SELECT churned, (2000 * churned + customers) // (2 * customers) AS tenths FROM t)
SELECT churned, printf('%02d.%d%%', tenths // 10, tenths % 10) AS percentage FROM r
"""

CHURN_AFTER_TRIAL_SQL = f"""
WITH p AS (SELECT count(*) AS churned
           FROM subscriptions t JOIN subscriptions c
             ON t.customer_id = c.customer_id AND c.start_date = t.start_date + 7
           WHERE t.plan_id = 0 AND c.plan_id = 4)
SELECT churned, CAST(CAST(round_even(100.0 * churned / {_TOTAL}, 0) AS BIGINT) AS VARCHAR) || '%' AS percentage
FROM p
"""

PLAN_AFTER_TRIAL_SQL = f"""
WITH {_HISTORY},
c AS (SELECT hs.plan_id, count(*) AS customers FROM hs
      WHERE hs.seq = 2 AND hs.customer_id IN (SELECT customer_id FROM subscriptions WHERE plan_id = 0)
      GROUP BY hs.plan_id)
SELECT c.plan_id, p.plan_name, c.customers,
       CAST((2000 * c.customers + {_TOTAL}) // (2 * {_TOTAL}) AS DOUBLE) / 10 AS percentage
FROM c LEFT JOIN plans p ON c.plan_id = p.plan_id
"""

PLAN_SNAPSHOT_SQL = f"""
WITH cur AS (
  SELECT customer_id, plan_id FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn
    FROM subscriptions WHERE start_date <= DATE '2020-12-31') WHERE rn = 1),
c AS (SELECT plan_id, count(*) AS customers FROM cur GROUP BY plan_id)
SELECT c.plan_id, p.plan_name, c.customers,
       CAST((2000 * c.customers + {_TOTAL}) // (2 * {_TOTAL}) AS DOUBLE) / 10 AS percentage
FROM c LEFT JOIN plans p ON c.plan_id = p.plan_id
"""

CONVERSIONS_IN_YEAR_SQL = """
SELECT count(*) AS conversions FROM subscriptions
WHERE plan_id = 3 AND start_date >= DATE '2020-01-01' AND start_date < DATE '2021-01-01'
"""

_DAYS = """f AS (SELECT customer_id, min(start_date) AS first FROM subscriptions GROUP BY customer_id),
d AS (SELECT CAST(s.start_date - f.first AS BIGINT) AS days
      FROM subscriptions s JOIN f ON s.customer_id = f.customer_id WHERE s.plan_id = 3)"""

DAYS_TO_CONVERT_SQL = f"""
WITH {_DAYS}
SELECT CAST((2 * sum(days) + count(*)) // (2 * count(*)) AS BIGINT) AS avg_days FROM d
"""

DAYS_TO_CONVERT_BANDS_SQL = f"""
WITH {_DAYS},
b AS (SELECT CAST(least(greatest(days - 1, 0) // 30, 12) AS INTEGER) AS band_no, days FROM d)
SELECT band_no,
       CASE WHEN band_no = 12 THEN '+361 days'
            ELSE CAST(CASE WHEN band_no = 0 THEN 0 ELSE band_no * 30 + 1 END AS VARCHAR) || '-'
                 || CAST((band_no + 1) * 30 AS VARCHAR) || ' days' END AS days_label,
       CAST((2 * sum(days) + count(*)) // (2 * count(*)) AS BIGINT) AS avg_days,
       count(*) AS customers
FROM b GROUP BY band_no
"""

DOWNGRADES_SQL = """
SELECT count(*) AS downgrades
FROM subscriptions d JOIN subscriptions s ON d.customer_id = s.customer_id AND s.start_date < d.start_date
WHERE d.plan_id = 1 AND s.plan_id = 2 AND d.start_date >= DATE '2020-01-01' AND d.start_date < DATE '2021-01-01'
"""

PLAN_VALIDITY_INTERVALS_SQL = f"""
WITH {_HISTORY}
SELECT hs.customer_id, CAST(hs.seq AS INTEGER) AS seq, hs.plan_id, p.plan_name,
       hs.start_date AS valid_from, hs.next_start AS valid_to
FROM hs LEFT JOIN plans p ON hs.plan_id = p.plan_id
"""

PLAN_TRANSITION_MATRIX_SQL = f"""
WITH {_HISTORY}
SELECT plan_id AS from_plan, next_plan AS to_plan, count(*) AS moves, count(DISTINCT customer_id) AS customers
FROM hs WHERE next_plan IS NOT NULL GROUP BY 1, 2
"""

_MONTH_ENDS = """months AS (
  SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
  FROM range((SELECT date_trunc('month', min(start_date)) FROM subscriptions),
             (SELECT date_trunc('month', max(start_date)) FROM subscriptions) + INTERVAL 1 MONTH,
             INTERVAL 1 MONTH) t(m)),
state AS (
  SELECT m.month, m.month_end, h.customer_id,
         arg_max(h.plan_id, (h.start_date, h.plan_id)) AS plan_id
  FROM months m JOIN (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions) h
    ON h.start_date <= m.month_end
  GROUP BY m.month, m.month_end, h.customer_id)"""

MONTHLY_GROWTH_SQL = f"""
WITH {_HISTORY}, {_MONTH_ENDS},
act AS (SELECT month, count(*) FILTER (WHERE plan_id <> 4) AS active FROM state GROUP BY month),
ch AS (SELECT CAST(date_trunc('month', start_date) AS DATE) AS month,
              CAST(plan_id <> 4 AS INTEGER) - coalesce(CAST(prev_plan <> 4 AS INTEGER), 0) AS change FROM hs),
mc AS (SELECT month, count(*) FILTER (WHERE change = 1) AS new, count(*) FILTER (WHERE change = -1) AS churned
       FROM ch GROUP BY month),
j AS (SELECT m.month, coalesce(mc.new, 0) AS new, coalesce(mc.churned, 0) AS churned,
             coalesce(a.active, 0) AS active
      FROM months m LEFT JOIN mc ON m.month = mc.month LEFT JOIN act a ON m.month = a.month)
SELECT month, CAST(new AS BIGINT) AS new, CAST(churned AS BIGINT) AS churned, CAST(active AS BIGINT) AS active,
       CASE WHEN lag(active) OVER (ORDER BY month) <> 0
            THEN (active - lag(active) OVER (ORDER BY month)) / lag(active) OVER (ORDER BY month) END
         AS growth_rate
FROM j
"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH {_MONTH_ENDS},
cohort AS (SELECT customer_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS cohort_month
           FROM subscriptions GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month),
act AS (SELECT c.cohort_month, s.month, count(*) FILTER (WHERE s.plan_id <> 4) AS active
        FROM state s JOIN cohort c ON s.customer_id = c.customer_id GROUP BY 1, 2)
SELECT z.cohort_month,
       CAST(date_diff('month', z.cohort_month, m.month) AS INTEGER) AS month_offset,
       z.cohort_size, CAST(coalesce(a.active, 0) AS BIGINT) AS active,
       coalesce(a.active, 0) / z.cohort_size AS retention
FROM sizes z JOIN months m ON m.month >= z.cohort_month
LEFT JOIN act a ON a.cohort_month = z.cohort_month AND a.month = m.month
"""

"""Which ways subscribers take through the plans, told as a prefix tree and by trial month.

A journey is a customer's plans in the order of (start_date, plan_id), copies left out. Most customers share a few
journeys, so equal ones are merged before their beginnings are spelled out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.calendar import month_start
from shopfloor.plans.subscriptions import ANNUAL, CHURN, PREMIUM, STARTER, TRIAL


def journey_tree(subscriptions: DataFrame, churn: int = CHURN) -> DataFrame:
    """One row per beginning of a journey, with the customers who reach it, end there or churn next.

    ``avg_days_to_next`` is the mean time until the next step, over customers who take one.
    """
    steps = F.array_sort(F.collect_set(F.struct("start_date", "plan_id")))
    customers = subscriptions.groupBy("customer_id").agg(steps.alias("steps")).select(
        F.transform("steps", lambda s: s["plan_id"]).alias("journey"),
        F.transform("steps", lambda s, i: F.datediff(F.get("steps", i + 1)["start_date"], s["start_date"])).alias("waits"))
    # Per different journey and step: customers, and the days they took to the next step.
    merged = customers.select("journey", F.posexplode("waits").alias("at", "wait")) \
        .groupBy("journey", "at").agg(F.count(F.lit(1)).alias("customers"), F.sum("wait").alias("days"))
    following = F.get("journey", F.col("at") + 1)
    nodes = merged.select(
        F.array_join(F.transform(F.slice("journey", F.lit(1), F.col("at") + 1), lambda p: p.cast("string")), ">").alias("path"),
        (F.col("at") + 1).alias("steps"), following.alias("following"), "customers", "days")
    moved = F.sum(F.when(F.col("following").isNotNull(), F.col("customers")))

    def customers_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("customers"))), F.lit(0)).cast("long")

    return nodes.groupBy("path", "steps").agg(
        F.sum("customers").cast("long").alias("reached"),
        customers_where(F.col("following").isNull()).alias("ended"),
        customers_where(F.col("following") == churn).alias("churned_next"),
        (F.sum("days") / moved).alias("avg_days_to_next"))


def trial_cohort_outcomes(subscriptions: DataFrame, trial: int = TRIAL, starter: int = STARTER, premium: int = PREMIUM,
                          annual: int = ANNUAL, churn: int = CHURN, days: int = 7) -> DataFrame:
    """Per month of the first trial: customers, and how many of them churned, went annual or downgraded.

    Every customer counts once in a column, however often it happened to them. One aggregation per customer finds it all.
    """
    def dates(plan: int):
        return F.collect_set(F.when(F.col("plan_id") == plan, F.col("start_date")))

    customers = subscriptions.groupBy("customer_id").agg(
        F.min(F.when(F.col("plan_id") == trial, F.col("start_date"))).alias("first_trial"),
        dates(trial).alias("trials"), dates(churn).alias("churns"),
        F.max((F.col("plan_id") == annual)).alias("annual"),
        F.min(F.when(F.col("plan_id") == premium, F.col("start_date"))).alias("first_premium"),
        F.max(F.when(F.col("plan_id") == starter, F.col("start_date"))).alias("last_starter")) \
        .filter(F.col("first_trial").isNotNull())
    after_trial = F.arrays_overlap(F.transform("trials", lambda d: F.date_add(d, days)), F.col("churns"))
    return customers.groupBy(month_start("first_trial").alias("trial_month")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(after_trial).alias("churned_after_trial"),
        F.count_if(F.size("churns") > 0).alias("churned"), F.count_if("annual").alias("annual"),
        F.count_if(F.col("last_starter") > F.col("first_premium")).alias("downgraded"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

JOURNEY_TREE_SQL = """
WITH j AS (
  SELECT customer_id, list(plan_id ORDER BY start_date, plan_id) AS plans,
         list(start_date ORDER BY start_date, plan_id) AS dates
  FROM (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions) GROUP BY 1),
n AS (SELECT *, unnest(range(1, len(plans) + 1)) AS k FROM j)
SELECT array_to_string(plans[1:k], '>') AS path, k::INTEGER AS steps, count(*) AS reached,
       count(*) FILTER (k = len(plans)) AS ended, count(*) FILTER (plans[k + 1] = 4) AS churned_next,
       avg(date_diff('day', dates[k], dates[k + 1])) AS avg_days_to_next
FROM n GROUP BY 1, 2
"""

TRIAL_COHORT_OUTCOMES_SQL = """
SELECT date_trunc('month', first_trial)::DATE AS trial_month, count(*) AS customers,
       count(*) FILTER (customer_id IN (
         SELECT t.customer_id FROM subscriptions t JOIN subscriptions c ON t.customer_id = c.customer_id
         WHERE t.plan_id = 0 AND c.plan_id = 4 AND c.start_date = t.start_date + 7)) AS churned_after_trial,
       count(*) FILTER (customer_id IN (SELECT customer_id FROM subscriptions WHERE plan_id = 4)) AS churned,
       count(*) FILTER (customer_id IN (SELECT customer_id FROM subscriptions WHERE plan_id = 3)) AS annual,
       count(*) FILTER (customer_id IN (
         SELECT p.customer_id FROM subscriptions p JOIN subscriptions s ON p.customer_id = s.customer_id
         WHERE p.plan_id = 2 AND s.plan_id = 1 AND s.start_date > p.start_date)) AS downgraded
FROM (SELECT customer_id, min(start_date) AS first_trial FROM subscriptions WHERE plan_id = 0 GROUP BY 1)
GROUP BY 1
"""

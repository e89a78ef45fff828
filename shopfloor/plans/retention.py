"""When subscribers leave a plan, and fair groups to test what keeps them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.calendar import month_start
from shopfloor.operators.history import ordered_history
from shopfloor.plans.subscriptions import CHURN

# Parts into which customers of one plan and month are dealt, so that none has to be sorted in one task.
BLOCKS = 1024


def plan_stays(subscriptions: DataFrame) -> DataFrame:
    """Stays on a plan: ``plan_id``, ``start_date``, and date and plan of the customer's next stay (NULL while open).

    Rows that repeat the plan before them continue its stay.
    """
    starts = ordered_history(subscriptions).filter(~F.col("plan_id").eqNullSafe(F.col("prev_plan_id")))
    stays = Window.partitionBy("customer_id").orderBy("seq")
    return starts.select("customer_id", "plan_id", "start_date", F.lead("start_date").over(stays).alias("end_date"),
                         F.lead("plan_id").over(stays).alias("next_plan_id"))


def plan_survival(subscriptions: DataFrame, churn: int = CHURN) -> DataFrame:
    """Per plan and length of stay at which customers left: how many could, how many did, and the share still there.

    The share multiplies the chances of staying on at every length so far (the Kaplan-Meier estimate), so stays that are
    still open count for as long as they have lasted. Stays are counted per plan and length first; what is
    added up afterwards is no longer than the calendar.
    """
    last_day = subscriptions.agg(F.max("start_date")).scalar()
    days = F.datediff(F.coalesce("end_date", last_day), "start_date")
    lengths = plan_stays(subscriptions).groupBy("plan_id", days.alias("days")).agg(
        F.count(F.lit(1)).alias("stays"), F.count("end_date").alias("ended"),
        F.count_if(F.col("next_plan_id") == churn).alias("churned"))
    of_plan = Window.partitionBy("plan_id").orderBy("days")
    at_risk = F.sum("stays").over(of_plan.rowsBetween(0, Window.unboundedFollowing))
    so_far = of_plan.rowsBetween(Window.unboundedPreceding, 0)
    return lengths.withColumn("at_risk", at_risk) \
        .withColumn("still_on_plan", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far)) \
        .filter("ended > 0").select("plan_id", "days", "at_risk", "ended", "churned", "still_on_plan")


def retention_test_groups(subscriptions: DataFrame, as_of: dt.date | str = dt.date(2021, 12, 31), seed: int = 42,
                          churn: int = CHURN) -> DataFrame:
    """Customers active on ``as_of``, split at random into the groups ``offer`` and ``control``.

    Customers are put in one line, those of the same plan and first month side by side and in random order, and
    join the groups in turn. So the groups' sizes differ by one at most, in all and within each plan and month. All randomness
    comes from hashes of ``seed``: the same customers always get the same groups.
    """
    day = F.lit(str(as_of)).cast("date")
    seeded = F.lit(seed).cast("long")
    draw = F.xxhash64(seeded, "customer_id")
    customers = subscriptions.filter(F.col("start_date") <= day).groupBy("customer_id").agg(
        F.max(F.struct("start_date", "plan_id")).alias("latest"), F.min("start_date").alias("first")) \
        .filter(F.col("latest.plan_id") != churn) \
        .select("customer_id", "latest.plan_id", month_start("first").alias("joined_month"), draw.alias("draw"),
                F.pmod(draw, F.lit(BLOCKS)).alias("block"))
    block = ["plan_id", "joined_month", "block"]
    # One row per plan, month and block, however many customers there are.
    line = Window.orderBy(F.xxhash64(seeded, "plan_id", "joined_month"), *block).rowsBetween(Window.unboundedPreceding, -1)
    ahead = customers.groupBy(*block).agg(F.count(F.lit(1)).alias("n")) \
        .select(*block, F.coalesce(F.sum("n").over(line), F.lit(0)).alias("ahead"))
    place = F.row_number().over(Window.partitionBy(*block).orderBy("draw", "customer_id"))
    turn = F.pmod(F.col("ahead") + F.col("place") + F.pmod(F.xxhash64(seeded), F.lit(2)), F.lit(2))
    return customers.withColumn("place", place).join(ahead, block).select(
        "customer_id", "plan_id", "joined_month", F.when(turn == 0, "offer").otherwise("control").alias("test_group"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PLAN_SURVIVAL_SQL = """
WITH h AS (
  SELECT *, lag(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS before
  FROM (SELECT DISTINCT customer_id, start_date, plan_id FROM subscriptions)),
s AS (
  SELECT plan_id, start_date, lead(start_date) OVER w AS until, lead(plan_id) OVER w AS following
  FROM h WHERE before IS DISTINCT FROM plan_id WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)),
d AS (SELECT *, date_diff('day', start_date, coalesce(until, (SELECT max(start_date) FROM subscriptions))) AS days FROM s),
e AS (SELECT plan_id, days, count(*) AS ended, count(*) FILTER (following = 4) AS churned FROM d WHERE until IS NOT NULL GROUP BY 1, 2),
r AS (SELECT e.*, (SELECT count(*) FROM d WHERE d.plan_id = e.plan_id AND d.days >= e.days) AS at_risk FROM e)
SELECT plan_id, days::INTEGER AS days, at_risk, ended, churned,
       product(1 - ended / at_risk) OVER (PARTITION BY plan_id ORDER BY days) AS still_on_plan
FROM r
"""

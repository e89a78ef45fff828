"""Churn propensity: chance that an active subscriber churns within a horizon.

Features describe a customer's plan history as of a date; labels say whether a
churn row follows within ``horizon_days``. A logistic regression (Spark MLlib,
trained on the executors) learns from snapshots taken one, two, ... horizons
before the end of the log, whose outcomes are known, and scores every customer
active at the end of the log.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.lookup import checked_broadcast
from shopfloor.operators.partitions import partitions_for
from shopfloor.plans.subscriptions import CHURN

FEATURES = ["tenure_days", "days_on_plan", "changes", "past_churns"]
# Weight of older snapshots in the calibration: they only count if nobody was active at the latest one.
OLDER_WEIGHT = 1e-6


def churn_snapshots(subscriptions: DataFrame, horizon_days: int, back: list[int], churn: int = CHURN) -> DataFrame:
    """Customers active at each snapshot, with history features and whether they churn within the horizon after it.

    Snapshot ``i`` of ``back`` lies ``i`` horizons before the last date of the log. Each customer's history is gathered once
    and serves all of them.
    """
    last = subscriptions.agg(F.max("start_date")).scalar()
    histories = subscriptions.repartition(partitions_for(subscriptions), "customer_id") \
        .groupBy("customer_id").agg(F.collect_set(F.struct("start_date", "plan_id")).alias("history"))
    rows = histories.withColumn("snapshot", F.explode(F.array(*map(F.lit, back)))) \
        .withColumn("as_of", F.date_sub(last, F.col("snapshot") * horizon_days)).withColumn("until", F.date_add("as_of", horizon_days))
    seen = F.filter("history", lambda e: e["start_date"] <= F.col("as_of"))
    soon = F.exists("history", lambda e: (e["start_date"] > F.col("as_of")) & (e["start_date"] <= F.col("until")) & (e["plan_id"] == churn))
    per_customer = rows.withColumn("seen", seen).withColumn("_cur", F.array_max("seen"))
    return per_customer.filter(F.col("_cur.plan_id") != churn).select(
        "customer_id", "snapshot", F.col("_cur.plan_id").alias("plan_id"),
        F.datediff("as_of", F.array_min("seen")["start_date"]).cast("double").alias("tenure_days"),
        F.datediff("as_of", "_cur.start_date").cast("double").alias("days_on_plan"),
        F.size("seen").cast("double").alias("changes"),
        F.size(F.filter("seen", lambda e: e["plan_id"] == churn)).cast("double").alias("past_churns"),
        F.coalesce(soon, F.lit(False)).cast("double").alias("label"))


def training_set(subscriptions: DataFrame, horizon_days: int = 90, snapshots: int = 3,
                 churn: int = CHURN) -> DataFrame:
    """Labelled feature rows from snapshots 1..``snapshots``; ``recency`` lets the latest set the level of the scores."""
    return churn_snapshots(subscriptions, horizon_days, list(range(1, snapshots + 1)), churn) \
        .withColumn("recency", F.when(F.col("snapshot") == 1, 1.0).otherwise(OLDER_WEIGHT))


def churn_model(reg_param: float = 0.01) -> Pipeline:
    """Plan one-hot plus history features into a regularised logistic regression, calibrated on the latest snapshot.

    All snapshots teach which customers are likelier to churn. How many do so changes over time, so a second
    regression on the first one's margin fits the probabilities to the latest known outcomes.
    """
    return Pipeline(stages=[
        OneHotEncoder(inputCols=["plan_id"], outputCols=["plan_vec"], handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=["plan_vec", *FEATURES], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, standardization=True,
                           rawPredictionCol="margins", probabilityCol="pooled_probability",
                           predictionCol="pooled_prediction"),
        VectorSlicer(inputCol="margins", outputCol="margin", indices=[1]),
        LogisticRegression(featuresCol="margin", labelCol="label", weightCol="recency"),
    ])


def churn_propensity(subscriptions: DataFrame, plans: DataFrame, horizon_days: int = 90,
                     snapshots: int = 3, churn: int = CHURN) -> DataFrame:
    """Every customer active at the end of the log with their churn probability over the horizon."""
    examples = training_set(subscriptions, horizon_days, snapshots, churn).persist()  # every stage of the model reads them
    model = churn_model().fit(examples)
    examples.unpersist()
    scored = model.transform(churn_snapshots(subscriptions, horizon_days, [0], churn))
    names = checked_broadcast(plans.select("plan_id", "plan_name"))
    return scored.join(names, "plan_id", "left").select(
        "customer_id", "plan_id", "plan_name",
        F.col("tenure_days").cast("int").alias("tenure_days"),
        F.col("days_on_plan").cast("int").alias("days_on_plan"),
        vector_to_array("probability")[1].alias("churn_probability"))

"""Hot-key handling: salted joins give the plain join's rows and balance the hot key."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopfloor.operators.skew import hot_keys, salted_join, skew_safe_join
from tests.compare import rows_of_spark


def skewed(spark, n=60_000):
    # made-up rows: key "HOT" holds a third of them, some keys are NULL, and rows repeat
    facts = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
         .when(F.col("id") % 101 == 0, F.lit(None))
         .otherwise(F.concat(F.lit("K"), (F.col("id") % 700).cast("string"))).alias("k"),
        (F.col("id") % 17).alias("v"))
    dims = spark.createDataFrame([("HOT", 1), ("K1", 2), ("K2", 3), ("K2", 4), (None, 5)], "k string, d int")
    return facts, dims


def test_hot_keys_are_bounded(spark):
    facts, _ = skewed(spark)
    assert [r.k for r in hot_keys(facts, "k", 0.01).collect()] == ["HOT"]
    assert hot_keys(facts, "k", 0.5).count() == 0
    assert hot_keys(facts, ["k", "v"], 0.01).count() <= 100


def test_salted_join_equals_plain_join(spark):
    facts, dims = skewed(spark)
    for how in ("inner", "left"):
        expected = rows_of_spark(facts.join(dims, "k", how))
        actual = rows_of_spark(salted_join(facts, dims, "k", how, share=0.01, salts=16))
        assert actual == expected, how


def test_salted_join_spreads_the_hot_key(spark):
    facts, dims = skewed(spark)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = salted_join(facts, dims, "k", "left", share=0.01, salts=16) \
            .groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in parts) == facts.join(dims, "k", "left").count()
        assert max(r["count"] for r in parts) < 20_000 / 2          # the hot key alone has 20,000 rows
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_skew_safe_join_both_paths(spark):
    facts, dims = skewed(spark)
    expected = rows_of_spark(facts.join(dims, "k", "left"))
    assert rows_of_spark(skew_safe_join(facts, dims, "k", "left")) == expected
    assert rows_of_spark(skew_safe_join(facts, dims, "k", "left", max_broadcast_rows=1, share=0.01)) == expected


def test_ledger_salted_path_matches_sql(spark, data_root):
    # force the shuffled, salted path on real tables and compare with the reference SQL
    from shopfloor.plans import loyalty as L
    from shopfloor.sources.tables import read_table
    from tests.compare import rows_of_duckdb

    data_dir = f"{data_root}/sf0.01"
    p, m, mem = (read_table(spark, data_dir, t) for t in ("purchases", "menu", "members"))
    ledger = L.membership_ledger(p, m, mem, max_broadcast_rows=0)
    plan = ledger._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    assert rows_of_spark(ledger) == rows_of_duckdb(L.MEMBERSHIP_LEDGER_SQL, data_dir)

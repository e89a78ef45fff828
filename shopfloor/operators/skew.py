"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a customer with a
third of all purchases would make one task do a third of the work. Adaptive
execution can split such partitions only when both join inputs come straight
from a shuffle, which is not the case when the other side was just aggregated
on the same key. ``salted_join`` therefore handles hot keys explicitly:

1. ``hot_keys`` finds the keys holding more than ``share`` of the fact rows. At
   most ``1 / share`` keys can, so the set has a proven size bound and is
   broadcast.
2. Fact rows of hot keys get a salt in ``[0, salts)`` from a hash of the row;
   all other rows get salt 0.
3. Dimension rows of hot keys are repeated once per salt; others keep salt 0.
4. The join runs on (key, salt), spreading each hot key over ``salts`` tasks,
   while cold keys join exactly as before. Only hot dimension rows are copied:
   at most ``salts / share`` extra rows.

A key hurts once it holds more than about one partition's worth of rows, so the
defaults follow the cluster: ``share`` 0.1% and as many salts as shuffle
partitions.

Salts come from a hash of the row, not a random number, so a recomputed
partition after an executor loss gets the same salts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.001


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def hot_keys(df: DataFrame, key, share: float = HOT_SHARE) -> DataFrame:
    """Keys holding more than ``share`` of the rows (at most ``1 / share`` keys)."""
    keys = _keys(key)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return heavy(counts, keys, "_rows", share, total=df.agg(F.count(F.lit(1))).scalar())


def heavy(counts: DataFrame, key, count_col: str, share: float = HOT_SHARE, total=None) -> DataFrame:
    """Keys of a per-key count table whose count exceeds ``share`` of ``total``.

    ``total`` (a Column, e.g. a scalar subquery) defaults to the sum of the
    counts; passing a cheaper upper bound such as the raw row count of the
    source, which Parquet answers from file footers, avoids recomputing the counts.
    At most ``1 / share`` keys can pass either way.
    """
    if total is None:
        total = counts.agg(F.sum(count_col)).scalar()
    return counts.filter(F.col(count_col) > total * F.lit(share)).select(*_keys(key))


def salted_join(fact: DataFrame, dim: DataFrame, key, how: str = "inner", hot: DataFrame | None = None,
                share: float = HOT_SHARE, salts: int | None = None) -> DataFrame:
    """``fact.join(dim, key, how)`` (``how`` inner or left) with hot keys spread over ``salts`` tasks.

    ``key`` is a column name or a list of them. ``hot`` may hold hot keys the
    caller already found (it must come from ``heavy``/``hot_keys`` so its size is
    bounded); otherwise they are counted from ``fact``. ``salts`` defaults to the
    session's shuffle partitions (at least 8).
    """
    keys = _keys(key)
    if salts is None:
        salts = max(8, int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = hot if hot is not None else hot_keys(fact, keys, share)
    hot = F.broadcast(found.select(*keys).withColumn("_hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = fact.join(hot, keys, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int")) \
        .drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.join(hot, keys, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return salted_fact.join(salted_dim, [*keys, "_salt"], how).drop("_salt")


# Largest dimension (rows) broadcast instead of shuffled; a broadcast join never moves fact rows.
MAX_BROADCAST_ROWS = 500_000


def skew_safe_join(fact: DataFrame, dim: DataFrame, key, how: str = "inner", hot: DataFrame | None = None,
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS, share: float = HOT_SHARE,
                   salts: int | None = None) -> DataFrame:
    """Join a large, possibly skewed ``fact`` to ``dim`` without a straggler task.

    When ``dim`` has at most ``max_broadcast_rows`` rows (a bounded probe), it is
    broadcast: fact rows stay where they are, so hot keys cost nothing extra.
    Beyond that bound the join is shuffled with hot keys salted (``salted_join``).
    """
    if dim.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return fact.join(F.broadcast(dim), _keys(key), how)
    return salted_join(fact, dim, key, how, hot=hot, share=share, salts=salts)

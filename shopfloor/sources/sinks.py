"""Table sinks: idempotent replacement of whole Parquet tables.

``replace_table`` overwrites a table and reads it back, so running a job twice leaves the same table.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import path_join

VERSION_COL = "version"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_version(spark: SparkSession, path: str) -> tuple[int, DataFrame] | None:
    """Number and rows of the newest version of the table at ``path``, or None if there is no table yet."""
    try:
        versions = spark.read.parquet(path)
    except AnalysisException:
        return None
    newest = versions.agg(F.max(VERSION_COL)).first()[0]
    return newest, versions.where(F.col(VERSION_COL) == newest).drop(VERSION_COL)


def add_version(df: DataFrame, path: str, number: int) -> DataFrame:
    """Write ``df`` as version ``number`` of the table at ``path`` and return the stored rows.

    Unlike an overwrite this may read the version before, and a failed write leaves that one in place.
    """
    return replace_table(df, path_join(path, f"{VERSION_COL}={number}"))


def replace_bucketed_table(df: DataFrame, path: str, key: str, buckets: int | None = None) -> DataFrame:
    """Overwrite the table at ``path`` bucketed (and sorted) by ``key``; return it as a bucketed table.

    Tables written with the same bucket count on the same key can later be joined
    and grouped on that key without shuffling either side. The table is
    registered in the session catalog under a name derived from its path, which
    is what lets Spark plan the bucketed reads. ``buckets`` defaults to the
    session's shuffle partitions.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = "shopfloor_" + hashlib.sha1(path.encode()).hexdigest()[:16]
    # Rows of one bucket meet in one task first, so that each bucket is one file.
    df.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return spark.table(name)

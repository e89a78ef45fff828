"""Entry points taking ``(spark, data_dir)``: read the raw tables, run an analysis.

``data_dir`` holds one ``<table>.parquet`` per raw table. Jobs that store a
table write it under ``output_dir`` (default ``<warehouse>/shopfloor``) and return
the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.session import output_root, path_join
from shopfloor.sources.tables import read_table


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def table_location(spark: SparkSession, output_dir: str | None, *parts: str) -> str:
    return path_join(output_dir or output_root(spark), *parts)

"""Readers for the raw tables.

A table ``name`` lives at ``<data_dir>/<name>.parquet``, either one file or a
folder of part files. Batch readers use the declared schema; stream readers use
it too, as Structured Streaming requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.sources.schemas import schema_of
from shopfloor.session import path_join


def table_path(data_dir: str, name: str) -> str:
    return path_join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a raw table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def _single_file_glob(path: str) -> str:
    """The file stream source lists a folder or a glob, not a lone file.

    Wrapping the last character in a character class turns the path into a glob
    that matches only itself, so a single Parquet file can feed a stream too.
    """
    return path[:-1] + "[" + path[-1] + "]"


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None, source_path: str | None = None) -> DataFrame:
    """Streaming read of a raw table (or of ``source_path``, a landing folder).

    New files dropped into a landing folder are picked up by later micro-batches;
    the offsets live in the query's checkpoint, so a restart neither skips nor
    repeats a file.
    """
    path = source_path or table_path(data_dir, name)
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet"):
        path = _single_file_glob(path)
    return reader.parquet(path)

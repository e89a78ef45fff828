"""Shared helpers: reading the input tables and storing intermediate tables."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import path_join
from shopfloor.sources.tables import table_path


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table with the schema its files declare."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and every executor see, named by ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage that all executors share")
    root = tempfile.mkdtemp(prefix="shopfloor-llm-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps start from the stored rows, so a lost executor costs a reread and
    not a recomputation, and a table that is used twice is computed once.
    """
    spark = df.sparkSession
    path = path_join(shared_folder(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file, read on the driver and sent to tasks with the job.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def kept_in_process(key: tuple, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once in this Python process and shared by the tasks that run in it one after another.

    Every task gets its own copy of this library's functions and their globals, so the object hangs on a module that
    belongs to the process. Only the last one is held, which bounds the memory that idle workers take.
    """
    shelf = sys.modules.setdefault("_shopfloor_kept", ModuleType("_shopfloor_kept"))
    if getattr(shelf, "key", None) != key:
        shelf.key = shelf.value = None  # frees the one before first
        shelf.value = make()
        shelf.key = key
    return shelf.value


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_slices(batch: pa.RecordBatch, column: int, limit: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose values in ``column`` hold about ``limit`` bytes, or one row if it is longer."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()  # workers live on, and so would their largest batch


def text_key(text: str) -> Column:
    """A hash that, with the doc_id, stands for a row; ids alone may be repeated or missing."""
    return F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))


def without(docs: DataFrame, rejected: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose (doc_id, text_key) is in ``rejected``.

    The rejected keys are stored first, so Spark knows their size: it sends few of them to all tasks and shuffles many.
    """
    own, key = free_name(docs, "_id"), free_name(docs, "_key")
    keys = stored(rejected.select(F.col("doc_id").alias(own), F.col("text_key").alias(key)).distinct(), "rejected")
    return docs.join(keys, F.col("doc_id").eqNullSafe(F.col(own)) & (text_key(text) == F.col(key)), "left_anti")

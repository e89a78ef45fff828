"""Streaming jobs run to completion over the raw feeds.

Each job reads its feed as a stream (a landing folder in production, the raw table file here), appends what is new
and returns the maintained table. Offsets live under ``spark.checkpoint.dir``, rows and tables under the output folder, in
places derived from the feed path: a rerun over the same feed goes on where the last one stopped. Appended rows belong to
one checkpoint. If ``spark.checkpoint.dir`` moves, a new set of rows starts and the whole feed is read again.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from shopfloor.jobs import table_location, tables
from shopfloor.plans.delivery import clean_order_lines
from shopfloor.session import checkpoint_root, path_join
from shopfloor.sources.sinks import replace_table
from shopfloor.sources.tables import stream_table, table_path
from shopfloor.streaming import jobs as J


def _short_hash(*texts: str) -> str:
    return hashlib.sha1("\n".join(texts).encode()).hexdigest()[:12]


def _holds_rows(reader: DataFrameReader, folder: str) -> bool:
    try:
        return bool(reader.load(folder).head(1))
    except AnalysisException:  # no such folder yet
        return False


def _append_new(spark: SparkSession, job: str, rows: DataFrame, feeds: list[str], output_dir: str | None) -> DataFrame:
    """Append what is new in the feeds of ``rows`` to the job's stored rows; return all of them."""
    folder = table_location(spark, output_dir, "streams", job)
    checkpoint = path_join(checkpoint_root(spark), "shopfloor", f"{job}-{_short_hash(folder, *feeds)}")
    table = path_join(folder, f"rows-{_short_hash(checkpoint)}")
    started = _holds_rows(spark.read.format("text"), path_join(checkpoint, "metadata"))
    if not started and _holds_rows(spark.read.format("parquet").schema(rows.schema), table):
        raise RuntimeError(f"{checkpoint} no longer tells which rows {table} holds; remove that table to read the feed again")
    J.run_to_end(J.append_rows(rows, table, checkpoint))
    return spark.read.schema(rows.schema).parquet(table)


def _replace(spark: SparkSession, job: str, feeds: list[str], output_dir: str | None, current: DataFrame) -> DataFrame:
    return replace_table(current, table_location(spark, output_dir, "streams", job, f"table-{_short_hash(*feeds)}"))


def order_lines_stream_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                              source_path: str | None = None) -> DataFrame:
    """Clean the order-line feed as a stream into the cleaned line table; returns that table."""
    feed = stream_table(spark, data_dir, "customer_orders", source_path=source_path)
    feeds = [source_path or table_path(data_dir, "customer_orders")]
    return _append_new(spark, "order_lines", clean_order_lines(feed), feeds, output_dir)


def dispatch_stream_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           source_path: str | None = None) -> DataFrame:
    """Merge the dispatch feed as a stream into the table keyed by order; returns the current table."""
    feed = stream_table(spark, data_dir, "runner_orders", source_path=source_path)
    feeds = [source_path or table_path(data_dir, "runner_orders")]
    rows = _append_new(spark, "dispatches", J.typed_dispatches(feed), feeds, output_dir)
    return _replace(spark, "dispatches", feeds, output_dir, J.current_dispatches(rows))


def loyalty_points_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          source_path: str | None = None) -> DataFrame:
    """Running points per customer over the purchase feed; returns the current totals."""
    feed = stream_table(spark, data_dir, "purchases", source_path=source_path)
    feeds = [source_path or table_path(data_dir, "purchases")]
    rows = _append_new(spark, "loyalty_points", J.unit_points(feed, *tables(spark, data_dir, "menu")), feeds, output_dir)
    return _replace(spark, "loyalty_points", feeds, output_dir, J.points_by_customer(rows))


def hourly_volume_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         source_path: str | None = None) -> DataFrame:
    """Units and distinct orders per clock hour over the order-line feed, late rows included."""
    feed = stream_table(spark, data_dir, "customer_orders", source_path=source_path).select("order_id", "order_time")
    feeds = [source_path or table_path(data_dir, "customer_orders")]
    rows = _append_new(spark, "hourly_volume", feed, feeds, output_dir)
    return _replace(spark, "hourly_volume", feeds, output_dir, J.volume_by_hour(rows))


def current_plan_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        source_path: str | None = None) -> DataFrame:
    """Each customer's current plan kept up to date from the change-log feed."""
    feed = stream_table(spark, data_dir, "subscriptions", source_path=source_path)
    feeds = [source_path or table_path(data_dir, "subscriptions")]
    rows = _append_new(spark, "current_plan", feed, feeds, output_dir)
    return _replace(spark, "current_plan", feeds, output_dir, J.latest_plans(rows, *tables(spark, data_dir, "plans")))


def order_status_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        source_path: str | None = None, dispatch_path: str | None = None) -> DataFrame:
    """Status board of all orders from the order-line and dispatch feeds, whichever of the two is ahead.

    ``source_path`` and ``dispatch_path`` are the landing folders of the two feeds.
    """
    lines = stream_table(spark, data_dir, "customer_orders", source_path=source_path)
    dispatches = stream_table(spark, data_dir, "runner_orders", source_path=dispatch_path)
    feeds = [source_path or table_path(data_dir, "customer_orders"), dispatch_path or table_path(data_dir, "runner_orders")]
    rows = _append_new(spark, "order_status", J.order_events(lines, dispatches), feeds, output_dir)
    return _replace(spark, "order_status", feeds, output_dir, J.order_status(rows))

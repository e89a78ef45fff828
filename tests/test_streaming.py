"""Streaming jobs: after a stop and a restart every input row is applied exactly once.

Each test lands part of a raw table as Parquet files in a landing folder, drains
the stream, lands the rest (with re-sent copies and late rows), drains again from
the same checkpoint, and compares the maintained table with the batch result.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopfloor.jobs import delivery as delivery_jobs
from shopfloor.jobs import loyalty as loyalty_jobs
from shopfloor.jobs import streams
from shopfloor.operators.history import latest_by
from shopfloor.streaming.jobs import ORDER_STATUS_SQL
from tests.compare import rows_of_duckdb, rows_of_spark


def land(folder: str, table, name: str) -> None:
    pq.write_table(table, os.path.join(folder, name))


def split_feed(data_dir: str, table: str, tail_copies: int = 50):
    """Three slices of a raw table; the last one re-sends rows of the first and the
    newest rows of the first slice arrive last, so late and repeated rows are both exercised."""
    full = pq.read_table(f"{data_dir}/{table}.parquet")
    n = full.num_rows
    first, second, third = full.slice(0, n // 3), full.slice(n // 3, n // 3), full.slice(2 * (n // 3))
    return full, [first, second, third, first.slice(0, tail_copies)]


def run_twice(spark, job, data_dir, table):
    landing = tempfile.mkdtemp(prefix="landing-")
    output = tempfile.mkdtemp(prefix="stream-out-")
    _, parts = split_feed(data_dir, table)
    land(landing, parts[0], "part-0.parquet")
    land(landing, parts[1], "part-1.parquet")

    def rows():  # read at once: the next run replaces the table
        return rows_of_spark(job(spark, data_dir, output_dir=output, source_path=landing))

    first = sum(rows().values())
    land(landing, parts[2], "part-2.parquet")
    land(landing, parts[3], "part-3.parquet")
    second = rows()
    return first, second, rows(), landing  # nothing new for the last run: no change


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_order_lines_ingest_exactly_once(spark, data_dir):
    first, final, again, landing = run_twice(spark, streams.order_lines_stream_ingest, data_dir, "customer_orders")
    batch = delivery_jobs.D.clean_order_lines(spark.read.schema(
        "order_id bigint, customer_id bigint, pizza_id int, exclusions string, extras string, "
        "order_time timestamp").parquet(landing))
    assert 0 < first < sum(final.values())
    assert final == rows_of_spark(batch) == again


def test_dispatch_upsert_keeps_one_row_per_order(spark, data_dir):
    _, final, again, _ = run_twice(spark, streams.dispatch_stream_upsert, data_dir, "runner_orders")
    batch = delivery_jobs.clean_dispatches(spark, data_dir, output_dir=tempfile.mkdtemp())
    assert final == rows_of_spark(batch) == again


def test_running_points_match_batch(spark, data_dir):
    first, final, again, landing = run_twice(spark, streams.loyalty_points_stream, data_dir, "purchases")
    # the landing folder holds the first third twice over: each landed row is a unit
    purchases = spark.read.schema("customer_id string, order_date date, product_id int").parquet(landing)
    menu = spark.read.parquet(f"{data_dir}/menu.parquet")
    batch = loyalty_jobs.L.loyalty_points(purchases, menu)
    assert final == rows_of_spark(batch) == again


def test_hourly_volume_counts_late_rows_once(spark, data_dir):
    _, final, again, landing = run_twice(spark, streams.hourly_volume_stream, data_dir, "customer_orders")
    lines = spark.read.parquet(landing)
    batch = lines.groupBy(F.date_trunc("hour", "order_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("units"), F.count_distinct("order_id").alias("orders"))
    assert final == rows_of_spark(batch) == again


def test_current_plan_ignores_arrival_order(spark, data_dir):
    _, final, again, _ = run_twice(spark, streams.current_plan_stream, data_dir, "subscriptions")
    subs = spark.read.parquet(f"{data_dir}/subscriptions.parquet")
    plans = spark.read.parquet(f"{data_dir}/plans.parquet")
    latest = latest_by(subs.withColumn("since", subs.start_date), "customer_id", ["start_date", "plan_id"],
                       ["plan_id", "since"])
    batch = latest.join(plans.select("plan_id", "plan_name"), "plan_id", "left") \
        .select("customer_id", "plan_id", "plan_name", "since")
    assert final == rows_of_spark(batch) == again


def test_registered_stream_over_table_file(spark, data_root):
    out = tempfile.mkdtemp(prefix="stream-out-")
    data_dir = f"{data_root}/sf0.001"
    streamed = streams.loyalty_points_stream(spark, data_dir, output_dir=out)
    assert rows_of_spark(streamed) == rows_of_spark(loyalty_jobs.loyalty_points(spark, data_dir))


def test_new_output_folder_replays_the_feed(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    first_out = tempfile.mkdtemp(prefix="stream-out-")
    expected = rows_of_spark(streams.order_lines_stream_ingest(spark, data_dir, output_dir=first_out))
    # a different (new, empty) output folder must not reuse the first table's offsets
    second_out = tempfile.mkdtemp(prefix="stream-out-")
    assert rows_of_spark(streams.order_lines_stream_ingest(spark, data_dir, output_dir=second_out)) == expected


def test_table_starts_anew_when_its_checkpoint_is_lost(spark, data_dir, monkeypatch):
    landing, output = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-out-")
    _, parts = split_feed(data_dir, "purchases")
    land(landing, parts[0], "part-0.parquet")
    streams.loyalty_points_stream(spark, data_dir, output_dir=output, source_path=landing)
    lost = tempfile.mkdtemp(prefix="new-checkpoints-")  # a new checkpoint folder holds no offsets
    monkeypatch.setattr(streams, "checkpoint_root", lambda spark: lost)
    land(landing, parts[1], "part-1.parquet")
    land(landing, parts[2], "part-2.parquet")
    final = streams.loyalty_points_stream(spark, data_dir, output_dir=output, source_path=landing)
    purchases = spark.read.schema("customer_id string, order_date date, product_id int").parquet(landing)
    batch = loyalty_jobs.L.loyalty_points(purchases, spark.read.parquet(f"{data_dir}/menu.parquet"))
    assert rows_of_spark(final) == rows_of_spark(batch)


def test_stored_rows_without_their_checkpoint_are_refused(spark, data_dir, monkeypatch):
    scratch, output = tempfile.mkdtemp(prefix="checkpoints-"), tempfile.mkdtemp(prefix="stream-out-")
    place = os.path.join(scratch, "current")
    monkeypatch.setattr(streams, "checkpoint_root", lambda spark: place)
    for folder in ("before", "after"):  # the same place, first with offsets, then without
        os.mkdir(os.path.join(scratch, folder))
        os.symlink(os.path.join(scratch, folder), f"{place}-{folder}")
        os.replace(f"{place}-{folder}", place)
        if folder == "before":
            assert streams.loyalty_points_stream(spark, data_dir, output_dir=output).count() > 0
    with pytest.raises(RuntimeError, match="no longer tells"):
        streams.loyalty_points_stream(spark, data_dir, output_dir=output)


def test_order_status_whichever_feed_is_ahead(spark, data_dir):
    """Lines and dispatches of an order arrive in any order, over several runs, some rows late and some twice."""
    orders, dispatches, output = (tempfile.mkdtemp(prefix=name) for name in ("orders-", "dispatches-", "stream-out-"))
    lines, line_parts = split_feed(data_dir, "customer_orders", tail_copies=0)
    sent, sent_parts = split_feed(data_dir, "runner_orders")

    def status():
        return streams.order_status_stream(spark, data_dir, output_dir=output, source_path=orders, dispatch_path=dispatches)

    for number, (line_part, sent_part) in enumerate(zip(line_parts[:3], sent_parts[2::-1])):
        land(orders, line_part, f"part-{number}.parquet")
        land(dispatches, sent_part, f"part-{number}.parquet")
        seen = status().count()
    land(dispatches, sent_parts[3], "part-3.parquet")  # re-sent copies
    final = rows_of_spark(status())
    assert seen == len(final) == len(set(lines["order_id"].to_pylist()) | set(sent["order_id"].to_pylist()))
    assert final == rows_of_spark(status())
    assert final == rows_of_duckdb(ORDER_STATUS_SQL, data_dir)

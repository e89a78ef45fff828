"""Jobs that store tables: a second run leaves the same table."""

from __future__ import annotations

import tempfile

import pytest

from shopfloor.jobs import delivery, loyalty, subscriptions
from tests.compare import rows_of_spark

JOBS = [delivery.add_product, delivery.store_ratings, delivery.clean_dispatches, loyalty.membership_ledger,
        subscriptions.payment_ledger]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_rerun_is_idempotent(spark, data_root, job):
    data_dir = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="stored-")
    first = rows_of_spark(job(spark, data_dir, output_dir=out))
    second = rows_of_spark(job(spark, data_dir, output_dir=out))
    assert first == second and sum(first.values()) > 0


def test_customer_journeys_with_chosen_ids(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    some = [r.customer_id for r in spark.read.parquet(f"{data_dir}/subscriptions.parquet")
            .select("customer_id").distinct().orderBy("customer_id").limit(3).collect()]
    rows = subscriptions.customer_journeys(spark, data_dir, ids=some).collect()
    assert {r.customer_id for r in rows} == set(some)
    keys = [(r.customer_id, r.start_date, r.plan_id) for r in rows]
    assert keys == sorted(keys) and len(keys) == len(set(keys))
    # The same ids given as a DataFrame (with a repeated id) select the same rows.
    id_frame = spark.createDataFrame([(i,) for i in some + some[:1]], "customer_id bigint")
    assert subscriptions.customer_journeys(spark, data_dir, ids=id_frame).collect() == rows
    # Without ids every customer's history is returned.
    everyone = subscriptions.customer_journeys(spark, data_dir)
    log = spark.read.parquet(f"{data_dir}/subscriptions.parquet")
    assert everyone.count() == log.select("customer_id", "plan_id", "start_date").distinct().count()

"""Streaming tables, drained over a whole raw table, equal their reference SQL."""

from __future__ import annotations

import tempfile

import pytest

from shopfloor.jobs import streams
from shopfloor.plans import delivery as D
from shopfloor.plans import loyalty as L
from shopfloor.streaming import jobs as S
from tests.compare import diff, rows_of_duckdb, rows_of_spark


CASES = [(streams.hourly_volume_stream, S.HOURLY_VOLUME_SQL),
         (streams.current_plan_stream, S.CURRENT_PLAN_SQL),
         (streams.order_status_stream, S.ORDER_STATUS_SQL),
         (streams.order_lines_stream_ingest, D.CLEAN_ORDER_LINES_SQL),
         (streams.dispatch_stream_upsert, D.CLEAN_DISPATCHES_SQL),
         (streams.loyalty_points_stream, L.LOYALTY_POINTS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_stream_equals_sql(spark, data_root, job, sql):
    data_dir = f"{data_root}/odd"
    expected = rows_of_duckdb(sql, data_dir)
    actual = rows_of_spark(job(spark, data_dir, output_dir=tempfile.mkdtemp(prefix="stream-sql-")))
    assert actual == expected, diff(expected, actual)

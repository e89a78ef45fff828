"""Quantiles as distributed aggregates.

``percentile_approx`` keeps a fixed-size sketch per group and partition, so a
quantile over any number of rows is one partial aggregation plus a small merge.
(The least-squares fits use ``regr_slope``, ``regr_intercept``, ``regr_r2`` and
``corr`` directly, which likewise keep a handful of running moments per group.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_quantiles(col: str, probs: list[float], accuracy: int = 10_000) -> Column:
    """Approximate quantiles (values from the data, rank error at most n / accuracy)."""
    return F.percentile_approx(F.col(col), probs, accuracy)

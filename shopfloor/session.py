"""Session construction and the shared locations jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock timestamps, adaptive execution with
# skew-join splitting, streaming state kept in RocksDB (off the JVM heap, so per-customer
# and per-order state can outgrow executor memory), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shopfloor", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` so one shuffle partition stays well under executor memory
    (roughly input bytes / 128 MB for the largest shuffle).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder for the tables the jobs write: ``<spark.sql.warehouse.dir>/shopfloor``.

    The warehouse folder is shared storage on a cluster, so tables written here are
    visible to every executor and survive the loss of any of them.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/shopfloor"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder named by ``spark.checkpoint.dir``.

    Streaming jobs keep their offsets and state here, so it must be on storage that
    outlives executors; a machine-local folder would lose progress on failover.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running streaming jobs")
    return root.rstrip("/")


def path_join(*parts: str) -> str:
    """Join path pieces with '/' without touching URI schemes such as file: or s3a:."""
    head, *rest = parts
    out = head.rstrip("/")
    for part in rest:
        out += "/" + part.strip("/")
    return out

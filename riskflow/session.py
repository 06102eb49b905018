"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every riskflow job expects: UTC business time, adaptive execution
# (runtime partition coalescing, skew-join splitting, runtime broadcast of
# sides measured small) and no UI server.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Extra settings for large clusters: streaming state (dedup keys, KPI groups)
# kept in RocksDB on local disk instead of executor heap. Chosen once per
# checkpoint; a checkpoint keeps the provider it started with.
SCALE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", app_name: str = "riskflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings riskflow relies on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put checkpoints, staged tables and run folders below it so that any
    executor can read them after another is lost. When the setting is unset
    and Spark runs in local mode (one machine), a fresh local folder is taken
    and registered; on a cluster an unset folder is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = configured.get() if configured.isDefined() else None
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="riskflow-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def keep_progress_reports(spark: SparkSession) -> None:
    """Let streams started from now on keep the report of every micro-batch.

    Row counts are summed from these reports, of which Spark keeps only the last
    100 by default. They take a few kilobytes each.
    """
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", str(2 ** 31 - 1))


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder, unique to one run, below the shared folder."""
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path

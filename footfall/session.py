"""Session helpers: time zone, adaptive execution and a shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  UTC keeps timestamps and day keys stable;
# adaptive execution coalesces small shuffles, splits skewed join partitions
# and turns joins with a small runtime side into broadcasts after measuring it.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state (dedup sets, join sides, open windows) lives in RocksDB
    # on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "footfall", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    # Checkpoints that no table refers to any more are removed from the shared folder.
    fixed = {"spark.ui.enabled": "false", "spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
    for key, value in {**RECOMMENDED_CONF, **fixed, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Day keys and dates are UTC; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and streaming progress.

    Uses the checkpoint folder the cluster names in ``spark.checkpoint.dir``.
    When it is unset (local runs) the session's warehouse folder is used, and
    it is also registered as the checkpoint folder so ``checkpoint()`` works.
    On a cluster an unset folder is an error, as machines share no local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_footfall_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root, unique to one run."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"

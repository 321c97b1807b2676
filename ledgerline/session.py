"""Spark session settings suited to the warehouse jobs.

On a cluster the submitter owns the session; ``build_session`` is for local
runs and tests.  It enables adaptive execution (runtime coalescing of shuffle
partitions, skew-join splitting and broadcast conversion from measured sizes)
and keeps the web UI off.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Sequence

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerline", extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Local runs and tests get a folder of their own where none is configured.  On a
    cluster executors could not see such a folder, so the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = tempfile.mkdtemp(prefix="ledgerline-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


#: Stored bytes of input for one task.  As rows in memory they take over ten times as much.
INPUT_PER_TASK = 16 * 2 ** 20
TASK_SIZES = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
SHUFFLE_START = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def fit_tasks_to_input(spark: SparkSession, paths: Sequence[str]) -> None:
    """Give a large input more tasks, not larger ones, so that a task's memory does not grow with it.

    Scans are split at ``INPUT_PER_TASK``, and adaptive execution merges shuffled partitions up to it, unless
    the session sets other sizes.  Shuffles start with four partitions for every such piece of input, if that is
    more than the session asks for: shuffled rows are larger than stored ones, and adaptive execution merges small
    partitions but does not split large ones before an aggregate.
    """
    for key in TASK_SIZES:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(INPUT_PER_TASK))
    hadoop, config = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    places = [hadoop.Path(p) for p in paths]
    size = sum(p.getFileSystem(config).getContentSummary(p).getLength() for p in places)
    partitions = 4 * size // INPUT_PER_TASK
    if partitions > shuffle_start(spark):
        spark.conf.set(SHUFFLE_START, str(partitions))


def shuffle_start(spark: SparkSession) -> int:
    """Number of partitions with which shuffles start."""
    return max(int(spark.conf.get(key, None) or 1) for key in (SHUFFLE_START, "spark.sql.shuffle.partitions"))

"""Session set-up and the shared output folder.

Jobs write their tables under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster), one fresh
sub-folder per run, so reruns never collide and executors can always reach
what the driver wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings for scale: AQE re-plans shuffles at runtime, coalesces small
# partitions and splits skewed join partitions.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app: str = "nightcab", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs rely on."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = dict(SCALE_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    for k, v in SCALE_CONF.items():
        spark.conf.set(k, v)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Runs a block with another value of a session setting."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


#: The most of a table's files that one task of a write reads.
TASK_BYTES = "16m"
#: Files that a task of a write keeps open before it sorts its other rows by the partition they go to.
OPEN_FILES = "8"


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Runs a block whose reads are cut small, so that what a task holds doesn't grow with the tables.

    Rows that go to a few partitions are written as they come; otherwise each task would first sort all of its rows.
    """
    with setting(spark, "spark.sql.files.maxPartitionBytes", TASK_BYTES), setting(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
        yield


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/nightcab/{job}/{run_id or uuid.uuid4().hex}"

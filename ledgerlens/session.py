"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

# Settings every job relies on. Timestamps are compared as instants and dates
# are derived from text, so the session zone only matters for display; pin it
# to UTC so results never depend on the machine running the job.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster ``master`` is left to spark-submit; for local runs pass e.g.
    ``local[8]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state: the cluster's ``spark.checkpoint.dir``.

    Where none is configured, a new folder on the session's default file system
    becomes the checkpoint folder; on a cluster all executors share that.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"/tmp/ledgerlens-{uuid.uuid4().hex}")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        spark.sparkContext.setCheckpointDir(files.makeQualified(path).toString())
        root = spark.sparkContext.getCheckpointDir()
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder named after ``name`` under the checkpoint folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    return files.makeQualified(path).toString()


def open_file(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or plain path, as every executor sees it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":/" in path else f"file://{path}")

"""Session helpers: where jobs keep checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). On a cluster every executor must see the same path, so an
    unset value is an error there; only a ``local`` session, where driver and
    executors share one machine, gets a fresh temporary folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ripple-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system that Spark reads."""
    system, found = _hadoop_path(spark, path)
    return system.exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system that Spark reads."""
    system, found = _hadoop_path(spark, path)
    return system.exists(found) and system.getFileStatus(found).isDirectory()


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of the file or of all files in the folder ``path``, on any file system that Spark reads."""
    system, found = _hadoop_path(spark, path)
    return system.getContentSummary(found).getLength()


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a text file of one line, on any file system that Spark reads."""
    system, found = _hadoop_path(spark, path)
    out = system.create(found, True)
    try:
        out.write((line + "\n").encode())
    finally:
        out.close()

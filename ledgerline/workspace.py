"""Where jobs put intermediate tables, stored results and stream checkpoints.

Everything goes below the session's checkpoint folder (``spark.checkpoint.dir``),
which a cluster points at shared storage, so every executor sees what another
wrote and a lost executor loses nothing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


# A program that starts local sessions may name a folder for those without a checkpoint folder.
local_root: str | None = None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a session without one is refused."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        root = local_root
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    return root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder name below the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of writes inside this block go as soon as their write ends.

    Otherwise they stay until Spark's driver happens to collect its garbage, and a
    job of many steps keeps those of all its steps. Spark 4.0 lacks the setting.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if not spark.conf.isModifiable(setting):
        yield
        return
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialize(frame: DataFrame, purpose: str = "table") -> DataFrame:
    """``frame`` written as Parquet below the checkpoint folder and read from there, its lineage cut.

    For results that several later steps read: the work behind them runs once,
    a lost executor costs a re-read, later steps read only the columns they
    need, and Spark knows the table's size when it chooses a join.
    """
    folder = new_folder(frame.sparkSession, purpose)
    with short_lived_shuffles(frame.sparkSession):
        frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def finished_outputs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that start with ``prefix`` and that a Spark write completed."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{prefix}*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getParent().getName() for status in fs.globStatus(pattern) or []]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory on the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

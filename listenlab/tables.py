"""Loading the input tables of a data folder."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

TABLES = ("listeners", "play_pages", "play_history", "snapshot_docs", "opening_balances")


def file_status(spark: SparkSession, path: str):
    """What the path's own file system says about it, or None when there is nothing."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.getFileStatus(at) if system.exists(at) else None


def child_names(spark: SparkSession, path: str) -> set[str]:
    """Names of what lies directly in a folder; none if it isn't there."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {status.getPath().getName() for status in system.listStatus(at)} if system.exists(at) else set()


def drop_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run made itself and needs no more."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(at, True)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def many_files_a_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs run meanwhile read up to 2,048 small files in a task, instead of 32."""
    return _setting(spark, "spark.sql.files.openCostInBytes", str(64 << 10))


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Tables opened meanwhile are read by up to 32 MB a task, so that tasks can sort their rows in memory."""
    return _setting(spark, "spark.sql.files.maxPartitionBytes", str(32 << 20))


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The path as plain programs see it, if it lies in a file system mounted on the machines."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(at).toUri()
    return full.getPath() if full.getScheme() == "file" else None


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder, in any storage that Spark reads."""
    status = file_status(spark, path)
    return status is not None and status.isDirectory()


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``: ``name.parquet`` or else a folder ``name``."""
    single, folder = os.path.join(data_dir, f"{name}.parquet"), os.path.join(data_dir, name)
    return folder if file_status(spark, single) is None and is_folder(spark, folder) else single


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(spark, data_dir, name))

"""Shared loading of the input tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from listenlab.sources.history import distinct_plays
from listenlab.tables import read_table


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run under the session's checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


class Tables:
    """Lazily read input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    @property
    def plays(self) -> DataFrame:
        """Distinct stored plays: one row per (listener_id, played_at), all columns."""
        return distinct_plays(self.play_history)

    def plays_of(self, *columns: str) -> DataFrame:
        """Distinct stored plays with only the key and ``columns``."""
        return distinct_plays(self.play_history, columns)

"""Figures kept per listener, which ingest runs and micro-batches bring forward instead of reading the history.

A kept table is a base and the changes of every run since. A run's change is replaced as a whole, so a
repeated run counts nothing twice. Now and then the changes are folded into a new base, which is
written by buckets of the listener, so that reports on a few listeners read only their part. Changes
lie in numbered slots and bases in two alternating folders; both are used again, so the number of
files doesn't grow with the runs.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlab.sources import sinks
from listenlab.tables import child_names

BUCKETS = 64
#: Changes are folded when the base is this many runs old; a slot is free again by then.
FOLD_EVERY, SLOTS = 48, 64


def sums(rows: DataFrame) -> DataFrame:
    """One row per key with its summed ``plays``."""
    return rows.groupBy(*(c for c in rows.columns if c != "plays")).agg(F.sum("plays").alias("plays")).select(*rows.columns)


def bucket(listener: str = "listener_id") -> Column:
    """The bucket of a listener in a base."""
    return F.pmod(F.xxhash64(listener), F.lit(BUCKETS)).cast("int")


def in_buckets(plays: DataFrame, columns: list[str], apart: str, most: int = 250_000) -> DataFrame:
    """Some columns of stored plays, shuffled once by ``bucket`` and ``part``, with about ``most`` rows in each part.

    What is then grouped by both can be written as a base without another shuffle. A listener's plays share a
    part; those of a listener with more than ``most`` are dealt out by the column ``apart``.
    """
    sizes = plays.groupBy("listener_id").agg(F.count(F.lit(1)).alias("_size")).checkpoint(eager=True)
    parts = math.ceil((sizes.agg(F.sum("_size")).first()[0] or 1) / most / BUCKETS)
    large = F.broadcast(sizes.where(F.col("_size") > most))
    dealt = F.pmod(F.hash(apart), F.ceil(F.col("_size") / most))
    part = F.when(F.col("_size").isNull(), F.pmod(F.hash("listener_id"), F.lit(parts))).otherwise(dealt)
    return plays.select(*columns).join(large, "listener_id", "left").select(
        *columns, bucket().alias("bucket"), part.cast("int").alias("part")).repartition("bucket", "part")


@dataclass(frozen=True)
class KeptTable:
    """One kept table. ``schema`` must name listener_id; ``merge`` turns the rows of a base and of
    changes into the current ones, and may be applied to its own result again."""

    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] = sums

    def _changes(self, spark: SparkSession) -> DataFrame | None:
        return sinks.read_parquet_or_none(spark, os.path.join(self.path, "changes"), f"{self.schema}, number bigint, slot int")

    def _bases(self, spark: SparkSession) -> dict[int, str]:
        """The folders of whole bases by the last run that each holds."""
        found = {}
        for folder in (os.path.join(self.path, f"base-{side}") for side in (0, 1)):
            names = child_names(spark, folder)
            buckets = sorted(name for name in names if name.startswith("bucket="))
            if "_SUCCESS" in names and buckets:
                found[self._buckets(spark, folder, buckets[:1]).select("number").first()[0]] = folder
        return found

    def _buckets(self, spark: SparkSession, folder: str, names: Iterable[str]) -> DataFrame:
        return sinks.read_partitions(spark, folder, f"{self.schema}, number bigint, bucket int", names)

    def latest(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The last run, before a given one, that the table holds."""
        changes = self._changes(spark)
        last = max((n for n in self._bases(spark) if before is None or n < before), default=None)
        if changes is not None:
            changes = changes if before is None else changes.where(F.col("number") < before)
            last = max((n for n in (last, changes.agg(F.max("number")).first()[0]) if n is not None), default=None)
        return last

    def start(self, rows: DataFrame, number: int) -> None:
        """Write a base that holds everything up to run ``number``; rows with a ``bucket`` lie by buckets already."""
        out = rows.withColumn("number", F.lit(number).cast("bigint"))
        if "bucket" not in rows.columns:
            out = out.withColumn("bucket", bucket()).hint("rebalance", "bucket")
        bases = self._bases(rows.sparkSession)
        # Beside the newest one, which readers have until this one is whole.
        side = 1 if bases and bases[max(bases)].endswith("base-0") else 0
        out.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(self.path, f"base-{side}"))

    def fold(self, spark: SparkSession, through: int) -> None:
        """Take the changes up to run ``through`` into a new base; all those runs must have ended."""
        last = max(self._bases(spark), default=None)
        if last is None or last < through:
            self.start(self.rows(spark, through), through)

    def write(self, change: DataFrame, number: int, fold_every: int = FOLD_EVERY) -> None:
        """Write, or replace, the change of one run."""
        spark = change.sparkSession
        last = max(self._bases(spark), default=None)
        if number - (-1 if last is None else last) > fold_every and self.latest(spark, number) is not None:
            self.fold(spark, number - 1)
        out = change.withColumn("number", F.lit(number).cast("bigint")).withColumn("slot", F.lit(number % SLOTS))
        sinks.overwrite_partitions(out, os.path.join(self.path, "changes"), ["slot"])

    def rows(self, spark: SparkSession, upto: int | None = None, listeners: DataFrame | None = None) -> DataFrame:
        """The current rows, or those after run ``upto``; of some listeners only, if given.

        Of the base, only the buckets of those listeners are read.
        """
        bases = {n: folder for n, folder in self._bases(spark).items() if upto is None or n <= upto}
        last = max(bases, default=None)
        parts = []
        if last is not None:
            wanted = range(BUCKETS) if listeners is None else [r[0] for r in listeners.select(bucket()).distinct().collect()]
            base = self._buckets(spark, bases[last], (f"bucket={b}" for b in wanted))
            parts.append(base.where(F.col("bucket").isin(list(wanted))).drop("number", "bucket"))
        changes = self._changes(spark)
        if changes is not None:
            wanted = F.lit(True) if last is None else F.col("number") > last
            parts.append(changes.where(wanted if upto is None else wanted & (F.col("number") <= upto)).drop("number", "slot"))
        if not parts:
            return spark.createDataFrame([], self.schema)
        found = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return self.merge(found if listeners is None else found.join(listeners.select("listener_id").distinct(), "listener_id", "left_semi"))

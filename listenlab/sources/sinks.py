"""Writers of the history table, quarantine, snapshot documents and reports.

Every writer either appends, or overwrites only the partitions its rows touch
(dynamic partition overwrite), so a rerun or a replayed micro-batch rewrites the
same folders instead of adding copies.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listenlab.tables import child_names, mounted_path

#: Conditions of a missing path, and of a folder without any data file.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def by_date(plays: DataFrame) -> DataFrame:
    """Plays dealt out by local date for a write: few files per date, and a date with many
    plays is split over several tasks when adaptive execution is on."""
    return plays.hint("rebalance", F.col("played_at_date"))


def read_parquet_or_none(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        return None


def read_partitions(spark: SparkSession, path: str, schema: StructType | str, names: Iterable[str]) -> DataFrame:
    """Some partition folders of the Parquet table at ``path``, by name; those missing have no rows.

    The others aren't even listed, which takes a while where there are thousands.
    """
    there = sorted(child_names(spark, path) & set(names))
    if not there:
        return spark.createDataFrame([], schema).where(F.lit(False))  # known to be empty, so joins with it are left out
    return spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/{name}" for name in there))


RUN_COLUMN = "run_id"


def append_plays(plays: DataFrame, history_path: str, run_id: str) -> None:
    """Append plays to a history table partitioned by local date.

    Rows are stamped with ``created_at`` and ``run_id``, the run or micro-batch
    that wrote them, so a retry can find exactly the rows an earlier attempt wrote.
    A run's new plays are mostly of one day, which several tasks write if it is large.
    """
    out = plays.withColumn("created_at", F.current_timestamp()).withColumn(RUN_COLUMN, F.lit(str(run_id)))
    (by_date(out).write.mode("append")
        .partitionBy("played_at_date").parquet(history_path))


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by).format(fmt).save(path))


def write_quarantine(rejects: DataFrame, path: str, run: str) -> None:
    """Write the rejected rows of one run into its own partition, replacing an earlier attempt."""
    overwrite_partitions(rejects.withColumn("run", F.lit(str(run))), path, ["run"])


def write_texts(texts: DataFrame, path: str, name: str) -> int:
    """One UTF-8 file ``name`` per listener, in a folder per listener; returns how many. Others stay as they are.

    texts: listener, value. On a mounted file system the tasks write the files themselves: Spark's writer
    starts processes for each file there, and moves the folders one by one in the end. Elsewhere Spark writes them.
    """
    root = mounted_path(texts.sparkSession, path)
    if root is None:
        written = Observation()
        counted = texts.observe(written, F.count(F.lit(1)).alias("files"))
        overwrite_partitions(counted.repartition("listener"), path, ["listener"], fmt="text")
        return written.get["files"]

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                folder = os.path.join(root, f"listener={row['listener']}")
                os.makedirs(folder, exist_ok=True)
                # Put in place when whole, as readers or a second attempt of the task may be about.
                draft = os.path.join(folder, f".{name}.{uuid.uuid4().hex}")
                with open(draft, "w", encoding="utf-8", newline="") as file:
                    file.write(f"{row['value']}\n")
                os.replace(draft, os.path.join(folder, name))
            yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})

    os.makedirs(root, exist_ok=True)
    listener = F.coalesce(F.col("listener").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    files = texts.select(listener.alias("listener"), "value").mapInArrow(write, "files bigint")
    return files.agg(F.sum("files")).first()[0] or 0


def write_snapshot_documents(docs: DataFrame, path: str) -> int:
    """One JSON document per listener, non-ASCII unescaped. Only listeners present in ``docs`` are rewritten."""
    body = F.to_json(F.struct("listener_id", "total_plays", "tracks"))
    return write_texts(docs.select(F.col("listener_id").alias("listener"), body.alias("value")), path, "snapshot.json")


def write_reports(reports: DataFrame, path: str) -> int:
    """One Markdown report per listener; others untouched."""
    return write_texts(reports.select(F.col("listener_id").alias("listener"), F.col("report").alias("value")), path, "report.txt")

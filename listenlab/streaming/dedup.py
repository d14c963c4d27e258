"""Streaming deduplication of page plays with bounded state.

State holds the first arrival of each play, the least (batch_id, item_pos), only while the
watermark has not passed the play, so memory stays bounded however long the stream runs; plays
arriving behind the watermark are dropped. Where files land out of order, an earlier arrival
takes the place of a later one, so within the delay the outcome is the same for any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlab.functions.times import DEFAULT_TZ
from listenlab.operators.ingest import first_arrival, localize_items
from listenlab.sources import sinks
from listenlab.sources.history import PLAY_COLUMNS, PLAY_SCHEMA
from listenlab.sources.pages import page_items

#: Local clocks differ by this much at most. The watermark follows the local second, as that
#: is the key, so the delay is longer by it.
CLOCK_SPREAD = "26 hours"


def dedup_play_stream(pages: DataFrame, listeners: DataFrame | None, delay: str = "2 days",
                      default_tz: str = DEFAULT_TZ) -> DataFrame:
    """First arrivals of the valid plays of a page stream, for the update output mode.

    A micro-batch gives every play that it holds, as its first arrival so far; see ``deduped_plays``.
    """
    at = F.col("played_at")
    second = F.unix_date("played_at_date") * F.lit(86400).cast("long") + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    plays = localize_items(page_items(pages), listeners, default_tz).withColumn("clock", F.timestamp_seconds(second))
    order = ["batch_id", "item_pos"]
    rest = [c for c in PLAY_COLUMNS if c not in ("listener_id", *order)]
    firsts = plays.withWatermark("clock", f"{delay} {CLOCK_SPREAD}").groupBy("listener_id", "clock").agg(
        F.min(F.struct(*order, *rest)).alias("first"))
    return firsts.select("listener_id", "first.*").select(*PLAY_COLUMNS)


def run_dedup_stream(pages: DataFrame, listeners: DataFrame | None, out_path: str, checkpoint: str,
                     delay: str = "2 days", default_tz: str = DEFAULT_TZ) -> StreamingQuery:
    """Write the deduplicated stream to Parquet until every landed page is processed.

    Each micro-batch has a folder of its own, which a replay replaces.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.overwrite_partitions(batch.withColumn("micro_batch", F.lit(batch_id)), out_path, ["micro_batch"])

    q = (dedup_play_stream(pages, listeners, delay, default_tz).writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def deduped_plays(spark: SparkSession, out_path: str) -> DataFrame:
    """What ``run_dedup_stream`` has written: one row per listener and local second."""
    written = sinks.read_parquet_or_none(spark, out_path, PLAY_SCHEMA)
    if written is None:
        return spark.createDataFrame([], PLAY_SCHEMA)
    return first_arrival(written.drop("played_at_date")).select(*PLAY_COLUMNS)

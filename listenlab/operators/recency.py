"""The rolling window of each listener's most recent plays by arrival, and its snapshot document.

Arrival order is (batch_id, item_pos, played_at): rows loaded from snapshots carry
batch_id -1 and come first. Arrival order is not time order; a late play that
arrived last is the most recent arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlab.functions.times import snapshot_time_text
from listenlab.operators.common import broadcast_if_few, check_k
from listenlab.sources.history import KEY

SNAPSHOT_SIZE = 200
RECENT_SCHEMA = ("listener_id bigint, batch_id bigint, item_pos int, song_name string, artists array<string>, "
                 "album string, played_at timestamp_ntz")
SNAPSHOT_TRACK_TYPE = "array<struct<song_name:string,artists:array<string>,album:string,played_at:string>>"


def recent_history(plays: DataFrame, n: int = 200) -> DataFrame:
    """Each listener's last ``n`` plays by arrival; recency 1 is the last arrival.

    A ranked window filter: Spark applies the per-listener limit before the shuffle
    as well as after it, so a heavy listener ships at most ``n`` rows per task.
    """
    check_k(n)
    w = Window.partitionBy("listener_id").orderBy(
        F.desc("batch_id"), F.desc("item_pos"), F.desc("played_at"))
    ranked = plays.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= n)
    return ranked.select("listener_id", "recency", "batch_id", "item_pos", "song_name", "artists",
                         "album", "played_at")


def last_arrivals(plays: DataFrame, n: int = SNAPSHOT_SIZE) -> DataFrame:
    """The rows a snapshot needs: each listener's last ``n`` plays by arrival, as in RECENT_SCHEMA.

    Of several rows with one key the first arrival counts. Lists of disjoint sets of plays can be
    joined and cut again, so they are kept from run to run instead of reading the history.
    """
    rest = ["batch_id", "item_pos", "song_name", "artists", "album"]
    plays = plays.groupBy(*KEY).agg(F.min(F.struct(*rest)).alias("_w")).select(*KEY, "_w.*")
    return recent_history(plays, n).select("listener_id", *rest, "played_at")


def last_stored(history: DataFrame, n: int = SNAPSHOT_SIZE) -> DataFrame:
    """The last arrivals of a whole stored history, in which rows that share a key are copies.

    Where they begin is found from the order of arrival alone, so that names are shuffled only for them.
    """
    arrival = ["batch_id", "item_pos", "played_at"]
    latest = Window.partitionBy("listener_id").orderBy(*map(F.desc, arrival))
    last = history.select("listener_id", *arrival).withColumn("nth", F.dense_rank().over(latest)).where(F.col("nth") <= n)
    first = broadcast_if_few(last.groupBy("listener_id").agg(F.min(F.struct(*arrival)).alias("_first")))
    return last_arrivals(history.join(first, "listener_id").where(F.struct(*arrival) >= F.col("_first")), n)


def snapshot_documents(plays: DataFrame, totals: DataFrame, n: int = 200) -> DataFrame:
    """One snapshot row per listener with plays: lifetime total and the last ``n`` plays.

    ``totals`` gives (listener_id, total_plays). Tracks are listed oldest arrival
    first with the local time as zero-padded day-first text. The list per listener
    is collected only after the window has cut it to ``n`` rows.
    """
    if n == 0:
        listeners = plays.select("listener_id").distinct().join(totals, "listener_id", "left")
        return listeners.select("listener_id", F.coalesce("total_plays", F.lit(0)).alias("total_plays"),
                                F.array().cast(SNAPSHOT_TRACK_TYPE).alias("tracks"))
    entry = F.struct(
        (-F.col("recency")).alias("order"),
        F.struct(
            "song_name", "artists", "album",
            snapshot_time_text(F.col("played_at")).alias("played_at"),
        ).alias("track"),
    )
    lists = recent_history(plays, n).groupBy("listener_id").agg(F.array_sort(F.collect_list(entry)).alias("_t"))
    lists = lists.select("listener_id", F.transform("_t", lambda e: e["track"]).alias("tracks"))
    return lists.join(totals, "listener_id", "left").select(
        "listener_id", F.coalesce("total_plays", F.lit(0)).cast("long").alias("total_plays"),
        "tracks")

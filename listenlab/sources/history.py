"""The stored play history: one row per play, keyed by listener and local second."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["listener_id", "played_at"]

PLAY_COLUMNS = [
    "listener_id", "batch_id", "item_pos", "song_name", "artists", "album",
    "played_at_utc", "played_at", "played_at_date", "played_at_hour", "played_at_weekday",
]

HISTORY_COLUMNS = PLAY_COLUMNS + ["created_at"]

PLAY_SCHEMA = (
    "listener_id bigint, batch_id bigint, item_pos int, song_name string, artists array<string>, "
    "album string, played_at_utc timestamp, played_at timestamp_ntz, played_at_date date, "
    "played_at_hour int, played_at_weekday string"
)


STORED_SCHEMA = PLAY_SCHEMA + ", created_at timestamp, run_id string"


def distinct_plays(history: DataFrame, columns: list[str] | tuple[str, ...] | None = None,
                   by: list[str] | tuple[str, ...] = KEY) -> DataFrame:
    """One row per (listener_id, played_at).

    Rows sharing a key are identical copies left by retried appends, so any one
    of them is the play. Given ``columns``, only the key and those columns are
    kept and copies are removed by a hash ``distinct`` over them (exact, since
    copies agree on every column); without, whole rows are kept and unused
    columns are pruned before the shuffle.

    The rows are hash-partitioned on the play key explicitly. Copies are rare, so
    little is lost by not combining them before the shuffle, and the work stays
    spread by time even when the input arrives partitioned by listener alone (after
    a join on listener_id), where a listener with a large share of the plays would
    otherwise be deduplicated in one task.

    ``by`` names other columns to partition on, among ``columns`` and equal in all copies, such as the
    listener and a calendar period. What is then grouped by them needs no further shuffle.
    """
    if columns is None:
        return history.repartition(*KEY).dropDuplicates(KEY)
    return history.select(*KEY, *[c for c in columns if c not in KEY]).repartition(*by).distinct()


def read_history_range(history: DataFrame, from_date: str | dt.date, to_date: str | dt.date) -> DataFrame:
    """Stored plays with a local date in [from_date, to_date], one row per play.

    The date filter reaches the Parquet scan, and prunes date partitions of a
    partitioned history table.
    """
    lo = F.lit(str(from_date)).cast("date")
    hi = F.lit(str(to_date)).cast("date")
    rows = history.where(F.col("played_at_date").between(lo, hi))
    return distinct_plays(rows).select(*PLAY_COLUMNS)

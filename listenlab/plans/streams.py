"""Streaming jobs run to completion over the landed pages of a data folder.

Each job starts the ingest stream with ``availableNow`` (process everything landed,
then stop) in a fresh folder under the session's checkpoint folder
(``spark.checkpoint.dir``), and returns the table the stream maintains.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlab.plans import ingest as ingest_sql
from listenlab.plans import runs
from listenlab.plans.context import Tables, work_folder
from listenlab.plans.history import AS_OF
from listenlab.sources import sinks
from listenlab.sources.history import PLAY_COLUMNS
from listenlab.streaming import dedup, ingest
from listenlab.tables import is_folder, table_path


def landed_pages(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed pages of a data folder as a stream: a ``play_pages`` folder or file."""
    path = table_path(spark, data_dir, "play_pages")
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return ingest.page_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return ingest.page_stream(spark, os.path.dirname(path), schema, glob=os.path.basename(path),
                              max_files_per_trigger=max_files_per_trigger)


def catch_up(spark: SparkSession, data_dir: str, name: str,
             aggregates: tuple[str, ...] = ()) -> ingest.StreamTables:
    """Run the ingest stream over everything landed in ``data_dir``; returns its tables.

    It appends to a history table of its own, loaded with the stored plays.
    ``aggregates`` names the live tables to maintain (see ``start_ingest_stream``).
    """
    t = Tables(spark, data_dir)
    tables = ingest.StreamTables(work_folder(spark, name))
    runs.load_history(t.play_history, tables.plays)
    ingest.start_tables(spark, t.opening_balances, tables, aggregates)
    q = ingest.start_ingest_stream(landed_pages(spark, data_dir), t.listeners, tables,
                                   aggregates=aggregates, balances=t.opening_balances, as_of=AS_OF)
    q.awaitTermination()
    return tables


def sync_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play the ingest stream appended to the history."""
    return ingest.appended_plays(spark, catch_up(spark, data_dir, "sync_history_stream", ("counters", "outputs")))


def stream_listener_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's lifetime counter and streamed new plays."""
    return ingest.live_counters(spark, catch_up(spark, data_dir, "stream_listener_counters", ("counters",)))


def stream_hourly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's plays per local hour as maintained by the stream."""
    return ingest.live_hours(spark, catch_up(spark, data_dir, "stream_hourly_histogram", ("hours",)))


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener and local date: plays, distinct artists and songs as maintained by the stream."""
    return ingest.live_daily_stats(spark, catch_up(spark, data_dir, "stream_daily_stats", ("daily",)))


def stream_top_artists(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The live population artist chart as maintained by the stream."""
    return ingest.live_artist_chart(spark, catch_up(spark, data_dir, "stream_top_artists", ("artists",)), k)


SWITCH_AT = "2024-12-07T12:00:00Z"


def stream_to_batch_handover(spark: SparkSession, data_dir: str, switch_at: str = SWITCH_AT) -> DataFrame:
    """The plays that a stream and then a scheduled run append to one history, and which did.

    The stream takes the pages fetched before ``switch_at``, the run all others. Neither
    stores a play that the other has, and the run's lifetime counters include both.
    """
    t = Tables(spark, data_dir)
    wh = runs.Warehouse(work_folder(spark, "handover"))
    runs.load_history(t.play_history, wh.history)
    early = F.coalesce(F.col("fetched_at") < F.lit(switch_at).cast("timestamp"), F.lit(False))
    tables = ingest.StreamTables(os.path.join(wh.root, "stream"), wh.history, run=1)
    ingest.start_ingest_stream(landed_pages(spark, data_dir).where(early), t.listeners, tables, aggregates=()).awaitTermination()
    runs.run_sync(spark, t.play_pages.where(~early), None, t.listeners, t.opening_balances, wh, run=2, as_of=AS_OF)
    by = F.split(sinks.RUN_COLUMN, "-")[0]
    added = ingest.stored_plays(spark, tables).where(by.isin("stream", "sync"))
    return added.select(*PLAY_COLUMNS, F.when(by == "stream", "stream").otherwise("batch").alias("added_by"))


def dedup_play_stream(spark: SparkSession, data_dir: str, delay: str = "2 days") -> DataFrame:
    """The first arrival of every page play, by a watermarked stream (late plays dropped)."""
    t = Tables(spark, data_dir)
    root = work_folder(spark, "dedup_play_stream")
    out = os.path.join(root, "plays")
    dedup.run_dedup_stream(landed_pages(spark, data_dir), t.listeners, out, os.path.join(root, "_checkpoint"), delay)
    return dedup.deduped_plays(spark, out)


# The live results equal the batch results over the stored plays plus the new page plays.
_LIVE_CTE = f"""{ingest_sql.PARSE_ITEMS_CTE},
stored AS (SELECT DISTINCT ON (listener_id, played_at) listener_id, played_at, played_at_date, played_at_hour,
                  song_name, artists FROM play_history),
live AS (SELECT * FROM stored
         UNION ALL SELECT listener_id, played_at, played_at::DATE, hour(played_at), song_name, artists FROM fresh)"""

STREAM_TO_BATCH_HANDOVER_SQL = f"""
WITH {ingest_sql.PARSE_ITEMS_CTE},
dealt AS (SELECT *, coalesce(fetched_at < TIMESTAMPTZ '{SWITCH_AT}', false) AS streamed FROM localized),
added AS (SELECT * FROM dealt d WHERE NOT EXISTS (
            SELECT 1 FROM play_history h WHERE h.listener_id = d.listener_id AND h.played_at = d.played_at)
          QUALIFY row_number() OVER (PARTITION BY listener_id, played_at ORDER BY streamed DESC, batch_id, item_pos) = 1)
SELECT {ingest_sql.PLAY_SELECT_SQL}, CASE WHEN streamed THEN 'stream' ELSE 'batch' END AS added_by FROM added
"""

SYNC_HISTORY_STREAM_SQL = ingest_sql.NEW_PLAYS_SQL

STREAM_LISTENER_COUNTERS_SQL = f"""
WITH {_LIVE_CTE},
ls AS (SELECT listener_id, count(*) AS n FROM live GROUP BY 1),
lf AS (SELECT listener_id, count(*) AS n FROM fresh GROUP BY 1),
lo AS (SELECT listener_id, sum(opening_plays) AS n FROM opening_balances GROUP BY 1),
ids AS (SELECT listener_id FROM ls UNION SELECT listener_id FROM lo)
SELECT ids.listener_id, coalesce(lf.n, 0) AS new_plays, coalesce(ls.n, 0) + coalesce(lo.n, 0) AS total_plays
FROM ids LEFT JOIN ls USING (listener_id) LEFT JOIN lf USING (listener_id) LEFT JOIN lo USING (listener_id)
"""

STREAM_HOURLY_HISTOGRAM_SQL = f"""
WITH {_LIVE_CTE}
SELECT listener_id, played_at_hour, count(*) AS plays FROM live GROUP BY 1, 2
"""

STREAM_DAILY_STATS_SQL = f"""
WITH {_LIVE_CTE},
dp AS (SELECT listener_id, played_at_date, count(*) AS n FROM live GROUP BY 1, 2),
ds AS (SELECT listener_id, played_at_date, count(*) AS n
      FROM (SELECT DISTINCT listener_id, played_at_date, song_name, artists FROM live) GROUP BY 1, 2),
da AS (SELECT listener_id, played_at_date, count(DISTINCT artist) AS n
      FROM (SELECT listener_id, played_at_date, unnest(artists) AS artist FROM live) GROUP BY 1, 2)
SELECT dp.listener_id, dp.played_at_date AS date, dp.n AS play_count, coalesce(da.n, 0) AS unique_artists,
       ds.n AS unique_songs
FROM dp JOIN ds USING (listener_id, played_at_date) LEFT JOIN da USING (listener_id, played_at_date)
"""

STREAM_TOP_ARTISTS_SQL = f"""
WITH {_LIVE_CTE},
chart AS (SELECT artist, count(*) AS plays, count(DISTINCT listener_id) AS listeners
      FROM (SELECT listener_id, unnest(artists) AS artist FROM live) GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY plays DESC, artist) AS rank FROM chart)
SELECT rank, artist, plays, listeners FROM ranked WHERE rank <= 100
"""

"""The ingest run as a stream: landed pages in, stored plays and live aggregates out.

Each micro-batch runs in ``foreachBatch`` and is idempotent by its batch id, so a
batch replayed after a failure writes the same result again:

* new plays are those whose key is not in the history table yet; they are appended to it,
  stamped with the stream's run number and the batch id, so that scheduled runs and
  statistics see them;
* where a play that the stream stored before has an earlier arrival in this batch, as happens when
  files land out of order, the stored row is replaced (see ``replace_winners``), so the outcome
  doesn't depend on the order or size of micro-batches;
* the counters, the hourly, artist and summary counts and the last plays are kept tables (see
  ``sources.kept``), brought forward by the rows stamped with that batch id;
* the daily table is merged by overwriting the local dates a batch touched;
* snapshot documents and reports of the listeners with new plays are rewritten from the kept
  tables, not from their plays.

Late pages are never dropped: the history check is exact, not a watermark. The
starting aggregates are computed from the stored history before the stream
starts, so every live result equals the batch result over history plus new plays.
No scheduled run may write to the history while a stream does.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlab.functions.times import DEFAULT_TZ
from listenlab.operators import counts, ingest, recency, summary
from listenlab.operators.common import credits, top_k
from listenlab.sources import responses, sinks
from listenlab.plans.outputs import write_outputs
from listenlab.sources.history import HISTORY_COLUMNS, KEY, PLAY_COLUMNS, STORED_SCHEMA, distinct_plays
from listenlab.sources.kept import FOLD_EVERY, KeptTable, sums
from listenlab.sources.pages import distinct_pages, page_items
from listenlab.sources.run_log import append_new, plays_on, read_log, stored_on
from listenlab.tables import drop_own_folder, file_status

START = -1
AGGREGATES = ("counters", "hours", "artists", "daily", "outputs")


def _above_zero(rows: DataFrame) -> DataFrame:
    """Summed plays; a song or artist whose only play was replaced is gone."""
    return sums(rows).where("plays != 0")


def _artists(plays: DataFrame) -> DataFrame:
    return credits(plays, "listener_id").groupBy("artist", "listener_id").agg(F.count(F.lit(1)).alias("plays"))


#: Kept tables: the aggregate that each belongs to, its schema, how rows merge, and how plays give them.
KEPT: dict[str, tuple[str, str, Callable, Callable]] = {
    "hours": ("hours", "listener_id bigint, played_at_hour int, plays bigint", _above_zero, counts.plays_by_hour),
    "artists": ("artists", "artist string, listener_id bigint, plays bigint", _above_zero, _artists),
    "rollups": ("outputs", summary.ROLLUP_SCHEMA, _above_zero, summary.listener_rollups),
    "recent": ("outputs", recency.RECENT_SCHEMA, recency.last_arrivals, recency.last_arrivals),
}
#: How a stored history gives the start of each; copies of a play count once.
STARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "hours": lambda stored: counts.plays_by_hour(distinct_plays(stored, ["played_at_hour"])),
    "artists": lambda stored: _artists(distinct_plays(stored, ["artists"])),
    "rollups": summary.stored_rollups,
    "recent": recency.last_stored,
}
COUNTERS = "listener_id bigint, streamed boolean, plays bigint"
DAILY_SCHEMA = "listener_id bigint, play_count bigint, unique_artists bigint, unique_songs bigint, date date"


@dataclass(frozen=True)
class StreamTables:
    """Folder layout of the ingest stream.

    root: the stream's own tables. history: the history table that it appends to, by default
    one under root. run: the stream's number among the runs that write to that history.
    """

    root: str
    history: str | None = None
    run: int = 1

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def plays(self) -> str:
        return self.history or self.path("play_history")

    def kept(self, name: str) -> KeptTable:
        """One of the KEPT tables, or the counters."""
        if name == "counters":
            return KeptTable(self.path(name), COUNTERS)
        _, schema, merge, _ = KEPT[name]
        return KeptTable(self.path(name), schema, merge)

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")

    @property
    def stamp(self) -> str:
        """What the run stamps of this stream's rows start with."""
        return f"stream-{self.run}-"


def stored_plays(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The history table that the stream appends to; empty before anything is written."""
    table = sinks.read_parquet_or_none(spark, tables.plays, STORED_SCHEMA)
    return table if table is not None else spark.createDataFrame([], STORED_SCHEMA)


def page_stream(spark: SparkSession, landing: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed page files as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def start_tables(spark: SparkSession, balances: DataFrame | None, tables: StreamTables,
                 aggregates: tuple[str, ...] = AGGREGATES) -> None:
    """Write the starting aggregates of the stored history, before the stream starts."""
    stored = stored_plays(spark, tables)
    for name, (part, *_) in KEPT.items():
        if part in aggregates:
            tables.kept(name).start(STARTS[name](stored), START)
    if "counters" in aggregates or "outputs" in aggregates:
        tables.kept("counters").start(counts.total_plays(distinct_plays(stored, []), balances).select(
            "listener_id", F.lit(False).alias("streamed"), F.col("total_plays").alias("plays")), START)
    if "daily" in aggregates:
        write_daily(stored, tables)


def write_daily(stored: DataFrame, tables: StreamTables) -> None:
    """Write the daily table for all dates of the stored plays given, which must hold those dates whole.

    Plays are shuffled once, by listener and date, and only their figures again, for one file a date.
    """
    plays = distinct_plays(stored, ["played_at_date", "song_name", "artists"], by=["listener_id", "played_at_date"])
    sinks.overwrite_partitions(counts.daily_stats(plays).hint("rebalance", "date"), tables.path("daily_stats"), ["date"])


def _once(df: DataFrame, path: str) -> DataFrame:
    """df as written by the first attempt that got through; later attempts read it."""
    spark = df.sparkSession
    if file_status(spark, os.path.join(path, "_SUCCESS")) is None:
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _aside(tables: StreamTables, batch_id: int) -> str:
    """Where a batch keeps the plays that it replaces."""
    return tables.path(f"replaced/batch-{batch_id}")


def replace_winners(spark: SparkSession, landed: DataFrame, tables: StreamTables, batch_id: int) -> tuple[DataFrame, DataFrame] | None:
    """Put earlier arrivals of this batch in the place of plays that the stream stored before.

    Returns the rows replaced and those now stored, or None if there are none. Only the
    dates of such plays are rewritten. Both steps are written aside first, so that a replayed
    batch finds the same ones and finishes what a failed attempt began.
    """
    aside = _aside(tables, batch_id)
    log = read_log(spark, tables.plays).where(F.col("run") == tables.run).where(F.col("run_id").startswith(tables.stamp))
    log = log.join(F.broadcast(landed.select("played_at_date").distinct()), "played_at_date", "left_semi")
    found = log.agg(F.collect_set("played_at_date").alias("dates"), F.collect_set("run_id").alias("ids")).first()
    if not found["dates"]:
        return None
    rest = [c for c in PLAY_COLUMNS if c not in KEY]
    old = plays_on(spark, tables.plays, found["dates"], found["ids"]).select(*KEY, F.struct(*rest).alias("old"))
    pairs = landed.select(*KEY, F.struct(*rest).alias("new")).join(old, KEY).where(
        F.struct("new.batch_id", "new.item_pos") < F.struct("old.batch_id", "old.item_pos"))
    pairs = _once(pairs, os.path.join(aside, "pairs"))
    dates = [r[0] for r in pairs.select("new.played_at_date").distinct().collect()]
    if not dates:
        return None
    stored = stored_on(spark, tables.plays, dates).join(pairs.select(*KEY, "new"), KEY, "left")
    kept = [c if c in KEY or c not in PLAY_COLUMNS else F.coalesce(F.col(f"new.{c}"), F.col(c)).alias(c) for c in (*HISTORY_COLUMNS, sinks.RUN_COLUMN)]
    rows = _once(stored.select(*kept), os.path.join(aside, "dates"))
    sinks.overwrite_partitions(sinks.by_date(rows), tables.plays, ["played_at_date"])
    return pairs.select(*KEY, "old.*").select(*PLAY_COLUMNS), pairs.select(*KEY, "new.*").select(*PLAY_COLUMNS)


class IngestBatch:
    """The ``foreachBatch`` body of the ingest stream."""

    def __init__(self, listeners: DataFrame | None, tables: StreamTables,
                 default_tz: str = DEFAULT_TZ, aggregates: tuple[str, ...] = AGGREGATES,
                 balances: DataFrame | None = None, as_of: str | None = None, fold_every: int = FOLD_EVERY):
        self.listeners = listeners
        self.tables = tables
        self.default_tz = default_tz
        self.aggregates = aggregates
        self.balances = balances
        self.as_of = as_of
        self.fold_every = fold_every
        self.asides: set[int] = set()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for ended in self.asides - {batch_id}:
            drop_own_folder(spark, _aside(self.tables, ended))
        self.asides &= {batch_id}
        if file_status(spark, _aside(self.tables, batch_id)) is None:
            self.asides.add(batch_id)
        if "broken" in batch.columns:
            batch = batch.checkpoint(eager=True)
            sinks.write_quarantine(responses.broken_files(batch), self.tables.path("broken_files"), str(batch_id))
            batch = responses.pages_of(batch)
        rejects = page_items(distinct_pages(batch)).where(F.col("reason").isNotNull()).select(
            "listener_id", "batch_id", "item_pos", "played_at_text", "reason")
        sinks.write_quarantine(rejects, self.tables.path("quarantine"), str(batch_id))

        landed = ingest.dedup_plays(batch, self.listeners, self.default_tz).checkpoint(eager=True)
        replaced = replace_winners(spark, landed, self.tables, batch_id)
        run_id = f"{self.tables.stamp}{batch_id}"
        append_new(landed, self.tables.plays, run_id)

        dates = [r[0] for r in read_log(spark, self.tables.plays).where(
            (F.col("run") == self.tables.run) & (F.col("run_id") == run_id)).select("played_at_date").collect()]
        mine = plays_on(spark, self.tables.plays, dates, [run_id]).select(*PLAY_COLUMNS).checkpoint(eager=True)
        for name, (part, _, _, figures) in KEPT.items():
            if part in self.aggregates:
                self.tables.kept(name).write(self.change(spark, name, figures, mine, replaced), batch_id, self.fold_every)
        if "counters" in self.aggregates or "outputs" in self.aggregates:
            gained = mine.groupBy("listener_id").agg(F.lit(True).alias("streamed"), F.count(F.lit(1)).alias("plays"))
            self.tables.kept("counters").write(gained, batch_id, self.fold_every)
        touched = mine if replaced is None else mine.unionByName(replaced[1])
        if "daily" in self.aggregates:
            self.merge_daily(spark, touched)
        if "outputs" in self.aggregates:
            self.refresh_outputs(spark, touched)

    def change(self, spark: SparkSession, name: str, figures: Callable[[DataFrame], DataFrame], mine: DataFrame,
               replaced: tuple[DataFrame, DataFrame] | None) -> DataFrame:
        """What this batch changes in a kept table: its new plays, and new for replaced ones."""
        if replaced is None:
            return figures(mine)
        old, new = replaced
        if name == "recent":  # a play may have moved back behind one that isn't kept
            ids = new.select("listener_id").distinct()
            moved = stored_plays(spark, self.tables).join(ids, "listener_id", "left_semi")
            return figures(moved.select(*PLAY_COLUMNS).unionByName(mine))
        return figures(mine.unionByName(new)).unionByName(figures(old).withColumn("plays", -F.col("plays")))

    def refresh_outputs(self, spark: SparkSession, touched: DataFrame) -> None:
        """Rewrite the snapshot document and report of every listener with new or replaced plays."""
        ids = touched.select("listener_id").distinct().checkpoint(eager=True)
        kept = lambda name: self.tables.kept(name).rows(spark, listeners=ids)
        totals = kept("counters").groupBy("listener_id").agg(F.sum("plays").alias("total_plays"))
        write_outputs(ids, totals, kept("recent"), kept("rollups"), self.listeners, self.balances,
                      self.as_of or dt.date.today().isoformat(), self.tables.path("snapshots"), self.tables.path("reports"))

    def merge_daily(self, spark: SparkSession, mine: DataFrame) -> None:
        """Recompute the daily table for the local dates this batch touched."""
        dates = [r[0] for r in mine.select("played_at_date").distinct().collect()]
        if dates:
            write_daily(stored_on(spark, self.tables.plays, dates), self.tables)


def start_ingest_stream(pages: DataFrame, listeners: DataFrame | None,
                        tables: StreamTables, available_now: bool = True,
                        interval: str = "30 minutes", default_tz: str = DEFAULT_TZ,
                        aggregates: tuple[str, ...] = AGGREGATES, balances: DataFrame | None = None,
                        as_of: str | None = None) -> StreamingQuery:
    """Start the ingest stream with a durable checkpoint.

    ``pages`` are landed pages, or response files as ``sources.responses`` streams them.

    ``available_now`` processes everything landed so far and stops; otherwise a
    micro-batch runs every ``interval``. ``aggregates`` names what to maintain
    besides the appended plays: counters, hours, artists, daily, and outputs
    (snapshot documents and reports of changed listeners, streaks as of ``as_of``,
    today when None).
    """
    body = IngestBatch(listeners, tables, default_tz, aggregates, balances, as_of)
    writer = pages.writeStream.foreachBatch(body).option(
        "checkpointLocation", tables.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def appended_plays(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Every play the stream appended to the history, one row per key."""
    mine = F.col(sinks.RUN_COLUMN).startswith(tables.stamp)
    return stored_plays(spark, tables).where(mine).select(*PLAY_COLUMNS)


def live_counters(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Lifetime counter per listener: starting plays and balances plus streamed new plays."""
    return tables.kept("counters").rows(spark).groupBy("listener_id").agg(
        F.sum(F.when(F.col("streamed"), F.col("plays")).otherwise(0)).alias("new_plays"), F.sum("plays").alias("total_plays"))


def live_hours(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Plays per listener and local hour, kept current by the stream."""
    return tables.kept("hours").rows(spark)


def live_artist_chart(spark: SparkSession, tables: StreamTables, k: int = 100) -> DataFrame:
    """The population artist chart with distinct listeners, kept current by the stream."""
    chart = tables.kept("artists").rows(spark).groupBy("artist").agg(F.sum("plays").cast("long").alias("plays"),
                                        F.count(F.lit(1)).alias("listeners"))
    return top_k(chart, [], [F.desc("plays"), F.asc("artist")], k).select("rank", "artist", "plays", "listeners")


def live_daily_stats(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Per listener and local date: plays, distinct artists and songs, kept current by the stream."""
    daily = sinks.read_parquet_or_none(spark, tables.path("daily_stats"), DAILY_SCHEMA)
    daily = daily if daily is not None else spark.createDataFrame([], DAILY_SCHEMA)
    return daily.select("listener_id", "date", "play_count", "unique_artists", "unique_songs")

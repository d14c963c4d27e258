"""Ingest runs that write: backfill, scheduled sync, rebuild, duplicate repair and export.

A warehouse folder holds the history table (partitioned by local date) with its log of runs, the
quarantine of rejected rows, figures kept per listener (lifetime counters, the summary's roll-ups and
the last plays, see ``sources.kept``), and one snapshot document and one report per listener.
A run reads the history only where it has to: the keys of the local dates that its plays fall on, and
the dates that the log lists for plays added since the last run. Each run takes a run number;
rerunning a number after a failure repeats its writes without adding copies:

* new plays are found by an anti-join against the stored history, so plays an
  earlier attempt appended are not appended again;
* what changed is read back from the rows stamped with the run number, not from
  the anti-join, so a retry after a partial run still refreshes every changed
  listener;
* quarantine, log and kept figures are written to places named by the run number.

Runs are numbered upwards, one by one, also a stream's that writes to the same history.

Lineage is cut with ``DataFrame.checkpoint`` (in the session's checkpoint folder)
before a run appends to the table it read.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlab.functions.times import DEFAULT_TZ, calendar_columns
from listenlab.operators import counts, ingest, recency, summary
from listenlab.operators.quality import history_duplicate_report
from listenlab.plans import ingest as ingest_jobs
from listenlab.plans.context import Tables, work_folder
from listenlab.plans.history import AS_OF, PLAYS_CTE
from listenlab.plans.outputs import write_outputs
from listenlab.sources import responses, sinks
from listenlab.sources.databases import database_rows
from listenlab.sources.history import HISTORY_COLUMNS, KEY, PLAY_COLUMNS, STORED_SCHEMA, distinct_plays
from listenlab.sources.kept import KeptTable
from listenlab.sources.pages import distinct_pages, page_items
from listenlab.sources.run_log import added_plays, append_new, read_log
from listenlab.sources.snapshots import clean_snapshot_rows, parsed_docs
from listenlab.tables import drop_own_folder, file_status, many_files_a_task, small_tasks


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of the stored tables and outputs."""

    root: str

    @property
    def history(self) -> str:
        return os.path.join(self.root, "play_history")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def counters(self) -> KeptTable:
        return KeptTable(os.path.join(self.root, "counters"), "listener_id bigint, plays bigint")

    @property
    def snapshots(self) -> str:
        return os.path.join(self.root, "snapshots")

    @property
    def reports(self) -> str:
        return os.path.join(self.root, "reports")

    @property
    def rollups(self) -> KeptTable:
        return KeptTable(os.path.join(self.root, "rollups"), summary.ROLLUP_SCHEMA)

    @property
    def recent(self) -> KeptTable:
        return KeptTable(os.path.join(self.root, "recent"), recency.RECENT_SCHEMA, recency.last_arrivals)

    @property
    def compaction(self) -> str:
        return os.path.join(self.root, "compaction")


def load_history(history: DataFrame, history_path: str) -> None:
    """Write an existing history into a table partitioned by local date.

    Large dates are split over several tasks, small ones get one file. Plays of an album lie together, on
    their way and in the files, as names that repeat take little room then. Hour and weekday are shuffled
    only where they don't follow from the time.
    """
    together, clock = ["album", "song_name"], ["played_at_hour", "played_at_weekday"]
    told = {c: calendar_columns()[c] for c in clock}
    odd = F.when(~(told[clock[0]].eqNullSafe(F.col(clock[0])) & told[clock[1]].eqNullSafe(F.col(clock[1]))), F.struct(*clock))
    with small_tasks(history.sparkSession):
        rows = history.select(*HISTORY_COLUMNS).withColumn("odd", odd).drop(*clock)
        # Spark leaves out a sort right before a shuffle, but not one whose rows are counted in between.
        rows = rows.sortWithinPartitions(*together).observe("loaded", F.count(F.lit(1)).alias("plays"))
        out = sinks.by_date(rows).withColumns({c: F.when(F.col("odd").isNull(), told[c]).otherwise(F.col(f"odd.{c}")) for c in clock})
        out = out.select(*HISTORY_COLUMNS, F.lit("load").alias(sinks.RUN_COLUMN))
        (out.sortWithinPartitions("played_at_date", *together).write.mode("append").option("compression", "zstd")
            .partitionBy("played_at_date").parquet(history_path))


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The stored history with its stored columns (run stamps left out)."""
    return spark.read.schema(STORED_SCHEMA).parquet(history_path).select(*HISTORY_COLUMNS)


def _logged(spark: SparkSession, wh: Warehouse, run_id: str) -> int:
    """How many plays a run added, by the log."""
    return read_log(spark, wh.history).where(F.col("run_id") == run_id).agg(F.sum("plays")).first()[0] or 0


def page_rejects(pages: DataFrame) -> DataFrame:
    """Rejected items of distinct pages with their reason."""
    items = page_items(distinct_pages(pages)).where(F.col("reason").isNotNull())
    return items.select("listener_id", F.lit("page").alias("source"), F.col("batch_id").alias("batch_or_path"),
                        "item_pos", F.col("played_at_text").alias("raw_time"), "reason")


def snapshot_rejects(docs: DataFrame) -> DataFrame:
    """Rejected snapshot tracks and unreadable snapshot documents with their reason."""
    tracks = clean_snapshot_rows(docs).where(F.col("reason").isNotNull()).select(
        "listener_id", F.lit("snapshot").alias("source"), F.col("path").alias("batch_or_path"),
        F.col("track_pos").alias("item_pos"), F.col("played_at_text").alias("raw_time"), "reason")
    bad = parsed_docs(docs).where(F.col("tracks").isNull()).select(
        "listener_id", F.lit("snapshot").alias("source"), F.col("path").alias("batch_or_path"),
        F.lit(None).cast("int").alias("item_pos"), F.lit(None).cast("string").alias("raw_time"),
        F.lit("bad_document").alias("reason"))
    return tracks.unionByName(bad)


class RejectedInput(ValueError):
    """Raised by a strict run when input rows were rejected."""


def fail_on_rejects(rejects: DataFrame, what: str) -> None:
    """Raise :class:`RejectedInput` naming one rejected row, if there is any."""
    first = rejects.limit(1).collect()
    if first:
        raise RejectedInput(f"{what}: rejected input, e.g. {first[0].asDict()}")


def run_backfill(spark: SparkSession, docs: DataFrame, listeners: DataFrame | None, wh: Warehouse,
                 run: int, default_tz: str = DEFAULT_TZ) -> int:
    """Load snapshot plays whose key is not stored yet; returns the inserted count.

    Lifetime counters and reports are left unchanged until the next sync brings the plays in; a
    second run inserts nothing.
    """
    listed = ingest.snapshot_plays(docs, listeners, default_tz).checkpoint(eager=True)
    append_new(listed, wh.history, f"backfill-{run}")
    sinks.write_quarantine(snapshot_rejects(docs).withColumn("batch_or_path", F.col("batch_or_path").cast("string")),
                           os.path.join(wh.quarantine, "backfill"), str(run))
    return _logged(spark, wh, f"backfill-{run}")


def _before(spark: SparkSession, wh: Warehouse, run: int) -> DataFrame:
    """All stored plays but those of this run."""
    mine = [r[0] for r in read_log(spark, wh.history).where(F.col("run") == run).select("run_id").distinct().collect()]
    return spark.read.schema(STORED_SCHEMA).parquet(wh.history).where(~F.coalesce(F.col(sinks.RUN_COLUMN).isin(mine), F.lit(False)))


def _advance(spark: SparkSession, wh: Warehouse, run: int, table: KeptTable, gained: DataFrame, figures, start) -> None:
    """Bring one kept table forward by the plays gained; the first run starts it from all others.

    ``figures`` turns plays into the table's rows, ``start`` those of the base.
    """
    if table.latest(spark, run) is None:
        table.start(start(_before(spark, wh, run)), run - 1)
    table.write(figures(gained), run)


def plays_after(spark: SparkSession, wh: Warehouse, run: int) -> DataFrame:
    """How many plays each listener had stored after a run, by the roll-ups: listener_id, stored_plays."""
    hours = wh.rollups.rows(spark, run).where(F.col("kind") == "hour")
    return hours.groupBy("listener_id").agg(F.sum("plays").alias("stored_plays"))


def gained_plays(spark: SparkSession, wh: Warehouse, run: int) -> DataFrame:
    """Stored plays that the kept figures lack: this run's, and what was added since the last one."""
    last = wh.counters.latest(spark, run)
    return added_plays(spark, wh.history, run if last is None else last + 1, run)


def advance_counters(spark: SparkSession, wh: Warehouse, run: int, gained: DataFrame, balances: DataFrame | None) -> None:
    """Add the gained plays to the lifetime counters; they start from stored plays and balances.

    The stored plays are counted by the roll-ups, which start with them, so the history is shuffled once for both.
    """
    if wh.counters.latest(spark, run) is None:
        wh.rollups.start(summary.stored_rollups(_before(spark, wh, run)), run - 1)
        totals = counts.with_balances(plays_after(spark, wh, run - 1), balances)
        wh.counters.start(totals.select("listener_id", F.col("total_plays").alias("plays")), run - 1)
    wh.counters.write(distinct_plays(gained, []).groupBy("listener_id").agg(F.count(F.lit(1)).alias("plays")), run)


def advance_summaries(spark: SparkSession, wh: Warehouse, run: int, gained: DataFrame) -> None:
    """Add the gained plays to the summary's roll-ups and to the last plays of each listener."""
    _advance(spark, wh, run, wh.rollups, gained, summary.listener_rollups, summary.stored_rollups)
    _advance(spark, wh, run, wh.recent, gained, recency.last_arrivals, recency.last_stored)


def refresh_outputs(spark: SparkSession, wh: Warehouse, changed: DataFrame, listeners: DataFrame | None,
                    balances: DataFrame | None, as_of: str | dt.date, run: int) -> None:
    """Rewrite the snapshot document and report of the changed listeners only.

    All comes from the figures kept for those listeners; the history isn't read.
    """
    ids = changed.select("listener_id").distinct()
    totals = wh.counters.rows(spark, run, ids).withColumnRenamed("plays", "total_plays")
    write_outputs(ids, totals, wh.recent.rows(spark, run, ids), wh.rollups.rows(spark, run, ids), listeners, balances, as_of, wh.snapshots, wh.reports)


#: Steps of a sync run after which it can stop and carry on later.
STEPS = ("snapshots", "append", "counters")


def run_sync(spark: SparkSession, pages: DataFrame, docs: DataFrame | None, listeners: DataFrame | None,
             balances: DataFrame | None, wh: Warehouse, run: int, as_of: str | dt.date,
             default_tz: str = DEFAULT_TZ, strict: bool = False, stop_after: str | None = None) -> dict[str, int]:
    """One scheduled ingest run over all landed pages.

    Loads legacy snapshots first, appends the new page plays, quarantines rejected
    items, advances the counters by those plays and by what was backfilled since the last run, and
    rewrites their snapshots and reports. A second run appends nothing. With
    ``strict``, any rejected page item fails the run before anything is written.
    ``stop_after`` ends the run early, after one of ``STEPS``; calling it again with the same
    run number carries on, with the same outcome as one whole run.
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"stop_after must be one of {STEPS}, got {stop_after!r}")
    if strict:
        fail_on_rejects(page_rejects(pages), "pages")
    backfilled = run_backfill(spark, docs, listeners, wh, run, default_tz) if docs is not None else 0
    if stop_after == "snapshots":
        return {"backfilled": backfilled}
    append_new(ingest.dedup_plays(pages, listeners, default_tz).checkpoint(eager=True), wh.history, f"sync-{run}")
    sinks.write_quarantine(page_rejects(pages).withColumn("batch_or_path", F.col("batch_or_path").cast("string")),
                           os.path.join(wh.quarantine, "sync"), str(run))
    result = {"backfilled": backfilled, "appended": _logged(spark, wh, f"sync-{run}")}
    if stop_after == "append":
        return result
    gained = gained_plays(spark, wh, run).select(*PLAY_COLUMNS).checkpoint(eager=True)
    advance_counters(spark, wh, run, gained, balances)
    if stop_after == "counters":
        return result
    advance_summaries(spark, wh, run, gained)
    changed = gained.select("listener_id").distinct().checkpoint(eager=True)
    n_changed = changed.count()
    if n_changed:
        refresh_outputs(spark, wh, changed, listeners, balances, as_of, run)
    return {**result, "changed_listeners": n_changed}


def run_sync_files(spark: SparkSession, folder: str, docs: DataFrame | None, listeners: DataFrame | None,
                   balances: DataFrame | None, wh: Warehouse, run: int, as_of: str | dt.date,
                   default_tz: str = DEFAULT_TZ) -> dict[str, int]:
    """One scheduled ingest run over response files (see ``sources.responses``).

    Files that aren't one whole JSON object are recorded with their path; once landed again, the next run
    takes their plays.
    """
    with many_files_a_task(spark):
        found = responses.read_responses(spark, folder).checkpoint(eager=True)
    broken = responses.broken_files(found)
    sinks.write_quarantine(broken, os.path.join(wh.quarantine, "files"), str(run))
    result = run_sync(spark, responses.pages_of(found), docs, listeners, balances, wh, run, as_of, default_tz)
    return {**result, "broken_files": broken.count()}


def current_counters(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The lifetime counters after the last run: listener_id, total_plays."""
    if wh.counters.latest(spark) is None:
        raise ValueError(f"no counters under {wh.counters.path}")
    return wh.counters.rows(spark).withColumnRenamed("plays", "total_plays")


def run_rebuild(spark: SparkSession, docs: DataFrame, pages: DataFrame, listeners: DataFrame | None,
                out_path: str, quarantine_path: str, default_tz: str = DEFAULT_TZ) -> int:
    """Write a fresh history from snapshots and pages, partitioned by date; quarantine rejects."""
    rows = ingest.rebuild_history(docs, pages, listeners, default_tz).withColumn(
        "created_at", F.current_timestamp()).withColumn(sinks.RUN_COLUMN, F.lit("rebuild"))
    (sinks.by_date(rows).write.mode("overwrite")
        .partitionBy("played_at_date").parquet(out_path))
    rejects = page_rejects(pages).withColumn("batch_or_path", F.col("batch_or_path").cast("string")).unionByName(
        snapshot_rejects(docs))
    sinks.write_quarantine(rejects, quarantine_path, "rebuild")
    return spark.read.parquet(out_path).count()


def run_repair(spark: SparkSession, history_path: str) -> DataFrame:
    """Remove retried-append copies, rewriting only the date partitions that held copies.

    Returns the copies removed per local date. Copies share their date, so one shuffle by date both
    finds them and deals the rows out for the write, unless a date is too large for one task.
    """
    table = spark.read.parquet(history_path)
    report = history_duplicate_report(table).groupBy("played_at_date").agg(
        F.sum("extra_rows").alias("copies_removed")).checkpoint(eager=True)
    dates = report.select("played_at_date")
    if report.count():
        rows = table.join(F.broadcast(dates), "played_at_date", "left_semi")
        small = dates_fit_tasks(spark, history_path)
        rows = rows.repartition("played_at_date") if small else rows
        fixed = rows.dropDuplicates([*KEY, "played_at_date"]).select(*table.columns)
        sinks.overwrite_partitions(fixed if small else sinks.by_date(fixed), history_path, ["played_at_date"])
    return report


def run_import(spark: SparkSession, databases: DataFrame, listeners: DataFrame | None, wh: Warehouse, run: int,
               default_tz: str = DEFAULT_TZ) -> DataFrame:
    """Append the plays of single-user play databases that are not stored yet.

    Unreadable rows go to the quarantine. Returns the plays imported per listener. The next
    sync brings them into counters and reports.
    """
    rows = ingest.database_plays(databases, listeners, default_tz).checkpoint(eager=True)
    append_new(rows, wh.history, f"import-{run}")
    bad = database_rows(databases).where(F.col("reason").isNotNull())
    sinks.write_quarantine(bad.select("listener_id", "id", "played_at_text", "reason"), os.path.join(wh.quarantine, "import"), str(run))
    mine = added_plays(spark, wh.history, run, run).where(F.col(sinks.RUN_COLUMN) == f"import-{run}")
    return mine.groupBy("listener_id").agg(F.count(F.lit(1)).alias("imported"))


def stored_dates(spark: SparkSession, history_path: str) -> DataFrame:
    """played_at_date, rows, files and bytes of every date of a stored history."""
    rows = spark.read.schema(STORED_SCHEMA).parquet(history_path).select("played_at_date", "_metadata.file_path", "_metadata.file_size")
    files = rows.groupBy("played_at_date", "file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy("played_at_date").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))


def dates_fit_tasks(spark: SparkSession, history_path: str, most_bytes: int = 128 << 20) -> bool:
    """Whether no date of a stored history has more than ``most_bytes``, so that a task can take whole dates."""
    return (stored_dates(spark, history_path).agg(F.max("bytes")).first()[0] or 0) <= most_bytes


def run_compact(spark: SparkSession, wh: Warehouse, run: int, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the small files of each date into files of about ``target_bytes``, and fold the kept figures.

    Only dates with too many files are rewritten; no row changes. Their rows are copied aside
    first: a compaction that stopped is finished by running its number again, and until then
    no other run may write. The copies go once they are back in place. Returns rows, files_before and files_after per date.
    """
    before = stored_dates(spark, wh.history).checkpoint(eager=True)
    now, step = before, 0
    while True:
        aside = os.path.join(wh.compaction, f"run-{run}-{step}")
        resumed = file_status(spark, os.path.join(aside, "_SUCCESS")) is not None
        if not resumed:
            parts = F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_bytes))
            crowded = now.withColumn("parts", parts).where("files > 1 and (parts = 1 or files >= 2 * parts)")
            if crowded.isEmpty():
                break
            rows = spark.read.schema(STORED_SCHEMA).parquet(wh.history).alias("h").join(
                F.broadcast(crowded.select(F.col("played_at_date").alias("date"), "parts")),
                F.col("played_at_date").eqNullSafe(F.col("date"))).select("h.*", "parts")
            rows.write.mode("overwrite").parquet(aside)
        _put_back(spark, aside, wh.history)
        if not resumed:
            drop_own_folder(spark, aside)
        now, step = stored_dates(spark, wh.history).checkpoint(eager=True), step + 1
    for table in (wh.counters, wh.rollups, wh.recent):
        last = table.latest(spark)
        if last is not None:
            table.fold(spark, last)
    both = before.withColumn("files_after", F.lit(0)).unionByName(
        now.select("played_at_date", F.lit(0).alias("rows"), F.lit(0).alias("files"), "bytes", F.col("files").alias("files_after")))
    return both.groupBy("played_at_date").agg(
        F.sum("rows").alias("rows"), F.sum("files").alias("files_before"), F.sum("files_after").alias("files_after"))


def _put_back(spark: SparkSession, aside: str, history_path: str) -> None:
    """Replace the dates copied aside by the copies and whatever was stored since, in few files.

    Rows are compared only on dates whose stored rows aren't those copied, by their number and hashes.
    """
    copies = spark.read.parquet(aside)
    dates = copies.groupBy(F.col("played_at_date").alias("date")).agg(F.max("parts").alias("parts"))
    stored = spark.read.schema(STORED_SCHEMA).parquet(history_path)
    stored = stored.join(F.broadcast(dates), stored.played_at_date.eqNullSafe(F.col("date"))).select(stored["*"], "parts")
    identity = ("listener_id", "played_at", "created_at", sinks.RUN_COLUMN)
    sums = lambda rows: rows.groupBy("played_at_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*identity).cast("decimal(38,0)")).alias("hashes"))
    changed = sums(stored).subtract(sums(copies)).select(F.col("played_at_date").alias("date")).checkpoint(eager=True)
    rows = copies
    if not changed.isEmpty():
        since = stored.join(F.broadcast(changed), stored.played_at_date.eqNullSafe(F.col("date")), "left_semi")
        same = [since[c].eqNullSafe(copies[c]) for c in identity]
        rows = copies.unionByName(since.join(copies, same, "left_anti").checkpoint(eager=True))
    files, of_large = dates.agg(F.sum("parts"), F.sum(F.when(F.col("parts") > 1, F.col("parts")).otherwise(0))).first()
    tasks = min(files, max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * of_large))
    part = F.pmod(F.xxhash64("listener_id", "played_at"), F.col("parts"))
    rows = rows.repartition(tasks, "played_at_date", part).drop("parts")
    sinks.overwrite_partitions(rows, history_path, ["played_at_date"])


def run_rezone(spark: SparkSession, history_path: str, tz: str, out_path: str, merged_path: str) -> None:
    """Write the history anew with local times in zone ``tz``, partitioned by the new date, and
    the plays that share another's new key to a table of their own. The old history stays."""
    small = dates_fit_tasks(spark, history_path)
    kept, merged = ingest.rezone_plays(read_history(spark, history_path), tz, by_date=small)
    stamped = kept.withColumn(sinks.RUN_COLUMN, F.lit("rezone"))
    (stamped if small else sinks.by_date(stamped)).write.mode("overwrite").partitionBy("played_at_date").parquet(out_path)
    merged.write.mode("overwrite").parquet(merged_path)


def run_reports(spark: SparkSession, history: DataFrame, listeners: DataFrame | None,
                balances: DataFrame | None, out_path: str, as_of: str | dt.date) -> int:
    """Write every listener's Markdown report, one file per listener; returns the report count."""
    return sinks.write_reports(summary.listener_reports(summary.stats_summary(history, listeners, balances, as_of)), out_path)


def run_export(spark: SparkSession, plays: DataFrame, balances: DataFrame | None, out_path: str,
               n: int = recency.SNAPSHOT_SIZE) -> int:
    """Write every listener's snapshot document; returns the number of documents."""
    totals = counts.total_plays(plays, balances).select("listener_id", "total_plays")
    return sinks.write_snapshot_documents(recency.snapshot_documents(plays, totals, n), out_path)

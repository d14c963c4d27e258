"""Ingest runs that write: a second run adds nothing, counters advance by new plays only,
exported snapshots read back insert nothing, and repair rewrites only dates with copies."""

import os

import pytest
from pyspark.sql import functions as F

from listenlab.operators import counts, ingest, recency, summary
from listenlab.plans import runs
from listenlab.plans.context import Tables
from listenlab.sources.history import KEY, distinct_plays
from listenlab.sources.kept import sums
from tests.compare import  spark_rows


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


def test_sync_appends_once_and_refreshes_changed_listeners(spark, tables, scratch):
    wh = runs.Warehouse(scratch)
    runs.load_history(tables.play_history, wh.history)
    before = spark.read.parquet(wh.history).count()
    expected_new = ingest.new_plays(tables.play_pages, spark.read.parquet(wh.history), tables.listeners)
    first = runs.run_sync(spark, tables.play_pages, tables.snapshot_docs, tables.listeners,
                          tables.opening_balances, wh, run=1, as_of="2024-12-14")
    assert first["appended"] > 0 and first["backfilled"] > 0
    after = spark.read.parquet(wh.history)
    assert after.count() == before + first["backfilled"] + first["appended"]
    appended = after.where(F.col("run_id") == "sync-1").select(*expected_new.columns)
    assert appended.count() <= expected_new.count()
    assert appended.join(expected_new, KEY, "left_anti").count() == 0

    # counters: starting plays (after the backfill) plus the run's new plays
    c = {r.listener_id: r.total_plays for r in runs.current_counters(spark, wh).collect()}
    want = counts.total_plays(distinct_plays(runs.read_history(spark, wh.history)), tables.opening_balances)
    assert c == {r.listener_id: r.total_plays for r in want.collect()}

    gained = after.where(F.col("run_id").isin("sync-1", "backfill-1"))
    changed = {r.listener_id for r in gained.select("listener_id").distinct().collect()}
    snap_dirs = {d.split("=", 1)[1] for d in os.listdir(wh.snapshots) if d.startswith("listener=")}
    report_dirs = {d.split("=", 1)[1] for d in os.listdir(wh.reports) if d.startswith("listener=")}
    assert snap_dirs == report_dirs == {str(x) for x in changed}
    quarantine = spark.read.parquet(wh.quarantine + "/sync")
    assert quarantine.count() == tables.play_pages.transform(
        lambda p: ingest.page_items(p.dropDuplicates(["listener_id", "batch_id"]))).where(
        F.col("reason").isNotNull()).count()

    stats = summary.stats_summary(runs.read_history(spark, wh.history), tables.listeners,
                                  tables.opening_balances, "2024-12-14")
    expected = {str(r.listener_id): r.report for r in summary.listener_reports(stats).collect()}
    for lid in changed:
        folder = os.path.join(wh.reports, f"listener={lid}")
        text = "".join(open(os.path.join(folder, f), encoding="utf-8").read()
                       for f in sorted(os.listdir(folder)) if f.endswith(".txt"))
        assert text.rstrip("\n") == expected[str(lid)].rstrip("\n")

    second = runs.run_sync(spark, tables.play_pages, tables.snapshot_docs, tables.listeners,
                           tables.opening_balances, wh, run=2, as_of="2024-12-14")
    assert second == {"backfilled": 0, "appended": 0, "changed_listeners": 0}
    assert spark.read.parquet(wh.history).count() == after.count()
    assert {r.listener_id: r.total_plays for r in runs.current_counters(spark, wh).collect()} == c


def test_retried_run_repeats_nothing(spark, tables, scratch):
    wh = runs.Warehouse(scratch)
    runs.load_history(tables.play_history, wh.history)
    first = runs.run_sync(spark, tables.play_pages, None, tables.listeners, None, wh, run=7, as_of="2024-12-14")
    again = runs.run_sync(spark, tables.play_pages, None, tables.listeners, None, wh, run=7, as_of="2024-12-14")
    # a retry of the same run finds its own stamped rows and rewrites the same outputs
    assert again["appended"] == first["appended"] and again["changed_listeners"] == first["changed_listeners"]
    assert spark.read.parquet(wh.history).where(F.col("run_id") == "sync-7").count() == first["appended"]


def totals_match(spark, wh, balances=None):
    """The counters are the stored plays plus the opening balances."""
    got = {r.listener_id: r.total_plays for r in runs.current_counters(spark, wh).collect()}
    want = counts.total_plays(distinct_plays(runs.read_history(spark, wh.history)), balances)
    return got == {r.listener_id: r.total_plays for r in want.collect()}


def test_counters_count_each_play_once(spark, tables, scratch):
    wh = runs.Warehouse(scratch)
    runs.load_history(tables.play_history, wh.history)
    sync = lambda docs, run: runs.run_sync(spark, tables.play_pages, docs, tables.listeners, None, wh, run, "2024-12-14")
    sync(None, 7)
    assert totals_match(spark, wh)
    sync(None, 7)  # a retry of the first run
    assert totals_match(spark, wh)
    late = sync(tables.snapshot_docs, 8)  # old plays that arrive by snapshot later
    assert late["backfilled"] > 0 and late["changed_listeners"] > 0 and totals_match(spark, wh)


def test_backfill_twice_inserts_once(spark, tables, scratch):
    wh = runs.Warehouse(scratch)
    runs.load_history(tables.play_history, wh.history)
    n = runs.run_backfill(spark, tables.snapshot_docs, tables.listeners, wh, run=1)
    assert n == ingest.backfill_snapshots(tables.snapshot_docs, tables.play_history, tables.listeners).count()
    assert runs.run_backfill(spark, tables.snapshot_docs, tables.listeners, wh, run=2) == 0


def test_repair_rewrites_only_dates_with_copies(spark, tables, scratch):
    path = os.path.join(scratch, "history")
    runs.load_history(tables.play_history, path)
    dates_before = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if "=" in d}
    report = runs.run_repair(spark, path)
    fixed = spark.read.parquet(path)
    assert fixed.count() == tables.play_history.select(*KEY).distinct().count()
    assert fixed.groupBy(*KEY).count().where("count > 1").count() == 0
    bad = {str(r.played_at_date) for r in report.collect()}
    assert sum(r.copies_removed for r in report.collect()) == tables.play_history.count() - fixed.count()
    for d, files in dates_before.items():
        if d.split("=", 1)[1] not in bad:
            assert sorted(os.listdir(os.path.join(path, d))) == files


def test_repair_and_new_zone_keep_no_copy_of_the_history(spark, tables, scratch, monkeypatch):
    """Both read the stored rows once and deal them out by date for the write, without laying them aside."""
    path = os.path.join(scratch, "history")
    runs.load_history(tables.play_history, path)
    monkeypatch.setattr(runs.sinks, "by_date", lambda rows: pytest.fail("shuffled once more for the write"))
    runs.run_repair(spark, path)
    runs.run_rezone(spark, path, "Asia/Tokyo", os.path.join(scratch, "new"), os.path.join(scratch, "merged"))
    assert spark.read.parquet(path).groupBy(*KEY).count().where("count > 1").isEmpty()


def test_reports_are_counted_as_they_are_written(spark, tables, scratch, monkeypatch):
    monkeypatch.setattr(type(tables.listeners), "count", lambda self: pytest.fail("computed a second time"))
    n = runs.run_reports(spark, tables.play_history, tables.listeners, None, scratch, "2024-12-14")
    assert n == sum(name.startswith("listener=") for name in os.listdir(scratch)) > 0


def test_listeners_texts_are_written_without_moving_folders(spark, scratch, monkeypatch):
    """Each file is replaced where it lies, and those of other listeners stay."""
    monkeypatch.setattr(runs.sinks, "overwrite_partitions", lambda *_, **__: pytest.fail("folders are swapped one by one"))
    texts = lambda rows: spark.createDataFrame(rows, "listener_id long, report string")
    assert runs.sinks.write_reports(texts([(1, "old"), (2, "Caf\u00e9")]), scratch) == 2
    assert runs.sinks.write_reports(texts([(1, "new"), (None, "none")]), scratch) == 2
    got = spark.read.text(scratch, wholetext=True).collect()
    assert {(r.listener, r.value) for r in got} == {(1, "new\n"), (2, "Caf\u00e9\n"), (None, "none\n")}
    assert all(len(os.listdir(os.path.join(scratch, folder))) == 1 for folder in os.listdir(scratch))


def test_rebuild_writes_partitioned_table(spark, tables, scratch):
    out = os.path.join(scratch, "rebuilt")
    n = runs.run_rebuild(spark, tables.snapshot_docs, tables.play_pages, tables.listeners, out,
                         os.path.join(scratch, "quarantine"))
    assert n == ingest.rebuild_history(tables.snapshot_docs, tables.play_pages, tables.listeners).count()
    assert any(d.startswith("played_at_date=") for d in os.listdir(out))
    rebuilt = spark.read.parquet(out)
    assert rebuilt.groupBy(*KEY).count().where("count > 1").count() == 0
    assert spark_rows(rebuilt.select(*KEY)) == spark_rows(
        ingest.rebuild_history(tables.snapshot_docs, tables.play_pages, tables.listeners).select(*KEY))


def test_strict_run_fails_before_writing(spark, tables, scratch):
    wh = runs.Warehouse(scratch)
    runs.load_history(tables.play_history, wh.history)
    before = spark.read.parquet(wh.history).count()
    bad = runs.page_rejects(tables.play_pages).count()
    assert bad > 0
    with pytest.raises(runs.RejectedInput):
        runs.run_sync(spark, tables.play_pages, None, tables.listeners, None, wh, run=1, as_of="2024-12-14",
                      strict=True)
    assert spark.read.parquet(wh.history).count() == before


def test_reports_one_file_per_listener(spark, tables, scratch):
    out = os.path.join(scratch, "reports")
    n = runs.run_reports(spark, tables.play_history, tables.listeners, tables.opening_balances, out, "2024-12-14")
    folders = [d for d in os.listdir(out) if d.startswith("listener=")]
    assert len(folders) == n
    for d in folders:
        files = [f for f in os.listdir(os.path.join(out, d)) if f.endswith(".txt")]
        assert len(files) == 1
        text = open(os.path.join(out, d, files[0]), encoding="utf-8").read()
        assert "songs listened to" in text and "Busiest hour" in text


def data_files(path):
    return {os.path.join(r, f) for r, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def made_up_plays(spark, n):
    """Plays of three listeners, made up for the test, on two dates."""
    at = F.timestamp_seconds(F.lit(1733000000) + F.col("id") * 1800)
    return spark.range(n).select(
        (F.col("id") % 3).alias("listener_id"), F.col("id").alias("batch_id"), F.lit(0).alias("item_pos"), F.concat(F.lit("Song "), "id").alias("song_name"),
        F.array(F.lit("Singer")).alias("artists"), F.lit("Album").alias("album"), at.alias("played_at_utc"), at.cast("timestamp_ntz").alias("played_at"),
        at.cast("date").alias("played_at_date"), F.hour(at).alias("played_at_hour"), F.date_format(at, "EEEE").alias("played_at_weekday"), at.alias("created_at"))


def test_compaction_compares_no_rows_if_none_were_stored_since(spark, scratch, monkeypatch):
    wh, plans = runs.Warehouse(scratch), []
    for part in range(2):
        runs.load_history(made_up_plays(spark, 60).where(F.col("batch_id") % 2 == part), wh.history)
    write = runs.sinks.overwrite_partitions
    monkeypatch.setattr(runs.sinks, "overwrite_partitions", lambda df, *rest: plans.append(
        df._jdf.queryExecution().optimizedPlan().toString()) or write(df, *rest))
    runs.run_compact(spark, wh, 1)
    assert len(plans) == 1 and "Union" not in plans[0] and "Join" not in plans[0]
    assert spark_rows(runs.read_history(spark, wh.history)) == spark_rows(made_up_plays(spark, 60))


def test_loading_keeps_hours_and_weekdays_that_dont_follow_from_the_time(spark, scratch):
    hour = F.expr("case when batch_id % 4 = 0 then null when batch_id % 4 = 1 then 25 else played_at_hour end")
    plays = made_up_plays(spark, 60).withColumns({"played_at_hour": hour, "played_at_weekday": F.expr("if(batch_id % 5 = 0, null, played_at_weekday)")})
    runs.load_history(plays, scratch)
    assert spark_rows(runs.read_history(spark, scratch)) == spark_rows(plays)


def test_rollups_of_a_listener_in_several_parts_add_up(spark, monkeypatch):
    whole = summary.in_buckets
    monkeypatch.setattr(summary, "in_buckets", lambda *args, **named: whole(*args, **named, most=7))
    plays = made_up_plays(spark, 90).where("listener_id > 0 or batch_id < 9").withColumn("song_name", F.expr("concat('Song ', batch_id % 10)"))
    parts = summary.stored_rollups(plays.unionByName(plays)).drop("bucket")
    want = summary.listener_rollups(plays)
    assert parts.count() > want.count() and spark_rows(sums(parts)) == spark_rows(want.select(*parts.columns))


def test_start_of_last_plays_is_found_without_their_names(spark):
    plays = made_up_plays(spark, 90)
    plays = plays.unionByName(plays.where("batch_id % 4 = 0"))  # copies, as a retried append leaves them
    got = recency.last_stored(plays, 7)
    assert "BroadcastHashJoin" in got._jdf.queryExecution().executedPlan().toString()
    assert spark_rows(got) == spark_rows(recency.last_arrivals(plays, 7)) and got.count() == 21


def test_compaction_merges_files_and_keeps_every_row(spark, tables, scratch, monkeypatch):
    wh = runs.Warehouse(scratch)
    monkeypatch.setattr(runs, "drop_own_folder", lambda *_: None)  # as if the run had stopped before its copies went
    few = tables.play_history.where("played_at_date >= '2024-11-20'")
    for part in range(3):
        runs.load_history(few.where(F.pmod("listener_id", F.lit(3)) == part), wh.history)
    rows = spark_rows(spark.read.parquet(wh.history))
    report = runs.run_compact(spark, wh, 1, target_bytes=1 << 20).collect()
    assert any(r.files_before > 1 for r in report) and all(r.files_after == 1 for r in report)
    assert spark_rows(spark.read.parquet(wh.history)) == rows
    files = data_files(wh.history)
    runs.run_compact(spark, wh, 2, target_bytes=1 << 20)
    assert data_files(wh.history) == files

    # A run that stopped while it replaced a date, repeated after another play was stored.
    runs.load_history(few.limit(1).withColumn("created_at", F.current_timestamp()), wh.history)
    rows = spark_rows(spark.read.parquet(wh.history))
    copied = spark.read.parquet(os.path.join(wh.compaction, "run-1-0")).select("played_at_date").first()[0]
    for file in data_files(os.path.join(wh.history, f"played_at_date={copied}")):
        if file in files:
            os.remove(file)
    runs.run_compact(spark, wh, 1, target_bytes=1 << 20)
    assert spark_rows(spark.read.parquet(wh.history)) == rows


def test_unreadable_database_rows_are_quarantined(spark, scratch):
    # Made-up rows of one listener's database.
    rows = [(1, 1, "Caf\u00e9", '["Bj\\u00f6rk", "A \\"B\\""]', "One", "31/03/2024 - 01:30:00"), (1, 2, "Song", "[]", " ", "27/10/2024 - 01:30:00"),
            (1, 3, "Song", "not json", "One", "01/01/2024 - 10:00:00"), (1, 4, "Song", "[]", "One", "30/02/2024 - 10:00:00"), (1, 5, "Song", "[]", "One", None)]
    databases = spark.createDataFrame(rows, "listener_id long, id int, song_name string, artists string, album string, played_at string")
    wh = runs.Warehouse(scratch)
    for run in (1, 2):
        counted = runs.run_import(spark, databases, None, wh, run).collect()
        assert [(r.listener_id, r.imported) for r in counted] == ([(1, 2)] if run == 1 else [])
    got = {r.item_pos: r for r in spark.read.parquet(wh.history).select("*", F.unix_seconds("played_at_utc").alias("utc")).collect()}
    assert got[0].artists == ["Bj\u00f6rk", 'A "B"'] and got[1].artists == [] and got[1].album == " "
    assert got[0].utc == 1711848600 and got[1].utc == 1729989000  # skipped hour: an hour on; repeated hour: the earlier one
    bad = spark.read.parquet(os.path.join(wh.quarantine, "import")).where("run = 1")
    assert {r.id: r.reason for r in bad.collect()} == {3: "bad_artists", 4: "bad_time", 5: "missing"}

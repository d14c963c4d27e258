"""The ingest stream gives the batch result whatever the micro-batch boundaries, after a
stop and restart from its checkpoint, and when a micro-batch is replayed."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from listenlab.operators import counts, ingest, rankings, recency, summary
from listenlab.plans import runs, streams
from listenlab.plans.context import Tables
from listenlab.sources.history import PLAY_COLUMNS, distinct_plays
from listenlab.streaming import ingest as live
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


def land(spark, pages, folder, parts=3):
    """Write pages into ``parts`` files in fetched_at order, one file per landing."""
    ranked = pages.withColumn("_part", F.ntile(parts).over(Window.orderBy("fetched_at", "listener_id", "batch_id")))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"landing-{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def run(spark, landing, tables_, listeners, aggregates=live.AGGREGATES, schema=None, balances=None):
    pages = live.page_stream(spark, landing, schema, max_files_per_trigger=1)
    live.start_ingest_stream(pages, listeners, tables_, aggregates=aggregates, balances=balances,
                             as_of="2024-12-14").awaitTermination()


def link_into(landing, paths):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.symlink(os.path.join(p, f), os.path.join(landing, os.path.basename(p) + "-" + f))


def test_stream_equals_batch_across_restart(spark, tables, scratch):
    pages = tables.play_pages
    paths = land(spark, pages, os.path.join(scratch, "files"))
    landing = os.path.join(scratch, "landing")
    t = live.StreamTables(os.path.join(scratch, "stream"))
    runs.load_history(tables.play_history, t.plays)
    live.start_tables(spark, tables.opening_balances, t)
    link_into(landing, paths[:2])
    run(spark, landing, t, tables.listeners, schema=pages.schema,
        balances=tables.opening_balances)
    first = live.appended_plays(spark, t).count()
    link_into(landing, paths[2:])
    run(spark, landing, t, tables.listeners, schema=pages.schema,
        balances=tables.opening_balances)

    want = ingest.new_plays(pages, tables.play_history, tables.listeners)
    got = live.appended_plays(spark, t)
    assert 0 < first <= got.count()
    assert spark_rows(got.select(*PLAY_COLUMNS)) == spark_rows(want.select(*PLAY_COLUMNS))

    union = distinct_plays(tables.play_history.select(*PLAY_COLUMNS).unionByName(want.select(*PLAY_COLUMNS)))
    union_full = union
    assert spark_rows(live.live_daily_stats(spark, t)) == spark_rows(counts.daily_stats(union))
    assert spark_rows(live.live_hours(spark, t)) == spark_rows(counts.plays_by_hour(union))
    assert spark_rows(live.live_artist_chart(spark, t)) == spark_rows(rankings.population_top_artists(union))
    total = counts.total_plays(union, tables.opening_balances).select("listener_id", "total_plays")
    new = want.groupBy("listener_id").count()
    expect = total.join(new, "listener_id", "left").select(
        "listener_id", F.coalesce("count", F.lit(0)).alias("new_plays"), "total_plays")
    assert spark_rows(live.live_counters(spark, t)) == spark_rows(expect)

    changed = {str(r.listener_id) for r in want.select("listener_id").distinct().collect()}
    for out in ("snapshots", "reports"):
        written = {d.split("=", 1)[1] for d in os.listdir(t.path(out)) if d.startswith("listener=")}
        assert written == changed

    # reports from the stream's roll-ups equal reports from the stored plus new plays
    stats = summary.stats_summary(union, tables.listeners, tables.opening_balances, "2024-12-14")
    expected = {str(r.listener_id): r.report for r in summary.listener_reports(stats).collect()}
    for lid in changed:
        folder = os.path.join(t.path("reports"), f"listener={lid}")
        text = "".join(open(os.path.join(folder, f), encoding="utf-8").read()
                       for f in sorted(os.listdir(folder)) if f.endswith(".txt"))
        assert text.rstrip("\n") == expected[lid].rstrip("\n")
    docs = {r.listener_id: r for r in spark.read.json(t.path("snapshots")).collect()}
    want_docs = {r.listener_id: r for r in recency.snapshot_documents(
        union_full, counts.total_plays(union_full, tables.opening_balances), 200).collect()}
    for lid in changed:
        got_doc, want_doc = docs[int(lid)], want_docs[int(lid)]
        assert got_doc.total_plays == want_doc.total_plays
        assert [tuple(x) for x in got_doc.tracks] == [
            (x.album, x.artists, x.played_at, x.song_name) for x in want_doc.tracks]


def test_files_in_reverse_order_give_the_same_history_and_figures(spark, tables, scratch):
    """One file for each micro-batch, last fetched first, and the last batch replayed."""
    paths = land(spark, tables.play_pages, os.path.join(scratch, "files"))
    t = live.StreamTables(os.path.join(scratch, "stream"))
    stored = tables.play_history.where("played_at_date >= '2024-11-01'")
    runs.load_history(stored, t.plays)
    live.start_tables(spark, tables.opening_balances, t)
    body = live.IngestBatch(tables.listeners, t, balances=tables.opening_balances, as_of="2024-12-14")
    for number, path in enumerate([*reversed(paths), paths[0]]):
        body(spark.read.parquet(path), min(number, 2))
    want = ingest.new_plays(tables.play_pages, stored, tables.listeners).checkpoint()
    assert spark_rows(live.appended_plays(spark, t)) == spark_rows(want)
    assert not spark.read.parquet(t.path("replaced/batch-2/pairs")).isEmpty()
    assert os.listdir(t.path("replaced")) == ["batch-2"]
    union = distinct_plays(stored.select(*PLAY_COLUMNS).unionByName(want)).checkpoint()
    assert spark_rows(live.live_artist_chart(spark, t, 10**6)) == spark_rows(rankings.population_top_artists(union, 10**6))
    assert spark_rows(t.kept("rollups").rows(spark)) == spark_rows(summary.listener_rollups(union))
    assert spark_rows(t.kept("recent").rows(spark)) == spark_rows(recency.last_arrivals(union))
    assert spark_rows(live.live_daily_stats(spark, t)) == spark_rows(counts.daily_stats(union))


def test_replayed_micro_batch_changes_nothing(spark, tables, scratch):
    t = live.StreamTables(scratch)
    runs.load_history(tables.play_history, t.plays)
    live.start_tables(spark, tables.opening_balances, t, ("counters",))
    body = live.IngestBatch(tables.listeners, t, aggregates=("counters",), fold_every=1)
    body(tables.play_pages, 0)
    once = spark_rows(live.appended_plays(spark, t))
    counters = spark_rows(live.live_counters(spark, t))
    body(tables.play_pages, 0)
    assert spark_rows(live.appended_plays(spark, t)) == once
    assert spark_rows(live.live_counters(spark, t)) == counters
    for batch in (1, 2, 1):  # each folds the deltas before it
        body(tables.play_pages, batch)
        assert spark_rows(live.appended_plays(spark, t)) == once
        assert spark_rows(live.live_counters(spark, t)) == counters


def test_batch_run_after_the_stream_counts_its_plays_once(spark, tables, scratch):
    """Also when the history is compacted in between and the stream's last batch is replayed."""
    wh = runs.Warehouse(scratch)
    runs.load_history(tables.play_history, wh.history)
    sync = lambda pages, number: runs.run_sync(spark, pages, None, tables.listeners, None, wh, number, "2024-12-14")
    sync(tables.play_pages.limit(0), 1)
    t = live.StreamTables(os.path.join(scratch, "stream"), wh.history, run=2)
    body = live.IngestBatch(tables.listeners, t, aggregates=())
    body(tables.play_pages, 0)
    streamed = live.appended_plays(spark, t).count()
    runs.run_compact(spark, wh, 3)
    body(tables.play_pages, 0)
    last = sync(tables.play_pages, 4)
    assert streamed > 0 and last["appended"] == 0 and live.appended_plays(spark, t).count() == streamed
    history = distinct_plays(runs.read_history(spark, wh.history))
    assert spark_rows(runs.current_counters(spark, wh)) == spark_rows(counts.total_plays(history, None).select("listener_id", "total_plays"))
    rollups = wh.rollups.rows(spark)
    want = summary.listener_rollups(history).select(*rollups.columns)
    assert spark_rows(rollups) == spark_rows(want)


def test_registered_stream_jobs_match_batch(spark, sf001):
    got = streams.sync_history_stream(spark, sf001)
    t = Tables(spark, sf001)
    want = ingest.new_plays(t.play_pages, t.play_history, t.listeners)
    assert spark_rows(got) == spark_rows(want)


def test_watermarked_dedup_keeps_one_per_key(spark, sf001):
    out = streams.dedup_play_stream(spark, sf001)
    assert out.groupBy("listener_id", "played_at").count().where("count > 1").count() == 0
    t = Tables(spark, sf001)
    all_keys = ingest.dedup_plays(t.play_pages, t.listeners).select("listener_id", "played_at")
    assert out.select("listener_id", "played_at").join(all_keys, ["listener_id", "played_at"], "left_anti").count() == 0


def test_overlapping_polls_late_play_kept_by_ingest_dropped_by_watermark(spark, tables, scratch):
    import datetime as dt

    from listenlab.streaming.dedup import deduped_plays, run_dedup_stream
    from tests import fixtures as fx

    fetched = dt.datetime(2024, 10, 28, 10, 0, tzinfo=fx.UTC)
    first = fx.pages(spark, [(1, 1, fetched, fx.F1_ITEMS)])
    extra = [fx.item("2024-01-01T00:00:00Z", "Old", ["D"], "Four"),
             fx.item("2024-10-28T10:00:00Z", "New", ["E"], "Five")]
    second = fx.pages(spark, [(1, 2, fetched + dt.timedelta(hours=1), fx.F1_ITEMS + extra)])
    files = []
    for i, df in enumerate((first, second)):
        path = os.path.join(scratch, f"poll-{i}")
        df.coalesce(1).write.parquet(path)
        files.append(path)
    landing = os.path.join(scratch, "landing")
    link_into(landing, files[:1])
    people = fx.listeners(spark)

    t = live.StreamTables(os.path.join(scratch, "ingest"))
    live.start_tables(spark, None, t, ("counters",))
    run(spark, landing, t, people, ("counters",), first.schema)
    assert live.appended_plays(spark, t).count() == 6
    link_into(landing, files[1:])
    run(spark, landing, t, people, ("counters",), first.schema)
    assert live.appended_plays(spark, t).count() == 8
    assert live.live_counters(spark, t).first().total_plays == 8

    out = os.path.join(scratch, "dedup")
    stream_landing = os.path.join(scratch, "landing2")
    link_into(stream_landing, files[:1])
    pages = live.page_stream(spark, stream_landing, first.schema, max_files_per_trigger=1)
    run_dedup_stream(pages, people, out, os.path.join(scratch, "dedup_cp"), "2 days")
    assert deduped_plays(spark, out).count() == 6
    link_into(stream_landing, files[1:])
    pages = live.page_stream(spark, stream_landing, first.schema, max_files_per_trigger=1)
    run_dedup_stream(pages, people, out, os.path.join(scratch, "dedup_cp"), "2 days")
    kept = deduped_plays(spark, out)
    assert kept.count() == 7
    assert kept.where("song_name = 'Old'").count() == 0


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_watermarked_dedup_keeps_first_arrivals_in_any_file_order(spark, scratch, order):
    """Three made-up polls that repeat each other's plays, one file per micro-batch."""
    import datetime as dt

    from listenlab.streaming.dedup import deduped_plays, run_dedup_stream
    from tests import fixtures as fx

    fetched = dt.datetime(2024, 7, 3, 10, 0, tzinfo=fx.UTC)
    plays = [fx.item(f"2024-07-03T0{h}:00:00Z", f"Song {h}", ["A"], "One") for h in range(5)]
    polls = [fx.pages(spark, [(1, n, fetched, list(reversed(plays[n : n + 3])))]) for n in range(3)]
    landing = os.path.join(scratch, "landing")
    for n in order:
        polls[n].coalesce(1).write.parquet(os.path.join(scratch, f"poll-{n}"))
        link_into(landing, [os.path.join(scratch, f"poll-{n}")])
        pages = live.page_stream(spark, landing, polls[0].schema)
        run_dedup_stream(pages, fx.listeners(spark), os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
    got = deduped_plays(spark, os.path.join(scratch, "out")).select("song_name", "batch_id", "item_pos").collect()
    assert sorted(map(tuple, got)) == [("Song 0", 0, 2), ("Song 1", 0, 1), ("Song 2", 0, 0), ("Song 3", 1, 0), ("Song 4", 2, 0)]


def test_streams_read_table_folders_by_uri(spark, sf001, scratch):
    """Landed pages are found wherever Spark can read them."""
    for name in ("play_pages", "play_history", "listeners", "opening_balances"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}")
    got = streams.stream_hourly_histogram(spark, f"file://{scratch}")
    want = streams.stream_hourly_histogram(spark, sf001)
    assert want.count() > 0 and spark_rows(got) == spark_rows(want)

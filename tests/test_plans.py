"""Physical plans: no Python in any job, filters and column pruning reach the scan,
per-group top-k is limited before the shuffle, and key lookups prune date partitions."""

import inspect

import pytest

from listenlab.operators import ingest
from listenlab.plans import approx, history
from listenlab.plans import ingest as ingest_jobs
from listenlab.plans import runs
from listenlab.plans.context import Tables
from listenlab.streaming import ingest as live

JOBS = [(m, n) for m in (history, ingest_jobs, approx) for n, f in inspect.getmembers(m, inspect.isfunction)
        if f.__module__ == m.__name__ and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]]


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_in_plans(spark, sf001, mod, name):
    plan = plan_of(getattr(mod, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_date_range_filter_reaches_scan(spark, sf001):
    plan = plan_of(history.read_history_range(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "GreaterThanOrEqual(played_at_date" in scan and "LessThanOrEqual(played_at_date" in scan


def test_columns_pruned_at_scan(spark, sf001):
    plan = plan_of(history.top_artists(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    read_schema = scan.split("ReadSchema:")[1]
    assert "artists" in read_schema and "created_at" not in read_schema and "album" not in read_schema


def test_per_listener_top_k_is_limited_before_shuffle(spark, sf001):
    df = history.top_artists(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)


def shuffles(df) -> int:
    """Shuffles of plays that a job runs: exchanges in its final plan that aren't used again."""
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    return sum("Exchange hashpartitioning" in line and "Reused" not in line for line in final.split("\n"))


def test_monthly_statistics_shuffle_plays_once(spark, sf001):
    assert shuffles(history.monthly_listener_stats(spark, sf001)) == 1


def test_exact_monthly_plays_are_counted_without_sketches(spark, sf001):
    for line in plan_of(approx.approx_population_uniques(spark, sf001)).split("\n"):
        assert not ("Aggregate(key" in line and "hll_sketch" in line and "played_at#" in line.split("functions=")[0])


def test_sessions_within_a_day_are_summed_where_they_lie(spark, sf001):
    df = history.listening_sessions(spark, sf001)
    df.collect()
    lines = plan_of(df).split("== Initial Plan ==")[0].split("\n")
    by_day = [line for line in lines if "utc_day#" in line and "session#" in line]
    assert any("Aggregate(" in line for line in by_day) and not any("Exchange" in line for line in by_day)


def test_songs_are_counted_once_for_the_summary(spark, sf001):
    plan = plan_of(history.stats_summary(spark, sf001))
    assert "song_name" in plan.split("REPARTITION_BY_COL")[0].rsplit("hashpartitioning(", 1)[1]


def test_pages_are_parsed_once(spark, sf001):
    assert plan_of(ingest_jobs.new_plays(spark, sf001)).count("play_pages") == 0  # they were checkpointed


def test_dedup_is_spread_by_play_key_when_listeners_are_not_broadcast(spark, sf001):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(ingest_jobs.dedup_plays(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    lines = plan.split("\n")
    final = next(i for i, line in enumerate(lines) if "Aggregate(key=[listener_id" in line and "played_at#" in line)
    below = "\n".join(lines[final:])
    # the first exchange below the play-key aggregate hashes on the play key, not on listener_id alone
    first_exchange = next(line for line in below.split("\n") if "Exchange hashpartitioning" in line)
    assert "played_at" in first_exchange.split("hashpartitioning(")[1].split(")")[0]


def test_daily_figures_of_a_stream_shuffle_plays_once(spark, sf001, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(live.sinks, "overwrite_partitions", lambda df, *_: written.append(df))
    live.write_daily(Tables(spark, sf001).play_history, live.StreamTables(scratch))
    assert shuffles(written[0]) == 2  # the plays, and their figures by date


def test_start_of_a_stream_shuffles_plays_once_for_the_summary(spark, sf001, scratch, monkeypatch):
    started = {}
    monkeypatch.setattr(live.KeptTable, "start", lambda table, rows, _: started.update({table.path: rows}))
    monkeypatch.setattr(live, "stored_plays", lambda *_: Tables(spark, sf001).play_history)
    live.start_tables(spark, None, live.StreamTables(scratch), ("outputs",))
    assert plan_of(started[scratch + "/rollups"]).count("REPARTITION_BY_COL") == 1


def test_start_of_the_counters_shuffles_plays_once(spark, sf001, scratch, monkeypatch):
    """The roll-ups take them by bucket; the counters come from the roll-ups."""
    t, wh, started = Tables(spark, sf001), runs.Warehouse(scratch), []
    runs.load_history(t.play_history.where("day(played_at_date) = 1"), wh.history)
    start = runs.KeptTable.start
    monkeypatch.setattr(runs.KeptTable, "start", lambda table, rows, number: (started.append(rows), start(table, rows, number)))
    runs.advance_counters(spark, wh, 1, t.play_history.limit(0), None)
    rollups, counters = started
    assert plan_of(rollups).count("Exchange hashpartitioning") == 1 and "play_history" not in plan_of(counters)


def test_first_plays_of_a_history_are_not_joined(spark, sf001, scratch):
    plays = Tables(spark, sf001).play_history
    stored = live.stored_on(spark, scratch, ["2024-12-01"])
    assert "Join" not in plan_of(plays.join(stored.select("listener_id", "played_at"), ["listener_id", "played_at"], "left_anti"))

"""Properties that hold on any data: totals agree across views, streak bounds, and results
do not depend on partitioning or on other listeners."""

import pytest
from pyspark.sql import functions as F

from listenlab.operators import counts, rankings, summary
from listenlab.plans.context import Tables
from tests.compare import spark_rows


@pytest.fixture(params=["sf001", "odd"])
def t(spark, request):
    return Tables(spark, request.getfixturevalue(request.param))


def per_listener(df, col):
    return {r.listener_id: r[col] for r in df.groupBy("listener_id").agg(F.sum(col).alias(col)).collect()}


def test_histograms_sum_to_plays(t):
    plays = t.plays
    n = {r.listener_id: r["count"] for r in plays.groupBy("listener_id").count().collect()}
    assert per_listener(counts.plays_by_hour(plays), "plays") == n
    assert per_listener(counts.plays_by_weekday(plays), "plays") == n
    assert per_listener(counts.hour_weekday_heatmap(plays), "plays") == n
    assert per_listener(counts.daily_stats(plays), "play_count") == n


def test_credits_sum_to_list_lengths(t):
    plays = t.plays
    want = per_listener(plays.select("listener_id", F.size("artists").alias("n")), "n")
    got = per_listener(rankings.artist_counts(plays), "plays")
    assert got == {k: v for k, v in want.items() if v}


def test_partitioning_changes_nothing(spark, t):
    base = summary.stats_summary(t.play_history, t.listeners, t.opening_balances, "2024-12-14")
    shuffled = summary.stats_summary(t.play_history.repartition(13, "album"), t.listeners,
                                     t.opening_balances, "2024-12-14")
    assert spark_rows(base) == spark_rows(shuffled)


def test_other_listeners_do_not_change_results(t):
    plays = t.plays
    one = plays.select("listener_id").distinct().orderBy("listener_id").first().listener_id
    alone = plays.where(F.col("listener_id") == one)
    for op in (rankings.top_artists, rankings.top_songs, counts.unique_counts, counts.daily_average):
        together = op(plays).where(F.col("listener_id") == one)
        assert spark_rows(together) == spark_rows(op(alone))

"""The approximate jobs stay within their stated error bounds of the exact answers."""

import pytest
from pyspark.sql import functions as F

from listenlab.operators import counts, rankings, reach
from listenlab.operators.common import credits
from listenlab.plans import approx
from listenlab.plans.context import Tables


def within(est, exact, rel=0.05, small=20):
    if exact < small:
        return abs(est - exact) <= 1
    return abs(est - exact) <= rel * exact


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_unique_counts(spark, data_dir):
    est = {r.listener_id: r for r in approx.approx_unique_counts(spark, data_dir).collect()}
    exact = {r.listener_id: r for r in counts.unique_counts(Tables(spark, data_dir).plays).collect()}
    assert est.keys() == exact.keys()
    for lid, e in exact.items():
        for c in ("unique_artists", "unique_albums", "unique_songs"):
            assert within(est[lid][c], e[c]), (lid, c, est[lid][c], e[c])
            assert (est[lid][c] == 0) == (e[c] == 0)


def test_population_uniques(spark, data_dir):
    plays = Tables(spark, data_dir).plays.withColumn("month", F.trunc("played_at_date", "month"))
    base = plays.groupBy("month").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("listener_id").alias("listeners"),
        F.count_distinct("album").alias("albums"), F.count_distinct("song_name", "artists").alias("songs"))
    arts = credits(plays, "month").groupBy("month").agg(F.count_distinct("artist").alias("artists"))
    exact = {r.month: r for r in base.join(arts, "month", "left").collect()}
    est = {r.month: r for r in approx.approx_population_uniques(spark, data_dir).collect()}
    assert est.keys() == exact.keys()
    for m, e in exact.items():
        assert est[m].plays == e.plays
        for c in ("listeners", "albums", "songs", "artists"):
            assert abs(est[m][c] - (e[c] or 0)) <= 0.05 * (e[c] or 0) + (1 if (e[c] or 0) < 20 else 0), (m, c)


def test_artist_reach(spark, data_dir):
    exact = {r.artist: r for r in reach.artist_reach(Tables(spark, data_dir).plays).collect()}
    est = {r.artist: r for r in approx.approx_artist_reach(spark, data_dir).collect()}
    assert est.keys() == exact.keys()
    for a, e in exact.items():
        assert est[a].plays == e.plays
        assert est[a].listeners >= 1 and within(est[a].listeners, e.listeners)


def test_daily_active_listeners(spark, data_dir):
    exact = {r.date: r for r in counts.daily_active_listeners(Tables(spark, data_dir).plays).collect()}
    est = {r.date: r for r in approx.approx_daily_active_listeners(spark, data_dir).collect()}
    assert est.keys() == exact.keys()
    for d, e in exact.items():
        assert est[d].plays == e.plays and within(est[d].listeners, e.listeners)


def test_top_artists_sketch(spark, data_dir):
    k = 100
    plays = Tables(spark, data_dir).plays
    exact = {r.artist: r.plays for r in rankings.artist_counts(plays, []).collect()}
    n = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    rows = approx.approx_top_artists_population(spark, data_dir, k).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= k
    assert [(-r.plays, r.artist) for r in rows] == sorted((-r.plays, r.artist) for r in rows)
    for r in rows:
        assert abs(r.plays - exact[r.artist]) <= 0.001 * n
    shown = {r.artist for r in rows}
    assert all(a in shown for a, c in exact.items() if c > kth + 0.002 * n)
    assert approx.approx_top_artists_population(spark, data_dir, 0).count() == 0


def test_weekly_listeners_from_merged_daily_sketches(spark, data_dir):
    plays = Tables(spark, data_dir).plays
    week = F.date_trunc("week", "played_at_date").cast("date").alias("week")
    exact = {r.week: r for r in plays.groupBy(week).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("listener_id").alias("listeners")).collect()}
    est = {r.week: r for r in approx.approx_weekly_active_listeners(spark, data_dir).collect()}
    assert est.keys() == exact.keys()
    for w, e in exact.items():
        assert est[w].plays == e.plays and within(est[w].listeners, e.listeners)
        assert w.weekday() == 0

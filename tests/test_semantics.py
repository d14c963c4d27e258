"""Hand-derived expectations on a single small page and on dirty snapshot documents."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from listenlab.functions.times import instant_of_local
from listenlab.operators import counts, ingest, rankings, recency
from listenlab.sources.pages import page_items, validate_play_times
from tests import fixtures as fx


@pytest.fixture(scope="module")
def plays(spark):
    return ingest.dedup_plays(fx.f1_pages(spark), fx.listeners(spark)).cache()


def as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_first_arrival_and_local_key(plays):
    rows = {r.item_pos: r for r in plays.collect()}
    assert sorted(rows) == [0, 2, 3, 4, 5, 7]
    assert rows[0].song_name == "Alpha" and rows[0].played_at == dt.datetime(2024, 7, 1, 0, 30)
    assert rows[5].played_at == dt.datetime(2024, 10, 27, 1, 30)
    assert rows[7].played_at_weekday == "Monday" and rows[7].played_at_hour == 9
    assert rows[0].played_at_date == dt.date(2024, 7, 1)


def test_first_arrival_wins_over_earlier_play(spark):
    # two plays in one local second: the earlier page position supplies the row
    fetched = dt.datetime(2024, 1, 2, tzinfo=fx.UTC)
    p = fx.pages(spark, [
        (1, 2, fetched, [fx.item("2024-01-01T10:00:00.9Z", "Late", ["X"], "L")]),
        (1, 1, fetched, [fx.item("2024-01-01T10:00:00.1Z", "Early", ["Y"], "E")]),
        (1, 1, fetched, [fx.item("2024-01-01T10:00:00.1Z", "Early", ["Y"], "E")]),
    ])
    out = ingest.dedup_plays(p, None).collect()
    assert [(r.batch_id, r.song_name) for r in out] == [(1, "Early")]


def test_charts(plays):
    assert as_dict(rankings.top_artists(plays), "artist", "plays") == {"A": 4, "B": 2, "C": 2}
    assert [r.artist for r in rankings.top_artists(plays).orderBy("rank").collect()] == ["A", "B", "C"]
    assert as_dict(rankings.top_albums(plays), "album", "plays") == {"One": 3, "Two": 2, "Three": 1}
    songs = rankings.top_songs(plays).orderBy("rank").collect()
    assert [(s.label, s.plays) for s in songs] == [
        ("Alpha - A", 2), ("Alpha - ", 1), ("Duet - A, B", 1), ("Duet - B, A", 1), ("Écho - C, C", 1)]
    assert rankings.top_artists(plays, k=0).count() == 0
    with pytest.raises(ValueError):
        rankings.top_artists(plays, k=-1)
    assert [r.artist for r in rankings.top_artists(plays, k=2).orderBy("rank").collect()] == ["A", "B"]


def test_histograms_and_counts(plays):
    assert as_dict(counts.plays_by_hour(plays), "played_at_hour", "plays") == {0: 1, 1: 1, 9: 2, 15: 2}
    assert as_dict(counts.plays_by_weekday(plays), "played_at_weekday", "plays") == {
        "Monday": 2, "Tuesday": 1, "Wednesday": 2, "Sunday": 1}
    u = counts.unique_counts(plays).first()
    assert (u.unique_artists, u.unique_albums, u.unique_songs) == (3, 3, 5)
    a = counts.daily_average(plays).first()
    assert (a.plays, a.active_days, a.daily_average) == (6, 5, 1.2)
    p = counts.peak_hour(plays, None).first()
    assert (p.peak_hour, p.peak_plays, p.label) == (9, 2, "09:00")
    d = {r.date: r for r in counts.daily_stats(plays).collect()}[dt.date(2024, 7, 3)]
    assert (d.play_count, d.unique_artists, d.unique_songs) == (2, 2, 2)


def test_recent_history_is_arrival_order(plays):
    rows = recency.recent_history(plays, 3).orderBy("recency").collect()
    assert [r.item_pos for r in rows] == [7, 5, 4]
    assert recency.recent_history(plays, 0).count() == 0
    with pytest.raises(ValueError):
        recency.recent_history(plays, -1)


def test_poll_time_validation(spark):
    texts = ["2024-1-1T1:0:0Z", "2024-01-01T10:00:00+01:00", "2024-01-01T10:00:00.1234567Z",
             "2024-02-30T10:00:00Z", "24-01-01T10:00:00Z", "", None, "2024-12-3T9:5:7Z"]
    fetched = dt.datetime(2024, 12, 14, tzinfo=fx.UTC)
    p = fx.pages(spark, [(1, 1, fetched, [fx.item(t, "s", ["a"], "b") for t in texts])])
    got = {r.item_pos: r.reason for r in validate_play_times(p).collect()}
    assert got == {0: None, 1: "bad_time", 2: "bad_time", 3: "bad_time", 4: "bad_time", 5: "missing",
                   6: "missing", 7: None}


def test_item_reject_reasons(spark):
    fetched = dt.datetime(2024, 12, 14, tzinfo=fx.UTC)
    t = "2024-01-01T10:00:00Z"
    null_track = {"played_at": t, "track": None}
    p = fx.pages(spark, [(1, 1, fetched, [
        null_track, fx.item(t, None, ["a"], "b"), fx.item(t, "s", ["a"], None), fx.item(t, "s", None, "b"),
        fx.item(t, "s", ["a", None], "b"), fx.item("bad", None, None, None), fx.item(t, "", [], ""),
    ])])
    got = {r.item_pos: r.reason for r in page_items(p).collect()}
    assert got == {0: "null_track", 1: "null_name", 2: "null_album", 3: "null_artists", 4: "null_artist_name",
                   5: "bad_time", 6: None}


# Made-up legacy snapshot bodies covering the dirty cases.
DIRTY_BODY = """{"total_plays": 12, "tracks": [
 {"song_name": "a", "artists": ["x"], "album": "b", "played_at": "01/02/2024 - 10:00:00"},
 {"song_name": "other", "artists": ["y"], "album": "c", "played_at": "01/02/2024 - 10:00:00"},
 {"song_name": "a", "artists": ["x"], "album": "b", "played_at": "1/2/2024 - 3:04:05"},
 {"song_name": "a", "artists": ["x"], "album": "b", "played_at": "31/03/2024 - 01:30:00"},
 {"song_name": "a", "artists": ["x"], "album": "b"},
 {"song_name": "a", "artists": ["x"], "album": "b", "played_at": ""},
 {"song_name": "a", "artists": ["x"], "album": "b", "played_at": "31/02/2024 - 01:30:00"},
 {"played_at": "02/02/2024 - 10:00:00"},
 {"song_name": "a", "artists": ["x"], "album": null, "played_at": "03/02/2024 - 10:00:00"},
 {"song_name": "a", "artists": null, "album": "b", "played_at": "04/02/2024 - 10:00:00"},
 {"song_name": "\\u00e9t\\u00e9", "artists": ["x"], "album": "b", "played_at": "05/02/2024 - 10:00:00"}
]}"""


def test_repeated_autumn_hour_takes_earlier_instant(spark):
    body = '{"tracks": [{"song_name": "a", "artists": [], "album": "b", "played_at": "27/10/2024 - 01:30:00"}]}'
    d = fx.docs(spark, [("p", 1, body)])
    row = ingest.snapshot_plays(d, None).select(F.unix_micros("played_at_utc").alias("us")).first()
    assert row.us == int(dt.datetime(2024, 10, 27, 0, 30, tzinfo=fx.UTC).timestamp()) * 1_000_000


def test_snapshot_document_lists_last_arrivals_oldest_first(spark, plays):
    totals = spark.createDataFrame([(1, 10)], "listener_id bigint, total_plays bigint")
    doc = recency.snapshot_documents(plays, totals, 3).first()
    assert doc.total_plays == 10
    assert [(t.song_name, t.played_at) for t in doc.tracks] == [
        ("Duet", "03/07/2024 - 09:00:00"), ("Écho", "27/10/2024 - 01:30:00"), ("Alpha", "28/10/2024 - 09:00:00")]
    empty = recency.snapshot_documents(plays, totals, 0).first()
    assert (empty.total_plays, empty.tracks) == (10, [])


def test_instant_of_a_local_time_in_an_hour_that_the_session_zone_skips(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Chicago"
    wall = F.lit("2024-03-09 21:31:46.25").cast("timestamp_ntz")
    row = spark.range(1).select(F.unix_micros(instant_of_local(wall, F.lit("America/Bogota")))).first()
    assert row[0] == 1710037906250000  # 2024-03-10 02:31:46.25 UTC

"""Small hand-built inputs. All names, ids and documents are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

PAGE_SCHEMA = (
    "listener_id bigint, batch_id bigint, fetched_at timestamp, "
    "items array<struct<played_at:string,track:struct<name:string,artists:array<struct<name:string>>,"
    "album:struct<name:string>>>>"
)
LISTENER_SCHEMA = "listener_id bigint, handle string, tz string, country string, joined_at timestamp"
DOC_SCHEMA = "path string, listener_id bigint, modified_at timestamp, body string"
UTC = dt.timezone.utc


def item(played_at, name, artists, album):
    artist_structs = None if artists is None else [None if a is None else {"name": a} for a in artists]
    track = {"name": name, "artists": artist_structs, "album": None if album is None else {"name": album}}
    return {"played_at": played_at, "track": track}


# One listener's single page, newest play last; rows 2 and 7 share a local second
# with an earlier item (the same second, and the repeated autumn hour).
F1_ITEMS = [
    item("2024-06-30T23:30:00.123Z", "Alpha", ["A"], "One"),
    item("2024-06-30T23:30:00.900Z", "Beta", ["B"], "One"),
    item("2024-07-02T14:00:00Z", "Alpha", ["A"], "One"),
    item("2024-07-03T14:10:00.5Z", "Duet", ["A", "B"], "Two"),
    item("2024-07-03T08:00:00Z", "Duet", ["B", "A"], "Two"),
    item("2024-10-27T00:30:00Z", "Écho", ["C", "C"], "One"),
    item("2024-10-27T01:30:00Z", "Alpha", ["A"], "One"),
    item("2024-10-28T09:00:00Z", "Alpha", [], "Three"),
]


def pages(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def f1_pages(spark: SparkSession) -> DataFrame:
    fetched = dt.datetime(2024, 10, 28, 10, 0, tzinfo=UTC)
    return pages(spark, [(1, 1, fetched, F1_ITEMS)])


def listeners(spark: SparkSession, rows=None) -> DataFrame:
    joined = dt.datetime(2022, 1, 1, tzinfo=UTC)
    rows = rows or [(1, "one", "Europe/London", "GB", joined)]
    return spark.createDataFrame(rows, LISTENER_SCHEMA)


def docs(spark: SparkSession, rows) -> DataFrame:
    when = dt.datetime(2024, 1, 1, tzinfo=UTC)
    return spark.createDataFrame([(p, lid, when, body) for p, lid, body in rows], DOC_SCHEMA)

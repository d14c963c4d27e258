"""Landed poll responses: one row per page, an array of recently played items.

Pages are flattened to one row per item with its owner, page number and position;
the position in the page and the page number give the arrival order, which no
distributed scan preserves on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlab.functions.times import parse_utc_text, utc_time_reason

ITEM_COLUMNS = [
    "listener_id", "batch_id", "fetched_at", "item_pos", "played_at_text",
    "song_name", "artists", "album",
]

PAGE_REJECT_REASONS = (
    "missing", "bad_time", "null_track", "null_name", "null_album", "null_artists",
    "null_artist_name",
)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Drop re-landed copies: rows equal in (listener_id, batch_id) are identical."""
    return pages.dropDuplicates(["listener_id", "batch_id"])


def page_items(pages: DataFrame) -> DataFrame:
    """One row per item of every page row with its raw fields and validity columns.

    Re-landed copies are not removed here; callers that count items use
    :func:`distinct_pages` first, while first-arrival deduplication does not need to
    because identical copies tie exactly. Adds ``played_at_utc`` (null when the
    time is rejected) and ``reason`` (null for a valid item).
    """
    items = pages.select(
        "listener_id", "batch_id", "fetched_at",
        F.posexplode("items").alias("item_pos", "item"),
    )
    track = F.col("item.track")
    items = items.select(
        "listener_id", "batch_id", "fetched_at", "item_pos",
        F.col("item.played_at").alias("played_at_text"),
        track.isNull().alias("_no_track"),
        track.getField("name").alias("song_name"),
        track.getField("artists").getField("name").alias("artists"),
        track.getField("album").getField("name").alias("album"),
    ).withColumn("played_at_utc", parse_utc_text(F.col("played_at_text")))
    return items.withColumn("reason", item_reason()).drop("_no_track")


def item_reason() -> Column:
    """First reject reason of an item, in a fixed order; null when valid."""
    artists = F.col("artists")
    return (
        F.coalesce(
            utc_time_reason(F.col("played_at_text"), F.col("played_at_utc")),
            F.when(F.col("_no_track"), F.lit("null_track"))
            .when(F.col("song_name").isNull(), F.lit("null_name"))
            .when(F.col("album").isNull(), F.lit("null_album"))
            .when(artists.isNull(), F.lit("null_artists"))
            .when(F.exists(artists, lambda a: a.isNull()), F.lit("null_artist_name")),
        )
    )


def read_play_pages(pages: DataFrame) -> DataFrame:
    """One row per item of each distinct page, fields as landed (nothing parsed)."""
    return page_items(distinct_pages(pages)).select(*ITEM_COLUMNS)


def validate_play_times(pages: DataFrame) -> DataFrame:
    """Every item of each distinct page with its parsed instant or reject reason."""
    items = page_items(distinct_pages(pages))
    return items.select(
        "listener_id", "batch_id", "item_pos", "played_at_text", "played_at_utc",
        utc_time_reason(F.col("played_at_text"), F.col("played_at_utc")).alias("reason"),
    )

"""Population reach of artists and albums, and each listener's artist discoveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlab.functions.times import month_start
from listenlab.operators.common import credits


def artist_reach(plays: DataFrame) -> DataFrame:
    """Per artist: credited plays, distinct listeners, first and last play instant.

    Aggregated per (artist, listener) first, so the per-artist shuffle carries one
    row per listener of the artist.
    """
    per = credits(plays, "listener_id", "played_at_utc").groupBy("artist", "listener_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("played_at_utc").alias("lo"), F.max("played_at_utc").alias("hi"))
    return per.groupBy("artist").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"),
        F.min("lo").alias("first_played"), F.max("hi").alias("last_played"))


def album_reach(plays: DataFrame) -> DataFrame:
    """Per album name: plays, distinct listeners, distinct songs and distinct credited artists."""
    per = plays.groupBy("album", "listener_id").agg(F.count(F.lit(1)).alias("n"))
    base = per.groupBy("album").agg(F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"))
    songs = plays.select("album", "song_name", "artists").distinct().groupBy("album").agg(
        F.count(F.lit(1)).alias("songs"))
    artists = credits(plays, "album").distinct().groupBy("album").agg(F.count(F.lit(1)).alias("artists"))
    out = base.join(songs, "album", "left").join(artists, "album", "left")
    return out.select("album", "plays", "listeners", "songs",
                      F.coalesce("artists", F.lit(0)).alias("artists"))


def artist_discoveries(plays: DataFrame) -> DataFrame:
    """Per listener and credited artist: first and last local play time, first date, credits."""
    per = credits(plays, "listener_id", "played_at").groupBy("listener_id", "artist").agg(
        F.min("played_at").alias("first_played"), F.max("played_at").alias("last_played"),
        F.count(F.lit(1)).alias("plays"))
    return per.select("listener_id", "artist", "first_played",
                      F.col("first_played").cast("date").alias("first_date"), "last_played", "plays")


def new_artists_per_month(plays: DataFrame) -> DataFrame:
    """Artists heard for the first time per listener and local month, with the running total."""
    first = credits(plays, "listener_id", "played_at_date").groupBy("listener_id", "artist").agg(
        F.min("played_at_date").alias("d"))
    monthly = first.groupBy("listener_id", month_start(F.col("d")).alias("month")).agg(
        F.count(F.lit(1)).alias("new_artists"))
    w = Window.partitionBy("listener_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_artists", F.sum("new_artists").over(w))

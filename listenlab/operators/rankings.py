"""Top-k charts of artists, albums and songs, per listener or over the population.

Ties are broken by name ascending (code-point order), so every chart is
deterministic. Every credited artist of a play gets one full play; a song is its
title with its ordered artist list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlab.functions.text import song_label
from listenlab.functions.times import month_start
from listenlab.operators.common import BY_LISTENER, check_k, credits, top_k


def artist_counts(plays: DataFrame, by: Sequence[str] = BY_LISTENER) -> DataFrame:
    """Credited plays per (by..., artist)."""
    return credits(plays, *by).groupBy(*by, "artist").agg(F.count(F.lit(1)).alias("plays"))


def album_counts(plays: DataFrame, by: Sequence[str] = BY_LISTENER) -> DataFrame:
    """Plays per (by..., album name); same-named albums of different artists merge."""
    return plays.groupBy(*by, "album").agg(F.count(F.lit(1)).alias("plays"))


def song_counts(plays: DataFrame, by: Sequence[str] = BY_LISTENER) -> DataFrame:
    """Plays per (by..., song_name, artists) with the song label."""
    counts = plays.groupBy(*by, "song_name", "artists").agg(F.count(F.lit(1)).alias("plays"))
    return counts.withColumn("label", song_label(F.col("song_name"), F.col("artists")))


def top_artists(plays: DataFrame, k: int = 10, by: Sequence[str] = BY_LISTENER) -> DataFrame:
    """The ``k`` most credited artists per group."""
    ranked = top_k(artist_counts(plays, by), by, [F.desc("plays"), F.asc("artist")], k)
    return ranked.select(*by, "rank", "artist", "plays")


def top_albums(plays: DataFrame, k: int = 10, by: Sequence[str] = BY_LISTENER) -> DataFrame:
    """The ``k`` most played album names per group."""
    ranked = top_k(album_counts(plays, by), by, [F.desc("plays"), F.asc("album")], k)
    return ranked.select(*by, "rank", "album", "plays")


def top_songs(plays: DataFrame, k: int = 10, by: Sequence[str] = BY_LISTENER) -> DataFrame:
    """The ``k`` most played songs per group, labelled 'Title - A, B'."""
    order = [F.desc("plays"), F.asc("label"), F.asc("artists")]
    ranked = top_k(song_counts(plays, by), by, order, k)
    return ranked.select(*by, "rank", "song_name", "artists", "label", "plays")


def _with_listeners(plays: DataFrame, item_cols: list[str], explode_artists: bool) -> DataFrame:
    """Plays and distinct listeners per item, pre-aggregated per (item, listener).

    The first aggregate is partial on the map side, so a listener or an item that
    holds a large share of all plays is already one row per (item, listener) when
    it reaches the second shuffle.
    """
    rows = credits(plays, "listener_id") if explode_artists else plays
    per = rows.groupBy(*item_cols, "listener_id").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy(*item_cols).agg(F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"))


def population_top_artists(plays: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most credited artists over all listeners, with distinct listeners."""
    check_k(k)
    counts = _with_listeners(plays, ["artist"], explode_artists=True)
    ranked = top_k(counts, [], [F.desc("plays"), F.asc("artist")], k)
    return ranked.select("rank", "artist", "plays", "listeners")


def population_top_albums(plays: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most played album names over all listeners, with distinct listeners."""
    check_k(k)
    counts = _with_listeners(plays, ["album"], explode_artists=False)
    ranked = top_k(counts, [], [F.desc("plays"), F.asc("album")], k)
    return ranked.select("rank", "album", "plays", "listeners")


def population_top_songs(plays: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most played songs over all listeners, with distinct listeners."""
    check_k(k)
    counts = _with_listeners(plays, ["song_name", "artists"], explode_artists=False)
    counts = counts.withColumn("label", song_label(F.col("song_name"), F.col("artists")))
    ranked = top_k(counts, [], [F.desc("plays"), F.asc("label"), F.asc("artists")], k)
    return ranked.select("rank", "song_name", "artists", "label", "plays", "listeners")


def monthly_top_artists(plays: DataFrame, k: int = 5) -> DataFrame:
    """Each listener's ``k`` most credited artists in every local calendar month."""
    monthly = plays.withColumn("month", month_start(F.col("played_at_date")))
    return top_artists(monthly, k, by=["listener_id", "month"]).select(
        "listener_id", "month", "rank", "artist", "plays")


def song_of_the_day(plays: DataFrame) -> DataFrame:
    """Each listener's most played song on every active local date, with the day's plays."""
    keys = ["listener_id", "played_at_date"]
    counts = song_counts(plays, keys)
    best = top_k(counts, keys, [F.desc("plays"), F.asc("label"), F.asc("artists")], 1)
    days = plays.groupBy(*keys).agg(F.count(F.lit(1)).alias("day_plays"))
    return best.join(days, keys).select(
        "listener_id", F.col("played_at_date").alias("date"), "song_name", "artists", "label",
        "plays", "day_plays")

"""Counters, histograms and distinct counts over plays.

Unless noted, inputs are distinct plays (one row per listener and local second, see
``sources.history.distinct_plays``). ``by`` names the grouping keys: per listener
by default, ``()`` for population-wide figures.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlab.functions.numbers import round_ratio_1dp
from listenlab.functions.text import hour_label
from listenlab.functions.times import month_start
from listenlab.operators.common import BY_LISTENER, credits, with_idle_listeners


def total_plays(plays: DataFrame, balances: DataFrame | None) -> DataFrame:
    """Lifetime counter per listener: stored plays plus the legacy opening balance."""
    return with_balances(plays.groupBy("listener_id").agg(F.count(F.lit(1)).alias("stored_plays")), balances)


def with_balances(stored: DataFrame, balances: DataFrame | None) -> DataFrame:
    """Lifetime counters from each listener's ``stored_plays`` and the legacy opening balance."""
    if balances is None:
        return stored.select("listener_id", "stored_plays", F.lit(0).cast("long").alias("opening_plays"),
                             F.col("stored_plays").alias("total_plays"))
    opening = balances.groupBy("listener_id").agg(F.sum("opening_plays").alias("opening_plays"))
    both = stored.join(opening, "listener_id", "full_outer").select(
        "listener_id",
        F.coalesce("stored_plays", F.lit(0)).cast("long").alias("stored_plays"),
        F.coalesce("opening_plays", F.lit(0)).cast("long").alias("opening_plays"),
    )
    return both.withColumn("total_plays", F.col("stored_plays") + F.col("opening_plays"))


def plays_by_hour(plays: DataFrame, by: Sequence[str] = BY_LISTENER) -> DataFrame:
    """Plays per local hour; hours without plays are absent."""
    return plays.groupBy(*by, "played_at_hour").agg(F.count(F.lit(1)).alias("plays"))


def plays_by_weekday(plays: DataFrame, by: Sequence[str] = BY_LISTENER) -> DataFrame:
    """Plays per local weekday name; days without plays are absent."""
    return plays.groupBy(*by, "played_at_weekday").agg(F.count(F.lit(1)).alias("plays"))


def hour_weekday_heatmap(plays: DataFrame, by: Sequence[str] = BY_LISTENER) -> DataFrame:
    """Plays per local weekday and hour: the grid behind both histograms."""
    return plays.groupBy(*by, "played_at_weekday", "played_at_hour").agg(
        F.count(F.lit(1)).alias("plays"))


def population_listening_patterns(plays: DataFrame) -> DataFrame:
    """Population plays and distinct listeners per (weekday, hour), in each listener's local time.

    Pre-aggregated per listener and cell first, so a listener holding a large share
    of the plays adds at most 168 rows to the final shuffle.
    """
    cells = plays.groupBy("played_at_weekday", "played_at_hour", "listener_id").agg(
        F.count(F.lit(1)).alias("n"))
    return cells.groupBy("played_at_weekday", "played_at_hour").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"))


def unique_counts(plays: DataFrame, by: Sequence[str] = BY_LISTENER) -> DataFrame:
    """Distinct credited artists, album names and songs (title plus ordered artists)."""
    if not by:
        return unique_counts(plays.withColumn("_all", F.lit(0)), ["_all"]).drop("_all")
    base = plays.groupBy(*by).agg(
        F.count_distinct("album").alias("unique_albums"),
        F.count_distinct("song_name", "artists").alias("unique_songs"),
    )
    artists = credits(plays, *by).groupBy(*by).agg(F.count_distinct("artist").alias("unique_artists"))
    joined = base.join(artists, list(by), "left")
    return joined.select(*by, F.coalesce("unique_artists", F.lit(0)).alias("unique_artists"),
                         "unique_albums", "unique_songs")


def active_days(history: DataFrame) -> DataFrame:
    """Distinct local dates with a play per listener, with the plays of that date."""
    return history.groupBy("listener_id", "played_at_date").agg(
        F.count_distinct("played_at").alias("plays"))


def daily_average(plays: DataFrame, by: Sequence[str] = BY_LISTENER) -> DataFrame:
    """Plays per active local day, rounded to one decimal by the exact double value."""
    agg = plays.groupBy(*by).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("played_at_date").alias("active_days"),
    )
    return agg.withColumn("daily_average", round_ratio_1dp(F.col("plays"), F.col("active_days")))


def peak_of_hours(hours: DataFrame, by: Sequence[str] = BY_LISTENER) -> DataFrame:
    """Busiest hour per group from hour counts, the earliest hour winning ties."""
    best = F.max(F.struct(F.col("plays"), (-F.col("played_at_hour")).alias("neg_hour")))
    return hours.groupBy(*by).agg(best.alias("_b")).select(
        *by, (-F.col("_b.neg_hour")).alias("peak_hour"), F.col("_b.plays").alias("peak_plays"))


def peak_hour(plays: DataFrame, listeners: DataFrame | None) -> DataFrame:
    """Busiest local hour and its plays per listener; hour 0 and 0 plays when idle."""
    peaks = with_idle_listeners(peak_of_hours(plays_by_hour(plays)), listeners)
    out = peaks.where(F.col("listener_id").isNotNull()).select(
        "listener_id",
        F.coalesce("peak_hour", F.lit(0)).alias("peak_hour"),
        F.coalesce("peak_plays", F.lit(0)).cast("long").alias("peak_plays"),
    )
    return out.withColumn("label", hour_label(F.col("peak_hour")))


def _item(kind: str, name: Column, artists: Column | None = None) -> Column:
    credited = F.lit(None).cast("array<string>") if artists is None else artists
    return F.struct(F.lit(kind).alias("kind"), name.cast("string").alias("name"), credited.alias("artists"))


def _distinct_counts(plays: DataFrame, keys: list[str], play_count: str, **others: str) -> DataFrame:
    """Plays, distinct songs and credited artists per group; ``others`` names further counts and their columns.

    Each play lists what it counts for, and equal items of a group are merged first. Plays that come
    partitioned by the keys aren't shuffled again.
    """
    own = [_item("unique_songs", F.col("song_name"), F.col("artists")), *(_item(kind, F.col(c)) for kind, c in others.items())]
    credited = F.transform(F.coalesce("artists", F.array().cast("array<string>")), lambda a: _item("unique_artists", a))
    items = plays.select(*keys, F.explode(F.concat(F.array(*own), credited)).alias("item"))
    items = items.groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("n"))
    kind, named = F.col("item.kind"), F.col("item.name").isNotNull()
    whole = named & ((kind != "unique_songs") | F.col("item.artists").isNotNull())
    return items.groupBy(*keys).agg(
        F.sum(F.when(kind == "unique_songs", F.col("n"))).alias(play_count),
        *(F.count_if((kind == k) & whole).alias(k) for k in ("unique_songs", "unique_artists", *others)))


def daily_stats(plays: DataFrame) -> DataFrame:
    """Per listener and local date: plays, distinct credited artists and distinct songs."""
    out = _distinct_counts(plays, ["listener_id", "played_at_date"], "play_count")
    return out.select("listener_id", F.col("played_at_date").alias("date"), "play_count",
                      "unique_artists", "unique_songs")


def monthly_listener_stats(plays: DataFrame) -> DataFrame:
    """Per listener and local month: plays, active days, distinct artists, albums and songs.

    ``plays`` may bring their ``month``, and be partitioned by it and the listener.
    """
    monthly = plays if "month" in plays.columns else plays.withColumn("month", month_start(F.col("played_at_date")))
    keys = ["listener_id", "month"]
    out = _distinct_counts(monthly, keys, "plays", active_days="played_at_date", unique_albums="album")
    return out.select(*keys, "plays", "active_days", "unique_artists", "unique_albums", "unique_songs")


def daily_active_listeners(plays: DataFrame) -> DataFrame:
    """Per local date: distinct listeners with a play and their plays.

    Counted per (date, listener) first, so the final shuffle carries one row per
    active listener-day whatever a listener's volume.
    """
    per = plays.groupBy("played_at_date", "listener_id").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy(F.col("played_at_date").alias("date")).agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("n").alias("plays"))


def cumulative_plays(plays: DataFrame, balances: DataFrame | None) -> DataFrame:
    """Running lifetime counter at the end of each active local date, from the opening balance.

    The running sum is a window over one row per listener-day, so its size is
    bounded by the calendar, not by play volume.
    """
    from pyspark.sql import Window

    days = plays.groupBy("listener_id", F.col("played_at_date").alias("date")).agg(
        F.count(F.lit(1)).alias("plays"))
    if balances is not None:
        opening = balances.groupBy("listener_id").agg(F.sum("opening_plays").alias("_open"))
        days = days.join(opening, "listener_id", "left")
    else:
        days = days.withColumn("_open", F.lit(None).cast("long"))
    w = Window.partitionBy("listener_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("listener_id", "date", "plays",
                       (F.coalesce("_open", F.lit(0)) + F.sum("plays").over(w)).cast("long").alias("running_total"))


def listener_recency(history: DataFrame, listeners: DataFrame | None, as_of: str | dt.date) -> DataFrame:
    """First and last stored play per listener and days since the last local date."""
    agg = history.groupBy("listener_id").agg(
        F.min("played_at_utc").alias("first_played_utc"),
        F.max("played_at_utc").alias("last_played_utc"),
        F.max("played_at_date").alias("last_date"),
    )
    return with_idle_listeners(agg, listeners).withColumn(
        "days_since", F.datediff(F.lit(str(as_of)).cast("date"), F.col("last_date")).cast("int"))

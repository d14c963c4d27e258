"""Bounded-memory approximations for very large histories.

Distinct counts use HLL sketches (``hll_sketch_agg``), which hold few values as they are
and can be merged across days or ranges. The artist chart uses a frequent-items sketch
(``approx_top_k``), whose count error is bounded by a fixed share of all credits.
Each aggregate keeps a buffer of bounded size per group however many rows it sees.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlab.functions.times import month_start
from listenlab.operators.common import check_k, credits

# log2 of the bucket count of HLL sketches (about 0.8% standard error).
HLL_LG_K = 14
# Items tracked by the frequent-items sketch; its count error is at most 3.5 / 16384
# of all credits, about 0.02%.
TOP_K_TRACKED = 10000


def _approx(col: str | Column) -> Column:
    """Estimated distinct values. The sketch of a group with few values is small, so that
    shipping one for each listener or artist costs little."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(HLL_LG_K)))


def approx_unique_counts(history: DataFrame) -> DataFrame:
    """Estimated distinct artists, albums and songs per listener.

    Distinct counts are unchanged by identical repeated rows, so this reads the
    history once with no deduplication shuffle; each listener keeps three
    sketches of bounded size.
    """
    base = history.groupBy("listener_id").agg(
        _approx("album").alias("unique_albums"),
        _approx(F.xxhash64("song_name", "artists")).alias("unique_songs"),
    )
    artists = credits(history, "listener_id").groupBy("listener_id").agg(
        _approx("artist").alias("unique_artists"))
    out = base.join(artists, "listener_id", "left")
    return out.select("listener_id", F.coalesce("unique_artists", F.lit(0)).alias("unique_artists"),
                      "unique_albums", "unique_songs")


def approx_population_uniques(history: DataFrame) -> DataFrame:
    """Per local month: exact plays and estimated distinct listeners, artists, albums, songs.

    The exact count has an aggregate of its own: beside it, every single play would get sketches.
    """
    monthly = history.withColumn("month", month_start(F.col("played_at_date")))
    plays = monthly.groupBy("month").agg(F.count_distinct("listener_id", "played_at").alias("plays"))
    base = monthly.groupBy("month").agg(
        _approx("listener_id").alias("listeners"),
        _approx("album").alias("albums"),
        _approx(F.xxhash64("song_name", "artists")).alias("songs"),
    )
    artists = credits(monthly, "month").groupBy("month").agg(_approx("artist").alias("artists"))
    base = base.withColumnRenamed("month", "_month")
    out = plays.join(base, F.col("month").eqNullSafe(F.col("_month"))).join(artists, "month", "left")
    return out.select("month", "plays", "listeners", F.coalesce("artists", F.lit(0)).alias("artists"),
                      "albums", "songs")


def approx_artist_reach(plays: DataFrame) -> DataFrame:
    """Per artist: exact credited plays and estimated distinct listeners."""
    return credits(plays, "listener_id").groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"), _approx("listener_id").alias("listeners"))


def daily_listener_sketches(plays: DataFrame) -> DataFrame:
    """Per local date: exact plays and a mergeable HLL sketch of its listeners."""
    return plays.groupBy(F.col("played_at_date").alias("date")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.hll_sketch_agg("listener_id", HLL_LG_K).alias("sketch"))


def approx_daily_active_listeners(plays: DataFrame) -> DataFrame:
    """Per local date: exact plays and estimated distinct listeners from the day's sketch."""
    daily = daily_listener_sketches(plays)
    return daily.select("date", "plays", F.hll_sketch_estimate("sketch").alias("listeners"))


def approx_weekly_active_listeners(plays: DataFrame) -> DataFrame:
    """Per local week (starting Monday): exact plays and estimated distinct listeners.

    Each week's estimate is the union of its days' listener sketches, so weeks are
    rolled up from the daily sketches without another pass over the plays.
    """
    daily = daily_listener_sketches(plays)
    weekly = daily.groupBy(F.date_trunc("week", F.col("date")).cast("date").alias("week")).agg(
        F.sum("plays").alias("plays"), F.hll_union_agg("sketch", True).alias("sketch"))
    return weekly.select("week", "plays", F.hll_sketch_estimate("sketch").alias("listeners"))


def listeners_between(daily_sketches: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """Estimated distinct listeners of a date range, merged from per-day sketches."""
    days = daily_sketches.where(F.col("date").between(F.lit(from_date).cast("date"),
                                                      F.lit(to_date).cast("date")))
    return days.agg(F.sum("plays").alias("plays"),
                    F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("listeners"))


def listeners_of_ranges(daily_sketches: DataFrame, ranges: Sequence[tuple[str | dt.date, str | dt.date]]) -> DataFrame:
    """Exact plays and estimated distinct listeners of each distinct inclusive date range.

    Answers come from the per-day sketches alone, joined by date; a range without plays has
    zeros, and one that ends before it starts is an error.
    """
    pairs = sorted({(dt.date.fromisoformat(str(a)), dt.date.fromisoformat(str(b))) for a, b in ranges})
    if wrong := [f"{a} to {b}" for a, b in pairs if a > b]:
        raise ValueError(f"ranges end before they start: {', '.join(wrong)}")
    asked = daily_sketches.sparkSession.createDataFrame(pairs, "from_date date, to_date date")
    days = asked.withColumn("date", F.explode(F.sequence("from_date", "to_date")))
    return days.join(daily_sketches, "date", "left").groupBy("from_date", "to_date").agg(
        F.coalesce(F.sum("plays"), F.lit(0)).alias("plays"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)), F.lit(0)).alias("listeners"))


def approx_top_artists_population(plays: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most credited artists by a frequent-items sketch, ranked by estimate.

    One aggregation with a fixed-size sketch per task; the merged sketch holds at
    most ``TOP_K_TRACKED`` items whatever the number of artists.
    """
    check_k(k)
    if k == 0:
        return plays.select(F.lit(0).alias("rank"), F.lit("").alias("artist"),
                            F.lit(0).cast("long").alias("plays")).where(F.lit(False))
    tracked = max(TOP_K_TRACKED, 4 * k)
    top = credits(plays).agg(
        F.expr(f"approx_top_k(artist, {int(k)}, {int(tracked)})").alias("top"))
    items = top.select(F.explode("top").alias("e")).select(
        F.col("e.item").alias("artist"), F.col("e.count").cast("long").alias("plays"))
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("plays"), F.asc("artist"))
    return items.withColumn("rank", F.row_number().over(w)).select("rank", "artist", "plays")

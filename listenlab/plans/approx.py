"""Approximate counts and charts with bounded memory per group, for very large histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenlab.operators import sketches
from listenlab.plans.context import Tables, work_folder

RANGES = (("2024-11-18", "2024-11-24"), ("2024-11-01", "2024-11-30"), ("2024-10-15", "2024-11-14"),
          ("2024-01-01", "2024-12-31"), ("2022-09-01", "2024-12-14"), ("2020-01-01", "2020-01-31"))


def approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct artists, albums and songs per listener."""
    return sketches.approx_unique_counts(Tables(spark, data_dir).play_history)


def approx_population_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local month: exact plays and estimated distinct listeners, artists, albums, songs."""
    return sketches.approx_population_uniques(Tables(spark, data_dir).play_history)


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist: exact credited plays and estimated distinct listeners."""
    return sketches.approx_artist_reach(Tables(spark, data_dir).plays_of("artists"))


def approx_daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local date: exact plays and estimated distinct listeners from mergeable sketches."""
    return sketches.approx_daily_active_listeners(Tables(spark, data_dir).plays_of("played_at_date"))


def approx_top_artists_population(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The population artist chart from a frequent-items sketch."""
    return sketches.approx_top_artists_population(Tables(spark, data_dir).plays_of("artists"), k)


def approx_weekly_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local week: exact plays and distinct listeners estimated from merged daily sketches."""
    return sketches.approx_weekly_active_listeners(Tables(spark, data_dir).plays_of("played_at_date"))


def daily_listener_ranges(spark: SparkSession, data_dir: str, ranges=RANGES) -> DataFrame:
    """Plays and estimated distinct listeners of date ranges, answered from stored daily sketches."""
    path = work_folder(spark, "daily-listeners")
    sketches.daily_listener_sketches(Tables(spark, data_dir).plays_of("played_at_date")).write.parquet(path)
    return sketches.listeners_of_ranges(spark.read.parquet(path), ranges)

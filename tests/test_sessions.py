"""Sessions, moves to another time zone, and estimates for date ranges, on small made-up plays."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from listenlab.operators import ingest, sketches
from listenlab.plans import approx, runs
from listenlab.plans.context import Tables
from listenlab.sources.history import KEY, PLAY_SCHEMA

UTC = dt.timezone.utc


def test_moving_the_history_keeps_or_reports_every_play(spark, sf001, scratch):
    history = Tables(spark, sf001).play_history
    runs.load_history(history, f"{scratch}/old")
    runs.run_rezone(spark, f"{scratch}/old", "Asia/Tokyo", f"{scratch}/new", f"{scratch}/merged")
    moved = runs.read_history(spark, f"{scratch}/new")
    assert moved.count() + spark.read.parquet(f"{scratch}/merged").count() == history.select(*KEY).distinct().count()
    assert moved.select(*KEY).distinct().count() == moved.count()
    with pytest.raises(ValueError):
        ingest.rezone_plays(history, "Mars/Olympus")


def test_range_estimates_are_close_to_exact_counts(spark, sf001):
    plays = Tables(spark, sf001).plays
    rows = approx.daily_listener_ranges(spark, sf001, [*approx.RANGES, approx.RANGES[0]]).collect()
    assert len(rows) == len(approx.RANGES)
    for r in rows:
        inside = plays.where(F.col("played_at_date").between(r.from_date, r.to_date))
        exact = inside.select("listener_id").distinct().count()
        assert r.plays == inside.count() and abs(r.listeners - exact) <= max(1, 0.05 * exact) and (r.listeners > 0) == (r.plays > 0)
    with pytest.raises(ValueError):
        sketches.listeners_of_ranges(spark.createDataFrame([], PLAY_SCHEMA), [("2024-02-02", "2024-02-01")])

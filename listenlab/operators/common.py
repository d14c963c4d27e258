"""Helpers shared by the analytics operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BY_LISTENER = ("listener_id",)


def credits(plays: DataFrame, *cols: str) -> DataFrame:
    """One row per artist credit of a play: a repeated name counts twice, an empty list not at all."""
    return plays.select(*cols, F.explode("artists").alias("artist"))


def check_k(k: int) -> None:
    """Reject a negative limit; zero is allowed and gives no rows."""
    if k < 0:
        raise ValueError(f"k must be >= 0, got {k}")


def broadcast_if_few(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``rows``, computed once, to be broadcast to the table that they are joined with if they are few.

    For aggregated rows Spark itself goes by the size of what they were aggregated from.
    """
    rows = rows.checkpoint(eager=True)
    return F.broadcast(rows) if rows.count() <= most else rows


def top_k(counts: DataFrame, by: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows per ``by`` group by ``order``, numbered 1..k in ``rank``.

    Per group this is a ranked window filter that Spark turns into a group limit
    applied before and after the shuffle, so no group ships more than ``k`` rows
    per task. Without groups it is an ordered take of ``k`` rows.
    """
    check_k(k)
    if k == 0:
        return counts.withColumn("rank", F.lit(0)).where(F.lit(False))
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def with_idle_listeners(figures: DataFrame, listeners: DataFrame | None) -> DataFrame:
    """Figures per listener, and a row of nulls for every other listener of the listener table."""
    if listeners is None:
        return figures
    return figures.join(listeners.select("listener_id").distinct(), "listener_id", "full_outer")


def all_listener_ids(listeners: DataFrame | None, *tables: DataFrame) -> DataFrame:
    """Distinct listener ids of the listener table and of further tables."""
    ids = [t.select("listener_id") for t in tables]
    if listeners is not None:
        ids.append(listeners.select("listener_id"))
    out = ids[0]
    for t in ids[1:]:
        out = out.unionByName(t)
    return out.distinct()

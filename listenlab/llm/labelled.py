"""A bounded sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, usable: Column | None = None
) -> tuple[DataFrame, dict[int, int]]:
    """Up to per_class documents of each label (0, 1) with columns doc_id, text, label, and how
    many labelled rows each class has in all.

    Rows are taken in the order of a hash of doc_id, so that every run takes the same ones.
    Labels other than 0 and 1 and null keys are left out. The picked keys are at most
    2 * per_class, which bounds the broadcast.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    if usable is not None:
        rows = rows.where(usable)
    rows = rows.groupBy("doc_id").agg(F.max("label").alias("label"))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = rows.where("label = 0").orderBy(*order).limit(per_class).union(rows.where("label = 1").orderBy(*order).limit(per_class))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), counts

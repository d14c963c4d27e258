"""Toxicity scores: a linear classifier on character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import code_points, map_texts
from .labelled import labelled_sample
from .linear import SparseRows, fit_calibration, fit_logistic, sigmoid
from .storage import stored

#: Lengths of the character n-grams, and bits of their hashes.
GRAMS, BITS = (3, 4, 5), 18
#: Labelled documents of each class that the classifier is fitted on, at most.
SAMPLE_PER_CLASS = 3000
#: A text with at least this probability counts as toxic.
TOXIC_FROM = 0.3
#: n-grams count only if their share differs between the classes by this many standard errors.
LEAST_DIFFERENCE = 4.0


def gram_hashes(points: np.ndarray) -> list[np.ndarray]:
    """For each n in GRAMS, the hash of the n-gram that starts at each character."""
    found, rolling = [], points.astype(np.uint32)
    for n in range(1, max(GRAMS) + 1):
        if n > 1:
            rolling = rolling[:-1] * np.uint32(0x01000193) + points[n - 1 :] if len(rolling) > 1 else rolling[:0]
        if n in GRAMS:
            mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x9E3779B1) + np.uint32(n)
            found.append((mixed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS))
    return found


@dataclass
class ToxicityModel:
    """weights: of the presence of each hashed n-gram; 0 for those that aren't used."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text."""
        # An n-gram may begin anywhere in its text and reach into the gap, but never into the next text.
        gap = "\0" * max(GRAMS)
        lowered = [t.lower() for t in texts]
        sizes = np.array([len(t) for t in lowered], np.int64)
        starts = np.cumsum(sizes + len(gap)) - sizes - len(gap)
        totals = np.full(len(texts), self.bias)
        keys = []
        for hashes in gram_hashes(code_points(gap.join([*lowered, ""]))):
            at = np.flatnonzero(self.weights[hashes])
            text = np.searchsorted(starts, at, "right") - 1
            own = at - starts[text] < sizes[text]
            keys.append(text[own] << BITS | hashes[at[own]])
        present = np.unique(np.concatenate(keys))
        totals += np.bincount(present >> BITS, self.weights[present & ((1 << BITS) - 1)], len(texts))
        return sigmoid(totals)


def distinct_grams(text: str) -> np.ndarray:
    lowered = text.lower()
    return np.unique(np.concatenate([h[: len(lowered)] for h in gram_hashes(code_points(lowered + "\0" * max(GRAMS)))]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on labelled documents (labels.toxic) for which `usable`, a condition on doc_id, holds.

    A quarter of the sample is kept aside to turn scores into probabilities. With fewer than
    eight documents of a class there is nothing to learn from: every text then gets the share
    of toxic labels.
    """
    sample, counts = labelled_sample(docs, labels, "toxic", per_class, usable)
    grams_of = lambda texts: [pa.array([distinct_grams(t).astype(np.uint32).tobytes() for t in texts], pa.binary())]
    sample = stored(map_texts(sample, grams_of, "grams binary", keep=("doc_id", "label")), "toxicity-sample")
    keys = sorted(set(map(tuple, sample.select("label", "doc_id").collect())))
    of_class = [[doc_id for label, doc_id in keys if label == c] for c in (0, 1)]
    width = 1 << BITS
    if min(map(len, of_class)) < 8:
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        return ToxicityModel(np.zeros(width, np.float32), float(np.log(share / (1 - share))))
    apart = {doc_id for ids in of_class for doc_id in ids[::4]}
    # The sample is read partition by partition, twice: to count n-grams, and for those used.
    seen, n = np.zeros((2, width)), np.zeros(2)
    for r in sample.toLocalIterator():
        if r["doc_id"] not in apart:
            n[r["label"]] += 1
            seen[r["label"], np.frombuffer(r["grams"], np.uint32)] += 1
    (q, p), (n_q, n_p) = seen, n
    ratio = np.log(((p + 1) / (n_p + 2)) / ((q + 1) / (n_q + 2)))
    both = (p + q + 1) / (n_p + n_q + 2)
    differs = np.abs(p / n_p - q / n_q) / np.sqrt(both * (1 - both) * (1 / n_p + 1 / n_q) + 1e-12)
    ratio[differs < LEAST_DIFFERENCE] = 0
    rows = []
    for r in sample.toLocalIterator():
        grams = np.frombuffer(r["grams"], np.uint32)
        rows.append((r["doc_id"], r["label"], grams[ratio[grams] != 0]))
    rows.sort(key=lambda r: r[0])
    toxic, aside = np.array([r[1] for r in rows]), np.array([r[0] in apart for r in rows])
    scaled = lambda of: SparseRows([(rows[i][2], ratio[rows[i][2]]) for i in np.flatnonzero(of)])
    fit, bias = fit_logistic(scaled(~aside), toxic[~aside], width, penalty=1e-3, steps=150, rate=0.05)
    slope, offset = fit_calibration(scaled(aside).dot(fit) + bias, toxic[aside])
    # The sample has other shares of the classes than all labelled rows.
    offset += np.log(counts[1] / counts[0]) - np.log(toxic[aside].sum() / (toxic[aside] == 0).sum())
    return ToxicityModel((fit * ratio * slope).astype(np.float32), bias * slope + offset)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from TOXIC_FROM on) of every whole text; null counts as empty."""

    def work(texts: list[str]) -> list[np.ndarray]:
        score = model.score(texts)
        return [score, (score >= TOXIC_FROM).astype(np.int32)]

    return map_texts(docs, work, "score double, predicted int")


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees labels of the held-out quarter.

    A document is held out if crc32 of its doc_id leaves the remainder 2 by 4; one without a
    doc_id isn't. Repeated rows are scored each.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels, ~held_out)
    return toxicity_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")

"""Quality rules: counts that every text is held against, and a calibrated logistic regression."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import code_points, map_texts
from .labelled import labelled_sample
from .linear import SparseRows, fit_calibration, fit_logistic, sigmoid

#: Characters that part words, those that count as symbols, and words in a repeated window.
BLANKS, SYMBOLS, WINDOW = " \t\n\r\x0b\x0c", "#*$%&|<>", 8
#: A text needs this many words; at most this share of them, in percent, may repeat.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: Bits of the hashes of words, and of character 3-grams, which follow them in the weights.
BITS = 16
#: Labelled documents of each class that the regression is fitted on, at most.
SAMPLE_PER_CLASS = 2500
#: A text is kept from this probability of good quality on.
KEEP_FROM = 0.5
COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


class Words:
    """Numbers of the distinct words in a list of texts, word by word."""

    def __init__(self, texts: list[str]):
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        of = [t.encode("utf-8", "surrogatepass").split() for t in texts]  # splits at BLANKS exactly
        self.sizes = np.array([len(w) for w in of], np.int64)
        self.ids = np.fromiter((numbers[w] for words in of for w in words), np.int64, int(self.sizes.sum()))
        self.distinct = numbers
        self.doc = np.repeat(np.arange(len(texts)), self.sizes)


def repeated_words(words: Words) -> np.ndarray:
    """For each text, its words inside windows of WINDOW words that the text has twice or more."""
    n = len(words.ids) - WINDOW + 1
    if n <= 0:
        return np.zeros(len(words.sizes), np.int64)
    window = words.doc[:n].astype(np.uint64)
    for k in range(WINDOW):
        window = (window ^ (window >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words.ids[k : k + n].astype(np.uint64)
    inside = np.flatnonzero(words.doc[:n] == words.doc[WINDOW - 1 :])
    order = inside[np.argsort(window[inside])]
    same = window[order[1:]] == window[order[:-1]]
    again = np.concatenate([order[1:][same], order[:-1][same]])
    edges = np.zeros(len(words.ids) + 1, np.int64)
    again = np.unique(again)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + WINDOW, -1)
    return np.bincount(words.doc[np.cumsum(edges[:-1]) > 0], minlength=len(words.sizes))


def repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return len(lines) - len(set(lines))


def rule_counts(texts: list[str], words: Words) -> list[np.ndarray]:
    """The columns of COUNTS."""
    count = lambda text, characters: sum(map(text.count, characters))
    return [
        words.sizes,
        np.array([len(t) - count(t, BLANKS) for t in texts], np.int64),
        np.array([count(t, SYMBOLS) for t in texts], np.int64),
        np.array([repeated_lines(t) for t in texts], np.int64),
        repeated_words(words),
    ]


def features(texts: list[str], words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words and character 3-grams: text and feature number of each word, then of each 3-gram."""
    hashes = np.fromiter((crc32(w) & ((1 << BITS) - 1) for w in words.distinct), np.int64, len(words.distinct))
    x = code_points("\0\0".join([*texts, ""])).astype(np.uint32)
    gram = (x[:-2] * np.uint32(0x01000193) + x[1:-1]) * np.uint32(0x01000193) + x[2:] if len(x) > 2 else x[:0]
    gram = ((gram ^ (gram >> np.uint32(13))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    doc = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])[: len(gram)]
    return words.doc, hashes[words.ids] if len(words.ids) else words.ids, doc, gram.astype(np.int64) + (1 << BITS)


@dataclass
class QualityModel:
    """weights: of each feature's share among the words or 3-grams of a text."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str], words: Words) -> np.ndarray:
        """Probability of good quality for each text."""
        total = np.full(len(texts), self.bias)
        found = features(texts, words)
        for doc, feature in (found[:2], found[2:]):
            total += np.bincount(doc, self.weights[feature], len(texts)) / np.maximum(np.bincount(doc, minlength=len(texts)), 1)
        return sigmoid(total)


def shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of one text with their shares."""
    found = features([text], Words([text]))
    parts = [np.unique(feature, return_counts=True) for feature in (found[1], found[3])]
    return np.concatenate([i for i, _ in parts]), np.concatenate([n / max(n.sum(), 1) for _, n in parts])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on labelled documents (labels.quality); a quarter of them calibrates the probabilities.

    With fewer than eight documents of a class every text gets the share of good labels.
    """
    sample, counts = labelled_sample(docs, labels, "quality", per_class)

    def work(texts: list[str]) -> list[pa.Array]:
        found = [shares(t) for t in texts]
        return [pa.array([i.astype(np.int32).tobytes() for i, _ in found], pa.binary()), pa.array([v.astype(np.float32).tobytes() for _, v in found], pa.binary())]

    rows = sorted(map_texts(sample, work, "features binary, shares binary", keep=("doc_id", "label")).collect())
    good = np.array([r["label"] for r in rows], dtype=np.int64)
    width = 2 << BITS
    if min(good.sum(), len(good) - good.sum()) < 8:
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        return QualityModel(np.zeros(width, np.float32), float(np.log(share / (1 - share))))
    aside = np.zeros(len(rows), bool)
    for c in (0, 1):
        aside[np.flatnonzero(good == c)[::4]] = True
    sparse = lambda of: SparseRows([(np.frombuffer(rows[i]["features"], np.int32), np.frombuffer(rows[i]["shares"], np.float32)) for i in np.flatnonzero(of)])
    weights, bias = fit_logistic(sparse(~aside), good[~aside], width, penalty=1e-6, steps=60, rate=1.0)
    slope, offset = fit_calibration(sparse(aside).dot(weights) + bias, good[aside])
    offset += np.log(counts[1] / counts[0]) - np.log(good[aside].sum() / (good[aside] == 0).sum())
    return QualityModel((weights * slope).astype(np.float32), bias * slope + offset)


def quality_verdicts(docs: DataFrame, model: QualityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns, the rule counts, base_failed, score and kept of every whole text.

    A null text has no words and fails. Repeated rows are judged each.
    """

    def work(texts: list[str]) -> list[np.ndarray]:
        words = Words(texts)
        counts = rule_counts(texts, words)
        failed = (counts[0] < LEAST_WORDS) | (100 * counts[4] > MOST_REPEATED * counts[0])
        score = model.score(texts, words)
        return [*counts, failed, score, ~failed & (score >= KEEP_FROM)]

    return map_texts(docs, work, f"{COUNTS}, base_failed boolean, score double, kept boolean", keep)


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return quality_verdicts(docs, fit_quality(docs, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules, with their columns as they were."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return filter_good(docs, model)


def filter_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows of docs whose text passes; all columns stay."""
    whole = docs.select("text", F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    return quality_verdicts(whole, model, keep=("row",)).where("kept").select("row.*")

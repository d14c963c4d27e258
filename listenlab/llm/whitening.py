"""Whitening of embeddings: projection on the principal components, each scaled to variance 1.

Tasks add up the covariance; its eigenvectors are found in single precision and refined to
double precision by the matrix multiplications of Ogita and Aishima.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

#: Entries become whole numbers: floor(GRID * entry) + SHIFT.
GRID, SHIFT = 64, 1_000_000
#: Larger entries don't fit; their rows are left out.
LARGEST = 2.0**40
#: Eigenvalues below this share of the largest are taken for zero.
RANK_SHARE = 1e-12


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision.

    Starts from single precision. Each step corrects all vectors by matrix products in a higher
    precision: double at first, extended at the end. Eigenvalues too close for the present
    accuracy form a cluster, whose own small problem is solved, shifted by its mean.
    """
    scale = 2.0 ** np.frexp(np.abs(matrix).max(initial=0))[1]  # a power of two, so that nothing is rounded
    exact = (matrix / scale).astype(np.longdouble)
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    kind, one = np.float64, np.eye(len(matrix))
    for _ in range(40):
        a, x = exact.astype(kind), vectors.astype(kind)
        # Exactly symmetric, or else small gaps would blow up what rounding leaves.
        rest, turned = ((m + m.T) / 2 for m in (one - x.T @ x, x.T @ (a @ x)))
        values = np.diag(turned) / (1 - np.diag(rest))
        spread = 2 * (np.linalg.norm((turned - np.diag(values)).astype(np.float64)) + np.linalg.norm(rest.astype(np.float64)))
        gaps = values[None, :] - values[:, None]
        far = np.abs(gaps) > spread
        step = np.where(far, (turned + values[None, :] * rest) / np.where(far, gaps, 1), rest / 2)
        vectors = (x + x @ step).astype(np.longdouble)
        order = np.argsort(-values, kind="stable")
        vectors, values = vectors[:, order], values[order]
        for some in np.split(np.arange(len(values)), np.flatnonzero(-np.diff(values) > spread) + 1):
            if len(some) > 1:
                inner = vectors[:, some].T @ (exact @ vectors[:, some])
                inner -= np.eye(len(some)) * np.trace(inner) / len(some)
                size = max(np.abs(inner).max(), np.longdouble(1e-30))
                vectors[:, some] = vectors[:, some] @ np.linalg.eigh((inner / size).astype(np.float64))[1][:, ::-1]
        change = np.abs(step).max(initial=0)
        if kind is np.longdouble and change < 1e-15:
            break
        if change < 1e-6:
            kind = np.longdouble
    values = np.einsum("ij,ij->j", vectors, exact @ vectors) / np.einsum("ij,ij->j", vectors, vectors)
    order = np.argsort(-values, kind="stable")
    vectors, values = vectors[:, order], values[order]
    vectors = vectors / np.sqrt((vectors**2).sum(0))
    largest = vectors[np.abs(vectors).argmax(0), np.arange(len(values))]
    return (values * scale).astype(np.float64), (vectors * np.sign(largest)).astype(np.float64)


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are numbers of bearable size."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST / GRID, F.lit(False))), F.lit(False))


def whole(column: pa.ListArray, width: int) -> np.ndarray:
    """The batch's vectors as rows of whole numbers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(GRID * entries).astype(np.int64).reshape(-1, width) + SHIFT


@dataclass
class Whitening:
    """n vectors of `width` entries with `sums` in each dimension; eigenvalues, falling, with their
    vectors; the covariance's trace. Components without variance are left out."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    @property
    def width(self) -> int:
        return len(self.sums)

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean; whole parts are taken away first, which is exact."""
        parts = np.array([divmod(s, self.n) for s in self.sums], np.int64)
        return (x - parts[:, 0]) - parts[:, 1] / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of (n * x - sum)**2 of each row, exact; None where it exceeds 64 bits.

        Products may wrap around, as a sum that fits comes out right modulo 2**64.
        """
        near = ((self.centred(x) * self.n) ** 2).sum(1)
        off = x.astype(np.uint64) * np.uint64(self.n % 2**64) - np.array([s % 2**64 for s in self.sums], np.uint64)
        exact = (off * off).sum(1, dtype=np.uint64)
        return [int(e) if about < 2.0**63 and e < 2**63 else None for e, about in zip(exact, near)]

    def project(self, x: np.ndarray, components: int) -> np.ndarray:
        return self.centred(x) @ (self.vectors[:, :components] / np.sqrt(self.values[:components]))


def products(vectors: DataFrame, model: Whitening, components: int | None = None) -> np.ndarray:
    """The covariance of the vectors, or of their first whitened components.

    Each task adds up its own rows and the tasks' sums meet row by row of the matrix, which
    alone reaches the driver.
    """
    size = components or model.width

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = whole(batch.column(0), model.width)
            y = model.project(x, components) if components else model.centred(x)
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"row": np.arange(size), "part": list(total)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            parts = batch.column(1).flatten().to_numpy().reshape(-1, size)
            for row, part in zip(batch.column(0).to_pylist(), parts):
                rows[row] = rows.get(row, 0) + part
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(list(rows.values()), pa.list_(pa.float64()))], names=["row", "part"])

    schema = "row bigint, part array<double>"
    found = vectors.mapInArrow(multiply, schema).repartition("row").mapInArrow(add, schema).collect()
    out = np.zeros((size, size))
    for row, part in found:
        out[row] = part
    return out / model.n


def fit(embeddings: DataFrame, column: str = "embedding") -> Whitening | None:
    """Fit on all usable vectors of the commonest length (the greatest, on a tie); None without any."""
    vectors = embeddings.where(usable(F.col(column))).select(F.col(column).alias("v"))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy()
            for width in np.unique(lengths):
                x = whole(batch.column(0).filter(pa.array(lengths == width)), int(width))
                yield pa.RecordBatch.from_pydict({"width": np.full(width, width, np.int64), "dim": np.arange(width), "n": np.full(width, len(x)), "sum": x.sum(0)})

    parts = vectors.mapInArrow(total, "width bigint, dim bigint, n bigint, sum bigint")
    sums = parts.groupBy("width", "dim").agg(F.sum("n").alias("n"), F.sum(F.col("sum").cast("decimal(38, 0)")).alias("sum")).checkpoint()
    first = sums.where("dim = 0").orderBy(F.desc("n"), F.desc("width")).first()
    if first is None:
        return None
    rows = sums.where(F.col("width") == first["width"]).orderBy("dim").collect()
    model = Whitening(first["n"], [int(r["sum"]) for r in rows], np.zeros(0), np.zeros((0, 0)), 0.0)
    matrix = products(vectors.where(F.size("v") == model.width), model)
    values, found = eigenvectors(matrix)
    kept = values > RANK_SHARE * max(values[0], 0) if values[0] > 0 else np.zeros(len(values), bool)
    model.values, model.vectors, model.trace = values[kept], found[:, kept], float(np.trace(matrix))
    return model


def whiten(embeddings: DataFrame, model: Whitening, components: int, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """key, deviation and whitened (a value for each component) of every vector that the model was fitted on.

    Null vectors, those with null, infinite or huge entries and those of another length are
    left out. Repeated rows stay.
    """
    vectors = embeddings.where(usable(F.col(column)) & (F.size(column) == model.width)).select(F.col(key).alias("key"), F.col(column).alias("v"))
    found = vectors.select(F.col("key").alias(key), F.lit(0).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
    schema = to_arrow_schema(found.schema)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole(batch.column(1), model.width)
            rows = pa.array(list(model.project(x, components)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.deviations(x), pa.int64()), rows], names=schema.names)

    return vectors.mapInArrow(work, found.schema)


def whiten_embeddings(spark: SparkSession, sf_dir: str, components: int = 32) -> DataFrame:
    """One row for each usable embedding and component, with how much the component explains and
    how far the whitened covariance is from the identity at most."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    model = fit(embeddings)
    if model is None or not len(model.values):
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    components = min(components, len(model.values))
    fitted = embeddings.where(usable(F.col("embedding")) & (F.size("embedding") == model.width)).select("embedding")
    error = float(np.abs(products(fitted, model, components) - np.eye(components)).max())
    explained = F.array(*(F.lit(float(v / model.trace)) for v in model.values[:components]))
    rows = whiten(embeddings, model, components).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))

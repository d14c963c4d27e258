"""Whitening against exact arithmetic and known matrices. All vectors are made up for these tests."""

from fractions import Fraction
from math import floor

import numpy as np
from pyspark.sql import functions as F

from listenlab.llm import whitening


def test_eigenvectors_are_right_to_double_precision():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    for values in (np.linspace(9, 1, 40), np.repeat([5.0, 3.0, 3.0 - 1e-9, 1.0], 10), np.concatenate([np.ones(39), [0]]), 2.0 ** -np.arange(40)):
        matrix = (turn * values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.eigenvectors(matrix)
        assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * values.max()
        assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-14
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * values.max()


def test_single_vectors_match_a_finer_solution():
    rng = np.random.default_rng(2)
    matrix = np.cov(rng.normal(size=(400, 12)).T)
    values, vectors = whitening.eigenvectors(matrix)
    wide = np.linalg.eigh(matrix)[1][:, ::-1].astype(np.longdouble)
    for _ in range(3):  # one vector at a time, by Newton's method
        for i in range(12):
            v = wide[:, i]
            value = v @ (matrix @ v)
            system = np.block([[matrix - value * np.eye(12), -v[:, None]], [v[None, :], np.zeros((1, 1))]]).astype(float)
            wide[:, i] = v - np.linalg.solve(system, np.append((matrix @ v - value * v), (v @ v - 1) / 2).astype(float))[:12]
    assert np.abs(np.abs(np.einsum("ij,ij->j", wide, vectors)) - 1).max() < 1e-15
    assert min(np.abs(np.abs(wide) - np.abs(vectors)).max(), 1) < 5e-16


def test_whitened_rows_match_exact_arithmetic(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 1]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())]
    odd = [(400, None), (401, []), (402, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (403, [float("nan")] * 6), (404, [float("inf")] * 6), (405, [1.0, 2.0])]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("key", F.lit("k")).withColumn("v", F.lit(1))
    data.repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitening.whiten_embeddings(spark, str(tmp_path)).collect()
    x = [[floor(64 * Fraction(c)) + 1_000_000 for c in v] for _, v in rows]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    deviation = {i: sum((n * c - s) ** 2 for c, s in zip(v, sums)) for (i, _), v in zip(rows, x)}
    assert len(found) == 6 * n and {(r.vec_id, r.n, r.deviation) for r in found} == {(i, n, d) for i, d in deviation.items()}
    matrix = np.cov(np.array(x, float).T, bias=True)
    values = np.linalg.eigvalsh(matrix)[::-1]
    for r in found:
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-10
    table = np.zeros((6, n))
    for c in range(6):
        table[c] = [r.whitened for r in sorted((r for r in found if r.component == c + 1), key=lambda r: r.vec_id)]
    assert np.abs(np.cov(table, bias=True) - np.eye(6)).max() < 1e-10


def test_vectors_without_variance_have_no_components(spark, tmp_path):
    for name, rows in (("none", []), ("same", [(1, [1.0, 2.0]), (2, [1.0, 2.0])]), ("line", [(1, [1.0, 2.0]), (2, [2.0, 4.0])])):
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / name / "embeddings.parquet"))
        assert whitening.whiten_embeddings(spark, str(tmp_path / name)).count() == (2 if name == "line" else 0)


def test_exact_deviations_beyond_64_bits_are_null():
    model = whitening.Whitening(10**9, [10**15 + 3, 5], np.zeros(0), np.zeros((0, 0)), 0.0)
    x = np.array([[10**6, 0], [10**6 + 2, 1], [2 * 10**6, 0]], np.int64)
    exact = [sum((10**9 * int(c) - s) ** 2 for c, s in zip(row, model.sums)) for row in x]
    assert model.deviations(x) == [e if e < 2**63 else None for e in exact] and exact[0] == 34

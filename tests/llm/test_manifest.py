"""Merkle proofs against a plain tree in memory. All rows are made up for these tests."""

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from listenlab.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_siblings(levels, at):
    found = []
    for level in levels[:-1]:
        run = range(at // 8 * 8, min(at // 8 * 8 + 8, len(level)))
        found += [level[i] for i in run if i != at]
        at //= 8
    return found


def plain_leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


@pytest.mark.parametrize("block", [8, 4096])
def test_every_proof_equals_that_of_a_plain_tree(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    monkeypatch.setattr(manifest, "LEVELS", {8: 1, 4096: 4}[block])
    texts = ["Ab c", None, "", "é字 X", "low"]
    rows = [(i, "s" if i % 3 else None, ["en"] * 8 + ["de", None], i, texts[i % 5]) for i in range(700)]
    rows = [(i, s, lang[i % 10], n, t) for i, s, lang, n, t in rows] + [(9000, "s", "xx", None, "Alone")]
    rows += [(i + 10_000, None, f"l{i}", 1, "One of many languages") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn("tree", F.lit(1.5))
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    levels = {g: plain_levels([plain_leaf(r) for r in sorted(trees[g])]) for g in order}
    upper = plain_levels([levels[g][-1][0] for g in order])
    found = {r.doc_id: r for r in manifest.prove_documents(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for g in order:
        for at, row in enumerate(sorted(trees[g])):
            got = found[row[0]]
            proof = plain_siblings(levels[g], at) + plain_siblings(upper, order.index(g))
            assert (got.leaf, got.subroot, got.root) == (plain_leaf(row), levels[g][-1][0], upper[-1][0])
            assert got.proof_sha256 == digest(*proof)
            changed = crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None and row[4] != row[4].lower()
            assert got.verified == (not changed) == (got.folded_root == got.root)


def test_proofs_of_some_leaves_and_repeated_rows(spark):
    rows = spark.createDataFrame([(i // 2, "a" if i else None, digest(str(i // 4))) for i in range(300)], "k long, g string, digest string")
    found = manifest.Manifest(rows, "k", "g")
    some = found.leaves.where("position % 37 = 5")
    proofs = manifest.prove(some, found.nodes, ["k", "digest"]).select("k", manifest.fold(F.col("digest"), F.col("proof")).alias("root")).collect()
    assert len(proofs) == some.count() > 5 and {r.root for r in proofs} == {found.root}
    assert manifest.Manifest(rows.limit(0), "k", "g").root is None

"""Merkle manifest of a dataset: digests of all rows under one root, and proofs for any of them.

Rows with one value of a group column form a tree of their own, in key order; the trees'
roots, in group order, form the upper tree. A node is the SHA-256 of the hexadecimal
digests of up to FANOUT consecutive nodes below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from .storage import stored

FANOUT = 8
#: Levels that one task builds at once, and leaves of one tree that it then holds.
LEVELS = 4
BLOCK = FANOUT**LEVELS
#: Number of the upper tree; the others are numbered from 0 in group order.
UPPER = -1
NODES = "tree bigint, level int, position bigint, digest string"
PROOF = "array<struct<before:string,after:string>>"


def field(value: Column) -> Column:
    """`-` for null, else the UTF-8 byte count, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*values: Column) -> Column:
    """Digest of a row with these values."""
    return F.sha2(F.concat(*map(field, values)), 256)


def dealt(rows: DataFrame, groups: list[str], order: list[str]) -> tuple[DataFrame, DataFrame]:
    """rows in order of groups and `order`, numbered within tasks, and a table that places them.

    Rows are dealt out by ranges, so that a group of any size is spread over tasks. Each task
    numbers its own rows (`number`). The second table has one row for each task and group:
    `shift` turns numbers into positions from 0 in the group, `size` is the group's row count.
    """
    keys = [F.asc_nulls_first(c) for c in [*groups, *order]]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = stored(ranged.withColumn("number", F.monotonically_increasing_id()), "numbered").withColumn("task", F.shiftright("number", 33))
    parts = placed.groupBy("task", *groups).agg(F.min("number").alias("first"), F.count("*").alias("n"))
    # One row for each task at most in each window, however many rows a group has.
    window = Window.partitionBy(*(groups or [F.lit(0)]))
    before = F.sum("n").over(window.orderBy("task")) - F.col("n")
    return placed, parts.select("task", *groups, (before - F.col("first")).alias("shift"), F.sum("n").over(window).alias("size"))


def parent(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def higher_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes above the given ones: tree, level, position, digest.

    leaves: tree, position, size, digest. Each task takes BLOCK consecutive nodes of a tree and
    builds LEVELS levels above them, or up to the root; the last of those are the next
    round's leaves.
    """
    schema = to_arrow_schema(leaves.sparkSession.createDataFrame([], f"{NODES}, size bigint").schema)

    def build(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["position"].to_pylist(), table["digest"].to_pylist()))
        tree, size, first = table["tree"][0].as_py(), table["size"][0].as_py(), rows[0][0]
        now, found = [d for _, d in rows], []
        for level in range(1, LEVELS + 1):
            if size == 1:
                break
            now = [parent(now[i : i + FANOUT]) for i in range(0, len(now), FANOUT)]
            size, first = -(-size // FANOUT), first // FANOUT
            found += [(tree, level, first + i, d, size) for i, d in enumerate(now)]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)] if found else [pa.array([], t) for t in schema.types], schema=schema)

    levels = []
    for base in count(0, LEVELS):
        blocks = leaves.where("size > 1").groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))
        found = stored(blocks.applyInArrow(build, f"{NODES}, size bigint").withColumn("level", (F.col("level") + base).cast("int")), "nodes")
        levels.append(found)
        leaves = found.where(F.col("level") == base + LEVELS)
        if leaves.where("size > 1").isEmpty():
            break
    out = levels[0]
    for more in levels[1:]:
        out = out.union(more)
    return out.drop("size")


class Manifest:
    """Leaves and nodes of all trees: `leaves` has the rows' columns, tree, trees, position, size and
    digest; `nodes` tree, level, position and digest; `roots` group, tree and subroot; `root` one digest.

    Rows of a group are ordered by key, equal keys by digest; null groups and keys come first.
    An empty table has no root.
    """

    def __init__(self, rows: DataFrame, key: str, group: str, digest: str = "digest"):
        placed, parts = dealt(rows.withColumnRenamed(digest, "digest"), [group], [key, "digest"])
        parts = stored(parts.withColumnRenamed(group, "group"), "parts")
        groups, starts = dealt(parts.select("group").distinct(), [], ["group"])
        trees = groups.join(starts, "task").select(F.col("group").alias("of"), (F.col("number") + F.col("shift")).alias("tree"), F.col("size").alias("trees"))
        trees = stored(trees, "trees")
        # By task and group, as a group alone may hold most rows.
        parts = parts.join(trees, F.col("group").eqNullSafe(F.col("of"))).select(F.col("task").alias("at"), "of", "shift", "size", "tree", "trees")
        leaves = placed.join(parts, (F.col("task") == F.col("at")) & F.col(group).eqNullSafe(F.col("of")))
        self.leaves = stored(leaves.withColumn("position", F.col("number") + F.col("shift")).drop("number", "task", "at", "of", "shift"), "leaves")
        lower = self.leaves.select("tree", F.lit(0).alias("level"), "position", "digest")
        inner = higher_nodes(self.leaves.select("tree", "position", "size", "digest"))
        tops = lower.union(inner).where("position = 0").groupBy("tree").agg(F.max_by("digest", "level").alias("subroot"))
        roots = stored(trees.join(tops, "tree"), "subroots")
        self.roots = roots.select(F.col("of").alias("group"), "tree", "subroot")
        top = roots.select(F.lit(UPPER).cast("long").alias("tree"), F.col("tree").alias("position"), F.col("trees").alias("size"), F.col("subroot").alias("digest"))
        upper = top.select("tree", F.lit(0).alias("level"), "position", "digest").union(higher_nodes(top))
        self.nodes = lower.union(inner).union(upper)
        found = upper.where("position = 0").orderBy(F.desc("level")).first()
        self.root: str | None = found and found["digest"]


def runs(positions: set[int], size: int) -> Iterator[tuple[set[int], dict[int, range]]]:
    """Level by level up to the root: the nodes at hand, and the runs that they are in."""
    while size > 1:
        found = {p // FANOUT: range(p // FANOUT * FANOUT, min(p // FANOUT * FANOUT + FANOUT, size)) for p in positions}
        yield positions, found
        positions, size = set(found), -(-size // FANOUT)


def prove(leaves: DataFrame, nodes: DataFrame, keep: list[str]) -> DataFrame:
    """The kept columns, subroot and `proof` for every given leaf, all or some of a manifest's.

    proof lists, from the leaf to the root, the digests before and after the node in its run,
    joined: the next node is the SHA-256 of before, own digest and after. Leaves go by blocks
    of a tree. A block first works out which nodes it lacks, each once for all its leaves;
    those are fetched in one join; what lies between is derived in the block.
    """
    blocks = leaves.withColumn("block", F.floor(F.col("position") / BLOCK))
    wanted_schema = "tree bigint, block bigint, of bigint, level int, at bigint"
    types = to_arrow_schema(leaves.sparkSession.createDataFrame([], wanted_schema).schema)

    def lacking(table: pa.Table) -> pa.Table:
        tree, block, size, trees = (table[c][0].as_py() for c in ("tree", "block", "size", "trees"))
        found = [
            (tree, block, of, level, p)
            for of, start, total in ((tree, set(table["position"].to_pylist()), size), (UPPER, {tree}, trees))
            for level, (have, groups) in enumerate(runs(start, total))
            for run in groups.values() for p in run if p not in have
        ]
        return pa.Table.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(types.types)], schema=types)

    wanted = blocks.select("tree", "block", "position", "size", "trees").groupBy("tree", "block").applyInArrow(lacking, wanted_schema)
    there = nodes.select(F.col("tree").alias("of"), "level", F.col("position").alias("at"), "digest")
    fetched = wanted.join(there, ["of", "level", "at"])
    result = leaves.select(*keep, F.lit("").alias("subroot"), F.lit(None).cast(PROOF).alias("proof")).schema
    out = to_arrow_schema(result)

    def expand(table: pa.Table, more: pa.Table) -> pa.Table:
        if not len(table):
            return out.empty_table()
        tree, size, trees = (table[c][0].as_py() for c in ("tree", "size", "trees"))
        known = {(of, level, at): d for of, level, at, d in zip(*(more[c].to_pylist() for c in ("of", "level", "at", "digest")))}
        positions = table["position"].to_pylist()
        known |= {(tree, 0, p): d for p, d in zip(positions, table["digest"].to_pylist())}
        steps: list[dict[int, tuple[str, str]]] = []
        height = 0
        for of, start, total in ((tree, set(positions), size), (UPPER, {tree}, trees)):
            for level, (have, groups) in enumerate(runs(start, total)):
                step = {}
                for above, run in groups.items():
                    digests = [known[of, level, p] for p in run]
                    known[of, level + 1, above] = parent(digests)
                    step |= {p: ("".join(digests[: p - run[0]]), "".join(digests[p - run[0] + 1 :])) for p in run if p in have}
                steps.append(step)
            if of == tree:  # its root is a leaf of the upper tree
                height = len(steps)
                known[UPPER, 0, tree] = known[tree, height, 0]
        # From the root down, as leaves share the upper part of their ways.
        ways = {0: [step[tree // FANOUT**level] for level, step in enumerate(steps[height:])]}
        for step in reversed(steps[:height]):
            ways = {p: [pair, *ways[p // FANOUT]] for p, pair in step.items()}
        flat = [ways[p] for p in positions]
        ends = [0]
        for way in flat:
            ends.append(ends[-1] + len(way))
        pairs = pa.StructArray.from_arrays([pa.array([pair[i] for way in flat for pair in way], pa.string()) for i in (0, 1)], ["before", "after"])
        subroots = pa.array([known[tree, height, 0]] * len(flat), pa.string())
        return pa.Table.from_arrays([*(table[c] for c in keep), subroots, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs).cast(out.field("proof").type)], schema=out)

    sides = blocks.select(*dict.fromkeys([*keep, "tree", "block", "position", "size", "trees", "digest"])).groupBy("tree", "block")
    return sides.cogroup(fetched.groupBy("tree", "block")).applyInArrow(expand, result)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda d, step: F.sha2(F.concat(step["before"], d, step["after"]), 256))


def prove_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's leaf, proof digest and roots, with a third of the texts altered to show
    that their proofs then fail."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    first = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    rows = docs.select("doc_id", "lang", leaf(*first, F.col("text")).alias("digest"), F.when(altered, leaf(*first, lower)).alias("altered"))
    # The texts are read once; ranges are drawn from the digests.
    manifest = Manifest(stored(rows, "digests"), "doc_id", "lang")
    proofs = prove(manifest.leaves, manifest.nodes, ["doc_id", "digest", "altered"])
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    found = proofs.withColumn("folded_root", fold(F.coalesce("altered", "digest"), F.col("proof")))
    return found.select("doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.lit(manifest.root)).alias("verified"))

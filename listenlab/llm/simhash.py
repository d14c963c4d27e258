"""SimHash near-duplicates: fingerprints of word shingles, linked through vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import map_texts
from .components import components
from .storage import stored

#: Words in a shingle, seed of their hashes, and differing bits at which fingerprints still link.
SHINGLE, SEED, MOST_BITS = 3, 42, 2
#: Fingerprints in a shard, about, and in a leaf of a shard's tree, at most.
SHARD_SIZE, LEAF_SIZE = 20_000, 48
#: Fingerprints that the shards' borders are laid out by; the links don't depend on them.
LAYOUT_SAMPLE = 20_000
#: Name of a helper column, which documents are not expected to have.
TEXT_KEY = "__text_key"
#: Lower-cases A to Z in UTF-8 bytes.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprints(texts: list[str]) -> np.ndarray:
    """The 64-bit fingerprint of each text; 0 for one without words."""
    hashes, sizes = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
        shingles = map(b" ".join, zip(words, words[1:], words[2:])) if len(words) >= SHINGLE else [b" ".join(words)][: len(words)]
        before = len(hashes)
        hashes.extend(map(hash_shingle, shingles))
        sizes[i] = len(hashes) - before
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    found = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        starts = np.cumsum(sizes) - sizes
        votes = np.add.reduceat(bits, starts[full], axis=0, dtype=np.int32)
        found[full] = np.packbits(2 * votes > sizes[full, None], axis=1, bitorder="little").view("<u8").ravel()
    return found


def hash_shingle(shingle: bytes) -> int:
    return xxhash.xxh64_intdigest(shingle, SEED)


def distances(points: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ point).astype(np.int16)


def vantage_point(points: np.ndarray) -> np.uint64:
    """A point far from the first one: distances to it differ more."""
    some = points[:: max(1, len(points) // 256)]
    return some[np.argmax(distances(some, some[0]))]


def layout(points: np.ndarray, shards: int) -> list:
    """A tree of (vantage point, radius, inner, outer) that ends in shard numbers."""
    numbers = iter(range(1 << 30))

    def split(points: np.ndarray, shards: int):
        if shards <= 1 or len(points) < 2:
            return next(numbers)
        centre = vantage_point(points)
        far = distances(points, centre)
        radius = int(np.median(far))
        if (far <= radius).all():
            radius -= 1
        if not (far <= radius).any():
            return next(numbers)
        return centre, radius, split(points[far <= radius], shards // 2), split(points[far > radius], shards - shards // 2)

    return [split(points, shards)]


def routes(tree, points: np.ndarray, rows: np.ndarray, home: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Rows, shard and whether it is their home, for each shard that the points belong in.

    Two points within MOST_BITS on either side of a border meet outside it: the inner one
    also goes there, as a visitor, if it is that close to the border. Visitors go wherever a
    point within MOST_BITS may live.
    """
    if not len(rows):
        return
    if not isinstance(tree, tuple):
        yield rows, tree, home
        return
    centre, radius, inner, outer = tree
    far = distances(points[rows], centre)
    inside = far <= radius
    to_inner = np.where(home, inside, far <= radius + MOST_BITS)
    to_outer = np.where(home, ~inside, False) | (far > radius - MOST_BITS)
    yield from routes(inner, points, rows[to_inner], home[to_inner])
    yield from routes(outer, points, rows[to_outer], (home & ~inside)[to_outer])


def near_pairs(points: np.ndarray, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs within MOST_BITS of each other, at least one of them at home, in a
    few arrays; found by a vantage-point tree that all points query together."""
    stack = [(np.flatnonzero(home), np.arange(len(points)))]
    while stack:
        held, asking = stack.pop()
        if not len(held) or not len(asking):
            continue
        if len(held) > LEAF_SIZE:
            centre = vantage_point(points[held])
            far, asked = distances(points[held], centre), distances(points[asking], centre)
            radius = int(np.median(far))
            if (far <= radius).all():
                radius -= 1
            if (far <= radius).any():
                # Triangle bounds: nothing within MOST_BITS lies further beyond the border.
                stack.append((held[far <= radius], asking[asked <= radius + MOST_BITS]))
                stack.append((held[far > radius], asking[asked > radius - MOST_BITS]))
                continue
        for start in range(0, len(asking), 1 << 16):
            some = asking[start : start + (1 << 16)]
            a, b = np.nonzero(np.bitwise_count(points[some][:, None] ^ points[held][None, :]) <= MOST_BITS)
            a, b = some[a], held[b]
            yield a[a != b], b[a != b]


def local_roots(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest place reachable from each place by the pairs."""
    root = np.arange(n)
    for a, b in pairs:
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    return root


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect exactly what fingerprints within MOST_BITS connect.

    prints: distinct fingerprints (long). Each shard gives a link from a fingerprint to its
    group's first one, so their number grows with the fingerprints and not with the pairs.
    """
    n = prints.count()
    shards = max(1, -(-n // SHARD_SIZE))
    sample = prints.sample(min(1.0, LAYOUT_SAMPLE / max(n, 1)), seed=1).limit(2 * LAYOUT_SAMPLE).toPandas()["fingerprint"]
    (tree,) = layout(np.sort(sample.to_numpy(np.int64)).view(np.uint64), shards)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for rows, shard, home in routes(tree, points, np.arange(len(points)), np.ones(len(points), bool)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), shard, np.int32)), pa.array(points[rows].view(np.int64)), pa.array(home)], names=["shard", "fingerprint", "home"])

    def link(shard: pa.Table) -> pa.Table:
        points = shard["fingerprint"].to_numpy().view(np.uint64)
        root = local_roots(len(points), near_pairs(points, shard["home"].to_numpy()))
        linked = np.flatnonzero(root != np.arange(len(points)))
        return pa.table({"a": points[linked].view(np.int64), "b": points[root[linked]].view(np.int64)})

    routed = prints.mapInArrow(route, "shard int, fingerprint long, home boolean")
    return routed.groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns, fingerprint (long), root (the component's smallest fingerprint) and
    component_id, the smallest doc_id reachable over links.

    Null and wordless texts have fingerprint 0. Documents without a doc_id have no say in a
    component's id, which is null if none has one; repeated rows are returned each.
    """
    marked = stored(map_texts(docs, lambda texts: [fingerprints(texts).view(np.int64)], "fingerprint long", keep), "fingerprints")
    groups = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = components(fingerprint_links(groups.select("fingerprint")))
    rooted = groups.join(grouped.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(firsts, "root").select("fingerprint", "root", "component_id")
    return marked.join(named, "fingerprint").select(*keep, "fingerprint", "root", "component_id")


def link_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """docs with one row of each near-duplicate component, the one with the smallest doc_id.

    Among rows that share it, a hash of the text decides; all columns stay as they were.
    """
    keyed = docs.withColumn(TEXT_KEY, F.xxhash64(F.coalesce("text", F.lit(""))))
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(TEXT_KEY).alias("text_key"))
    stay = near_duplicates(keyed, keep=("doc_id", TEXT_KEY)).groupBy("root").agg(F.min(order).alias("first"))
    stay = stay.select(F.col("first.doc_id").alias("stays"), F.col("first.text_key").alias("stays_key"))
    kept = keyed.join(stay, keyed.doc_id.eqNullSafe(stay.stays) & (keyed[TEXT_KEY] == stay.stays_key), "left_semi")
    return kept.dropDuplicates(["doc_id", TEXT_KEY]).drop(TEXT_KEY)

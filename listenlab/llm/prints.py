"""Document fingerprints: weighted SimHash votes, and block tables that find near ones."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stored

BITS = 128
#: First bit and width of the blocks that each half of a fingerprint is cut into for a search.
BLOCKS = ((0, 21), (21, 21), (42, 22))
#: Differing bits up to which a search finds others: with these, a block differs in one bit at
#: most. One changed word in prose of 100 words or more rarely flips more.
RADIUS = 4 * len(BLOCKS) - 1
COLUMNS = "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def fingerprint(text: str) -> bytes:
    """Votes of the text's word pairs (of the word, if there is one only) on each bit.

    A term's weight grows with the logarithm of its count. Without words all bits are 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    terms = Counter(map(b" ".join, zip(words, words[1:]))) if len(words) > 1 else Counter(words)
    if not terms:
        return bytes(BITS // 8)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, terms)), np.uint8).reshape(-1, BITS // 8)
    weights = 1 + np.log(np.fromiter(terms.values(), np.float32, len(terms)))
    return np.packbits(2 * (weights @ np.unpackbits(hashes, axis=1)) > weights.sum()).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated cosine of two texts' term weights, from 0 to 1, by the bits that differ."""
    apart = (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    return max(0.0, float(np.cos(np.pi * apart / BITS)))


def with_next(docs: DataFrame) -> DataFrame:
    """Documents dealt to buckets of descending doc_id, each bucket with the first document of
    the next one (of the first one, after the last) as a visitor at its end.

    Columns bucket, visitor, doc_id, text. Rows that share a doc_id follow a hash of the text;
    null ids come last. Only each bucket's bounds and first key reach the driver and are broadcast.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))).withColumn("key", F.xxhash64("text"))
    bounds = rows.select("id").agg(F.percentile_approx("id", [i / n for i in range(1, n)], 10000)).first()[0] if n > 1 else []
    bounds = F.array(*map(F.lit, sorted(set(bounds or [])))).cast("array<bigint>")
    rows = rows.withColumn("bucket", F.size(F.filter(bounds, lambda bound: F.col("id") <= bound)))
    heads = sorted((r["bucket"], *r["head"]) for r in rows.groupBy("bucket").agg(F.max(F.struct("id", "key")).alias("head")).collect())
    turns = [(heads[i - 1][0], id_, key) for i, (_, id_, key) in enumerate(heads)]
    turns = docs.sparkSession.createDataFrame(turns, "visits int, id long, key long")
    places = F.array(F.struct(F.col("bucket"), F.lit(False).alias("visitor")), F.struct(F.col("visits").alias("bucket"), F.lit(True).alias("visitor")))
    rows = rows.join(F.broadcast(turns), ["id", "key"], "left").select("doc_id", "text", "id", "key", F.inline(places)).where("bucket is not null")
    return rows.repartition(n, "bucket").sortWithinPartitions("bucket", "visitor", F.desc("id"), F.desc("key")).select("bucket", "visitor", "doc_id", "text")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and COLUMNS of every text and of its edited form, in which the start of the next
    document (descending doc_id) replaces the last half of the characters.

    Null counts as empty. A repeated row's next document is its copy.
    """
    rows = with_next(docs)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {COLUMNS}"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            found = []
            for bucket, visitor, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = fingerprint(text)
                if held and held[0] == bucket:
                    _, before, first, print_ = held
                    half = len(first) // 2
                    edited = first[: len(first) - half] + text[:half]
                    changed = fingerprint(edited)
                    digest = sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    found.append((before, len(first), digest, print_.hex(), changed.hex(), likeness(print_, changed), likeness(print_, own)))
                held = None if visitor else (bucket, doc_id, text, own)
            if found:
                kinds = [batch.schema.field(2).type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), kinds)], names=["doc_id", *(c.split()[0] for c in COLUMNS.split(", "))])

    return rows.mapInArrow(compare, schema)


def near_fingerprints(prints: DataFrame, queries: DataFrame) -> DataFrame:
    """fingerprint of each query and n_near, the documents within RADIUS bits of it (with itself).

    Both tables have a column fingerprint. Near ones agree in a block but for one bit at most:
    each is filed under its blocks, and a query asks for its own blocks and for those with one
    bit flipped, so that an equality join finds them all. A pair counts in its first such block.
    Both sides of the join are shuffled: a query has 134 keys, too many to broadcast even where
    the queries themselves are few.
    """
    halves = [F.conv(F.substring("fingerprint", at, BITS // 8), 16, -10).cast("bigint").alias(half) for at, half in ((1, "high"), (BITS // 8 + 1, "low"))]
    places = [(half, start, width) for half in ("high", "low") for start, width in BLOCKS]
    block = lambda half, start, width: F.shiftrightunsigned(half, start).bitwiseAND(F.lit((1 << width) - 1))
    keys = [(block(*place) + F.lit(i << 32), place[2]) for i, place in enumerate(places)]
    flips = lambda key, width: F.transform(F.sequence(F.lit(-1), F.lit(width - 1)), lambda b: F.when(b < 0, key).otherwise(key.bitwiseXOR(F.pow(F.lit(2), b).cast("bigint"))))
    table = prints.groupBy("fingerprint").agg(F.count("*").alias("n")).select("n", *halves)
    table = table.select("n", F.col("high").alias("other_high"), F.col("low").alias("other_low"), F.explode(F.array(*(key for key, _ in keys))).alias("key"))
    asked = queries.select("fingerprint").distinct().select("fingerprint", *halves).select("*", F.explode(F.flatten(F.array(*(flips(*key) for key in keys)))).alias("key"))
    differing = {half: F.col(half).bitwiseXOR(F.col(f"other_{half}")) for half in ("high", "low")}
    alike = [F.bit_count(block(differing[half], start, width)) <= 1 for half, start, width in places]
    first = F.coalesce(*(F.when(same, i) for i, same in enumerate(alike)))
    near = asked.hint("merge").join(table, "key").where((F.bit_count(differing["high"]) + F.bit_count(differing["low"]) <= RADIUS) & (first == F.shiftright("key", 32)))
    return near.groupBy("fingerprint").agg(F.sum("n").alias("n_near"))


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited forms; n_near counts the documents near
    those whose doc_id is divisible by 50."""
    found = stored(edited_fingerprints(spark.read.parquet(f"{sf_dir}/documents.parquet")), "prints")
    asked = F.coalesce(F.col("doc_id") % 50 == 0, F.lit(False))
    near = near_fingerprints(found, found.where(asked))
    others = found.where(~asked).withColumn("n_near", F.lit(None).cast("bigint"))
    return found.where(asked).join(near, "fingerprint", "left").select(*found.columns, "n_near").unionByName(others)

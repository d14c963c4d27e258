"""Removal of repeated passages: every string of LENGTH bytes stays only where it first occurs.

Texts are never compared in pairs. Each string of LENGTH bytes is filed under its anchor,
the Q-gram in it with the smallest hash, so that equal strings share an anchor, and so do
runs of neighbouring strings. First, segments (an anchor with all strings filed under it)
are held against each other by hash, which settles all but the edges of repeated passages.
Then the text of what is left is grouped by anchor, and bucket-pointer refinement sorts its
positions by their first LENGTH bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import pieces
from .storage import stored

#: Bytes of a string, and of the Q-grams that serve as anchors.
LENGTH, Q = 100, 32
#: Places in a piece of text fit in this many bits.
PLACE_BITS = 24
#: An anchor that this share of the documents have, or more, is split into single strings.
HOT_SHARE = 0.002
#: Characters of text searched for anchors at once, and bytes of grouped text sorted at once, about.
PIECE_BYTES, SORTED_BYTES = 1 << 19, 1 << 20
#: String starts looked at together; a longer text is searched in stretches.
STRETCH = 1 << 21
#: Segments under one anchor whose text a task holds at most. More are split into single
#: strings, which are compared by hash.
CROWD = 1 << 13
#: `at` packs a number that tells rows of one doc_id apart, the first string's start, the
#: number of strings after it, and the anchor's distance from the start.
START_SHIFT, MORE_SHIFT, SEVEN = 14, 7, 127
TWIN_SHIFT = 46


def anchored_segments(text: np.ndarray, ends: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, ...]:
    """First and last string start, anchor place and anchor hash of each segment.

    text: the bytes of several documents in a row; ends: where each of them ends. A string's
    anchor depends on its own bytes alone, so that stretches of a long text can be searched
    one by one; a segment on the border of two becomes two.
    """
    found = []
    for low in range(0, max(1, len(text) - LENGTH + 1), stretch):
        part = text[low : low + stretch + LENGTH - 1]
        first, last, place, anchor = segments_of_stretch(part, np.clip(ends - low, 0, len(part)))
        found.append((first + low, last + low, place + low, anchor))
    return tuple(np.concatenate(x) for x in zip(*found))


def segments_of_stretch(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """What anchored_segments returns, for at most 1 << PLACE_BITS bytes."""
    n = len(text)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    rolling = text.astype(np.uint64) + np.uint64(1)
    reach = 1
    while reach < Q:
        rolling = rolling[:-reach] * np.uint64(0x9E3779B97F4A7C15 + 2 * reach) + (rolling[reach:] ^ (rolling[reach:] >> np.uint64(31)))
        reach *= 2
    rolling ^= rolling >> np.uint64(32)
    rolling *= np.uint64(0xD6E8FEB86659FD93)
    rolling ^= rolling >> np.uint64(32)
    # The smallest hash in each string, the leftmost of equal ones, by doubling windows.
    mask = np.uint64((1 << PLACE_BITS) - 1)
    least = (rolling & ~mask) | np.arange(len(rolling), dtype=np.uint64)
    width, reach = LENGTH - Q + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: n - LENGTH + 1], least[width - reach :][: n - LENGTH + 1])
    starts = np.arange(n - LENGTH + 1)
    begins = np.concatenate([[0], ends[:-1]])
    sizes = ends - begins
    inside = np.ones(len(starts) + LENGTH, np.int8)
    for k in np.flatnonzero(sizes):  # strings that would run into the next document
        inside[max(begins[k], ends[k] - LENGTH + 1) : ends[k]] = 0
    starts = starts[inside[: len(starts)] > 0]
    anchor = (least[starts] & mask).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    return starts[first], starts[last], anchor[first], rolling[anchor[first]]


def joined_bytes(texts: list[str]) -> tuple[bytes, np.ndarray]:
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    return b"".join(encoded), np.cumsum([len(e) for e in encoded], dtype=np.int64)


def string_hashes(text: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both halves of the 128-bit hash of each string."""
    digests = b"".join(xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(begins.tolist(), ends.tolist()))
    halves = np.frombuffer(digests, ">u8").astype(np.uint64).reshape(-1, 2)
    return halves[:, 0], halves[:, 1]


def keyed(docs: DataFrame, *more: Column) -> DataFrame:
    """id (doc_id, null before all others), twin (tells apart rows that share it), text and more."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(text).bitwiseAND(0x1FFFF).alias("twin"), text.alias("text"), *more)


def hot_anchors(rows: DataFrame) -> np.ndarray:
    """Hashes of the anchors that at least HOT_SHARE of all documents have.

    Only anchors that are frequent within one piece of the texts are counted, so that few
    rows are shuffled; at most 1 / HOT_SHARE times a document's anchors can be hot.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for low, high in pieces(texts, PIECE_BYTES):
                joined, ends = joined_bytes(texts[low:high])
                _, _, place, hashes = anchored_segments(np.frombuffer(joined, np.uint8), ends)
                of = np.searchsorted(ends, place, "right")
                order = np.lexsort((of, hashes))
                once = order[np.concatenate([[True], (np.diff(of[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])])[: len(order)]]
                found, counts = np.unique(hashes[once], return_counts=True)
                often = counts >= max(3, HOT_SHARE * (high - low))
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often]), pa.array(np.zeros(often.sum(), np.int64))], names=["anchor", "n", "docs"])
                yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([0]), pa.array([high - low])], names=["anchor", "n", "docs"])

    sums = stored(rows.select("text").mapInArrow(count, "anchor long, n long, docs long").groupBy("anchor").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "anchors")
    total = sums.agg(F.sum("docs")).first()[0] or 0
    hot = sums.where(F.col("n") >= max(100, HOT_SHARE * total)).select("anchor").toPandas()["anchor"]
    return np.sort(hot.to_numpy(np.int64).view(np.uint64))


def segments(rows: DataFrame, hot: np.ndarray) -> DataFrame:
    """anchor, segment (hash of its text), id, at and removed of the segments of all texts.

    Of equal segments within one piece of the texts only the first can matter to others: the
    rest is marked removed at once. Under hot anchors each string is a segment of its own,
    and both halves of its hash must be equal.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by([("id", "ascending"), ("twin", "ascending")])
            ids, twins = table["id"].to_numpy(), table["twin"].to_numpy()
            once = np.append(True, (np.diff(ids) != 0) | (np.diff(twins) != 0))[: len(ids)]  # repeated rows are one document
            ids, twins, texts = ids[once], twins[once], table["text"].filter(pa.array(once)).to_pylist()
            for low, high in pieces(texts, PIECE_BYTES):
                joined, ends = joined_bytes(texts[low:high])
                first, last, place, anchor = anchored_segments(np.frombuffer(joined, np.uint8), ends)
                split = np.isin(anchor, hot)
                counts = np.where(split, last - first + 1, 1)
                single = np.repeat(split, counts)
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                first, last, place, anchor = (np.repeat(x, counts) for x in (first, last, place, anchor))
                first = first + within
                last = np.where(single, first, last)
                text, other_half = string_hashes(joined, first, last + LENGTH)
                anchor = np.where(single, other_half, anchor)
                of = np.searchsorted(ends, first, "right")
                order = np.lexsort((first, text, anchor))
                row = low + of
                same = (text[order][1:] == text[order][:-1]) & (anchor[order][1:] == anchor[order][:-1])
                removed = np.zeros(len(first), bool)
                removed[order[1:][same]] = True
                begins = np.concatenate([[0], ends[:-1]])[of]
                at = (twins[row] << TWIN_SHIFT) | ((first - begins) << START_SHIFT) | ((last - first) << MORE_SHIFT) | (place - first)
                # Spread what is settled evenly.
                anchor = np.where(removed, text * np.uint64(0x9E3779B97F4A7C15) + first.astype(np.uint64), anchor)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(text.view(np.int64)), pa.array(ids[row]), pa.array(at), pa.array(removed)], names=["anchor", "segment", "id", "at", "removed"])

    return rows.select("id", "twin", "text").mapInArrow(find, "anchor long, segment long, id long, at long, removed boolean")


def settle(found: DataFrame) -> DataFrame:
    """Of all segments, those whose strings occur earlier in an equal segment (removed), and the
    first ones of segments that share their anchor with different ones, to be read again.

    crowded tells that more than CROWD segments have the anchor.
    """
    same = "over (partition by anchor, segment order by id, at)"
    every = "over (partition by anchor)"
    rows = found.repartition("anchor").selectExpr(
        "anchor", "id", "at", "removed",
        f"first_value(struct(id, at)) {same} as first",
        f"min(segment) {every} as low", f"max(segment) {every} as high", f"count(*) {every} > {CROWD} as crowded",
    )
    later = F.col("removed") | (F.struct("id", "at") != F.col("first"))
    return rows.select("anchor", "id", "at", later.alias("removed"), "crowded", (F.col("low") != F.col("high")).alias("shared")).where("removed or shared").drop("shared")


def sorted_buckets(text: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose first LENGTH bytes occur elsewhere in text too, and a number for each such string.

    room: bytes from each place to the end of its segment. Buckets of equal 8-grams come
    first. Each round sorts what shares a bucket by the bucket pointers further on, which
    earlier rounds have refined, and so doubles the sorted depth.
    """
    gram = text.astype(np.uint64)
    for k in (1, 2, 4):
        gram = (gram << np.uint64(8 * k)) | np.append(gram[k:], np.zeros(k, np.uint64))
    order = np.flatnonzero(room >= 8)
    order = order[np.argsort(gram[order], kind="stable")]
    group_starts = lambda keys: np.maximum.accumulate(np.where(np.diff(keys, prepend=keys[:1] - keys.dtype.type(1)) != 0, np.arange(len(keys)), 0))
    pointer = np.full(len(text), -1, np.int64)
    pointer[order] = group_starts(gram[order])
    depth = 8
    while depth < LENGTH and len(order):
        step = min(depth, LENGTH - depth)
        held = pointer[order]
        shared = np.bincount(held)[held] > 1
        order = order[shared & (room[order] >= depth + step)]
        if len(order):
            key = pointer[order] * len(text) + pointer[order + step]
            by_key = np.argsort(key, kind="stable")
            order, key = order[by_key], key[by_key]
            held = pointer[order]
            pointer[order] = held + group_starts(key) - group_starts(held)
        depth += step
    held = pointer[order]
    shared = np.bincount(held)[held] > 1 if len(order) else np.zeros(0, bool)
    return order[shared], held[shared]


def repeats_within(rows: pa.Table) -> pa.RecordBatch:
    """id and at of the strings that have an earlier copy in the given segments."""
    texts = rows["bytes"].to_pylist()
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    of = np.repeat(np.arange(len(texts)), sizes)
    places, strings = sorted_buckets(np.frombuffer(b"".join(texts), np.uint8), ends[of] - np.arange(len(of)))
    of = of[places]
    ids = rows["id"].to_numpy()[of]
    where = (rows["at"].to_numpy()[of] >> START_SHIFT) + places - (ends - sizes)[of]
    order = np.lexsort((where, ids, strings))
    places, of, ids, where, strings = (x[order] for x in (places, of, ids, where, strings))
    first = np.searchsorted(strings, strings)
    again = np.flatnonzero((ids != ids[first]) | (where != where[first]))
    again = again[np.argsort(places[again])]
    places, of, ids, where = (x[again] for x in (places, of, ids, where))
    begins = np.flatnonzero((np.diff(places, prepend=-9) != 1) | (np.diff(of, prepend=-1) != 0))
    more = np.diff(np.append(begins, len(places))) - 1
    return pa.RecordBatch.from_arrays([pa.array(ids[begins]), pa.array((where[begins] << START_SHIFT) | (more << MORE_SHIFT))], names=["id", "at"])


def compare_segments(rows: DataFrame, open_segments: DataFrame) -> DataFrame:
    """Read the text of the open segments and find their strings that occur earlier.

    Crowded segments are split into single strings, which the 128 bits of their hashes stand for
    (anchor and half; bytes is null then); of those only the last one seen is held.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column(1)[i].as_py().encode("utf-8", "surrogatepass")
                own = batch.column(2)[i].values
                anchor, at, crowded = (own.field(k).to_numpy(zero_copy_only=False) for k in ("anchor", "at", "crowded"))
                start, more = at >> START_SHIFT, (at >> MORE_SHIFT) & SEVEN
                counts = more[crowded] + 1
                single = np.repeat(start[crowded] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                half, hashes = string_hashes(text, single & 0xFFFFFFFF, (single & 0xFFFFFFFF) + LENGTH)
                begins = (start & 0xFFFFFFFF)[~crowded]
                parts = [text[a:b] for a, b in zip(begins.tolist(), (begins + more[~crowded] + LENGTH).tolist())]
                anchors = np.concatenate([anchor[~crowded], hashes.view(np.int64)])
                halves = np.concatenate([np.zeros(len(parts), np.int64), half.view(np.int64)])
                places = np.concatenate([at[~crowded], single << START_SHIFT])
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(np.full(len(places), batch.column(0)[i].as_py())), pa.array(places), pa.array(halves), pa.array(parts + [None] * len(single), pa.binary())], names=["anchor", "id", "at", "half", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            single = batch.filter(batch["bytes"].is_null())
            if single.num_rows:  # sorted: the first of equal strings stays
                strings = np.stack([single["anchor"].to_numpy(), single["half"].to_numpy()], axis=1)
                again = np.append(last is not None and (strings[0] == last).all(), (strings[1:] == strings[:-1]).all(axis=1))
                last = strings[-1]
                yield single.select(["id", "at"]).filter(pa.array(again))
            batch = batch.filter(batch["bytes"].is_valid())
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.nbytes
            if size > SORTED_BYTES:
                table = pa.Table.from_batches(held)
                anchors = table["anchor"].to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
                if whole:
                    yield repeats_within(table.slice(0, whole))
                held = table.slice(whole).combine_chunks().to_batches()
                size = sum(b.nbytes for b in held) if whole else 0
        if held:
            yield repeats_within(pa.Table.from_batches(held))

    wanted = open_segments.groupBy("id", F.shiftright("at", TWIN_SHIFT).alias("twin")).agg(F.collect_list(F.struct("anchor", "at", "crowded")).alias("segments"))
    texts = rows.join(wanted, ["id", "twin"]).select("id", "text", "segments").mapInArrow(cut, "anchor long, id long, at long, half long, bytes binary")
    return texts.repartition("anchor").sortWithinPartitions("anchor", "half", "id", "at").mapInArrow(compare, "id long, at long")


def without_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """docs' columns but text, then n_bytes, n_removed, n_spans (maximal removed runs) and kept, the
    remaining bytes of each text; as_text makes kept a string without characters cut in two.

    A byte goes if it lies in a string of LENGTH bytes that also starts earlier: in a smaller
    doc_id or further ahead in the same text, both as they were given. Rows that share doc_id
    and text are the same document and come out alike; those that share doc_id alone go by a
    hash of the text. Null counts as empty, and a null doc_id as the smallest.
    """
    rows = keyed(docs)
    settled = stored(settle(segments(rows, hot_anchors(rows))), "segments")
    removed = settled.where("removed").select("id", "at").union(compare_segments(rows, settled.where("not removed")))
    removed = removed.groupBy("id", F.shiftright("at", TWIN_SHIFT).alias("twin")).agg(F.collect_list("at").alias("removed"))
    rest = F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("rest")
    whole = keyed(docs, rest).join(removed, ["id", "twin"], "left").select("rest", "text", "removed")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                text, at = batch.column(1)[i].as_py().encode("utf-8", "surrogatepass"), batch.column(2)[i].values
                spans = removed_spans(at.to_numpy()) if at is not None else []
                kept, done = [], 0
                for a, b in spans:
                    kept.append(text[done:a])
                    done = b
                kept.append(text[done:])
                left = b"".join(kept)
                found.append((len(text), sum(b - a for a, b in spans), len(spans), left.decode("utf-8", "ignore") if as_text else left))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, kind) for x, kind in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary())))], names=["rest", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = whole.schema["rest"].dataType.simpleString()
    return whole.mapInArrow(cut, f"rest {kind}, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}").select("rest.*", "n_bytes", "n_removed", "n_spans", "kept")


def removed_spans(at: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the given strings cover."""
    starts = (at >> START_SHIFT) & 0xFFFFFFFF
    order = np.argsort(starts)
    starts, ends = starts[order], (starts + ((at >> MORE_SHIFT) & SEVEN) + LENGTH)[order]
    reached = np.maximum.accumulate(ends)
    begins = np.flatnonzero(np.append(True, starts[1:] > reached[:-1]))
    return list(zip(starts[begins].tolist(), reached[np.append(begins[1:], len(starts)) - 1].tolist()))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """docs with repeated passages cut out of text; characters cut in two go as well.

    Texts of which nothing is left become empty; all rows stay.
    """
    # Other columns travel in one, as their names may be any.
    rows = docs.select("doc_id", "text", F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row"))
    found = without_repeats(rows, as_text=True)
    return found.select(*(F.col("kept").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def cut_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    found = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

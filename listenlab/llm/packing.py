"""Packing: documents' tokens in sequences of fixed length, first-fit decreasing."""

from __future__ import annotations

import base64
import os
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import map_texts
from .storage import stored

#: Tokens in a sequence, the id that ends a document, and pieces packed together, about.
LENGTH, END_ID, GROUP_PIECES = 1024, 0, 8192
#: How the vocabulary cuts a text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "start bigint, length bigint, doc_tokens bigint"


@cache
def tokenizer(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def first_fit_decreasing(sizes: np.ndarray, capacity: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size. The largest go first, each to the first bin with room.

    A tournament tree holds the room of all bins: each node has the larger of its two
    children's, so that the first bin with room is found from the root down.
    """
    n = len(sizes)
    leaves = 1 << max(0, (n - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[i]), 1
        while node < leaves:
            node *= 2
            node += room[node] < size
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            larger = max(room[2 * node], room[2 * node + 1])
            if room[node] == larger:
                break
            room[node] = larger
    return bins, offsets


def token_pieces(docs: DataFrame, path: str, with_ids: bool = False) -> DataFrame:
    """doc_id, start, length, doc_tokens and ids_crc32 of each piece of at most LENGTH tokens.

    A document's tokens are its text's ids by the rank file at `path`, then END_ID; a null or
    empty text has END_ID alone. with_ids adds the ids themselves (array<int>).
    """

    def work(texts: list[str]) -> list[pa.Array]:
        encode = tokenizer(path).encode_ordinary
        starts, lengths, tokens, digests, ids, counts = [], [], [], [], [], []
        for text in texts:
            own = np.array([*encode(text), END_ID], "<u4")
            cut = range(0, len(own), LENGTH)
            counts.append(len(cut))
            for start in cut:
                piece = own[start : start + LENGTH]
                starts.append(start)
                lengths.append(len(piece))
                tokens.append(len(own))
                digests.append(crc32(piece.tobytes()))
                if with_ids:
                    ids.append(piece.astype(np.int32))
        fields = {"start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64()), "doc_tokens": pa.array(tokens, pa.int64()), "ids_crc32": pa.array(digests, pa.int64())}
        if with_ids:
            fields["ids"] = pa.array(ids, pa.list_(pa.int32()))
        pieces = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
        return [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pieces)]

    kind = f"pieces array<struct<{PIECES.replace(' ', ':').replace(',:', ',')},ids_crc32:bigint{',ids:array<int>' if with_ids else ''}>>"
    return map_texts(docs, work, kind).select("doc_id", F.inline("pieces"))


def pack(pieces: DataFrame) -> DataFrame:
    """pieces with sequence_id and offset, the place of each in a sequence of LENGTH tokens.

    Pieces are dealt to groups at random, by their place in a table stored first, so that
    neither repeated rows nor long documents fill one group; each group packs on its own.
    """
    held = stored(pieces.withColumn("group", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-held.count() // GROUP_PIECES))
    held = held.withColumn("group", F.pmod(F.xxhash64("group"), F.lit(groups)))
    place = held.columns.index("length")

    def work(group: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(group.column(place).to_numpy())
        first = group["group"][0].as_py() << 32
        return group.drop_columns("group").append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets))

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in held.schema if f.name != "group")
    return held.groupBy("group").applyInArrow(work, f"{kept}, sequence_id bigint, offset bigint")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    found = pack(token_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary_path()))
    return found.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

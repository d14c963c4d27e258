"""Run numpy or plain Python work on documents in Arrow batches, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Characters of text worked on at once; a longer text is a piece of its own.
PIECE_CHARS = 1 << 18


def pieces(texts: Sequence[str], most: int = PIECE_CHARS) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts together hold about `most` characters."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def map_texts(
    docs: DataFrame,
    work: Callable[[list[str]], Sequence],
    columns: str,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """One row per document: the kept columns, then what `work` returns for its text.

    work: takes a list of texts (null becomes empty) and returns one sequence per column.
    columns: their names and types, as DDL. Other columns of docs are left out, so that
    names can't clash.
    """
    added = T.StructType.fromDDL(columns)
    schema = T.StructType([*(docs.schema[k] for k in keep), *added])
    types = to_arrow_schema(schema).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(len(keep)).to_pylist()]
            for start, end in pieces(texts):
                found = work(texts[start:end])
                arrays = [batch.column(k).slice(start, end - start).cast(types[k]) for k in range(len(keep))]
                arrays += [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(found, types[len(keep) :], strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select(*keep, text).mapInArrow(run, schema)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)

"""Joins with tables that are broadcast after a check of their size, and with compressed texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side of a join is broadcast only when it has been counted and holds at most
# this many rows of a few numbers each, and this many array elements in them (tens
# of megabytes).
BROADCAST_ROWS = 1_000_000
BROADCAST_ELEMENTS = 4_000_000


def small_side(df: DataFrame, elements: Column | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it is small, else as it is (a shuffled join).

    ``elements`` is the length of a row's arrays, if it has any.  ``df`` should be a
    stored table, since it is counted first.
    """
    small = df.count() <= BROADCAST_ROWS
    if small and elements is not None:
        small = (df.agg(F.sum(elements)).first()[0] or 0) <= BROADCAST_ELEMENTS
    return F.broadcast(df) if small else df


@cache
def _zstandard() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed bytes; a NULL text is an empty one."""
    pack = _zstandard()[0].compress
    for batch in batches:
        data = [pack((text.as_py() or "").encode()) for text in batch.column("text")]
        yield pa.record_batch({"doc": batch.column("doc"), "data": pa.array(data, pa.binary())})


def unpacked(column: pa.Array) -> Iterator[bytes]:
    unpack = _zstandard()[1].decompress
    return (unpack(data.as_py()) for data in column)


def by_document(docs: DataFrame, side: DataFrame, how: str = "inner") -> DataFrame:
    """Whole texts (``data``) joined with one row per ``doc``, by a shuffle at every size of ``side``."""
    return docs.mapInArrow(_packed, "doc long, data binary").join(side.hint("shuffle_hash"), "doc", how)

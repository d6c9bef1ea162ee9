"""Steps shared by the searches for repeated spans.

Both searches first pick anchors: short grams with the smallest hash in their
neighbourhood.  The choice depends on content alone, so two copies of a span
always have an anchor in common, and only a few places of each text are shuffled.

Places are combined before a shuffle: what occurs twice in one batch is known to be
repeated, so a very frequent gram reaches the task that compares it once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityblotter.llm.word_hashes import mix

PLACES = "key long, doc long, at long, role byte"
# A place still to be compared, one known to be repeated, and the sign that a key was
# repeated in some batch.
_OPEN, _KNOWN, _SIGN = 0, 1, 2


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - width + reach], values[width - reach :]) if width > reach else values


def anchors(grams: np.ndarray, fits: np.ndarray, width: int) -> np.ndarray:
    """Indices of grams that are the smallest of a window of ``width`` grams.

    ``fits[i]`` tells whether the window that starts at gram ``i`` lies in one text.
    There are as many ``fits`` as ``grams``; windows near the end never fit.
    """
    if len(grams) < width:
        return np.zeros(0, np.int64)
    lowest = np.where(fits[: len(grams) - width + 1], sliding(grams, width, np.minimum), np.uint64(0))
    pad = np.zeros(width - 1, np.uint64)
    highest = sliding(np.concatenate([pad, lowest, pad]), width, np.maximum)
    return np.flatnonzero((grams == highest) & (highest > 0))


def place_rows(key: np.ndarray, doc: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Rows of the form ``PLACES`` for one batch of keys and where they stand.

    Places whose key is repeated within the batch are dealt out evenly; one sign
    per such key stays behind for the places of other batches.
    """
    order = np.argsort(key)
    key, doc, at = key[order].astype(np.uint64), doc[order].astype(np.int64), at[order].astype(np.int64)
    new = np.append(True, key[1:] != key[:-1])[: len(key)]
    known = ~(new & np.append(new[1:], True)[: len(key)])
    signs = key[known & new]
    none = np.zeros(len(signs), np.int64)
    spread = mix(mix(doc.view(np.uint64)) + at.view(np.uint64))
    return pa.record_batch({
        "key": np.concatenate([np.where(known, spread, key), signs]).view(np.int64),
        "doc": np.concatenate([doc, none]), "at": np.concatenate([at, none]),
        "role": np.concatenate([np.where(known, _KNOWN, _OPEN), none + _SIGN]).astype(np.int8),
    })


def repeated(places: DataFrame) -> DataFrame:
    """Rows ``(doc, at)`` of a table of ``place_rows`` whose key occurs at more than one place.

    Sorted partitions are read as a stream that looks at neighbouring rows only, so
    a very frequent key takes no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_matches = [np.zeros(0, np.int64)] * 4, False
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [np.concatenate([h, np.asarray(batch.column(c))]) for h, c in zip(held, ("key", "doc", "at", "role"), strict=True)]
            key, doc, at, role = rows
            same = np.append(held_matches, key[1:] == key[:-1])
            keep = (same[:-1] | same[1:] | (role[:-1] == _KNOWN)) & (role[:-1] != _SIGN)
            held, held_matches = [x[-1:] for x in rows], bool(same[-1])
            yield pa.record_batch({"doc": doc[:-1][keep], "at": at[:-1][keep]})
        _, doc, at, role = held
        keep = (role == _KNOWN) | (held_matches & (role == _OPEN))
        yield pa.record_batch({"doc": doc[keep], "at": at[keep]})

    ordered = places.repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(run, "doc long, at long")


def joined_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The maximal runs covered by spans that are sorted by ``doc`` and ``start``; there is at least one."""
    changed = doc[1:] != doc[:-1]
    lift = np.append(0, np.cumsum(changed)) << 40  # the furthest end so far counts within a text only
    end = np.maximum.accumulate(end + lift) - lift
    first = np.flatnonzero(np.append(True, changed | (start[1:] > end[:-1])))
    last = np.append(first[1:] - 1, len(doc) - 1)
    return doc[first], start[first], end[last]


def merged_spans(spans: DataFrame) -> DataFrame:
    """Per ``doc``, the maximal runs covered by its spans ``(doc, start, end)``.

    Returns ``(doc, spans)``, an array of ``start`` and ``end`` in order; touching
    spans are merged.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            if not batch.num_rows:
                continue
            doc, start, end = (np.concatenate([h, np.asarray(batch.column(c))]) for h, c in zip(held, ("doc", "start", "end"), strict=True))
            doc, start, end = joined_spans(doc, start, end)
            held = [doc[-1:], start[-1:], end[-1:]]
            yield pa.record_batch({"doc": doc[:-1], "start": start[:-1], "end": end[:-1]})
        yield pa.record_batch({"doc": held[0], "start": held[1], "end": held[2]})

    ordered = spans.repartition("doc").sortWithinPartitions("doc", "start")
    merged = ordered.mapInArrow(run, "doc long, start long, end long")
    return merged.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def span_pairs(column: pa.Array) -> list[np.ndarray]:
    """Each row's spans as an array of two columns; a NULL is no span."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return [
        np.array([(s["start"], s["end"]) for s in spans or ()], np.int64).reshape(-1, 2) for spans in column.to_pylist()
    ]


def inside(spans: np.ndarray, n: int) -> np.ndarray:
    """Which of the places 0 to n-1 lie in one of the spans."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.clip(spans[:, 0], 0, n), 1)
    np.add.at(change, np.clip(spans[:, 1], 0, n), -1)
    return np.cumsum(change[:-1]) > 0


def around(at: Column, before: int, after: int) -> list[Column]:
    """``start`` and ``end`` of the span from ``before`` places ahead of ``at`` to ``after`` places behind it."""
    return [(at - before).alias("start"), (at + after).alias("end")]

"""Removal of long word sequences that occur more than once, by a compacted de Bruijn graph.

Windows of k words are the edges of the graph.  Edges of texts that share no anchor
cannot be repeats and are never built.

1. Edges are shuffled by the smallest gram within their window.  Neighbours mostly
   have it in common, so whole runs travel as one row, and all places of an edge meet.
2. There, repeated edges are joined to pieces: an edge and the next one belong together
   if neither is ever met beside another edge, that is, if the path does not branch.
3. Pieces that continue each other across shuffled groups are glued by their source
   coordinates.  A path is the same words at each of its places, unless hashes collide.
4. The words at all places of a path are compared.  Paths whose words differ are
   examined again window by window, so no collision removes a word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityblotter.llm.repeats import (
    PLACES,
    anchors,
    around,
    inside,
    merged_spans,
    place_rows,
    repeated,
    sliding,
    span_pairs,
)
from cityblotter.llm.storage import by_document, small_side, unpacked
from cityblotter.llm.word_hashes import text_slices, window_hashes, word_hashes, word_spans
from cityblotter.operators.storage import stored

GRAM_WORDS = 12
# Edges with one smallest gram that a task compares at once (some 100 MB).  Those of
# more crowded grams are dealt out one by one.
CROWDED = 1_000_000
RUN_EDGES = 64
RUNS = "gram long, doc long, at long, before long, after long, edges binary"
EDGES = "edge long, doc long, at long, before long, after long"
# Edges ``start`` to ``end`` of a text.  ``joins_left`` and ``joins_right`` tell that the
# edge beside the piece is the same at all its places.
PIECES = "doc long, start long, end long, head long, joins_left boolean, joins_right boolean"


def _hashed(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first_row, data, offsets in text_slices(column):
        starts, ends, firsts = word_spans(data, offsets)
        yield first_row, word_hashes(data, starts, ends, fold_case=False), firsts


def _grams(words: np.ndarray, firsts: np.ndarray, gram: int) -> np.ndarray:
    """The hash of the gram that starts at each word; the largest number where none fits."""
    grams = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    found, at = window_hashes(words, firsts, gram)
    grams[at] = found
    return grams


def _anchor_rows(k: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = np.asarray(batch.column("doc"))
            for row, words, firsts in _hashed(batch.column("text")):
                if len(words) < k:
                    continue
                grams = _grams(words, firsts, gram)
                owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
                fits = firsts[owner + 1] - np.arange(len(words)) >= k
                at = anchors(grams, fits, k - gram + 1)
                yield place_rows(grams[at], docs[row + owner[at]], at - firsts[owner[at]])

    return run


def _edge_runs(k: int, gram: int, hash_bits: int):
    """Runs of neighbouring edges with the same smallest gram, and the edges before and after each run (0: none)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, spans = np.asarray(batch.column("doc")), span_pairs(batch.column("spans"))
            for row, words, firsts in _hashed(batch.column("text")):
                found, at = window_hashes(words, firsts, k)
                if not len(at):
                    continue
                edges = np.zeros(len(words) + 2, np.uint64)  # one place of room on either side
                edges[at + 1] = (found >> np.uint64(64 - hash_bits)) | np.uint64(1)
                lowest = sliding(_grams(words, firsts, gram), k - gram + 1, np.minimum)
                wanted = np.concatenate([inside(spans[row + i], n) for i, n in enumerate(np.diff(firsts))])
                at = at[wanted[at]]
                if not len(at):
                    continue
                owner = np.searchsorted(firsts, at, "right") - 1
                new = (np.diff(at) > 1) | (np.diff(owner) > 0) | (lowest[at[1:]] != lowest[at[:-1]])
                first = np.flatnonzero(np.append(True, new))
                lengths = np.diff(np.append(first, len(at)))
                parts = -(-lengths // RUN_EDGES)  # a word said over and over makes a very long run
                nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                first = np.repeat(first, parts) + nth * RUN_EDGES
                last = np.append(first[1:], len(at)) - 1
                offsets = pa.py_buffer((np.append(first, len(at)) * 8).astype(np.int32))
                packed = pa.Array.from_buffers(pa.binary(), len(first), [None, offsets, pa.py_buffer(edges[at + 1])])
                yield pa.record_batch({
                    "gram": lowest[at[first]].view(np.int64), "doc": docs[row + owner[first]].astype(np.int64),
                    "at": at[first] - firsts[owner[first]],
                    "before": edges[at[first]].view(np.int64), "after": edges[at[last] + 2].view(np.int64), "edges": packed,
                })

    return run


def _single_edges(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """The edges of a batch of runs, in order, each with its neighbours in the text."""
    column = batch.column("edges")
    lengths = np.array([len(e.as_buffer()) // 8 for e in column], np.int64)
    edge = np.frombuffer(b"".join(column.to_pylist()), np.int64)
    first = np.cumsum(lengths) - lengths
    before, after = np.roll(edge, 1), np.roll(edge, -1)
    before[first], after[first + lengths - 1] = np.asarray(batch.column("before")), np.asarray(batch.column("after"))
    at = np.repeat(np.asarray(batch.column("at")) - first, lengths) + np.arange(len(edge))
    return {"edge": edge, "doc": np.repeat(np.asarray(batch.column("doc")), lengths), "at": at, "before": before, "after": after}


def _edge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.record_batch(_single_edges(batch))


def _glued(doc, start, end, head, left, right) -> tuple[np.ndarray, ...]:
    """Join neighbouring pieces, in order of their places, where the path does not branch."""
    joined = (doc[1:] == doc[:-1]) & (start[1:] == end[:-1]) & right[:-1] & left[1:]
    first = np.flatnonzero(np.append(True, ~joined))
    last = np.append(first[1:], len(doc)) - 1
    return doc[first], start[first], end[last], head[first], left[first], right[last]


def _piece_rows(pieces: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(("doc", "start", "end", "head", "joins_left", "joins_right"), pieces, strict=True)))


def _compacted(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Pieces of the repeated edges among runs that hold all places of their edges."""
    edges = _single_edges(batch)
    order = np.argsort(edges["edge"], kind="stable")
    edge = edges["edge"][order]
    first = np.flatnonzero(np.append(True, edge[1:] != edge[:-1]))
    counts = np.diff(np.append(first, len(edge)))

    def same(side: str) -> np.ndarray:
        values = edges[side][order]
        low, high = np.minimum.reduceat(values, first), np.maximum.reduceat(values, first)
        return (low == high) & (low != 0)

    facts = np.empty((3, len(edge)), bool)
    facts[:, order] = np.repeat([counts > 1, same("before"), same("after")], counts, axis=1)
    kept, left, right = facts
    doc, at = edges["doc"][kept], edges["at"][kept]
    if not len(doc):
        return _piece_rows((doc, at, at, at, left[:0], left[:0]))
    return _piece_rows(_glued(doc, at, at + 1, edges["edge"][kept], left[kept], right[kept]))


def _compact_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_compacted`` over runs sorted by gram; only the last gram's runs wait for the next batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        gram = np.asarray(batch.column("gram"))
        if held and gram[-1] == held[-1].column("gram")[0].as_py() == gram[0]:
            held.append(batch)
            continue
        last = int(np.searchsorted(gram, gram[-1]))
        if held or last:
            yield _compacted(pa.concat_batches([*held, batch.slice(0, last)]))
        held = [batch.slice(last)]
    if held:
        yield _compacted(pa.concat_batches(held))


def _glue_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join pieces sorted by text and place to whole paths."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        now = _glued(*(now if held is None else [np.concatenate(x) for x in zip(held, now, strict=True)]))
        held = [x[-1:] for x in now]
        yield _piece_rows(tuple(x[:-1] for x in now))
    if held is not None:
        yield _piece_rows(tuple(held))


def _path_words(k: int, each_window: bool):
    """A digest of the words at each place of a path, or of each of its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, data, paths in zip(batch.column("doc").to_pylist(), unpacked(batch.column("data")), batch.column("paths").to_pylist(), strict=True):
                words = data.split()
                for p in paths:
                    spans = [(i, i + 1) for i in range(p["start"], p["end"])] if each_window else [(p["start"], p["end"])]
                    rows += [(doc, s, p["head"], hashlib.sha256(b" ".join(words[s : e + k - 1])).digest()) for s, e in spans]
            doc, at, head, digest = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.record_batch({
                "doc": pa.array(doc, pa.int64()), "at": pa.array(at, pa.int64()),
                "head": pa.array(head, pa.int64()), "digest": pa.array(digest, pa.binary()),
            })

    return run


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts, removed = [], [], []
        for text, spans in zip(batch.column("text"), span_pairs(batch.column("spans")), strict=True):
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            for start, end in spans[::-1]:
                del words[start:end]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.record_batch({
            "doc": batch.column("doc"), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "kept_text": pa.array(kept, pa.string()),
        })


def _pieces(runs: DataFrame, crowded: int) -> DataFrame:
    """Pieces of nonbranching paths of repeated edges, from all runs of edges."""
    sizes = runs.groupBy("gram").agg((F.sum(F.length("edges")) / 8).alias("n"))
    many = stored(sizes.where(F.col("n") > crowded).select("gram"), "crowded-grams")
    compared = runs.join(small_side(many), "gram", "left_anti").repartition("gram").sortWithinPartitions("gram")
    pieces = compared.mapInArrow(_compact_groups, PIECES)
    if many.isEmpty():
        return pieces
    # Counted before they are shuffled, so a frequent edge adds one row a task.
    edges = runs.join(small_side(many), "gram", "left_semi").mapInArrow(_edge_rows, EDGES)
    same = lambda side: (F.min(side) == F.max(side)) & (F.min(side) != 0)
    facts = edges.groupBy("edge").agg(F.count("*").alias("n"), same("before").alias("joins_left"), same("after").alias("joins_right"))
    facts = stored(facts.where("n > 1").drop("n"), "crowded-edges")
    single = edges.join(small_side(facts), "edge").select(
        "doc", F.col("at").alias("start"), (F.col("at") + 1).alias("end"), F.col("edge").alias("head"), "joins_left", "joins_right"
    )
    return pieces.unionByName(single)


def _confirmed(docs: DataFrame, paths: DataFrame, k: int) -> DataFrame:
    """Edges ``(doc, start, end)`` of the paths whose words are the same at another place."""

    def with_text(chosen: DataFrame) -> DataFrame:
        per_text = chosen.groupBy("doc").agg(F.collect_list(F.struct("start", "end", "head")).alias("paths"))
        return by_document(docs, per_text).select("doc", "data", "paths")

    found = "doc long, at long, head long, digest binary"
    words = with_text(paths).mapInArrow(_path_words(k, each_window=False), found)
    unequal = words.groupBy("head").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    unequal = stored(unequal.where("n = 1 or low <> high").select("head"), "unequal-paths")
    if unequal.isEmpty():
        return paths.select("doc", "start", "end")
    windows = stored(
        with_text(paths.join(small_side(unequal), "head", "left_semi")).mapInArrow(_path_words(k, each_window=True), found), "windows"
    )
    equal = windows.groupBy("digest").count().where("count > 1").select("digest")
    again = windows.join(equal, "digest").select("doc", F.col("at").alias("start"), (F.col("at") + 1).alias("end"))
    return paths.join(small_side(unequal), "head", "left_anti").select("doc", "start", "end").unionByName(again)


def without_repeated_words(
    docs: DataFrame,
    k: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
    crowded: int = CROWDED,
    hash_bits: int = 64,
) -> DataFrame:
    """Remove every word covered by a sequence of ``k`` words that also starts anywhere else.

    Sequences may lie in the same text or in another one, and are judged on the
    input, not on what is left.  Words are compared as they are written.  Returns per
    row: ``id_column`` (integer, distinct), ``n_words``, ``n_removed`` and
    ``kept_text`` (the other words, joined by single spaces).  A NULL text has no
    words.  Other columns are ignored.  ``k`` must exceed the anchors' 12 words.

    ``crowded`` and ``hash_bits`` (length of an edge's hash) change the work, not the result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    shared = repeated(docs.mapInArrow(_anchor_rows(k, GRAM_WORDS), PLACES))
    regions = stored(merged_spans(shared.select("doc", *around(F.col("at"), k - GRAM_WORDS, 1))), "shared-regions")
    near = docs.join(small_side(regions, F.size("spans")), "doc")
    pieces = _pieces(near.mapInArrow(_edge_runs(k, GRAM_WORDS, hash_bits), RUNS), crowded)
    paths = pieces.repartition("doc").sortWithinPartitions("doc", "start").mapInArrow(_glue_pieces, PIECES)
    paths = stored(paths.select("doc", "start", "end", "head"), "repeated-paths")
    spans = _confirmed(docs, paths, k).select("doc", "start", (F.col("end") + k - 1).alias("end"))
    removed = stored(merged_spans(spans), "repeated-spans")
    out = docs.join(small_side(removed, F.size("spans")), "doc", "left").select("doc", "text", "spans")
    out = out.mapInArrow(_kept_words, "doc long, n_words long, n_removed long, kept_text string")
    return out.withColumnRenamed("doc", id_column)

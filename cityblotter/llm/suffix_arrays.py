"""Removal of long byte strings that occur more than once, by suffix arrays.

Texts that share an anchor send the bytes around it to the same shard.  A shard
sorts its suffixes by refinement: first by eight bytes, then, only where suffixes
still tie, by the ranks of what follows, doubling the compared length each time.
Neighbours in that order with a long enough common prefix are repeats.

An anchor that stands in very many different surroundings would overload its shard.
Its strings are dealt out by a digest of the whole string instead.

Texts are joined with their anchors, and later with what is to be removed, by
shuffles that carry them compressed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityblotter.llm.repeats import PLACES, anchors, joined_spans, merged_spans, place_rows, repeated
from cityblotter.llm.storage import by_document, unpacked
from cityblotter.operators.storage import stored
from cityblotter.llm.word_hashes import mix, text_slices

GRAM_BYTES = 32
# Different bytes around one anchor that may be sorted together.
SHARD_BYTES = 2_000_000
# Small groups are sorted together up to about this many bytes, and texts hashed in slices
# of that many, so that the arrays stay in the processor's cache.
SORTED_BYTES, HASHED_BYTES = 250_000, 1 << 16
# One in so many texts is looked at to find the anchors with more than that around them.
SAMPLED = 10
# Crowded anchors are known by their hash modulo this number, which bounds the list.
CROWDED_SLOTS = 1 << 20

_LIFT = np.uint64(0x9E3779B97F4A7C15)


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each place, the next eight bytes as a big-endian number (zeros past the end)."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray((len(data),), ">u8", padded, strides=(1,)).astype(np.uint64)


def suffix_ranks(data: np.ndarray, depth: int, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``data`` and each suffix's rank, compared on their first ``depth`` bytes.

    Suffixes with equal prefixes of that length have equal ranks.  ``depth`` is a
    multiple of eight; the end of the data sorts first.  ``room`` says how many bytes of
    each suffix count: one with fewer than ``depth`` is only compared as far as longer
    ones need it, and its rank means nothing.
    """
    n = len(data)
    keys = _eight_bytes(data)
    order = np.argsort(keys)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1  # past the end
    tied = _settle(keys[order], order, np.arange(n), rank)
    known = 8
    while known < depth and len(tied):
        step = min(known, depth - known)
        tied = tied[room[order[tied]] >= known + step]
        own = order[tied]
        # Only suffixes that still tie are sorted again, by the ranks of what follows.
        keys = rank[own] * (n + 1) + rank[np.minimum(own + step, n)] + 1
        places = np.argsort(keys)
        order[tied] = own[places]
        tied = _settle(keys[places], order[tied], tied, rank)
        known += step
    return order, rank[:n]


def _settle(keys: np.ndarray, suffixes: np.ndarray, places: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Give suffixes sorted by ``keys`` the first place of their group; return the places still tied."""
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(keys)))
    rank[suffixes] = np.repeat(places[starts], sizes)
    return places[np.repeat(sizes > 1, sizes)]


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on; ``size`` is eight times a power of two."""
    h = mix(_eight_bytes(data) + np.uint64(1))
    reach = 8
    while reach < size:
        h = h * _LIFT + np.append(h[reach:], np.zeros(min(reach, len(h)), np.uint64))
        reach *= 2
    return mix(h)


def _hashes_of(grams: bytes) -> np.ndarray:
    """The same hashes as ``_gram_hashes`` for grams that stand one after the other."""
    h = mix(np.frombuffer(grams, ">u8").astype(np.uint64) + np.uint64(1)).reshape(-1, GRAM_BYTES // 8)
    while h.shape[1] > 1:
        h = h[:, ::2] * _LIFT + h[:, 1::2]
    return mix(h[:, 0])


def _anchor_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = np.asarray(batch.column("doc"))
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for row, data, offsets in text_slices(batch.column("text"), HASHED_BYTES):
                if len(data) < size:
                    continue
                grams = _gram_hashes(data, GRAM_BYTES)
                fits = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) >= size
                at = anchors(grams, fits, size - GRAM_BYTES + 1)
                owner = np.searchsorted(offsets, at, "right") - 1
                found.append((grams[at], docs[row + owner], at - offsets[owner]))
            yield place_rows(*map(np.concatenate, zip(*found, strict=True)))

    return run


def _owned(places: np.ndarray, order: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and last start of the strings in which each anchor is the smallest.

    So each string belongs to one anchor, the same one in all its copies.  The last
    start lies before the first where an anchor has no string.
    """
    low, high = places - reach, places.copy()
    for side in (-1, 1):
        # Each anchor looks at its neighbours one by one until one is smaller or out of reach.
        own, other = np.arange(len(places)), np.arange(len(places))
        while len(own):
            other = other + side
            inside = (other >= 0) & (other < len(places))
            own, other = own[inside], other[inside]
            near = np.abs(places[other] - places[own]) <= reach
            own, other = own[near], other[near]
            if side < 0:
                smaller = order[other] <= order[own]
                low[own[smaller]] = places[other[smaller]] + 1
            else:
                smaller = order[other] < order[own]
                high[own[smaller]] = places[other[smaller]] - reach - 1
            own, other = own[~smaller], other[~smaller]
    return low, high


def _surroundings(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Text, place and hash of each shared anchor, with the start and bytes of the piece that makes up its strings."""
    texts, places = list(unpacked(batch.column("data"))), batch.column("places").to_pylist()
    hashes = _hashes_of(b"".join(data[at : at + GRAM_BYTES] for data, own in zip(texts, places, strict=True) for at in own))
    # Texts are set so far apart that their anchors are out of each other's reach.
    text = np.repeat(np.arange(len(texts)), [len(own) for own in places])
    shift = text << 40
    at = np.array([at for own in places for at in own], np.int64)
    low, high = _owned(at + shift, hashes, size - GRAM_BYTES)
    low, high = np.maximum(low - shift, 0), high - shift
    some = low <= high
    docs = np.asarray(batch.column("doc"))[text]
    for i, doc, *place in zip(*(x[some].tolist() for x in (text, docs, at, hashes, low, high)), strict=True):
        piece = texts[i][place[2] : place[3] + size]
        if len(piece) >= size:
            yield doc, *place[:3], piece


def _piece_sizes(size: int):
    """The length of each distinct piece, by its anchor's hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(gram, piece) for _, _, gram, _, piece in _surroundings(batch, size)}
            yield pa.record_batch({
                "gram": np.array([gram for gram, _ in found], np.uint64).view(np.int64),
                "piece": pa.array([blake2b(piece, digest_size=16).digest() for _, piece in found], pa.binary()),
                "length": np.array([len(piece) for _, piece in found], np.int64),
            })

    return run


def _pieces(size: int, crowded: Broadcast):
    """The bytes around each shared anchor that make up its strings.

    Strings of crowded anchors come one by one, by a digest instead of the bytes: their
    key is the digest and ``piece`` is empty.

    Pieces that a batch holds twice are known to be repeated: the runs that they cover
    are dealt out evenly without the bytes (``piece`` is NULL), and the bytes go on
    once, without a place (``doc`` is NULL).
    """

    def keyed(batch: pa.RecordBatch) -> Iterator[tuple[bytes, bytes, int, int, int]]:
        for doc, at, gram_hash, low, piece in _surroundings(batch, size):
            if gram_hash % CROWDED_SLOTS not in crowded.value:
                yield piece[at - low : at - low + GRAM_BYTES], piece, doc, low, low + len(piece)
                continue
            for i in range(len(piece) - size + 1):
                yield blake2b(piece[i : i + size], digest_size=16).digest(), b"", doc, low + i, low + i + size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first: dict[tuple[bytes, bytes], tuple[int | None, int, int]] = {}
            known: list[tuple[int, int, int]] = []
            for gram, piece, doc, start, end in keyed(batch):
                if (gram, piece) not in first:
                    first[gram, piece] = doc, start, end
                    continue
                before = first[gram, piece]
                if before[0] is not None:
                    known.append(before)
                    first[gram, piece] = None, 0, 0
                known.append((doc, start, end))
            rows = [(gram, *place, piece) for (gram, piece), place in first.items()]
            if known:
                spans = np.array(known, np.int64)
                spans = joined_spans(*spans[np.lexsort((spans[:, 1], spans[:, 0]))].T)
                runs = zip(*(x.tolist() for x in spans), strict=True)
                rows += [(hash(place).to_bytes(8, "big", signed=True), *place, None) for place in runs]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            types = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["gram", "doc", "start", "end", "piece"])

    return run


def repeated_runs(pieces: list[bytes], counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes covered by strings of ``size`` bytes that occur more than once in distinct pieces.

    ``counts`` says how often each piece occurs.  Returns the piece, start and end
    of every run.
    """
    data = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    lengths = np.array([len(p) for p in pieces])
    strings = lengths - size + 1
    owner = np.repeat(np.arange(len(pieces)), strings)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    room = np.repeat(np.cumsum(lengths + 1), lengths + 1) - 1 - np.arange(len(data))
    ranks = suffix_ranks(data, size, room)[1][np.repeat(np.cumsum(lengths + 1) - lengths - 1, strings) + at]
    again = np.bincount(ranks, weights=counts[owner], minlength=len(data))[ranks] > 1
    owner, at = owner[again], at[again]
    if not len(at):
        return owner, at, at
    new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + 1)))
    return owner[new], at[new], at[np.append(new[1:] - 1, len(at) - 1)] + size


def _search_shards(size: int):
    """Repeated runs of the pieces of whole grams, about ``SORTED_BYTES`` of distinct ones at a time.

    A string's gram depends on its content, so it can only occur in pieces of one
    gram.  Where all of these are equal, there is nothing to sort.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Where each distinct piece stands, until it is seen again; copies are reported at once.
        shard: list[tuple[bytes, tuple[int, int, int] | None]] = []
        group: dict[bytes, tuple[int, int, int] | None] = {}
        found: list[tuple[int, int, int]] = []
        held, last = 0, None

        def end_group() -> None:
            nonlocal held
            if len(group) > 1:
                shard.extend(group.items())
                held += sum(map(len, group))
            group.clear()

        def flush() -> pa.RecordBatch:
            nonlocal held
            if shard:
                counts = np.array([1 if place else 2 for _, place in shard])
                for i, start, end in zip(*(x.tolist() for x in repeated_runs([p for p, _ in shard], counts, size)), strict=True):
                    if place := shard[i][1]:
                        found.append((place[0], place[1] + start, place[1] + end))
            columns = np.array(found, np.int64).reshape(-1, 3)
            shard.clear()
            found.clear()
            held = 0
            return pa.record_batch({"doc": columns[:, 0], "start": columns[:, 1], "end": columns[:, 2]})

        for batch in batches:
            known = batch.column("piece").is_null()
            yield batch.filter(known).select(["doc", "start", "end"])
            for gram, doc, start, end, piece in zip(*(c.to_pylist() for c in batch.filter(pc.invert(known)).columns), strict=True):
                if gram != last:
                    end_group()
                    last = gram
                    if held > SORTED_BYTES:
                        yield flush()
                place = None if doc is None else (doc, start, end)
                if piece not in group:
                    group[piece] = place
                    continue
                if before := group[piece]:
                    found.append(before)
                    group[piece] = None
                if place:
                    found.append(place)
            if len(found) > 100_000:
                yield flush()
        end_group()
        yield flush()

    return run


def _kept_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes, removed, runs = [], [], [], []
        for data, spans in zip(unpacked(batch.column("data")), batch.column("spans").to_pylist(), strict=True):
            at, parts = 0, []
            for span in spans or ():
                parts.append(data[at : span["start"]])
                at = span["end"]
            parts.append(data[at:])
            kept.append(b"".join(parts))
            sizes.append(len(data))
            removed.append(len(data) - len(kept[-1]))
            runs.append(len(spans or ()))
        yield pa.record_batch({
            "doc": batch.column("doc"), "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary()),
        })


def _crowded_anchors(docs: DataFrame, places: DataFrame, size: int, shard_bytes: int) -> set[int]:
    """Slots of anchors with more than about ``shard_bytes`` of different bytes around them.

    They are estimated from a sample of the texts and all texts with very many
    anchors.  The choice only decides how strings are compared, not which are found,
    so an anchor that shares the slot of a crowded one does no harm.
    """
    sampled = F.pmod(F.xxhash64("doc"), F.lit(SAMPLED)) == 0
    many = shard_bytes // size
    sample = by_document(
        docs.where(sampled | (F.octet_length("text") > many)), places.where(sampled | (F.size("places") > many))
    )
    sizes = sample.mapInArrow(_piece_sizes(size), "gram long, piece binary, length long").distinct()
    crowded = sizes.groupBy("gram").agg(F.sum("length").alias("bytes")).where(F.col("bytes") * SAMPLED > shard_bytes)
    # The slot of the unsigned hash, which the signed one has, too.
    return {r.slot for r in crowded.select(F.pmod("gram", F.lit(CROWDED_SLOTS)).alias("slot")).distinct().collect()}


def without_repeated_bytes(
    docs: DataFrame, size: int = 200, id_column: str = "doc_id", text_column: str = "text", shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a string of ``size`` bytes that also starts anywhere else.

    Texts are compared in their UTF-8 form; strings never cross texts, may lie in the
    same one, and are judged on the input, not on what is left.  Returns per row:
    ``id_column`` (integer, distinct), ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept`` (binary, since a cut may split a character).
    A NULL text is an empty one.  Other columns are ignored.  ``size`` is a multiple
    of eight above the anchors' 32 bytes.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    shared = repeated(docs.mapInArrow(_anchor_rows(size), PLACES))
    places = stored(shared.groupBy("doc").agg(F.array_sort(F.collect_list("at")).alias("places")), "shared-anchors")
    crowded = docs.sparkSession.sparkContext.broadcast(_crowded_anchors(docs, places, size, shard_bytes))
    around = by_document(docs, places)
    pieces = around.mapInArrow(_pieces(size, crowded), "gram binary, doc long, start long, end long, piece binary")
    pieces = pieces.repartition("gram").sortWithinPartitions("gram")
    removed = merged_spans(pieces.mapInArrow(_search_shards(size), "doc long, start long, end long"))
    out = by_document(docs, removed, "left").select("doc", "data", "spans")
    out = out.mapInArrow(_kept_bytes, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("doc", id_column)

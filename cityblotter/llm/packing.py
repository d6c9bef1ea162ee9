"""Packing tokenized documents into training sequences of a fixed length.

Documents are cut only when they are longer than a sequence.  The pieces are
placed best-fit decreasing: longest first, each into the fullest sequence that
still has room.  A segment tree over the remaining capacities finds that sequence
in logarithmic time.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityblotter.operators.storage import stored

VOCABULARY = "byte_bpe_50k.tiktoken"
# Pieces packed together by one task.  Each group leaves a few part-filled
# sequences, so larger groups only save a fraction of a thousandth.
GROUP_PIECES = 50_000

# How the vocabulary splits a text before merging bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
# The look-ahead matters only where white space characters follow each other, and
# without it splitting is twice as fast.
_SPLIT_RUNS, _SPLIT_SINGLE = _SPLIT + r"|\s+(?!\S)|\s+", _SPLIT + r"|\s+"
_SPACE_RUN = re.compile(r"\s\s")


@cache
def _encodings(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    make = lambda pattern: tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return make(_SPLIT_RUNS), make(_SPLIT_SINGLE)


def encode(text: str, path: str) -> list[int]:
    """Token ids of a text; special tokens' names are ordinary text."""
    runs, single = _encodings(path)
    return (runs if _SPACE_RUN.search(text) else single).encode_ordinary(text)


def token_pieces(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_ids: bool = False,
    label_column: str | None = None,
) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity`` tokens.

    ``end_id`` closes every document; a NULL text is an empty one, so it has one
    token.  Returns ``id_column``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length``, ``ids_crc32`` (over little-endian unsigned 32-bit ids) and, if
    asked for, ``ids`` and the document's ``label_column`` (text).  All pieces of a cut document are full but the first.

    ``tokenizer_dir`` holds the vocabulary file on every executor and defaults to
    the environment variable TOKENIZER_DIR there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
        for batch in batches:
            docs_of, pieces, starts, lengths, sums, ids, rows = [], [], [], [], [], [], []
            for row, (doc, text) in enumerate(zip(batch.column("doc").to_pylist(), batch.column("text"), strict=True)):
                tokens = np.array([*encode(text.as_py() or "", path), end_id], "<u4")
                cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    docs_of.append(doc)
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(tokens[start:end].tobytes()))
                    if with_ids:
                        ids.append(tokens[start:end].astype(np.int32))
            columns = [
                pa.array(docs_of, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                pa.array(lengths, pa.int64()), pa.array(sums, pa.int64()),
            ]
            names = ["doc", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            if label_column:
                columns.append(batch.column("label").take(pa.array(rows, pa.int64())))
                names.append("label")
            yield pa.record_batch(columns, names)

    schema = "doc long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids + ", label string" * bool(label_column)
    label = [F.col(label_column).alias("label")] if label_column else []
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"), *label)
    pieces = texts.mapInArrow(run, schema).withColumnRenamed("doc", id_column)
    return pieces.withColumnRenamed("label", label_column) if label_column else pieces


class _OpenSequences:
    """Open sequences by remaining capacity, under a segment tree of which capacities occur."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.filled[node] = bool(self.sequences[room])
        while node > 1:
            node //= 2
            state = self.filled[2 * node] or self.filled[2 * node + 1]
            if self.filled[node] == state:
                break
            self.filled[node] = state

    def add(self, room: int, sequence: int) -> None:
        self.sequences[room].append(sequence)
        if len(self.sequences[room]) == 1:
            self._mark(room)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(room, sequence)`` with the least room of at least ``length``."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child: go on with what follows its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        sequence = self.sequences[room].pop()
        if not self.sequences[room]:
            self._mark(room)
        return room, sequence


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, count = _OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room, at = opened.take_tightest(length) or (capacity, count)
        count += at == count
        sequence[i], offset[i] = at, capacity - room
        if room > length:
            opened.add(room - length, at)
    return sequence, offset


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, group_pieces: int = GROUP_PIECES, label_column: str | None = None
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces with a ``length`` of 1 to ``capacity``.

    Pieces are dealt at random into groups of about ``group_pieces``, each packed by
    one task.  Every sequence is filled without gaps from offset 0.  An empty table
    gives an empty one; all columns of ``pieces`` are kept.  Pieces that differ in
    ``label_column`` never share a sequence.
    """
    pieces = stored(pieces, "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    key = [c for c in pieces.columns if c != "ids"]

    def run(table: pa.Table) -> pa.Table:
        lengths = np.asarray(table.column("length").combine_chunks())
        labels = np.array(table.column(label_column).to_pylist() if label_column else [None] * len(lengths), object)
        sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
        for label in dict.fromkeys(labels):
            own = np.flatnonzero(labels == label)
            sequence[own], offset[own] = best_fit_decreasing(lengths[own], capacity)
            sequence[own] += used
            used = sequence[own].max() + 1
        sequence += table.column("pack_group")[0].as_py() << 32
        table = table.drop_columns(["pack_group"])
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    kept = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(*key), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInArrow(run, f"{kept}, sequence_id long, offset long")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))

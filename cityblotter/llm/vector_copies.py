"""Near copies among embedding vectors, by counting collisions of projections.

Projected on a random direction, similar vectors land close to each other.  One
projection says little, but similar pairs fall into each other's window in nearly
all of many projections, and others do not.  A few coarse projections deal the
vectors to cells; in a cell, the collisions of each pair are counted over finer
windows, and pairs with enough of them are verified by their cosine.

A crowded cell is split into blocks.  Each pair of blocks is one piece of work, so
every pair of vectors still meets, but no task holds the whole cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityblotter.operators.components import connected_components
from cityblotter.llm.storage import small_side
from cityblotter.operators.storage import stored
from cityblotter.llm.word_hashes import mix

# A pair at a cosine of 0.98 shares a cell in at least one of the tables with a
# probability of 0.99; closer pairs do so more often.
TABLES = 14
CELL_PROJECTIONS = 12
CELL_WIDTH = 1.6
# Such a pair's projections differ by 0.2 on average (standard deviation).  It has at
# least 19 of 24 collisions in windows of twice that with a probability of 0.999.
COUNTED_PROJECTIONS = 24
WINDOW = 2.0
MIN_COLLISIONS = 19
# Pairs looked at together, which bounds memory.
PAIR_BLOCK = 1_000_000
# Vectors of a block; a cell with more is split.
BLOCK_VECTORS = 10_000


def _directions(dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    cells = random.standard_normal((dimensions, TABLES * CELL_PROJECTIONS))
    return cells, random.uniform(0, CELL_WIDTH, TABLES * CELL_PROJECTIONS), random.standard_normal((dimensions, COUNTED_PROJECTIONS))


def _unit(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # squares of very large or small values stay finite
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors with their cells in all tables."""
    for batch in batches:
        sizes = np.asarray(batch.column("vector").value_lengths())
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            directions, shift, _ = _directions(int(size))
            places = np.floor((_unit(rows.column("vector")) @ directions + shift) / CELL_WIDTH).astype(np.int64).view(np.uint64)
            cells = np.repeat((rows.column("label_hash").to_numpy().view(np.uint64) ^ np.uint64(size))[:, None], TABLES, axis=1)
            for i in range(CELL_PROJECTIONS):
                cells = mix(cells * np.uint64(31) + places[:, i::CELL_PROJECTIONS])
            cells = (cells + np.arange(TABLES, dtype=np.uint64)).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, cells.size + 1, TABLES, dtype=np.int32), pa.array(cells.ravel()))
            yield pa.record_batch({
                "node": rows.column("node"), "copies": rows.column("copies"), "cells": lists, "vector": rows.column("vector"),
            })


def _dealt(placed: DataFrame, block_vectors: int) -> DataFrame:
    """One row per vector, table and piece of work (``cell``).

    In a piece made of two blocks, only pairs across them count; ``block`` tells them
    apart.  It is -1 where all pairs count.
    """
    met = placed.select(F.posexplode("cells").alias("table", "cell"), "*")
    crowded = met.groupBy("cell").count().where(F.col("count") > block_vectors)
    crowded = stored(crowded.select("cell", F.ceil(F.col("count") / block_vectors).cast("int").alias("blocks")), "crowded-cells")
    if crowded.isEmpty():
        return met.withColumn("block", F.lit(-1))
    met = met.join(small_side(crowded), "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    met = met.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    work = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    across = F.when(F.col("own") != F.col("other"), F.col("own")).otherwise(-1)
    return met.select("table", work.alias("cell"), *placed.columns, across.alias("block"))


def _pair_blocks(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places in the same group, in blocks of bounded size."""
    rest = np.repeat(starts + sizes, sizes) - np.arange(sizes.sum()) - 1  # partners behind each place
    place, done = 0, np.append(0, np.cumsum(rest))
    while place < len(rest):
        end = max(place + 1, int(np.searchsorted(done, done[place] + PAIR_BLOCK, "right")) - 1)
        count = rest[place:end]
        first = np.repeat(np.arange(place, end), count)
        yield first, first + 1 + np.arange(len(first)) - np.repeat(done[place:end] - done[place], count)
        place = end


def _links(min_cosine: float):
    """Per vector and cell: how many others it links with, and one of them per local component."""

    def search(rows: pa.Table) -> pa.RecordBatch:
        table = rows.column("table").to_numpy()
        cell, node, copies, block = (rows.column(c).to_numpy() for c in ("cell", "node", "copies", "block"))
        cells = rows.column("cells").combine_chunks().flatten().to_numpy().reshape(-1, TABLES)
        unit = _unit(rows.column("vector").combine_chunks())
        finer = unit @ _directions(unit.shape[1])[2]
        window = WINDOW * np.sqrt(2 - 2 * min_cosine)
        starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        links, label = np.zeros(len(node), np.int64), np.arange(len(node))
        for a, b in _pair_blocks(starts, np.diff(np.append(starts, len(cell)))):
            meet = (block[a] < 0) | (block[a] != block[b])
            a, b = a[meet], b[meet]
            collisions = np.zeros(len(a), np.int8)
            for i in range(COUNTED_PROJECTIONS):
                collisions += np.abs(finer[a, i] - finer[b, i]) <= window
            near = collisions >= MIN_COLLISIONS
            a, b = a[near], b[near]
            # A pair that also meets in an earlier table is counted there.
            near = np.argmax(cells[a] == cells[b], axis=1) == table[a]
            a, b = a[near], b[near]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine
            a, b = a[near], b[near]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            while np.any(label[a] != label[b]):
                low = np.minimum(label[a], label[b])
                np.minimum.at(label, label[a], low)
                np.minimum.at(label, label[b], low)
                label = label[label]
        found = links > 0
        return pa.record_batch({"node": node[found], "other": node[label[found]], "links": links[found]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held is not None else rows
            cell = held.column("cell").to_numpy()
            last = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            if last:
                yield from by_size(held.slice(0, last))
                held = held.slice(last)
        if held is not None and held.num_rows:
            yield from by_size(held)

    def by_size(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        sizes = np.asarray(rows.column("vector").combine_chunks().value_lengths())
        for size in np.unique(sizes):
            yield search(rows.filter(pa.array(sizes == size)))

    return run


def vector_components(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    min_cosine: float = 0.98,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``.

    Returns per row: ``id_column`` (integer, distinct), ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable, its own included) and
    ``kept`` (whether that is its own id).  Vectors that are NULL, empty, zero or
    hold NULL, NaN or infinite components, and those without a label, link with
    nothing.  Equal vectors are compared once; other columns are ignored.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    usable_rows = rows.where(usable)
    classes = stored(
        usable_rows.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vector-classes"
    )
    placed = classes.select(F.xxhash64("label").alias("label_hash"), "node", "copies", "vector").mapInArrow(
        _cells, f"node long, copies long, cells array<long>, vector {dict(rows.dtypes)['vector']}"
    )
    dealt = _dealt(stored(placed, "vector-cells"), block_vectors)
    found = dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(_links(min_cosine), "node long, other long, links long")
    found = stored(found, "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found, "node", "other")
    facts = classes.join(links, "node", "left").join(roots, "node", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("root")
    )
    linked = usable_rows.join(facts, ["label", "vector"]).select("id", "n_links", F.col("root").alias("component_id"))
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    out = linked.unionByName(alone).withColumn("kept", F.col("id") == F.col("component_id"))
    return out.withColumnRenamed("id", id_column)

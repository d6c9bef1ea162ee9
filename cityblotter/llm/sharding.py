"""Dealing documents to shards of equal size on a consistent-hash ring.

Every shard stands at many places of a ring.  A document belongs to the first shard
clockwise from the hash of its text, so copies of a text stay together.  Shards take
a limited number of documents; what a full shard can't take goes on clockwise to the
next one with room.  When documents or shards are added, most documents stay where
they are.

Only counts per place of the ring are looked at as a whole.  Documents are numbered
along the ring, and each shard receives ranges of these numbers.
"""

from __future__ import annotations

import hashlib
import json
from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityblotter.operators.storage import stored

VIRTUAL_NODES = 64
# Places of the ring per virtual node, a power of two.
PLACES_PER_NODE = 8

# In the numbers that Spark gives to rows, a partition's rows are counted in the lower bits.
_ROW_BITS = 33


def ring(shards: int, virtual_nodes: int, places: int) -> list[tuple[int, int]]:
    """``(place, shard)`` of all virtual nodes, in clockwise order.  A shard's nodes don't depend on the other shards."""
    place = lambda name: int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], "big") % places
    return sorted((place(f"{shard}:{i}"), shard) for shard in range(shards) for i in range(virtual_nodes))


def allotted(counts: list[int], nodes: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int]]:
    """Ranges ``(first, end, shard, slot)`` of documents numbered along the ring.

    ``counts`` has the documents of each place, ``room`` what each shard can take (in
    total no less than there are documents).  ``slot`` is the first document's number
    in its shard.  A shard first takes the documents that belong to it.
    """
    out, room, used = [], list(room), [0] * len(room)

    def take(first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard])
        if taken:
            out.append((first, first + taken, shard, used[shard]))
            room[shard] -= taken
            used[shard] += taken
        return first + taken

    left: list[list[tuple[int, int]]] = [[] for _ in nodes]
    place = number = 0
    for node, (last_place, shard) in enumerate([*nodes, (len(counts) - 1, nodes[0][1])]):
        first = number
        while place <= last_place:
            number += counts[place]
            place += 1
        rest = take(first, number, shard)
        if rest < number:
            left[node % len(nodes)].append((rest, number))
    moving: deque[tuple[int, int]] = deque()
    for lap in range(2):
        for node, (_, shard) in enumerate(nodes):
            if lap == 0:
                moving.extend(left[node])
            while moving and room[shard]:
                first, end = moving.popleft()
                first = take(first, end, shard)
                if first < end:
                    moving.appendleft((first, end))
    return sorted(out)


def _capacities(documents: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [-int(-documents * (1 + slack) // shards)] * shards
    return [documents // shards + (shard < documents % shards) for shard in range(shards)]


def with_shards(
    docs: DataFrame,
    shards: int = 16,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The shard of every document and its ``slot`` there (gapless from 0).

    No shard holds more than ``1 + slack`` times the average, rounded up; without
    slack, the numbers of documents differ by at most one.  More slack moves fewer
    documents when shards are added.

    Returns ``id_column``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot``.  A NULL text counts as empty; rows with equal ids are rows of
    their own; an empty table gives an empty one; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    places = 1 << (PLACES_PER_NODE * shards * virtual_nodes - 1).bit_length()
    bits = places.bit_length() - 1
    keys = docs.select(
        F.col(id_column), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("position"),
    )
    # Ranges also cut through a text with very many copies, so no task sorts them all.
    keys = stored(keys, "shard-keys").repartitionByRange("position", id_column).sortWithinPartitions("position", id_column)
    row = F.monotonically_increasing_id()
    place = F.shiftright("position", 64 - bits) + places // 2
    keys = stored(keys.select("*", place.cast("int").alias("place"), row.alias("row")), "shard-order")
    keys = keys.withColumns({"part": F.shiftright("row", _ROW_BITS), "at": F.col("row").bitwiseAND((1 << _ROW_BITS) - 1)})

    # One row per place, and one more where a partition ends within a place.
    cells = sorted((r.part, r.place, r.n) for r in keys.groupBy("part", "place").agg(F.count("*").alias("n")).collect())
    counts = [0] * places
    for _, at, n in cells:
        counts[at] += n
    ranges = allotted(counts, ring(shards, virtual_nodes, places), _capacities(sum(counts), shards, slack))

    rows, number, part_start, current, part = [], 0, 0, 0, None
    for own_part, at, n in cells:
        if own_part != part:
            part, part_start = own_part, number
        while number < (end := min(number + n, ranges[current][1])):
            first, last, shard, slot = ranges[current]
            rows.append((part, at, number - part_start, end - part_start, shard, slot + number - first))
            n -= end - number
            number = end
            current += number == last
            if not n:
                break
    names = ("part", "place", "first", "end", "shard", "first_slot")
    table = F.from_json(F.lit(json.dumps(rows_as(names, rows))), "array<struct<part long, place int, first long, end long, shard int, first_slot long>>")
    shares = docs.sparkSession.range(1).select(F.inline(table))
    here = (F.col("at") >= F.col("first")) & (F.col("at") < F.col("end"))
    dealt = keys.join(F.broadcast(shares), ["part", "place"]).where(here)
    return dealt.select(id_column, "size", "text_crc32", "shard", (F.col("first_slot") + F.col("at") - F.col("first")).alias("slot"))


def rows_as(names: tuple[str, ...], rows: list[tuple]) -> list[dict]:
    return [dict(zip(names, row, strict=True)) for row in rows]

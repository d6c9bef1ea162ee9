"""Shards on the ring: equal numbers, gapless slots, copies together and few moves."""

import zlib
from collections import Counter

from cityblotter.llm.sharding import allotted, with_shards


def _documents(spark, texts):
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(5)


def _slots_are_gapless(rows):
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    return all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_hold_equal_numbers_though_a_third_of_the_rows_are_copies(spark):
    texts = [f"text é {i // 2}" for i in range(2000)] + ["the same"] * 1000 + [None, ""]
    rows = with_shards(_documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = Counter(r.shard for r in rows)
    assert sizes.keys() == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert _slots_are_gapless(rows)
    data = [(t or "").encode() for t in texts]
    assert all((r.size, r.text_crc32) == (len(data[r.doc_id]) + 1, zlib.crc32(data[r.doc_id])) for r in rows)
    # Smaller groups of copies stay together unless a shard fills up between them.
    shard = {r.doc_id: r.shard for r in rows}
    assert sum(shard[i] != shard[i + 1] for i in range(0, 2000, 2)) < 20


def test_few_documents_move_when_a_shard_is_added(spark):
    docs = _documents(spark, [f"text {i}" for i in range(4000)])
    before = {r.doc_id: r.shard for r in with_shards(docs, shards=10, slack=0.25).collect()}
    after = {r.doc_id: r.shard for r in with_shards(docs, shards=11, slack=0.25).collect()}
    assert max(Counter(after.values()).values()) <= 4000 * 1.25 / 11 + 1
    moved = sum(before[i] != after[i] for i in before)
    assert moved < 0.25 * len(before)  # dealing anew would move ten of eleven


def test_few_and_no_documents(spark):
    assert with_shards(_documents(spark, ["a"]).limit(0)).count() == 0
    few = with_shards(_documents(spark, ["a", "a", "b"])).collect()
    assert sorted(r.shard for r in few) == [0, 1, 2] and {r.slot for r in few} == {0}


def test_full_shards_pass_documents_on_clockwise():
    # Shard 0 stands at places 1 and 5, shard 1 at place 3.  Six documents belong to shard 0, one to shard 1.
    ranges = allotted([0, 4, 1, 0, 2, 0, 0, 0], [(1, 0), (3, 1), (5, 0)], [4, 3])
    assert ranges == [(0, 4, 0, 0), (4, 5, 1, 0), (5, 7, 1, 1)]

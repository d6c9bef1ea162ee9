"""Self-join of texts on the Jaccard similarity of their word shingles.

Finding all pairs with at least a given overlap is a T-occurrence problem: over
the inverted lists of a text's shingles, find the texts that occur on at least T
of them.  The join runs in three steps, none of which emits all pairs of a group:

1. Shingles are ordered from rare to frequent by a corpus-wide count sketch.  Two
   texts that reach the threshold must share one of their rarest shingles (prefix
   filter), so only those are shuffled.
2. Texts that meet on a shingle and whose 64-bit set sketches agree form
   families.  A family's texts are sent once to its blocks.
3. In a block, DivideSkip solves the T-occurrence problem exactly: short lists are
   merged, long ones only probed by binary search for the texts still in the race.
   Texts of a split family that are not linked yet then meet in pairs of blocks.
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
from cityblotter.llm.word_hashes import mix, shingle_sets

SKETCH_BITS = 20
SKETCH_PARTS = 16
# Sketch bits in which two sets above a similarity of 0.8 may differ.  The
# expected number is at most 6.4 of 64, with a deviation of 2.4.
SKETCH_DIFFERENCE = 24
# Shingles per block of a family.  A task holds two blocks at most, some 200 MB.
BLOCK_SHINGLES = 2_000_000
HUBS = 16


def shared_needed(n: np.ndarray | int, m: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Smallest overlap of sets of sizes n and m with 100 * overlap >= percent * union."""
    return -(-percent * (n + m) // (100 + percent))


def set_identity(shingles: np.ndarray) -> int:
    """A 63-bit hash of a sorted set of hashes; equal sets have equal identities."""
    place = np.arange(1, len(shingles) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return int(mix(np.array([np.sum(mix(shingles ^ place), dtype=np.uint64)]))[0] >> np.uint64(1))


_BINS = (np.arange(64, dtype=np.uint64) << np.uint64(58))
_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)


def set_sketch(shingles: np.ndarray) -> int:
    """64 bits, one from the smallest hash in each 64th of the hash range."""
    at = np.searchsorted(shingles, _BINS)
    ends = np.append(at[1:], len(shingles))
    bits = (at < ends) & ((shingles[np.minimum(at, len(shingles) - 1)] & np.uint64(1)) == 1)
    return int(np.bitwise_or.reduce(_BIT[bits], initial=np.uint64(0)).view(np.int64))


def _describe(id_column: str, text_column: str, size: int):
    """Per text: its set's size and identity; per task: how often each hash bucket occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            sizes, identities = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for row, shingles in shingle_sets(batch.column(text_column), size):
                if len(shingles):
                    sizes[row], identities[row] = len(shingles), set_identity(shingles)
                    np.add.at(counts, (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), 1)
            yield pa.record_batch({
                id_column: batch.column(id_column), "n_shingles": sizes, "identity": identities,
                "part": pa.nulls(batch.num_rows, pa.int32()), "counts": pa.nulls(batch.num_rows, pa.binary()),
            })
        parts = np.split(np.minimum(counts, 255).astype(np.uint8), SKETCH_PARTS)
        yield pa.record_batch({
            id_column: pa.nulls(SKETCH_PARTS, pa.int64()), "n_shingles": pa.nulls(SKETCH_PARTS, pa.int64()),
            "identity": pa.nulls(SKETCH_PARTS, pa.int64()), "part": pa.array(range(SKETCH_PARTS), pa.int32()),
            "counts": pa.array([p.tobytes() for p in parts], pa.binary()),
        })

    return run


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the count vectors of each part that this task has."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
            own = sums.setdefault(part, np.zeros((1 << SKETCH_BITS) // SKETCH_PARTS, np.int64))
            own += np.frombuffer(counts.as_buffer(), np.uint8)
    for part, total in sums.items():
        # Eight steps per doubling are enough to tell rare from frequent.
        level = np.minimum(8 * np.log2(total + 1), 255).astype(np.uint8)
        yield pa.record_batch({"part": pa.array([part], pa.int32()), "level": pa.array([level.tobytes()], pa.binary())})


def _rarest(text_column: str, size: int, percent: int, levels):
    """Rows for the rarest shingles of each text, enough for the prefix filter.

    Texts with equal sets are described once per task, so a large group of copies
    adds few rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = np.frombuffer(levels.value, np.uint8)
        seen: set[int] = set()
        for batch in batches:
            tokens, owners, n, sketches, counts = [], [], [], [], []
            for _, s in shingle_sets(batch.column(text_column), size):
                if not len(s) or (identity := set_identity(s)) in seen:
                    continue
                seen.add(identity)
                take = len(s) - -(-percent * len(s) // 100) + 1
                rank = level[(s >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                # Ties are broken by the hash, so the order is the same in every text.
                order = (rank.astype(np.uint64) << np.uint64(56)) | (mix(s) >> np.uint64(8))
                tokens.append(s[np.argpartition(order, take - 1)[:take]] if take < len(s) else s)
                owners.append(identity)
                n.append(len(s))
                sketches.append(set_sketch(s))
                counts.append(take)
            if tokens:
                yield pa.record_batch({
                    "token": np.concatenate(tokens).view(np.int64),
                    "identity": np.repeat(np.array(owners, np.int64), counts),
                    "n": np.repeat(np.array(n, np.int32), counts),
                    "sketch": np.repeat(np.array(sketches, np.int64), counts),
                })

    return run


def _meetings(percent: int):
    """Edges between texts that meet on a shingle and look alike; rows arrive sorted by shingle.

    The first few texts of a list are compared with all others.  After that, texts
    in the component that emerged as the largest need no comparison of their own:
    every text outside it is compared with all.  So a long list of look-alikes
    costs a few passes, not all pairs, and no meeting is missed.
    """

    def edges(ids: np.ndarray, n: np.ndarray, sketch: np.ndarray) -> Iterator[tuple[int, int]]:
        label = np.arange(len(ids))
        main = 0
        for i in range(len(ids)):
            if i == 8:
                main = int(np.bincount(label).argmax())
            if i >= 8 and label[i] == label[main]:
                continue
            fits = (np.bitwise_count((sketch ^ sketch[i]).view(np.uint64)) <= SKETCH_DIFFERENCE) & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i]))
            fits = np.flatnonzero(fits)
            touched, first = np.unique(label[fits], return_index=True)
            for j in fits[first[touched != label[i]]]:
                yield int(ids[i]), int(ids[j])
            if len(touched) > 1:
                label[np.isin(label, touched)] = touched[0]

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        held: list[np.ndarray] | None = None
        for batch in batches:
            now = [np.asarray(batch.column(c)) for c in ("token", "identity", "n", "sketch")]
            if held is not None:
                now = [np.concatenate(x) for x in zip(held, now, strict=True)]
            last = int(np.searchsorted(now[0], now[0][-1]))
            held = [x[last:] for x in now]
            if last:
                yield tuple(x[:last] for x in now)
        if held is not None:
            yield tuple(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, ids, n, sketch in lists(b for b in batches if b.num_rows):
            starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
            ends = np.append(starts[1:], len(tokens))
            found = set()
            for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
                found.update(edges(ids[s:e], n[s:e], sketch[s:e]))
            if found:
                a, b = zip(*found, strict=True)
                yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def occurrence_search(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component label of each set under "linked at ``percent`` or more", by DivideSkip.

    ``sets`` are sorted arrays of distinct hashes.  For each set, in order of size,
    the larger sets on at least T of its inverted lists are found: the longest
    lists are set aside, the rest merged, and sets that occur often enough there
    are looked up in the long lists by binary search.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    owners = np.repeat(np.arange(len(order)), sizes)
    _, token = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    key = np.sort(token * len(order) + owners)  # the inverted lists, one after the other
    list_starts = np.searchsorted(key, np.arange(token.max() + 2) * len(order))
    own_starts = np.append(0, np.cumsum(sizes))
    label = np.arange(len(order))
    for i in range(len(order) - 1):
        lists = token[own_starts[i] : own_starts[i + 1]]
        needed = int(shared_needed(sizes[i], sizes[i], percent))
        low = np.searchsorted(key, lists * len(order) + i, "right")  # larger sets only
        lengths = list_starts[lists + 1] - low
        if np.count_nonzero(lengths) < needed:
            continue
        longest = int(lengths.max())
        aside = min(needed - 1, int(needed / (0.01 * np.log2(longest + 1) + 1)))
        by_length = np.argsort(lengths)
        short, long = by_length[: len(lists) - aside], by_length[len(lists) - aside :]
        total = int(lengths[short].sum())
        if not total:
            continue
        at = np.repeat(low[short] - np.append(0, np.cumsum(lengths[short])[:-1]), lengths[short]) + np.arange(total)
        seen = np.bincount(key[at] % len(order), minlength=len(order))
        candidates = np.flatnonzero(seen >= max(1, needed - aside))
        candidates = candidates[label[candidates] != label[i]]
        if not len(candidates):
            continue
        probes = (lists[long][None, :] * len(order) + candidates[:, None]).ravel()
        place = np.minimum(np.searchsorted(key, probes), len(key) - 1)
        shared = seen[candidates] + (key[place] == probes).reshape(len(candidates), -1).sum(1)
        for j in candidates[shared >= shared_needed(sizes[i], sizes[candidates], percent)]:
            if label[j] != label[i]:
                label[label == max(label[i], label[j])] = min(label[i], label[j])
    out = np.empty(len(order), np.int64)
    out[order] = order[label]
    return out


def _search_block(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        sets = [s for _, s in shingle_sets(table.column("text"), size)]
        ids = np.asarray(table.column("identity").combine_chunks())
        roots = ids[occurrence_search(sets, percent)]
        return pa.table({"a": ids[roots != ids], "b": roots[roots != ids]})

    return run


def _block_pairs(members: DataFrame, roots: DataFrame, block_shingles: int) -> DataFrame:
    """The block of each text (``own``) and the blocks it has to be compared with (``others``).

    Texts of a family's largest component are linked already, so their blocks meet only
    those of the other texts.  Each pair of blocks is one piece of work: every
    remaining pair of texts meets, and no task holds more than two blocks.
    """
    texts = members.join(roots, "identity", "left").select(
        "doc", "identity", "family", "n", F.coalesce("component", "identity").alias("root")
    )
    largest = texts.groupBy("family", "root").count().groupBy("family").agg(F.max_by("root", "count").alias("main"))
    texts = texts.join(largest, "family").withColumn("linked", F.col("root") == F.col("main"))
    blocks = lambda chosen: F.ceil(F.sum(F.when(chosen, F.col("n")).otherwise(0)) / block_shingles).cast("int")
    counts = texts.groupBy("family").agg(blocks(~F.col("linked")).alias("open"), blocks(F.col("linked")).alias("closed"))
    texts = texts.join(counts.where("open > 0"), "family")
    place = lambda count: F.pmod(F.xxhash64("identity"), count).cast("int")
    own = F.when(F.col("linked"), F.col("open") + place(F.col("closed"))).otherwise(place(F.col("open")))
    last = F.when(F.col("linked"), F.col("open")).otherwise(F.col("open") + F.col("closed")) - 1
    return texts.select("doc", "family", own.alias("own"), F.sequence(F.lit(0), last).alias("others"))


def shingle_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = 4,
    percent: int = 85,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Components of texts linked by ``100 * intersection >= percent * union`` of their shingles.

    Returns one row per row of ``docs``: ``id_column`` (integer, distinct),
    ``n_shingles`` (distinct shingles of ``size`` words, A-Z lower-cased; a shorter
    text is one shingle) and ``component_id`` (smallest id reachable by links, its
    own included).  NULL, empty and blank texts have no shingles and link with
    nothing.  Other columns of ``docs`` are ignored, whatever their names.

    Texts with equal shingle sets are compared once.  ``percent`` must be at
    least 80, for which the 64-bit set sketches are laid out.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must lie between 80 and 100")
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    described = stored(
        docs.mapInArrow(_describe("doc", "text", size), "doc long, n_shingles long, identity long, part int, counts binary"),
        "shingle-sets",
    )
    facts = described.where("part is null").select("doc", "n_shingles", "identity")
    sums = described.where("part is not null").select("part", "counts").repartition(SKETCH_PARTS, "part")
    levels = {r.part: r.level for r in sums.mapInArrow(_sum_counts, "part int, level binary").collect()}  # 1 MB at any size
    levels = b"".join(bytes(levels.get(p, bytes((1 << SKETCH_BITS) // SKETCH_PARTS))) for p in range(SKETCH_PARTS))
    shared = spark.sparkContext.broadcast(levels)

    postings = docs.mapInArrow(_rarest("text", size, percent, shared), "token long, identity long, n int, sketch long")
    postings = postings.repartition("token").sortWithinPartitions("token", "identity")
    met = postings.mapInArrow(_meetings(percent), "a long, b long")
    families = connected_components(met, "a", "b")
    families = families.unionByName(families.select(F.col("component").alias("node"), "component").distinct())

    # One text stands for all with its set.
    classes = facts.where("n_shingles > 0").groupBy("identity").agg(F.min("doc").alias("doc"), F.first("n_shingles").alias("n"))
    members = classes.join(families.withColumnsRenamed({"node": "identity", "component": "family"}), "identity")
    weights = members.groupBy("family").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks"), F.count("*").alias("texts"))
    members = stored(members.join(weights, "family"), "families")
    texts = docs.join(small_side(members.select("doc", "identity", "family", "blocks")), "doc")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    search = _search_block(size, percent)
    split = not members.where("blocks > 1").isEmpty()
    if split:
        # A few texts of a split family go to all its blocks and tie them together.
        hubs = members.where("blocks > 1").where(F.pmod(F.xxhash64("doc"), F.greatest(F.lit(1), F.floor(F.col("texts") / HUBS))) == 0)
        texts = stored(texts, "family-texts")
        home = F.pmod(F.xxhash64("identity"), "blocks").cast("int")
        copies = texts.join(hubs.select("doc"), "doc", "left_semi").select("identity", "family", "text", every_block)
        placed = texts.select("identity", "family", "text", home.alias("block")).unionByName(copies).dropDuplicates(["identity", "block"])
    else:
        placed = texts.select("identity", "family", "text", F.lit(0).alias("block"))
    links = stored(placed.groupBy("family", "block").applyInArrow(search, "a long, b long"), "shingle-links")
    if split:
        # Texts outside the largest component of a split family still have to meet all others.
        roots = connected_components(links, "a", "b").withColumnRenamed("node", "identity")
        work = stored(_block_pairs(members.where("blocks > 1"), roots, block_shingles), "family-blocks")
        again = texts.select("doc", "identity", "text").join(small_side(work, F.size("others")), "doc")
        again = again.withColumn("other", F.explode("others"))
        again = again.select("identity", "family", "text", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        links = links.unionByName(again.groupBy("family", "low", "high").applyInArrow(search, "a long, b long"))

    roots = connected_components(links, "a", "b").withColumnsRenamed({"node": "identity", "component": "root"})
    roots = classes.join(roots, "identity", "left").select("identity", "doc", F.coalesce("root", "identity").alias("root"))
    firsts = roots.groupBy("root").agg(F.min("doc").alias("component_id"))
    roots = roots.join(firsts, "root").select("identity", "component_id")
    joined = facts.withColumn("identity", F.when(F.col("n_shingles") > 0, F.col("identity"))).join(roots, "identity", "left")
    return joined.select(F.col("doc").alias(id_column), "n_shingles", F.coalesce("component_id", "doc").alias("component_id"))

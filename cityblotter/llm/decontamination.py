"""Finding benchmark items in documents, copied word for word or slightly changed.

Windows as long as an item are fingerprinted with SimHash wherever a document shares
a shingle with any item (a similar window must).  A multi-index over blocks of the
fingerprints finds the items within the Hamming radius.  Similar windows may lie further
apart than that, so texts that share enough of an item's shingles are compared with it
as well.  The exact similarity of the weighted shingles decides.  All of it runs as
DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityblotter.llm.storage import small_side
from cityblotter.operators.storage import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Fingerprints of windows at the threshold differ in 19.4 of 128 bits on average, with a
# standard deviation of 4.1; unrelated ones differ in 64 bits.
RADIUS = 32
# Of seven blocks, at least one differs in three bits at most where fingerprints differ in
# up to 27, and nearly always up to the radius.  The index holds a block's values up to
# two bits away, and a lookup asks for those one bit away.  Unrelated fingerprints meet
# in 3% of cases.
BLOCKS, BLOCK_BITS = 7, 18
INDEXED_CHANGES, LOOKED_UP_CHANGES = 2, 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once even where ``use`` loops over it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]++"), "")


def shingles_of(words: Column) -> Column:
    """The hash of every run of five words, in order; of all words if there are fewer."""

    def runs(known: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(known) - SHINGLE_WORDS + 1)
        whole = F.when(F.size(known) > 0, F.array(F.xxhash64(known))).otherwise(F.array().cast("array<long>"))
        return F.when(
            F.size(known) >= SHINGLE_WORDS, F.transform(places, lambda i: F.xxhash64(F.slice(known, i, SHINGLE_WORDS)))
        ).otherwise(whole)

    return _once(words, runs)


def simhash(shingles: Column) -> Column:
    """128 bits as two numbers; each bit is the majority of that bit among the shingles."""

    def bits_of(known: Column) -> Column:
        return F.array(_majority(known), _once(F.transform(known, lambda h: F.xxhash64(h)), _majority))

    def _majority(known: Column) -> Column:
        def bit(i: Column) -> Column:
            balance = F.aggregate(known, F.lit(0), lambda sum_, h: sum_ + F.getbit(h, i).cast("int") * 2 - 1)
            return F.when(balance > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, i: bits.bitwiseOR(bit(i)))

    return _once(shingles, bits_of)


def block_keys(fingerprint: Column, changed_bits: int) -> Column:
    """A number for each block and its value, and for all values up to ``changed_bits`` away."""
    shifted = lambda i, by: F.call_function("shiftrightunsigned", fingerprint[i], F.lit(by))

    def block(i: int) -> Column:
        word, first = divmod(i * BLOCK_BITS, 64)
        bits = shifted(word, first)
        if first + BLOCK_BITS > 64:  # the block goes on in the next number
            bits = bits.bitwiseOR(F.call_function("shiftleft", fingerprint[word + 1], F.lit(64 - first)))
        return bits.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int") + (i << BLOCK_BITS)

    bits = [1 << b for b in range(BLOCK_BITS)]
    changes = F.lit([sum(chosen) for n in range(changed_bits + 1) for chosen in combinations(bits, n)])
    return F.flatten(F.transform(F.array(*map(block, range(BLOCKS))), lambda key: F.transform(changes, lambda c: key.bitwiseXOR(c))))


def differing_bits(a: Column, b: Column) -> Column:
    """How many of their 128 bits two fingerprints differ in."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def _telling_shingles(known: DataFrame, min_similarity: float) -> DataFrame:
    """Of each item text, the rarest shingles, one of which every similar window holds.

    ``known`` has a row per text and distinct shingle with its weight.  A window without any of
    the rows returned lacks more weight than the threshold allows.
    """
    whole = Window.partitionBy("text")
    heavier = whole.orderBy(F.desc("weight"), "shingle").rowsBetween(Window.unboundedPreceding, -1)
    spare = (1 - min_similarity) * F.sum("weight").over(whole) + 1e-9
    return known.withColumn("spared", F.coalesce(F.sum("weight").over(heavier), F.lit(0.0)) <= spare).where("spared").select("text", "shingle")


def _best_window(shingles: Column, length: Column, weights: Column, total: Column) -> Column:
    """Similarity and negated start of the window most similar to an item.

    Of equally similar ones, the first that begins with a shingle of the item is taken.
    """

    def similarity(distinct: Column) -> Column:
        def compared(shared: Column) -> Column:
            inside = F.aggregate(shared, F.lit(0.0), lambda a, h: a + F.element_at(weights, h))
            # A shingle that the item doesn't have weighs as much as the item's own on average.
            changed = (F.size(distinct) - F.size(shared)) * total / F.size(weights)
            # Sums of fractions may end up just below a threshold that they meet.
            return F.round(inside / (total + changed), 12)

        return _once(F.array_intersect(distinct, F.map_keys(weights)), compared)

    def better(best: Column, start: Column) -> Column:
        window = F.array_distinct(F.slice(shingles, start + 1, length))
        begins = F.array_contains(F.map_keys(weights), F.get(shingles, start))
        return F.greatest(best, F.struct(_once(window, similarity).alias("similarity"), begins.alias("begins"), (-start).alias("before")))

    none = F.struct(F.lit(0.0).alias("similarity"), F.lit(False).alias("begins"), F.lit(0).alias("before"))
    return F.aggregate(F.sequence(F.lit(0), F.size(shingles) - 1), none, better)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Benchmark items that occur in documents, whole or changed a little.

    Returns one row per document and item found: ``id_column``, ``item_column``,
    ``start_word`` (from 0, of the most similar window), ``n_words`` of the item and
    ``similarity``, the weighted Jaccard similarity of five-word shingles.  A
    shingle shared by several different items weighs less in each.  Case, punctuation and white
    space make no difference.  NULL and wordless texts match nothing; items with
    equal text are each reported, repeated items once.  An item of fewer than five words
    is found only in texts that hold nothing else, since it has no shingle of its own.
    """
    items = benchmark.select(F.col(item_column).alias("item"), words_of(F.col(item_text_column)).alias("words")).where("size(words) > 0")
    items = items.distinct().select("item", F.size("words").alias("n_words"), shingles_of(F.col("words")).alias("shingles"))
    items = stored(items.withColumn("text", F.xxhash64("shingles")), "benchmark-items")
    # Items with equal text are searched for once.
    known = items.select("text", "shingles").dropDuplicates(["text"])
    known = stored(known.select("*", F.size("shingles").alias("length"), simhash(F.col("shingles")).alias("fingerprint")), "benchmark-texts")
    own = known.select("text", F.explode(F.array_distinct("shingles")).alias("shingle"))
    own = stored(own.join(own.groupBy("shingle").agg((1 / F.count("*")).alias("weight")), "shingle"), "item-shingles")

    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    shingles = shingles_of(words_of(F.col("text")))
    shared = small_side(stored(own.select("shingle").distinct(), "shared-shingles"))
    met = stored(texts.select("doc", F.posexplode_outer(shingles).alias("at", "shingle")).join(shared, "shingle"), "benchmark-meetings")
    telling = small_side(stored(_telling_shingles(own, min_similarity), "telling-shingles"))
    likely = stored(met.select("doc", "shingle").distinct().join(telling, "shingle").select("doc", "text").distinct(), "likely-matches")
    held = texts.join(small_side(stored(likely.select("doc").distinct(), "likely-documents")), "doc").select("doc", shingles.alias("shingles"))
    held = stored(held, "likely-shingles")

    # A window that is similar enough holds most of the item's shingles; a third is asked for
    # here, since places shift where words were added or left out.
    places = known.select("length", F.posexplode("shingles").alias("place", "shingle")).distinct()
    starts = met.join(small_side(stored(places, "shingle-places")), "shingle")
    starts = starts.groupBy("doc", "length", (F.col("at") - F.col("place")).alias("start")).agg(F.count("*").alias("shared"))
    near = starts.groupBy("doc", "length").agg(F.sum("shared").alias("shared"), F.collect_set(F.greatest("start", F.lit(0))).alias("starts"))
    near = near.where(F.col("shared") * 3 >= F.col("length") * min_similarity)
    cut = held.join(near, "doc").select(
        "doc", "length", F.explode(F.transform("starts", lambda start: F.slice("shingles", start + 1, F.col("length")))).alias("window")
    )
    cut = stored(cut.where("size(window) > 0").select("doc", "length", simhash(F.col("window")).alias("fingerprint")), "benchmark-windows")

    # Copies of a passage have one fingerprint, so it is looked up once.
    looked_up = cut.select("length", "fingerprint").distinct()
    index = known.select("text", "length", F.col("fingerprint").alias("known"), F.explode(block_keys(F.col("fingerprint"), INDEXED_CHANGES)).alias("block"))
    close = looked_up.withColumn("block", F.explode(block_keys(F.col("fingerprint"), LOOKED_UP_CHANGES))).join(index, ["length", "block"])
    close = close.where(differing_bits(F.col("fingerprint"), F.col("known")) <= RADIUS).select("length", "fingerprint", "text").distinct()
    found = stored(cut.join(close, ["length", "fingerprint"]).select("doc", "text").distinct(), "close-fingerprints")

    weighed = own.groupBy("text").agg(F.map_from_entries(F.collect_list(F.struct("shingle", "weight"))).alias("weights"), F.sum("weight").alias("total"))
    weighed = weighed.join(known.select("text", "length"), "text")
    # What the index missed is compared, too, if the whole text shares enough weight with the item.
    missed = likely.join(found, ["doc", "text"], "left_anti")
    weight = met.select("doc", "shingle").distinct().join(own, "shingle").join(missed, ["doc", "text"]).groupBy("doc", "text").agg(F.sum("weight").alias("weight"))
    missed = weight.join(weighed, "text").where(F.col("weight") >= F.col("total") * min_similarity - 1e-9).select("doc", "text")
    pairs = found.unionByName(missed).join(held, "doc").join(weighed, "text")
    best = _best_window(F.col("shingles"), F.col("length"), F.col("weights"), F.col("total"))
    best = pairs.select("doc", "text", best.alias("best")).where(F.col("best.similarity") >= min_similarity)
    best = best.join(items.select("text", "item", "n_words"), "text").groupBy("doc", "item", "n_words").agg(F.max("best").alias("best"))
    return best.select(
        F.col("doc").alias(id_column), F.col("item").alias(item_column), (-F.col("best.before")).alias("start_word"), "n_words",
        F.col("best.similarity").alias("similarity"),
    )

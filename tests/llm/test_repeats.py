"""Repeated passages and strings against direct counts over every window."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from cityblotter.llm import suffix_arrays
from cityblotter.llm.suffix_arrays import without_repeated_bytes
from cityblotter.llm.word_graph import without_repeated_words

SCHEMA = "doc_id long, text string, spans string, at int"


def _texts():
    """Invented texts with shared passages, copies, repeats within a text and odd rows."""
    random.seed(5)
    words = [f"w{i}é" for i in range(60)]
    say = lambda n: " ".join(random.choices(words, k=n))
    passage = say(60)
    texts = [say(random.randint(1, 150)) for _ in range(25)]
    texts += [say(20) + "\n" + passage + " " + say(15), passage, passage, "x " + passage[:-1], passage + " " + say(5) + "  " + passage]
    texts += [None, "", "   ", "a", "of " * 90, "of " * 90, "z" * 700, say(4000)]
    return texts


def _covered(sequences, size):
    """Which places are covered by a window that starts at more than one place."""
    seen = Counter(s[i : i + size] for s in sequences for i in range(len(s) - size + 1))
    out = []
    for s in sequences:
        marks = [False] * len(s)
        for i in range(len(s) - size + 1):
            if seen[s[i : i + size]] > 1:
                marks[i : i + size] = [True] * size
        out.append(marks)
    return out


# A low limit has frequent passages dealt out one by one.
@pytest.mark.parametrize("limits", [{}, {"crowded": 30}])
def test_repeated_passages_match_direct_count(spark, limits):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = {r.doc_id: r for r in without_repeated_words(docs, k=35, **limits).collect()}
    words = [tuple(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    for i, marks in enumerate(_covered(words, 35)):
        kept = " ".join(w for w, gone in zip(words[i], marks, strict=True) if not gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(marks), sum(marks), kept)


def test_colliding_hashes_remove_no_words(spark):
    random.seed(7)
    say = lambda n: " ".join(f"w{random.randrange(10**6)}" for _ in range(n))
    line, passage = say(33), say(50)
    texts = [f"{say(40)} {line} {say(40)}" for _ in range(200)] + [f"{say(9)} {passage}", f"{passage} {say(9)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = without_repeated_words(docs, k=35, hash_bits=12).where("n_removed > 0")
    assert sorted((r.doc_id, r.n_removed) for r in got.collect()) == [(200, 50), (201, 50)]


def test_repeated_strings_match_direct_count(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = {r.doc_id: r for r in without_repeated_bytes(docs, size=200).collect()}
    data = [(t or "").encode() for t in texts]
    for i, marks in enumerate(_covered(data, 200)):
        kept = bytes(b for b, gone in zip(data[i], marks, strict=True) if not gone)
        runs = sum(a and not b for a, b in zip(marks, [False, *marks], strict=False))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(marks), sum(marks), runs, kept)


def test_line_in_many_surroundings_is_not_gathered_in_one_task(spark, monkeypatch):
    random.seed(6)
    say = lambda n: "".join(random.choices("abcdefgh ", k=n))
    line = say(150)
    texts = [say(200) + line + say(200) for _ in range(300)]
    texts += [say(50) + t[150:400] + say(50) for t in texts[:20]]  # the line with some of its surroundings
    search = suffix_arrays._search_shards

    def bounded(size):
        run = search(size)

        def checked(batches):
            for batch in batches:
                around = sum(line[40:110].encode() in (piece or b"") for piece in batch.column("piece").to_pylist())
                if around > 100:
                    raise ValueError(f"{around} pieces around one line in one task")
                yield batch

        return lambda batches: run(checked(batches))

    monkeypatch.setattr(suffix_arrays, "_search_shards", bounded)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: bytes(r.kept) for r in without_repeated_bytes(docs, size=200, shard_bytes=20_000).collect()}
    data = [t.encode() for t in texts]
    for i, marks in enumerate(_covered(data, 200)):
        assert got[i] == bytes(b for b, gone in zip(data[i], marks, strict=True) if not gone)
    assert sum(map(len, got.values())) < sum(map(len, data))


def test_copies_in_one_batch_go_on_as_one_run_each():
    random.seed(8)
    text = "".join(random.choices("abcdefgh ", k=2000)).encode()
    batch = pa.record_batch({
        "doc": pa.array([4, 9], pa.int64()), "data": pa.array([zstandard.compress(text)] * 2, pa.binary()),
        "places": pa.array([list(range(0, 1960, 80))] * 2, pa.list_(pa.int64())),
    })
    pieces = suffix_arrays._pieces(200, SimpleNamespace(value=set()))
    rows = pa.Table.from_batches(pieces(iter([batch]))).to_pylist()
    assert sorted((r["doc"], r["start"], r["end"]) for r in rows if r["piece"] is None) == [(4, 0, 2000), (9, 0, 2000)]
    assert all(r["piece"] in text and r["doc"] is None for r in rows if r["piece"] is not None)


@pytest.mark.parametrize("remove", [without_repeated_words, without_repeated_bytes])
def test_empty_table(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA).select(F.col("doc_id"), "text")).count() == 0

"""The shingle join and the vector links against all pairs."""

import random
from itertools import combinations

import numpy as np

from cityblotter.llm import ngram_join
from cityblotter.llm.ngram_join import shingle_components
from cityblotter.llm.vector_copies import vector_components


def _components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def _shingles(text, size=4):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def _texts():
    """Invented texts: a family of changed copies, exact copies, short and odd ones."""
    random.seed(3)
    base = [f"Word{random.randrange(400)}" for _ in range(120)]
    texts = []
    for _ in range(60):
        copy = list(base)
        for _ in range(random.choice((0, 1, 2, 3, 5, 8))):
            copy[random.randrange(len(copy))] = f"new{random.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts += [" ".join(random.choices(base, k=random.randint(1, 80))) for _ in range(40)]
    return [*texts, None, "", " \n", "one", "ONE", "two words", texts[0], texts[3].upper()]


def test_shingle_join_finds_every_link(spark):
    texts = _texts()
    sets = [_shingles(t) for t in texts]
    links = [
        (a, b) for a, b in combinations(range(len(texts)), 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    wanted = _components(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in enumerate(texts)], "doc_id long, text string, identity int, family int")
    for block in (2_000_000, 900):  # whole families, and families split into blocks
        got = {r.doc_id: r for r in shingle_components(docs.repartition(4), block_shingles=block).collect()}
        assert {i: r.component_id for i, r in got.items()} == wanted
        assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}


def test_family_of_many_small_groups_is_compared_in_bounded_blocks(spark, monkeypatch):
    random.seed(4)
    stream = [f"w{random.randrange(10**6)}" for _ in range(1000)]
    # Each text overlaps with the next, but only its own changed copy is similar enough.
    texts = [" ".join(stream[i : i + 24]) for i in range(0, 900, 3)]
    texts += [t.rsplit(" ", 1)[0] + " changed" for t in texts]
    search = ngram_join._search_block

    def bounded(size, percent):
        run = search(size, percent)

        def checked(table):
            if table.num_rows > 150:
                raise ValueError(f"{table.num_rows} texts in one task")
            return run(table)

        return checked

    monkeypatch.setattr(ngram_join, "_search_block", bounded)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in shingle_components(docs, block_shingles=1000).collect()}
    assert got == {i: i % 300 for i in range(600)}


def test_vector_links_reach_the_promised_recall(spark):
    random_ = np.random.default_rng(1)
    base = random_.standard_normal((60, 32))
    rows = []
    for i in range(600):
        vector = base[i % 60] + random_.standard_normal(32) * random_.choice([0.0, 0.05, 0.1, 0.2])
        rows.append((i, [float(np.float32(x)) for x in vector], i % 60 % 3))
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 32, 1), (903, [float("nan")] * 32, 1), (904, [None] * 32, 1), (905, rows[0][1], None), (906, [float("inf")] * 32, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in vector_components(table).collect()}
    split = vector_components(table, block_vectors=4)  # crowded cells give the same links
    assert {r.vec_id: r for r in split.collect()} == got
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (np.array([r[2] for r in rows])[:, None] == np.array([r[2] for r in rows]))
    links = close.sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert np.all(found <= links)
    assert found.sum() >= 0.97 * links.sum() > 0
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, *_ in odd)
    assert vector_components(table.limit(0)).count() == 0

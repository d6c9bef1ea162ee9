"""Generic operators on small hand-built input with a hot key, NULL keys and
exact copies, each checked against a brute-force count in Python."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from cityblotter.operators.counting import count_by, top_k, top_k_per_group
from cityblotter.operators.duplicates import collapse_copies, repeated_keys
from cityblotter.operators.sketches import bernoulli_sample, frequent_items
from cityblotter.operators.timeseries import change_from_previous_month, trailing_total
from tests.conftest import as_multiset


def skewed_rows(n: int = 3000, seed: int = 5):
    """Made-up rows: key 'HOT' holds a third of them, some keys are NULL or '',
    and many rows are exact copies."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            key = "HOT"
        else:
            key = rng.choice(["a", "b", "c", "d", None, ""] + [f"k{j}" for j in range(40)])
        value = rng.choice(["x", "y", None, "x,y", " x"])
        rows.append((key, value, rng.choice(["1", "2"])))
    return rows


SCHEMA = "k string, v string, w string"


def test_count_by_with_hot_and_null_keys(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    want = collections.Counter(r[0] for r in rows)
    got = {r["k"]: r["n"] for r in count_by(df, "k").collect()}
    assert got == dict(want)


def test_collapse_and_repeated_keys(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    copies = collections.Counter(rows)
    assert as_multiset(collapse_copies(df).collect()) == as_multiset([(*r, c) for r, c in copies.items()])
    for skip_blank in (False, True):
        keep = (lambda k: bool(k)) if skip_blank else (lambda k: k is not None)
        per_key_rows = collections.Counter(r[0] for r in rows if keep(r[0]))
        per_key_versions = collections.Counter(r[0] for r in copies if keep(r[0]))
        want = [(k, n, per_key_versions[k]) for k, n in per_key_rows.items() if n >= 2]
        got = repeated_keys(df, "k", skip_blank=skip_blank).collect()
        assert as_multiset(got) == as_multiset(want)


def test_top_k_per_group_matches_sorting(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    counts = count_by(df.where(F.col("k").isNotNull()), "w", "k")
    got = top_k_per_group(counts, ["w"], [F.desc("n"), F.asc("k")], 3).collect()
    tally = collections.Counter((r[2], r[0]) for r in rows if r[0] is not None)
    want = []
    for w in {r[2] for r in rows}:
        ranked = sorted(((k, n) for (ww, k), n in tally.items() if ww == w), key=lambda t: (-t[1], t[0]))
        want += [(w, k, n, i + 1) for i, (k, n) in enumerate(ranked[:3])]
    assert as_multiset(got) == as_multiset(want)
    head = top_k(counts, 4, [F.desc("n"), F.asc("w"), F.asc("k")]).orderBy("rank").collect()
    flat = sorted(((w, k, n) for (w, k), n in tally.items()), key=lambda t: (-t[2], t[0], t[1]))[:4]
    assert [(r["w"], r["k"], r["n"], r["rank"]) for r in head] == [(*t, i + 1) for i, t in enumerate(flat)]


def test_frequent_items_threshold(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    total = len(rows)
    tally = collections.Counter(r[0] for r in rows)
    want = {k: n for k, n in tally.items() if k is not None and n >= 0.05 * total}
    got = {r["k"]: r["est_n"] for r in frequent_items(df, "k", 0.05).collect()}
    assert got == want


def test_bernoulli_sample_is_seeded_and_stratified(spark):
    rows = skewed_rows(6000)
    df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    a = bernoulli_sample(df, 0.1, 11, stratum=F.col("w"), fractions={"1": 0.5})
    b = bernoulli_sample(df, 0.1, 11, stratum=F.col("w"), fractions={"1": 0.5})
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    sizes = collections.Counter(r[2] for r in rows)
    taken = collections.Counter(r["w"] for r in a.collect())
    assert abs(taken["1"] - 0.5 * sizes["1"]) < 5 * (0.25 * sizes["1"]) ** 0.5
    assert abs(taken["2"] - 0.1 * sizes["2"]) < 5 * (0.09 * sizes["2"]) ** 0.5


def test_monthly_windows_skip_missing_months(spark):
    # Made-up monthly counts with a gap (no row for 2010-03) and two groups.
    series = spark.createDataFrame(
        [("A", "2010-01-01", 5), ("A", "2010-02-01", 7), ("A", "2010-04-01", 1),
         ("A", "2011-01-01", 2), ("A", "2011-02-01", 3), ("B", "2010-02-01", 4)],
        "g string, m string, n long",
    ).select("g", F.col("m").cast("date").alias("month"), "n")
    rolled = {(r["g"], str(r["month"])): r["trailing"] for r in trailing_total(series, ["g"], 12).collect()}
    assert rolled == {("A", "2010-01-01"): 5, ("A", "2010-02-01"): 12, ("A", "2010-04-01"): 13,
                      ("A", "2011-01-01"): 10, ("A", "2011-02-01"): 6, ("B", "2010-02-01"): 4}
    change = {(r["g"], str(r["month"])): (r["previous_n"], r["change"])
              for r in change_from_previous_month(series, ["g"]).collect()}
    assert change[("A", "2010-02-01")] == (5, 2)
    assert change[("A", "2010-04-01")] == (0, 1)
    assert change[("A", "2011-01-01")] == (0, 2)
    assert change[("B", "2010-02-01")] == (0, 4)


def test_count_by_excluding_matches_filtering(spark):
    from cityblotter.operators.counting import count_by_excluding

    rows = skewed_rows()
    # Made-up header-like rows, some matching the excluded pattern exactly.
    rows += [("K", "V", "W")] * 4 + [("K", "V", "1"), (None, "V", "W")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    excluded = (F.col("k") == "K") & (F.col("v") == "V") & (F.col("w") == "W")
    got = count_by_excluding(df, ["k", "v"], excluded).collect()
    kept = [r for r in rows if r != ("K", "V", "W")]
    want = collections.Counter((r[0], r[1]) for r in kept)
    assert as_multiset(got) == as_multiset([(k, v, n) for (k, v), n in want.items()])


def test_versions_tell_null_from_empty_text_and_shuffle_no_text(spark):
    from cityblotter.operators.duplicates import repeated_keys

    rows = [("k", None, "x"), ("k", "", "x"), ("k", "", "x"), ("m", "a", "x")]
    found = repeated_keys(spark.createDataFrame(rows, "key string, a string, note string"), "key")
    assert [tuple(r) for r in found.collect()] == [("k", 3, 2)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "note" not in "".join(line for line in plan.splitlines() if "Exchange" in line)

"""Change points, co-occurrence, density clusters and emerging hotspots against direct versions."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from cityblotter.plans import complaints as C
from cityblotter.plans import patterns as P
from tests.conftest import data_dir, duck


def _cheapest_cut(counts):
    """All ways to cut, in order of cost, number of periods and place of the cuts."""
    n = len(counts)
    found = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            edges = [0, *cuts, n]
            cost = 2 * math.log(n) * k
            for a, b in zip(edges, edges[1:]):
                total = sum(counts[a:b])
                cost -= 2 * total * math.log(total / (b - a)) if total else 0
            found.append((round(cost, 8), k, cuts))
    return list(min(found)[2])


def test_level_periods_are_the_cheapest_of_all_cuts():
    random.seed(1)
    series = [[random.choice((3, 3, 3, 20)) * random.randrange(3) for _ in range(9)] for _ in range(40)]
    for counts in [*series, [0] * 9, [5] * 9, [0] * 8 + [40], [1] * 5 + [30] * 4]:
        periods = P.level_periods(counts)
        assert [first for first, _ in periods[1:]] == _cheapest_cut(counts)
        assert periods[0][0] == 0 and periods[-1][1] == 9


def test_change_points_cover_every_precinct_once(spark):
    folder = data_dir("sf0.01")
    rows = P.monthly_change_points(spark, folder).collect()
    counts = dict(duck(folder).execute(f"SELECT nullif(precinct_cd, ''), count(*) FROM ({C.CLEAN_FULL_COMPLAINTS_SQL}) GROUP BY 1").fetchall())
    by_precinct = {}
    for r in sorted(rows, key=lambda r: r.first_month):
        by_precinct.setdefault(r.precinct_cd, []).append(r)
    assert {p: sum(r.n for r in own) for p, own in by_precinct.items()} == counts
    for own in by_precinct.values():
        months = [(r.last_month.year - r.first_month.year) * 12 + r.last_month.month - r.first_month.month + 1 for r in own]
        assert sum(months) == 120
        assert all(r.monthly_mean == pytest.approx(r.n / m) for r, m in zip(own, months, strict=True))


def test_patterns_equal_counts_over_all_choices_of_columns(spark):
    folder = data_dir("odd")
    got = {tuple(r)[:6]: (r.n, r.lift) for r in P.offence_place_hour_patterns(spark, folder).collect()}
    rows = duck(folder).execute(f"""
        SELECT ky_cd, upper(boro_nm), upper(loc_of_occur), nullif(premises_desc, ''),
               isodow(strptime(cmplnt_fr_dt, '%m/%d/%Y')) - 1, cmplnt_fr_tm[1:2]::INTEGER
        FROM ({C.STRICT_CLEAN_FULL_COMPLAINTS_SQL})""").fetchall()
    counts = {}
    for row in rows:
        present = [i for i in range(6) if row[i] is not None]
        for k in range(1, 7):
            for chosen in itertools.combinations(present, k):
                key = tuple(row[i] if i in chosen else None for i in range(6))
                counts[key] = counts.get(key, 0) + 1
    total, wanted = len(rows), {}
    single = lambda i, v: counts[tuple(v if j == i else None for j in range(6))]
    for key, n in counts.items():
        values = [(i, v) for i, v in enumerate(key) if v is not None]
        if len(values) > 1 and 200 * n >= total:
            wanted[key] = (n, pytest.approx(n / total / math.prod(single(i, v) / total for i, v in values)))
    assert got == wanted and len(got) > 50


def test_frequent_patterns_with_missing_repeated_and_mostly_different_values(spark):
    random.seed(3)
    rows = [(random.choice("aab"), random.choice([None, 1, 1, 2]), random.choice("xy"), random.choice([0, 0, 9]), str(i)) for i in range(900)]
    rows += [("c", 5, None, 7, None)] * 5 + [("c", 5, "z", 7, "same")] * 4 + [(None,) * 5] * 3
    counts = {}
    for row in rows:
        values = [(i, v) for i, v in enumerate(row) if v is not None]
        for k in range(1, 6):
            for pattern in itertools.combinations(values, k):
                counts[pattern] = counts.get(pattern, 0) + 1
    schema = "a string, b int, c string, d int, e string"
    total, found = P.frequent_patterns(spark.createDataFrame(rows, schema))
    assert total == len(rows)
    assert found == {pattern: n for pattern, n in counts.items() if 200 * n >= total}
    assert max(map(len, found)) == 4
    assert P.frequent_patterns(spark.createDataFrame([], schema)) == (0, {})
    assert P.frequent_patterns(spark.createDataFrame([(None,) * 5], schema)) == (1, {})


def test_patterns_are_counted_once_however_often_they_are_read(spark):
    found = P.offence_place_hour_patterns(spark, data_dir("sf0.001"))
    spark.sparkContext.setJobGroup("reading patterns", "")
    try:
        assert found.collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("reading patterns") for s in tracker.getJobInfo(job).stageIds]
    assert len(stages) <= 1


def _direct_clusters(places):
    """Clusters of ``{(x, y): burglaries}`` by comparing all places."""
    near = lambda a, b: (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= 1000**2
    crowd = {a: sum(n for b, n in places.items() if near(a, b)) for a in places}
    limit = sorted(crowd.values())[math.ceil(len(crowd) * 9 / 10) - 1]
    cores = sorted(a for a in places if crowd[a] > limit)
    cluster, number = {}, 0
    for start in cores:
        if start in cluster:
            continue
        number += 1
        todo = [start]
        while todo:
            a = todo.pop()
            if a not in cluster:
                cluster[a] = number
                todo += [b for b in cores if b not in cluster and near(a, b)]
    edge = {}
    for a in places:
        found = [((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2, cluster[b]) for b in cores if near(a, b)]
        edge[a] = (places[a], crowd[a], a in cluster, min(found)[1] if found else None)
    return edge


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_burglary_clusters_equal_a_comparison_of_all_places(spark, folder):
    folder = data_dir(folder)
    places = {(x, y): n for x, y, n in duck(folder).execute("""
        SELECT xcoordinate::BIGINT, ycoordinate::BIGINT, count(DISTINCT id) FROM incidents
        WHERE primarytype = 'BURGLARY' AND regexp_full_match(xcoordinate, '-?[0-9]+') AND regexp_full_match(ycoordinate, '-?[0-9]+')
        GROUP BY 1, 2""").fetchall()}
    got = {(r.x, r.y): (r.burglaries, r.crowd, r.core, r.cluster) for r in P.burglary_density_clusters(spark, folder).collect()}
    assert got == _direct_clusters(places) and len(got) > 20


def test_hotspots_name_the_highest_scoring_zone(spark):
    folder = data_dir("sf0.01")
    rows = duck(folder).execute(f"""
        SELECT precinct_cd::BIGINT, x_coord::BIGINT, y_coord::BIGINT, strptime(rpt_dt, '%m/%d/%Y')::DATE
        FROM ({C.STRICT_CLEAN_FULL_COMPLAINTS_SQL})
        WHERE regexp_full_match(precinct_cd, '-?[0-9]{{1,18}}') AND regexp_full_match(x_coord, '-?[0-9]{{1,18}}')
          AND regexp_full_match(y_coord, '-?[0-9]{{1,18}}')""").fetchall()
    latest, total, own = max(r[3] for r in rows), len(rows), {}
    for p, x, y, day in rows:
        own.setdefault(p, []).append((x, y, (latest - day).days))
    centre = {p: [sum(v[i] for v in vs) / len(vs) for i in (0, 1)] for p, vs in own.items()}
    got = {r.precinct_cd: r for r in P.emerging_precinct_hotspots(spark, folder).collect()}
    assert got.keys() == own.keys()
    for p, r in got.items():
        order = sorted(own, key=lambda q: (q != p, math.dist(centre[p], centre[q]), q))
        best = None
        for k, weeks in itertools.product(range(1, 6), range(1, 9)):
            inside = sum(v[2] < 7 * weeks for q in order[:k] for v in own[q])
            expected = sum(len(own[q]) for q in order[:k]) * sum(v[2] < 7 * weeks for vs in own.values() for v in vs) / total
            score = 0.0
            if inside > expected:
                score = inside * math.log(inside / expected)
                score += (total - inside) * math.log((total - inside) / (total - expected)) if total > inside else 0
            if best is None or score > best[0] + 1e-9:
                best = (score, sorted(order[:k]), weeks, inside, expected)
        assert (r.zone, r.weeks, r.n) == best[1:4]
        assert (r.score, r.expected) == (pytest.approx(best[0]), pytest.approx(best[4]))
        assert 0 < r.p_value <= 1
    # The higher a score, the less likely by chance.
    ordered = sorted(got.values(), key=lambda r: r.score)
    assert all(a.p_value >= b.p_value for a, b in zip(ordered, ordered[1:]))

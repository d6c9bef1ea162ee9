"""What stands out: shifts of a precinct's level, circumstances that occur together,
dense burglary areas, and precincts whose latest weeks hold more than chance explains."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityblotter.functions.calendar import clock_24h_hour, padded_date, weekday_of
from cityblotter.functions.text import blank_to_null, matches
from cityblotter.operators.components import connected_components
from cityblotter.operators.counting import count_by
from cityblotter.operators.storage import stored
from cityblotter.plans import complaints as C
from cityblotter.plans.versions import typed_complaints
from cityblotter.sources.tables import read_incidents

FIRST_YEAR, MONTHS = 2006, 120
# Costs this close are equal: they differ by rounding only.
SAME_COST = 1e-9

PATTERN_SHARE = 200  # a pattern holds at least one row in so many

NEAR_FEET = 1000

ZONE_PRECINCTS, WINDOW_WEEKS = 5, 8
SHUFFLES = 2000


def level_periods(counts: list[int]) -> list[tuple[int, int]]:
    """Cut monthly counts into periods of steady level: ``(first, end)`` of each.

    A period of m months with n events costs -2 n ln(n/m), and each one after the first
    2 ln(months) more.  The cheapest cut wins; of equal ones that with the fewest
    periods, then the one that cuts earliest.
    """
    sums = [0]
    for n in counts:
        sums.append(sums[-1] + n)
    penalty = 2 * math.log(len(counts))
    # The best cut of all months before each one: cost, number of periods, where they start.
    best: list[tuple[float, int, tuple[int, ...]]] = [(-penalty, 0, ())]
    for end in range(1, len(sums)):
        chosen = None
        for first in range(end):
            n = sums[end] - sums[first]
            cost, periods, starts = best[first]
            cost += penalty - (2 * n * math.log(n / (end - first)) if n else 0)
            if chosen is not None and cost > chosen[0] + SAME_COST:
                continue
            found = (cost, periods + 1, (*starts, first))
            if chosen is None or cost < chosen[0] - SAME_COST or found[1:] < chosen[1:]:
                chosen = found
        best.append(chosen)
    starts = best[-1][2]
    return list(zip(starts, (*starts[1:], len(counts)), strict=True))


def monthly_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a precinct's monthly complaints kept their level, 2006 to 2015.

    Complaints are counted per precinct and month first, so a precinct is at most 120
    rows when its periods are sought.
    """
    date = padded_date("rpt_dt")
    month = ((F.year(date) - FIRST_YEAR) * 12 + F.month(date) - 1).alias("month")
    counts = count_by(C.full_complaints(spark, data_dir), blank_to_null("precinct_cd").alias("precinct_cd"), month)

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        series = [0] * MONTHS
        for at, n in zip(rows["month"], rows["n"], strict=True):
            series[at] = int(n)
        found = [(rows["precinct_cd"].iloc[0], first, end, sum(series[first:end])) for first, end in level_periods(series)]
        return pd.DataFrame(found, columns=["precinct_cd", "first", "end", "n"])

    found = counts.groupBy("precinct_cd").applyInPandas(periods, "precinct_cd string, first int, end int, n bigint")
    start = F.lit(f"{FIRST_YEAR}-01-01").cast("date")
    return found.select(
        "precinct_cd", F.add_months(start, F.col("first")).alias("first_month"), F.add_months(start, F.col("end") - 1).alias("last_month"),
        "n", (F.col("n") / (F.col("end") - F.col("first"))).alias("monthly_mean"),
    )


def _counts(rows: DataFrame, sets: Iterable[tuple[int, ...]], values: Iterable[tuple]) -> DataFrame:
    """Rows ``n`` that hold each choice of ``values`` for each of the column ``sets``; other columns are NULL."""
    names, kept = rows.columns, [[v for j, v in values if j == i] for i in range(len(rows.columns))]
    if values:
        rows = rows.select(*(F.when(F.col(c).isin(own), F.col(c)).alias(c) for c, own in zip(names, kept, strict=True)))
    counts = rows.groupingSets([[F.col(names[i]) for i in chosen] for chosen in sets], *names)
    counts = counts.agg(F.count("*").alias("n"), F.grouping_id().alias("left_out"))
    # A NULL in a column that was not left out means no value, which is no part of a pattern.
    nulls = sum(F.col(c).isNull().cast("bigint") * 2**i for i, c in enumerate(reversed(names)))
    return counts.where(F.col("left_out") == nulls).drop("left_out")


def _larger_patterns(triples: set[tuple]) -> list[tuple]:
    """Patterns of four or more values whose every three are in ``triples``."""
    values = {triple[-1] for triple in triples}
    larger, last = [], list(triples)
    while last:
        last = [
            (*pattern, value) for pattern in last for value in values
            if value[0] > pattern[-1][0] and all((*two, value) in triples for two in itertools.combinations(pattern, 2))
        ]
        larger += last
    return larger


def frequent_patterns(rows: DataFrame) -> tuple[int, dict[tuple, int]]:
    """The number of rows, and how many hold each pattern that at least 0.5% of them hold.

    A pattern is a tuple of values, each with the index of its column, in column order.
    It can only be frequent if all its parts are, so single values are counted first,
    then two and three of the frequent ones, then what these leave possible.  A choice of
    columns has at most 200 frequent patterns, which bounds what the driver holds.
    """
    columns = range(len(rows.columns))
    counted = lambda counts: {tuple((i, r[i]) for i in columns if r[i] is not None): r["n"] for r in counts.collect()}
    most = _counts(rows, [(), *((i,) for i in columns)], []).orderBy(F.desc("n")).limit(1 + PATTERN_SHARE * len(columns))
    found = counted(most)
    total = found.pop((), 0)
    found = {pattern: n for pattern, n in found.items() if n * PATTERN_SHARE >= total}
    enough = F.col("n") * PATTERN_SHARE >= total
    if found:
        small = [chosen for size in (2, 3) for chosen in itertools.combinations(columns, size)]
        found |= counted(_counts(rows, small, [pattern[0] for pattern in found]).where(enough))
    larger = _larger_patterns({pattern for pattern in found if len(pattern) == 3})
    if larger:
        sets = {tuple(i for i, _ in pattern) for pattern in larger}
        found |= counted(_counts(rows, sets, {value for pattern in larger for value in pattern}).where(enough))
    return total, found


def offence_place_hour_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offences, places, weekdays and hours that occur together in at least 0.5% of complaints.

    ``lift`` is how many times more often than if the values were independent.
    """
    rows = C.full_complaints(spark, data_dir, strict=True)
    values = {
        "ky_cd": F.col("ky_cd"), "boro_nm": F.upper("boro_nm"), "loc_of_occur": F.upper("loc_of_occur"),
        "premises_desc": blank_to_null("premises_desc"),
        "weekday": weekday_of(padded_date("cmplnt_fr_dt")), "hour": clock_24h_hour("cmplnt_fr_tm"),
    }
    circumstances = stored(rows.select(*(value.alias(name) for name, value in values.items())), "complaint-circumstances")
    total, found = frequent_patterns(circumstances)
    patterns = []
    for pattern, n in found.items():
        if len(pattern) > 1:
            expected = math.prod(found[(value,)] / total for value in pattern)
            patterns.append((*map(dict(pattern).get, range(len(values))), n, n / total / expected))
    kinds = "ky_cd string, boro_nm string, loc_of_occur string, premises_desc string, weekday int, hour int"
    return spark.createDataFrame(patterns, f"{kinds}, n bigint, lift double")


def _cells(x: str, y: str) -> dict[str, Column]:
    return {"cell_x": F.floor(F.col(x) / NEAR_FEET), "cell_y": F.floor(F.col(y) / NEAR_FEET)}


def _near(places: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of places and others (``x0``, ``y0``) within 1,000 feet, themselves included."""
    around = others
    for cell in ("cell_x", "cell_y"):
        around = around.withColumn(cell, F.explode(F.sequence(F.col(cell) - 1, F.col(cell) + 1)))
    dx, dy = F.col("x") - F.col("x0"), F.col("y") - F.col("y0")
    return places.join(around, ["cell_x", "cell_y"]).where(dx * dx + dy * dy <= NEAR_FEET**2)


def burglary_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of burglaries, those in crowded areas grouped into clusters of any shape.

    A place's crowd are the burglaries within 1,000 feet.  The tenth of places with the
    largest crowds are cores; chains of cores near each other form a cluster, which
    places at its edge join.  Coordinates of more than 15 digits are no places.
    """
    whole = r"^-?[0-9]{1,15}\z"
    rows = read_incidents(spark, data_dir).where(
        (F.col("primarytype") == "BURGLARY") & matches("xcoordinate", whole) & matches("ycoordinate", whole)
    )
    places = rows.select("id", F.col("xcoordinate").try_cast("bigint").alias("x"), F.col("ycoordinate").try_cast("bigint").alias("y"))
    places = places.groupBy("x", "y").agg(F.countDistinct("id").alias("burglaries")).withColumns(_cells("x", "y"))
    places = stored(places, "burglary-places")
    others = places.withColumnsRenamed({"x": "x0", "y": "y0", "burglaries": "others"})
    crowds = _near(places, others).groupBy("x", "y", "burglaries", "cell_x", "cell_y").agg(F.sum("others").alias("crowd"))
    crowds = stored(crowds, "burglary-crowds")

    sizes = count_by(crowds, "crowd")
    up_to = sizes.select("crowd", F.sum("n").over(Window.orderBy("crowd")).alias("up_to"))
    enough = up_to.crossJoin(F.broadcast(sizes.agg(F.sum("n").alias("total")))).where("10 * up_to >= 9 * total")
    limit = enough.agg(F.min("crowd").alias("limit"))
    crowds = crowds.crossJoin(F.broadcast(limit)).withColumn("core", F.col("crowd") > F.col("limit")).drop("limit")

    # A core's name is ordered like x, then y.
    name = lambda x, y: F.struct(F.col(x).alias("x"), F.col(y).alias("y"))
    cores = crowds.where("core").select("x", "y", "cell_x", "cell_y")
    other_cores = cores.withColumnsRenamed({"x": "x0", "y": "y0"})
    links = _near(cores, other_cores).select(name("x", "y").alias("a"), name("x0", "y0").alias("b"))
    linked = connected_components(links, "a", "b")
    firsts = cores.select(name("x", "y").alias("node")).join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("first")
    )
    numbers = firsts.select("first").distinct().withColumn("cluster", F.row_number().over(Window.orderBy("first")).cast("bigint"))
    of_core = firsts.join(numbers, "first").select(F.col("node.x").alias("x0"), F.col("node.y").alias("y0"), "cluster")

    edge = _near(crowds.where("not core"), other_cores.join(of_core, ["x0", "y0"]))
    far = (F.col("x") - F.col("x0")) * (F.col("x") - F.col("x0")) + (F.col("y") - F.col("y0")) * (F.col("y") - F.col("y0"))
    joined = edge.groupBy("x", "y").agg(F.min(F.struct(far.alias("far"), "cluster"))["cluster"].alias("cluster"))
    clusters = joined.unionByName(of_core.withColumnsRenamed({"x0": "x", "y0": "y"}))
    return crowds.join(clusters, ["x", "y"], "left").select("x", "y", "burglaries", "crowd", "core", "cluster")


def window_scores(counts: np.ndarray, zone_rows: np.ndarray, week_rows: np.ndarray, total: int) -> np.ndarray:
    """Log-likelihood ratio of each zone and window with more rows than expected, else 0."""
    expected = zone_rows[:, None] * week_rows[None] / total
    rest = total - counts
    with np.errstate(divide="ignore", invalid="ignore"):
        inside = np.where(counts > 0, counts * np.log(counts / expected), 0.0)
        outside = np.where(rest > 0, rest * np.log(rest / (total - expected)), 0.0)
    return np.where(counts > expected, inside + outside, 0.0)


def emerging_precinct_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each precinct's most unusual zone and latest weeks, and whether chance explains it.

    Zones are a precinct with up to four nearest ones, windows the last one to eight
    weeks.  ``p_value`` comes from 2,000 shuffles of the report dates, each reduced to
    how many of a precinct's rows fall into each of the last weeks.  The driver holds
    counts per precinct only.
    """
    rows = typed_complaints(C.full_complaints(spark, data_dir, strict=True)).where(
        "precinct_cd is not null and x_coord is not null and y_coord is not null"
    ).select("precinct_cd", "x_coord", "y_coord", "rpt_dt")
    days = count_by(rows, "precinct_cd", "rpt_dt")
    centres = rows.groupBy("precinct_cd").agg(F.avg("x_coord").alias("x"), F.avg("y_coord").alias("y"), F.count("*").alias("n"))
    centres = centres.orderBy("precinct_cd").toPandas()
    schema = "precinct_cd bigint, zone array<bigint>, weeks int, n bigint, expected double, score double, p_value double"
    if centres.empty:
        return spark.createDataFrame([], schema)
    latest = F.broadcast(days.agg(F.max("rpt_dt").alias("latest")))
    week = F.floor(F.datediff("latest", "rpt_dt") / 7).cast("int")
    recent = days.crossJoin(latest).select("precinct_cd", week.alias("week"), "n").where(F.col("week") < WINDOW_WEEKS)
    recent = recent.groupBy("precinct_cd", "week").agg(F.sum("n").alias("n")).toPandas()

    precincts, own = centres["precinct_cd"].to_numpy(), centres["n"].to_numpy(np.int64)
    total = int(own.sum())
    place = {p: i for i, p in enumerate(precincts)}
    weekly = np.zeros((len(precincts), WINDOW_WEEKS), np.int64)
    weekly[recent["precinct_cd"].map(place), recent["week"]] = recent["n"]
    x, y = centres["x"].to_numpy(), centres["y"].to_numpy()
    # Zones of one to five precincts, as rows of 0 and 1; a precinct comes first in its own.
    zones = []
    for i in range(len(precincts)):
        far = (x - x[i]) ** 2 + (y - y[i]) ** 2
        far[i] = -1
        nearest = np.lexsort((precincts, far))[:ZONE_PRECINCTS]
        zones += [(i, nearest[: k + 1]) for k in range(len(nearest))]
    member = np.zeros((len(zones), len(precincts)), np.int64)
    for row, (_, chosen) in enumerate(zones):
        member[row, chosen] = 1

    def scores(cells: np.ndarray) -> np.ndarray:
        windows = cells.cumsum(axis=1)
        return window_scores(member @ windows, member @ own, windows.sum(axis=0), total)

    def shuffled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            highest = []
            for seed in batch["id"]:
                random, left, drawn = np.random.default_rng(int(seed)), own.copy(), []
                for n in weekly.sum(axis=0):
                    drawn.append(random.multivariate_hypergeometric(left, n, method="marginals"))
                    left -= drawn[-1]
                highest.append(scores(np.stack(drawn, axis=1)).max())
            yield pd.DataFrame({"highest": highest})

    by_chance = np.sort([r.highest for r in spark.range(SHUFFLES).mapInPandas(shuffled, "highest double").collect()])
    actual, counts = scores(weekly), member @ weekly.cumsum(axis=1)
    expected = (member @ own)[:, None] * weekly.cumsum(axis=1).sum(axis=0)[None] / total
    out = []
    for i, precinct in enumerate(precincts.tolist()):
        own_zones = [row for row, (centre, _) in enumerate(zones) if centre == i]
        best = actual[own_zones].max()
        # Of equal scores, the first: fewer precincts, then fewer weeks.
        row, weeks = np.argwhere(actual[own_zones] >= best - SAME_COST * max(1.0, best))[0]
        row = own_zones[row]
        p_value = (1 + SHUFFLES - np.searchsorted(by_chance, actual[row, weeks] - SAME_COST)) / (1 + SHUFFLES)
        out.append((
            precinct, sorted(precincts[zones[row][1]].tolist()), int(weeks) + 1, int(counts[row, weeks]),
            float(expected[row, weeks]), float(actual[row, weeks]), float(p_value),
        ))
    return spark.createDataFrame(out, schema)

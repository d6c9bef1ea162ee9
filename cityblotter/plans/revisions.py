"""Figures that change after the first look: the weekly report beside last year's,
late reports still to come, and revisions of what was published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityblotter.functions.calendar import month_start, padded_date
from cityblotter.functions.rules import all_pass, core_rules
from cityblotter.functions.text import blank_to_null
from cityblotter.operators.counting import count_by, share
from cityblotter.plans import complaints as C
from cityblotter.sources.tables import read_complaint_exports

# Murder, rape, robbery, felony assault, burglary, grand larceny, grand larceny of a vehicle.
MAJOR_FELONIES = ("101", "104", "105", "106", "107", "109", "110")
FIRST_DAY, LAST_DAY = "2006-01-01", "2015-12-31"
FIRST_WEEK_END = "2007-01-07"
YEAR_OF_WEEKS = 364
MONTHS_SHOWN, LATEST_DELAY = 24, 24


def weekly_precinct_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Major felonies per precinct and offence for every week, 28 days and year to date, beside the year before.

    Complaints are counted per day first.  All spans are then differences of running
    totals over a calendar, which has as many rows whatever the number of complaints.
    """
    kept = C.full_complaints(spark, data_dir).where(F.col("ky_cd").isin(*MAJOR_FELONIES))
    daily = count_by(kept, blank_to_null("precinct_cd").alias("precinct_cd"), "ky_cd", padded_date("rpt_dt").alias("day"))
    # One row per precinct and offence, with the days as a map.
    days = F.map_from_entries(F.collect_list(F.struct("day", "n")))
    calendar = F.sequence(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date"))
    dense = daily.groupBy("precinct_cd", "ky_cd").agg(days.alias("days")).select(
        "precinct_cd", "ky_cd", "days", F.explode(calendar).alias("day")
    ).select("precinct_cd", "ky_cd", "day", F.coalesce(F.try_element_at("days", F.col("day")), F.lit(0)).alias("n"))
    series = Window.partitionBy("precinct_cd", "ky_cd").orderBy("day")
    dense = dense.withColumns({
        "total": F.sum("n").over(series),
        "year_n": F.sum("n").over(Window.partitionBy("precinct_cd", "ky_cd", F.year("day")).orderBy("day")),
    })

    def span(days: int, back: int = 0) -> Column:
        return F.lag("total", back, 0).over(series) - F.lag("total", back + days, 0).over(series)

    same_day = F.datediff("day", F.add_months("day", -12))
    counts = {
        "week_n": span(7), "week_before": span(7, YEAR_OF_WEEKS),
        "days28_n": span(28), "days28_before": span(28, YEAR_OF_WEEKS),
        "year_n": F.col("year_n"),
        "year_before": F.when(same_day == 365, F.lag("year_n", 365, 0).over(series)).otherwise(F.lag("year_n", 366, 0).over(series)),
    }
    report = dense.select("precinct_cd", "ky_cd", F.col("day").alias("week_end"), *[c.alias(name) for name, c in counts.items()])
    some = reduce(Column.__or__, (F.col(name) > 0 for name in counts))
    sundays = report.where((F.weekday("week_end") == 6) & (F.col("week_end") >= F.lit(FIRST_WEEK_END).cast("date")) & some)
    return sundays.withColumn("year_change", share(F.col("year_n") - F.col("year_before"), F.col("year_before")))


WEEKLY_PRECINCT_REPORT_SQL = f"""
WITH c AS (
  SELECT nullif(precinct_cd, '') AS precinct_cd, ky_cd, strptime(rpt_dt, '%m/%d/%Y')::DATE AS d
  FROM ({C.CLEAN_FULL_COMPLAINTS_SQL}) AS kept WHERE ky_cd IN ('101', '104', '105', '106', '107', '109', '110')),
w AS (SELECT unnest(generate_series(DATE '2007-01-07', DATE '2015-12-27', INTERVAL 7 DAY))::DATE AS e),
r AS (
  SELECT precinct_cd, ky_cd, e AS week_end,
         count(*) FILTER (WHERE d > e - 7 AND d <= e) AS week_n,
         count(*) FILTER (WHERE d > e - 371 AND d <= e - 364) AS week_before,
         count(*) FILTER (WHERE d > e - 28 AND d <= e) AS days28_n,
         count(*) FILTER (WHERE d > e - 392 AND d <= e - 364) AS days28_before,
         count(*) FILTER (WHERE year(d) = year(e) AND d <= e) AS year_n,
         count(*) FILTER (WHERE year(d) = year(e) - 1 AND strftime(d, '%m%d') <= strftime(e, '%m%d')) AS year_before
  FROM c JOIN w ON d <= e AND d > e - 800 GROUP BY ALL)
SELECT *, CASE WHEN year_before > 0 THEN (year_n - year_before) / year_before END AS year_change
FROM r WHERE greatest(week_n, week_before, days28_n, days28_before, year_n, year_before) > 0
"""


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def estimate_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offences of the latest 24 months per level: those reported so far, and how many there will be.

    Earlier months tell by what factor their figures grew from one month of delay to
    the next.  The latest months grow by the factors that they still have ahead
    (chain-ladder estimate).  Only delays of up to 24 months are considered.
    """
    dated = C.core_complaints(spark, data_dir).select(
        F.upper("law_cat_cd").alias("law_cat_cd"),
        _month_number(padded_date("cmplnt_fr_dt")).alias("month"),
        _month_number(padded_date("rpt_dt")).alias("reported_in"),
    )
    counts = count_by(dated.where((F.col("reported_in") - F.col("month")).between(0, LATEST_DELAY)), "law_cat_cd", "month", "reported_in")
    latest = F.broadcast(counts.agg(F.max("reported_in").alias("latest")))
    # Per level and month of occurrence: how many were reported with each delay.
    delays = F.map_from_entries(F.collect_list(F.struct((F.col("reported_in") - F.col("month")).alias("delay"), "n")))
    months = counts.groupBy("law_cat_cd", "month").agg(delays.alias("delays"))
    each = months.select("law_cat_cd", "month", "delays", F.explode(F.sequence(F.lit(0), F.lit(LATEST_DELAY))).alias("delay"))
    known = F.coalesce(F.try_element_at("delays", F.col("delay")), F.lit(0))
    by_delay = Window.partitionBy("law_cat_cd", "month").orderBy("delay")
    totals = each.select("law_cat_cd", "month", "delay", F.sum(known).over(by_delay).alias("total"))
    totals = totals.withColumn("before", F.lag("total").over(by_delay)).crossJoin(latest)
    factors = totals.where("delay > 0 and month + delay <= latest").groupBy("law_cat_cd", "delay").agg(
        F.sum("total").alias("total"), F.sum("before").alias("before")
    ).withColumn("factor", F.coalesce(share(F.col("total"), F.col("before")), F.lit(1.0)))

    levels = counts.select("law_cat_cd").distinct().crossJoin(latest)
    shown = levels.select(
        "law_cat_cd", "latest", F.explode(F.sequence(F.col("latest") - MONTHS_SHOWN + 1, F.col("latest"))).alias("month")
    )
    ahead = shown.join(factors, "law_cat_cd", "left").groupBy("law_cat_cd", "month").agg(
        F.product(F.when(F.col("delay") > F.col("latest") - F.col("month"), F.col("factor"))).alias("factor")
    )
    reported = counts.groupBy("law_cat_cd", "month").agg(F.sum("n").alias("reported"))
    table = ahead.join(reported, ["law_cat_cd", "month"], "left").fillna(0, "reported")
    return table.select(
        "law_cat_cd", _first_day(F.col("month")).alias("month"), "reported",
        (F.col("reported") * F.coalesce("factor", F.lit(1.0))).alias("estimated"),
    )


ESTIMATE_LATE_REPORTS_SQL = f"""
WITH r AS (
  SELECT upper(law_cat_cd) AS law_cat_cd, date_trunc('month', strptime(cmplnt_fr_dt, '%m/%d/%Y')) AS m,
         date_trunc('month', strptime(rpt_dt, '%m/%d/%Y')) AS p
  FROM ({C.CLEAN_CORE_COMPLAINTS_SQL}) AS kept),
c AS (SELECT *, datediff('month', m, p) AS delay FROM r WHERE datediff('month', m, p) BETWEEN 0 AND 24),
l AS (SELECT max(p) AS latest FROM c),
g AS (
  SELECT law_cat_cd, d, coalesce(count(*) FILTER (WHERE delay <= d) / nullif(count(*) FILTER (WHERE delay <= d - 1), 0), 1) AS growth
  FROM c, l, unnest(range(1, 25)) AS t(d) WHERE m + to_months(d::INTEGER) <= latest GROUP BY ALL),
m AS (SELECT DISTINCT law_cat_cd, latest, latest - to_months(b::INTEGER) AS month, b FROM c, l, unnest(range(24)) AS t(b)),
f AS (
  SELECT m.law_cat_cd, month, coalesce(product(growth) FILTER (WHERE d > b), 1) AS factor
  FROM m LEFT JOIN g USING (law_cat_cd) GROUP BY ALL)
SELECT f.law_cat_cd, f.month::DATE AS month, count(c.m) AS reported, count(c.m) * any_value(factor) AS estimated
FROM f LEFT JOIN c ON c.law_cat_cd = f.law_cat_cd AND c.m = f.month GROUP BY f.law_cat_cd, f.month
"""


def published_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How monthly figures per offence level changed from one month-end publication to the next.

    Each complaint counts by its newest export so far.  Where that moves it to another
    month or level, or makes it invalid, one figure loses a complaint and another gains
    it.  Only these moves are added up, not whole publications.
    """
    exports = read_complaint_exports(spark, data_dir)
    accepted = all_pass(core_rules())
    rows = exports.select(
        "cmplnt_num", F.last_day("exported_on").alias("published_on"), "export_id",
        F.when(accepted, F.struct(month_start(padded_date("rpt_dt")).alias("rpt_month"), F.upper("law_cat_cd").alias("law_cat_cd"))).alias("figure"),
    )
    newest = rows.groupBy("cmplnt_num", "published_on").agg(F.max(F.struct("export_id", "figure")).alias("newest"))
    so_far = Window.partitionBy("cmplnt_num").orderBy("published_on")
    standing = newest.select("cmplnt_num", "published_on", F.max("newest").over(so_far)["figure"].alias("figure"))
    moves = standing.withColumn("before", F.lag("figure").over(so_far)).where(~F.col("figure").eqNullSafe(F.col("before")))
    changes = moves.select("published_on", F.inline(F.array(
        F.struct(F.col("figure"), F.lit(1).alias("change")), F.struct(F.col("before").alias("figure"), F.lit(-1).alias("change")),
    ))).where("figure is not null")
    sums = changes.groupBy("published_on", "figure.rpt_month", "figure.law_cat_cd").agg(F.sum("change").alias("change")).where("change <> 0")
    history = Window.partitionBy("rpt_month", "law_cat_cd").orderBy("published_on")
    return sums.select("published_on", "rpt_month", "law_cat_cd", F.sum("change").over(history).alias("n"), "change")


PUBLISHED_COUNT_REVISIONS_SQL = f"""
WITH p AS (
  SELECT last_day(unnest(generate_series(date_trunc('month', min(exported_on)), max(exported_on), INTERVAL 1 MONTH))) AS published_on
  FROM complaint_exports),
s AS (
  SELECT published_on, e.* FROM p JOIN complaint_exports AS e ON exported_on <= published_on
  QUALIFY row_number() OVER (PARTITION BY published_on, cmplnt_num ORDER BY export_id DESC) = 1),
f AS (
  SELECT published_on, date_trunc('month', strptime(rpt_dt, '%m/%d/%Y'))::DATE AS rpt_month, upper(law_cat_cd) AS law_cat_cd, count(*) AS n
  FROM s WHERE {C.CLEAN_CORE_COMPLAINTS_SQL.split("WHERE", 1)[1]} GROUP BY ALL),
g AS (
  SELECT p.published_on, k.rpt_month, k.law_cat_cd, coalesce(f.n, 0) AS n
  FROM p CROSS JOIN (SELECT DISTINCT rpt_month, law_cat_cd FROM f) AS k
  LEFT JOIN f ON f.published_on = p.published_on AND f.rpt_month = k.rpt_month AND f.law_cat_cd = k.law_cat_cd),
c AS (SELECT *, n - lag(n, 1, 0) OVER (PARTITION BY rpt_month, law_cat_cd ORDER BY published_on) AS change FROM g)
SELECT * FROM c WHERE change <> 0
"""

"""City service request queries: cleaning, profiling, counts and timings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityblotter.functions.calendar import stamp_12h_date, stamp_12h_seconds
from cityblotter.functions.locations import LOCATION_CLASS_SQL_TEMPLATE, location_class
from cityblotter.functions.rules import BOROUGHS, service_request_rules
from cityblotter.functions.text import blank_to_null, is_blank, upper_in
from cityblotter.operators import cleaning
from cityblotter.operators.counting import count_by, order_by_keys, top_k_per_group
from cityblotter.operators.duplicates import repeated_keys
from cityblotter.sources.headers import drop_header_copies
from cityblotter.sources.tables import read_service_requests


def raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request export, 26 text columns by position, header copies removed."""
    return drop_header_copies(read_service_requests(spark, data_dir))


def kept_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the request cleaner keeps: agency, location type, borough as given.

    Header copies need no test of their own: they fail the agency gate.
    """
    return cleaning.clean_service_requests(read_service_requests(spark, data_dir))


CLEAN_SERVICE_REQUESTS_SQL = """
SELECT agency, location_type, borough
FROM service_requests_raw
WHERE upper(agency) IN ('NYPD', 'HPD', 'DOT', 'DCA', 'DOHMH', 'DEP', 'DPR', 'DSNY', 'DOB', 'DHS',
                        'DOITT', 'CHALL', 'TLC', 'HRA')
  AND location_type <> ''
  AND upper(borough) IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
"""


def clean_service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose agency, location type and borough pass; those three as given."""
    return kept_requests(spark, data_dir)


def annotate_service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw request's three gated values with base type and validity tags."""
    return cleaning.annotate_service_requests(read_service_requests(spark, data_dir))


ANNOTATE_SERVICE_REQUESTS_SQL = """
SELECT agency, 'STRING' AS agency_base_type,
       CASE WHEN coalesce(agency, '') = '' THEN 'NULL'
            WHEN upper(agency) IN ('NYPD', 'HPD', 'DOT', 'DCA', 'DOHMH', 'DEP', 'DPR', 'DSNY', 'DOB', 'DHS',
                                   'DOITT', 'CHALL', 'TLC', 'HRA') THEN 'VALID' ELSE 'INVALID' END
         AS agency_validity,
       location_type, 'STRING' AS location_type_base_type,
       CASE WHEN coalesce(location_type, '') = '' THEN 'NULL' ELSE 'VALID' END AS location_type_validity,
       borough, 'STRING' AS borough_base_type,
       CASE WHEN coalesce(borough, '') = '' THEN 'NULL'
            WHEN upper(borough) IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND') THEN 'VALID'
            ELSE 'INVALID' END AS borough_validity
FROM service_requests_raw
"""


def quarantine_rejected_service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw request failing a gate, with the failing column names."""
    return cleaning.quarantine_service_requests(read_service_requests(spark, data_dir))


QUARANTINE_REJECTED_SERVICE_REQUESTS_SQL = """
WITH t AS (
  SELECT unique_key, agency, location_type, borough,
         list_filter([
           CASE WHEN NOT coalesce(upper(agency) IN ('NYPD', 'HPD', 'DOT', 'DCA', 'DOHMH', 'DEP', 'DPR', 'DSNY',
                                                    'DOB', 'DHS', 'DOITT', 'CHALL', 'TLC', 'HRA'), false)
                THEN 'agency' END,
           CASE WHEN coalesce(location_type, '') = '' THEN 'location_type' END,
           CASE WHEN NOT coalesce(upper(borough) IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND'),
                                  false)
                THEN 'borough' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM service_requests_raw)
SELECT * FROM t WHERE len(failed_rules) > 0
"""


def service_request_validity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (gated column, validity label) over the whole raw export."""
    return cleaning.validity_summary(read_service_requests(spark, data_dir), service_request_rules())


SERVICE_REQUEST_VALIDITY_SUMMARY_SQL = f"""
WITH a AS ({ANNOTATE_SERVICE_REQUESTS_SQL})
SELECT 'agency' AS column_name, agency_validity AS validity, count(*) AS n FROM a GROUP BY 2
UNION ALL
SELECT 'location_type', location_type_validity, count(*) FROM a GROUP BY 2
UNION ALL
SELECT 'borough', borough_validity, count(*) FROM a GROUP BY 2
"""


def police_requests_by_location_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw requests of agency exactly 'NYPD' per location class."""
    raw = read_service_requests(spark, data_dir)
    police = raw.where(F.col("agency") == F.lit("NYPD"))
    return order_by_keys(
        count_by(police, location_class("location_type").alias("location_class")), "location_class"
    )


POLICE_REQUESTS_BY_LOCATION_CLASS_SQL = f"""
SELECT {LOCATION_CLASS_SQL_TEMPLATE.format(c="location_type")} AS location_class, count(*) AS n
FROM service_requests_raw WHERE agency = 'NYPD' GROUP BY 1 ORDER BY 1
"""


def service_requests_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept requests per upper-cased agency."""
    return count_by(kept_requests(spark, data_dir), F.upper("agency").alias("agency"))


SERVICE_REQUESTS_BY_AGENCY_SQL = f"""
SELECT upper(agency) AS agency, count(*) AS n FROM ({CLEAN_SERVICE_REQUESTS_SQL}) AS kept GROUP BY 1
"""


def service_requests_by_borough_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept requests per upper-cased (borough, agency)."""
    kept = kept_requests(spark, data_dir)
    return count_by(kept, F.upper("borough").alias("borough"), F.upper("agency").alias("agency"))


SERVICE_REQUESTS_BY_BOROUGH_AGENCY_SQL = f"""
SELECT upper(borough) AS borough, upper(agency) AS agency, count(*) AS n
FROM ({CLEAN_SERVICE_REQUESTS_SQL}) AS kept GROUP BY 1, 2
"""


def requests_by_agency_location_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept requests per upper-cased agency and location class."""
    kept = kept_requests(spark, data_dir)
    return count_by(
        kept, F.upper("agency").alias("agency"), location_class("location_type").alias("location_class")
    )


REQUESTS_BY_AGENCY_LOCATION_CLASS_SQL = f"""
SELECT upper(agency) AS agency, {LOCATION_CLASS_SQL_TEMPLATE.format(c="location_type")} AS location_class,
       count(*) AS n
FROM ({CLEAN_SERVICE_REQUESTS_SQL}) AS kept GROUP BY 1, 2
"""


def repeated_service_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request keys on two or more rows, with how many distinct versions they have."""
    return repeated_keys(raw_requests(spark, data_dir), "unique_key")


REPEATED_SERVICE_REQUEST_KEYS_SQL = """
WITH raw AS (
  SELECT * FROM service_requests_raw
  WHERE NOT (unique_key IS NOT DISTINCT FROM 'UNIQUE_KEY' AND created_date IS NOT DISTINCT FROM 'CREATED_DATE'
    AND closed_date IS NOT DISTINCT FROM 'CLOSED_DATE' AND agency IS NOT DISTINCT FROM 'AGENCY'
    AND agency_name IS NOT DISTINCT FROM 'AGENCY_NAME' AND complaint_type IS NOT DISTINCT FROM 'COMPLAINT_TYPE'
    AND descriptor IS NOT DISTINCT FROM 'DESCRIPTOR' AND location_type IS NOT DISTINCT FROM 'LOCATION_TYPE'
    AND incident_zip IS NOT DISTINCT FROM 'INCIDENT_ZIP'
    AND incident_address IS NOT DISTINCT FROM 'INCIDENT_ADDRESS'
    AND street_name IS NOT DISTINCT FROM 'STREET_NAME' AND cross_street_1 IS NOT DISTINCT FROM 'CROSS_STREET_1'
    AND cross_street_2 IS NOT DISTINCT FROM 'CROSS_STREET_2' AND address_type IS NOT DISTINCT FROM 'ADDRESS_TYPE'
    AND city IS NOT DISTINCT FROM 'CITY' AND landmark IS NOT DISTINCT FROM 'LANDMARK'
    AND facility_type IS NOT DISTINCT FROM 'FACILITY_TYPE' AND status IS NOT DISTINCT FROM 'STATUS'
    AND due_date IS NOT DISTINCT FROM 'DUE_DATE'
    AND resolution_description IS NOT DISTINCT FROM 'RESOLUTION_DESCRIPTION'
    AND resolution_updated_date IS NOT DISTINCT FROM 'RESOLUTION_UPDATED_DATE'
    AND community_board IS NOT DISTINCT FROM 'COMMUNITY_BOARD' AND bbl IS NOT DISTINCT FROM 'BBL'
    AND borough IS NOT DISTINCT FROM 'BOROUGH' AND latitude IS NOT DISTINCT FROM 'LATITUDE'
    AND longitude IS NOT DISTINCT FROM 'LONGITUDE'))
SELECT unique_key, count(*) AS rows, count(DISTINCT r) AS versions
FROM raw AS r GROUP BY unique_key HAVING count(*) >= 2
"""


def service_request_resolution_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from creation to closing per upper-cased agency (blank agency as NULL).

    Both stamps must be valid ``MM/DD/YYYY hh:mm:ss AM`` readings with closing
    not before creation.  Seconds are counted on a zone-free calendar, so the
    result does not depend on the session time zone.
    """
    raw = read_service_requests(spark, data_dir)
    # Each stamp is parsed once in its own projection; it is used twice above,
    # so the optimizer keeps the projection rather than inlining the parse.
    stamps = raw.select(
        F.upper(blank_to_null("agency")).alias("agency"),
        stamp_12h_seconds("created_date").alias("created"),
        stamp_12h_seconds("closed_date").alias("closed"),
    )
    # Hours are NULL for rows without two valid stamps in order; the aggregates
    # skip NULLs, so no filter is placed on the parsed values (a filter there
    # would be pushed below the projection and parse every stamp again).
    hours = F.when(F.col("closed") >= F.col("created"), (F.col("closed") - F.col("created")) / F.lit(3600.0))
    timed = stamps.select("agency", hours.alias("hours"))
    return (
        timed.groupBy("agency")
        .agg(F.count("hours").alias("n"), F.avg("hours").alias("mean_hours"), F.max("hours").alias("max_hours"))
        .where(F.col("n") > 0)
    )


SERVICE_REQUEST_RESOLUTION_HOURS_SQL = """
WITH t AS (
  SELECT upper(nullif(agency, '')) AS agency,
         CASE WHEN regexp_full_match(created_date,
                   '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
              THEN try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p') END AS created,
         CASE WHEN regexp_full_match(closed_date,
                   '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
              THEN try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p') END AS closed
  FROM service_requests_raw)
SELECT agency, count(*) AS n,
       avg(epoch(closed) - epoch(created)) / 3600.0 AS mean_hours,
       max(epoch(closed) - epoch(created)) / 3600.0 AS max_hours
FROM t WHERE created IS NOT NULL AND closed IS NOT NULL AND closed >= created
GROUP BY 1
"""


def top_complaint_types_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent complaint types in each of the five boroughs."""
    raw = read_service_requests(spark, data_dir)
    rows = raw.where(upper_in("borough", BOROUGHS) & ~is_blank("complaint_type"))
    counts = count_by(rows, F.upper("borough").alias("borough"), "complaint_type")
    top = top_k_per_group(counts, ["borough"], [F.desc("n"), F.asc("complaint_type")], 5)
    return top.select("borough", "rank", "complaint_type", "n")


TOP_COMPLAINT_TYPES_PER_BOROUGH_SQL = """
WITH c AS (
  SELECT upper(borough) AS borough, complaint_type, count(*) AS n
  FROM service_requests_raw
  WHERE upper(borough) IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
    AND coalesce(complaint_type, '') <> ''
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY borough ORDER BY n DESC, complaint_type) AS INTEGER) AS rank
      FROM c)
SELECT borough, rank, complaint_type, n FROM r WHERE rank <= 5
"""


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def open_service_requests_by_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests still open at each month end per upper-cased agency; copies count once.

    Each request adds one where it opens and takes one away where it closes.  The
    running sum of these changes per agency replaces a row per request and month.
    """
    requests = read_service_requests(spark, data_dir).where(
        is_blank("closed_date") | stamp_12h_date("closed_date").isNotNull()
    ).select(
        F.upper(blank_to_null("agency")).alias("agency"),
        "unique_key",
        _month_number(stamp_12h_date("created_date")).alias("opened"),
        _month_number(stamp_12h_date("closed_date")).alias("closed"),
    ).where("opened is not null")
    last = requests.agg(F.max("opened").alias("last"))
    # Months that an earlier row of the same request covers are not counted again.
    earlier = Window.partitionBy("agency", "unique_key").orderBy("opened", "closed").rowsBetween(
        Window.unboundedPreceding, -1
    )
    never = F.lit(1 << 30)
    spans = requests.where("closed is null or closed > opened").withColumn("closed", F.coalesce("closed", never))
    spans = spans.withColumn("opened", F.greatest("opened", F.max("closed").over(earlier))).where("opened < closed")
    changes = spans.select("agency", F.inline(F.array(
        F.struct(F.col("opened").alias("month"), F.lit(1).alias("change")),
        F.struct(F.col("closed").alias("month"), F.lit(-1).alias("change")),
    ))).groupBy("agency", "month").agg(F.sum("change").alias("change"))
    months = Window.partitionBy("agency").orderBy("month")
    levels = changes.select(
        "agency", "month", F.sum("change").over(months).alias("open_requests"), F.lead("month").over(months).alias("next")
    ).where("open_requests > 0").crossJoin(F.broadcast(last)).where("month <= last")
    each = levels.withColumn("month", F.explode(F.sequence("month", F.least(F.col("next") - 1, "last"))))
    month_end = F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)))
    return each.select("agency", month_end.alias("month_end"), "open_requests")


OPEN_SERVICE_REQUESTS_BY_MONTH_END_SQL = """
WITH r AS (
  SELECT upper(nullif(agency, '')) AS agency, unique_key, try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p') AS created,
         try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p') AS closed
  FROM service_requests_raw
  WHERE try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
    AND (coalesce(closed_date, '') = '' OR try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL)),
m AS (SELECT unnest(generate_series(date_trunc('month', min(created)), max(created), INTERVAL 1 MONTH)) AS month FROM r)
SELECT agency, last_day(month) AS month_end, count(DISTINCT unique_key) AS open_requests
FROM m JOIN r ON created < month + INTERVAL 1 MONTH AND (closed IS NULL OR closed >= month + INTERVAL 1 MONTH)
GROUP BY ALL
"""


def request_survival_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long requests stay open, per agency and age in whole days at which any closed.

    A request that is still open counts up to the latest time in the table, so an
    agency with a backlog doesn't look fast.  ``share_open`` is the estimated share of
    requests open for longer than ``days`` (product-limit estimate).  Rows of one
    request count once, from their earliest creation to their latest closing.
    """
    stamps = read_service_requests(spark, data_dir).where(
        is_blank("closed_date") | stamp_12h_date("closed_date").isNotNull()
    ).select(
        F.upper(blank_to_null("agency")).alias("agency"),
        "unique_key",
        stamp_12h_seconds("created_date").alias("created"),
        stamp_12h_seconds("closed_date").alias("closed"),
    ).where("created is not null")
    requests = stamps.groupBy("agency", "unique_key").agg(F.min("created").alias("created"), F.max("closed").alias("closed"))
    latest = stamps.agg(F.max(F.greatest("created", "closed")).alias("latest"))
    aged = requests.where("closed is null or closed >= created").crossJoin(F.broadcast(latest)).select(
        "agency", F.floor((F.coalesce("closed", "latest") - F.col("created")) / 86400).cast("int").alias("days"), "closed"
    )
    counts = aged.groupBy("agency", "days").agg(F.count("*").alias("n"), F.count("closed").alias("closed"))
    ages = Window.partitionBy("agency").orderBy("days")
    at_risk = F.sum("n").over(ages.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    table = counts.withColumn("at_risk", at_risk).where("closed > 0")
    return table.select(
        "agency", "days", "at_risk", "closed", F.product(1 - F.col("closed") / F.col("at_risk")).over(ages).alias("share_open")
    )


REQUEST_SURVIVAL_BY_AGENCY_SQL = """
WITH t AS (
  SELECT upper(nullif(agency, '')) AS agency, unique_key, try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p') AS created,
         try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p') AS closed
  FROM service_requests_raw
  WHERE try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
    AND (coalesce(closed_date, '') = '' OR try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL)),
r AS (SELECT agency, unique_key, min(created) AS created, max(closed) AS closed FROM t GROUP BY ALL),
a AS (
  SELECT agency, closed IS NOT NULL AS done,
         floor(epoch(coalesce(closed, (SELECT max(greatest(created, closed)) FROM t)) - created) / 86400)::INTEGER AS days
  FROM r WHERE closed IS NULL OR closed >= created),
d AS (SELECT DISTINCT agency, days FROM a WHERE done),
c AS (
  SELECT d.agency, d.days, count(*) AS at_risk, count(*) FILTER (WHERE done AND a.days = d.days) AS closed
  FROM d JOIN a ON a.agency IS NOT DISTINCT FROM d.agency AND a.days >= d.days GROUP BY ALL)
SELECT agency, days, at_risk, closed, product(1 - closed / at_risk) OVER (PARTITION BY agency ORDER BY days) AS share_open
FROM c
"""

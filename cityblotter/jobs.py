"""Batch jobs that write their results, and a command line to run them.

The jobs follow the production layout: clean each export once into a Parquet
table (with a quarantine table of rejected rows beside it), then compute every
count from the stored cleaned table, which is narrow and already filtered, so
the validity gates run once per export rather than once per count.  Each
count goes to its own folder of comma-separated files.

    python -m cityblotter clean-complaints  DATA_DIR OUT_DIR
    python -m cityblotter complaint-counts  OUT_DIR
    python -m cityblotter clean-requests    DATA_DIR OUT_DIR
    python -m cityblotter incident-dashboard DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.functions.calendar import day_token, month_token, padded_date, weekday_of
from cityblotter.functions.locations import location_class
from cityblotter.operators import cleaning
from cityblotter.operators.counting import count_by, order_by_keys
from cityblotter.operators.reports import unpadded
from cityblotter.plans.complaints import core_complaints, full_complaints, quarantine_rejected_complaints
from cityblotter.plans.exports import publish_incident_queries_json_to
from cityblotter.plans.service_requests import kept_requests
from cityblotter.session import build_session, path_join
from cityblotter.sources.sinks import write_csv, write_table, write_text_column
from cityblotter.sources.tables import read_service_requests

CORE_TABLE = "complaints_core"
FULL_TABLE = "complaints_full"
STRICT_TABLE = "complaints_full_strict"
QUARANTINE_TABLE = "complaints_quarantine"
REQUEST_TABLE = "service_requests_clean"
REQUEST_QUARANTINE_TABLE = "service_requests_quarantine"


def clean_complaints(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the core, full and strict cleaned tables and the core quarantine."""
    write_table(core_complaints(spark, data_dir), path_join(out_dir, CORE_TABLE))
    write_table(full_complaints(spark, data_dir), path_join(out_dir, FULL_TABLE))
    write_table(full_complaints(spark, data_dir, strict=True), path_join(out_dir, STRICT_TABLE))
    write_table(quarantine_rejected_complaints(spark, data_dir), path_join(out_dir, QUARANTINE_TABLE))


def complaint_counts(core: DataFrame) -> dict[str, DataFrame]:
    """Every count of the cleaned core table, by output folder name."""
    return {
        "by_day_of_month": order_by_keys(count_by(core, day_token("rpt_dt").alias("day")), "day"),
        "by_month": order_by_keys(count_by(core, month_token("rpt_dt").alias("month")), "month"),
        "by_weekday": order_by_keys(
            count_by(core, weekday_of(padded_date("rpt_dt")).cast("int").alias("weekday")), "weekday"),
        "by_law_category": order_by_keys(count_by(core, "law_cat_cd"), "law_cat_cd"),
        "by_law_borough": order_by_keys(count_by(core, "law_cat_cd", "boro_nm"), "law_cat_cd", "boro_nm"),
        "by_key_code": order_by_keys(count_by(core, "ky_cd"), "ky_cd"),
        "by_key_code_borough": order_by_keys(count_by(core, "ky_cd", "boro_nm"), "ky_cd", "boro_nm"),
        "by_borough": order_by_keys(count_by(core, "boro_nm"), "boro_nm"),
    }


def write_complaint_counts(spark: SparkSession, out_dir: str) -> None:
    """Counts from the stored core table, each in its own CSV folder, plus the
    borough text lines and the four chart feeds with a ``label,value`` header."""
    core = spark.read.parquet(path_join(out_dir, CORE_TABLE))
    counts = complaint_counts(core)
    for name, df in counts.items():
        write_csv(df, path_join(out_dir, "counts", name), header=False)
    write_text_column(core, "boro_nm", path_join(out_dir, "borough_lines"))
    feeds = {"day": ("by_day_of_month", "day", True), "month": ("by_month", "month", True),
             "law_category": ("by_law_category", "law_cat_cd", False), "borough": ("by_borough", "boro_nm", False)}
    for series, (name, key, strip) in feeds.items():
        label = unpadded(F.col(key)) if strip else F.col(key)
        feed = counts[name].select(label.alias("label"), F.col("n").alias("value"))
        write_csv(feed.coalesce(1), path_join(out_dir, "chart_feeds", series), header=True)


def clean_requests(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the cleaned request table, its quarantine and the police location counts."""
    raw = read_service_requests(spark, data_dir)
    write_table(kept_requests(spark, data_dir), path_join(out_dir, REQUEST_TABLE))
    write_table(cleaning.quarantine_service_requests(raw), path_join(out_dir, REQUEST_QUARANTINE_TABLE))
    police = raw.where(F.col("agency") == F.lit("NYPD"))
    counts = order_by_keys(count_by(police, location_class("location_type").alias("location_class")),
                           "location_class")
    write_csv(counts, path_join(out_dir, "counts", "police_location_classes"), header=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cityblotter", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("clean-complaints", "clean-requests", "incident-dashboard"):
        p = sub.add_parser(name)
        p.add_argument("data_dir")
        p.add_argument("out_dir")
    p = sub.add_parser("complaint-counts")
    p.add_argument("out_dir")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.job == "clean-complaints":
        clean_complaints(spark, args.data_dir, args.out_dir)
    elif args.job == "complaint-counts":
        write_complaint_counts(spark, args.out_dir)
    elif args.job == "clean-requests":
        clean_requests(spark, args.data_dir, args.out_dir)
    else:
        publish_incident_queries_json_to(spark, args.data_dir, args.out_dir)

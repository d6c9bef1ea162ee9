"""Annotate, clean, quarantine and summarise text tables by validity rules.

All of these are narrow, map-only plans (scan -> project/filter), except the
validity summary, which ends in one small aggregate.  Tags are built in one
``select`` so Catalyst evaluates each shared sub-expression once, and a gate is
the AND of the rules' boolean forms, so no label string is built for rows
that are only filtered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityblotter.functions import profiling as P
from cityblotter.functions.rules import (
    END_DATE_BLANK_LABEL,
    HOUSING_BLANK_LABEL,
    PARK_BLANK_LABEL,
    Rule,
    all_pass,
    core_rules,
    full_rules,
    gates,
    service_request_rules,
)
from cityblotter.functions.text import is_blank
from cityblotter.schemas import COMPLAINT_COLUMNS, CORE_COLUMNS, SERVICE_REQUEST_GATED_COLUMNS

TagFn = Callable[[Column], Column]
AnnotationSpec = Sequence[tuple[str, Sequence[tuple[str, TagFn]]]]


# ------------------------------------------------------------ annotation specs

def core_annotation() -> AnnotationSpec:
    """Tags of the eight core complaint columns (8 values, 19 tags)."""
    r = core_rules()
    return [
        ("cmplnt_num", [("base_type", P.base_string), ("validity", r["cmplnt_num"].label)]),
        ("cmplnt_fr_dt", [("semantic_type", P.semantic_date), ("validity", r["cmplnt_fr_dt"].label)]),
        ("cmplnt_fr_tm", [("validity", r["cmplnt_fr_tm"].label)]),
        ("rpt_dt", [("base_type", P.base_date), ("semantic_type", P.semantic_date),
                    ("validity", r["rpt_dt"].label)]),
        ("ky_cd", [("base_type", P.base_int), ("semantic_type", P.semantic_code),
                   ("validity", r["ky_cd"].label)]),
        ("crm_atpt_cptd_cd", [("semantic_type", P.semantic_status),
                              ("validity", r["crm_atpt_cptd_cd"].label)]),
        ("law_cat_cd", [("base_type", P.base_string), ("semantic_type", P.semantic_crime_type),
                        ("validity", r["law_cat_cd"].label)]),
        ("boro_nm", [("base_type", P.base_string), ("semantic_type", P.semantic_borough),
                     ("validity", r["boro_nm"].label)]),
    ]


def full_annotation(strict: bool = False) -> AnnotationSpec:
    """Tags of all 24 complaint columns (24 values, 45 tags)."""
    r = full_rules(strict)
    s, d, i = P.base_string, P.base_date, P.base_int
    return [
        ("cmplnt_num", [("base_type", s), ("validity", r["cmplnt_num"].label)]),
        ("cmplnt_fr_dt", [("base_type", d), ("semantic_type", P.semantic_date),
                          ("validity", r["cmplnt_fr_dt"].label)]),
        ("cmplnt_fr_tm", [("validity", r["cmplnt_fr_tm"].label)]),
        ("cmplnt_to_dt", [("base_type", d), ("semantic_type", P.semantic_date),
                          ("validity", r["cmplnt_to_dt"].label)]),
        ("cmplnt_to_tm", [("validity", r["cmplnt_to_tm"].label)]),
        ("rpt_dt", [("base_type", d), ("semantic_type", P.semantic_date),
                    ("validity", r["rpt_dt"].label)]),
        ("ky_cd", [("base_type", i), ("semantic_type", P.semantic_code),
                   ("validity", r["ky_cd"].label)]),
        ("ofns_desc", [("base_type", s)]),
        ("pd_cd", [("base_type", i), ("semantic_type", P.semantic_code),
                   ("validity", r["pd_cd"].label)]),
        ("pd_desc", [("base_type", s)]),
        ("crm_atpt_cptd_cd", [("semantic_type", P.semantic_status),
                              ("validity", r["crm_atpt_cptd_cd"].label)]),
        ("law_cat_cd", [("base_type", s), ("semantic_type", P.semantic_crime_type),
                        ("validity", r["law_cat_cd"].label)]),
        ("juris_desc", [("base_type", s)]),
        ("boro_nm", [("base_type", s), ("semantic_type", P.semantic_borough),
                     ("validity", r["boro_nm"].label)]),
        ("precinct_cd", [("base_type", i)]),
        ("loc_of_occur", [("base_type", s), ("validity", r["loc_of_occur"].label)]),
        ("premises_desc", [("base_type", s)]),
        ("parks_nm", [("base_type", s)]),
        ("hadevelopt", [("base_type", s)]),
        ("x_coord", [("base_type", s), ("validity", r["x_coord"].label)]),
        ("y_coord", [("base_type", s), ("validity", r["y_coord"].label)]),
        ("latitude", [("base_type", s), ("validity", r["latitude"].label)]),
        ("longitude", [("base_type", s), ("validity", r["longitude"].label)]),
        ("lat_lon", [("base_type", s)]),
    ]


def service_request_annotation() -> AnnotationSpec:
    """Tags of the three gated service request columns (3 values, 6 tags)."""
    r = service_request_rules()
    return [
        (c, [("base_type", P.base_string), ("validity", r[c].label)])
        for c in SERVICE_REQUEST_GATED_COLUMNS
    ]


# ------------------------------------------------------------------- jobs

def annotate(df: DataFrame, spec: AnnotationSpec) -> DataFrame:
    """Each spec column unchanged, followed by its tags; no row is dropped."""
    out: list[Column] = []
    for name, tags in spec:
        c = F.col(name)
        out.append(c)
        out.extend(fn(c).alias(f"{name}_{suffix}") for suffix, fn in tags)
    return df.select(*out)


def clean(df: DataFrame, rules: dict[str, Rule], keep: Sequence[str]) -> DataFrame:
    """Rows passing every gate, projected to ``keep``; values are never changed."""
    return df.where(gates(rules)).select(*keep)


def failed_rules(rules: dict[str, Rule]) -> Column:
    """Names of the failing gates, in rule order; empty when all pass."""
    return F.array_compact(
        F.array(*[F.when(~rule.passes(name), F.lit(name)) for name, rule in rules.items()])
    )


def quarantine(df: DataFrame, rules: dict[str, Rule], keep: Sequence[str]) -> DataFrame:
    """Rows failing at least one gate, with ``failed_rules`` naming the columns.

    Together with :func:`clean` this splits the input exactly: the two outputs'
    row counts add up to the input's.
    """
    return (
        df.where(~all_pass(rules))
        .select(*keep, failed_rules(rules).alias("failed_rules"))
    )


def validity_summary(df: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """``(column_name, validity, n)``: how many rows carry each label per column.

    Labels are unpivoted with ``explode`` inside the scan stage and summed by a
    partial aggregate, so the shuffle carries at most one row per label per
    partition.
    """
    pairs = F.explode(
        F.array(*[
            F.struct(F.lit(name).alias("column_name"), rule.label(name).alias("validity"))
            for name, rule in rules.items()
        ])
    ).alias("p")
    return (
        df.select(pairs)
        .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.validity").alias("validity"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def fill_blanks(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Replace blank (NULL or '') cells of the given columns by a label.

    A value of only spaces is not blank and stays.  Applying it twice equals
    applying it once.
    """
    return df.select(*[
        F.when(is_blank(c), F.lit(labels[c])).otherwise(F.col(c)).alias(c) if c in labels else F.col(c)
        for c in df.columns
    ])


# ---------------------------------------------------- complaint and request jobs

def annotate_core_complaints(complaints: DataFrame) -> DataFrame:
    return annotate(complaints, core_annotation())


def annotate_full_complaints(complaints: DataFrame, strict: bool = False) -> DataFrame:
    return annotate(complaints, full_annotation(strict))


def annotate_service_requests(requests: DataFrame) -> DataFrame:
    return annotate(requests, service_request_annotation())


def clean_core_complaints(complaints: DataFrame) -> DataFrame:
    """Complaints whose eight core fields pass; those eight fields as given."""
    return clean(complaints, core_rules(), CORE_COLUMNS)


def clean_full_complaints(complaints: DataFrame, strict: bool = False) -> DataFrame:
    """Complaints whose 16 gated fields pass; all 24 fields as given."""
    return clean(complaints, full_rules(strict), COMPLAINT_COLUMNS)


def clean_service_requests(requests: DataFrame) -> DataFrame:
    """Requests whose agency, location type and borough pass; those three as given."""
    return clean(requests, service_request_rules(), SERVICE_REQUEST_GATED_COLUMNS)


def quarantine_core_complaints(complaints: DataFrame) -> DataFrame:
    return quarantine(complaints, core_rules(), COMPLAINT_COLUMNS)


def quarantine_service_requests(requests: DataFrame) -> DataFrame:
    return quarantine(requests, service_request_rules(), ("unique_key",) + SERVICE_REQUEST_GATED_COLUMNS)


def fill_missing_complaint_values(complaints: DataFrame) -> DataFrame:
    """Blank end dates, parks and developments get their placeholder labels."""
    return fill_blanks(complaints, {
        "cmplnt_to_dt": END_DATE_BLANK_LABEL,
        "parks_nm": PARK_BLANK_LABEL,
        "hadevelopt": HOUSING_BLANK_LABEL,
    })

"""Streaming jobs: files arrive in batches, the job stops and resumes from its
checkpoint, and the final table equals the batch result."""

from __future__ import annotations

import datetime
from cityblotter.schemas import COMPLAINT_COLUMNS, COMPLAINT_EXPORT_SCHEMA
from cityblotter.streaming.current_complaints import (
    current_complaints,
    quarantined_complaints,
    start_current_complaints,
)


def complaint_rows():
    """Made-up complaint rows: valid ones, copies, blanks and a header copy."""
    base = dict(zip(COMPLAINT_COLUMNS, [None] * len(COMPLAINT_COLUMNS)))
    good = {**base, "cmplnt_num": "100000123", "cmplnt_fr_dt": "01/05/2010", "cmplnt_fr_tm": "10:00:00",
            "rpt_dt": "01/06/2010", "ky_cd": "341", "crm_atpt_cptd_cd": "COMPLETED",
            "law_cat_cd": "FELONY", "boro_nm": "BRONX"}
    rows = []
    for i in range(30):
        rows.append({**good, "cmplnt_num": str(100000200 + i % 7),
                     "rpt_dt": f"01/{1 + i % 28:02d}/2010", "boro_nm": ["BRONX", "Queens", "QUEENS"][i % 3]})
    rows.append({**good, "boro_nm": ""})
    rows.append({**good, "law_cat_cd": "INFRACTION"})
    rows.append({c: c.upper() for c in COMPLAINT_COLUMNS})
    rows.append(dict(rows[0]))
    return [tuple(r[c] for c in COMPLAINT_COLUMNS) for r in rows]


def land(spark, rows, folder, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def schema():
    return ", ".join(f"{c} string" for c in COMPLAINT_COLUMNS)


def version(export_id, number, level):
    """A made-up version of a complaint."""
    day = datetime.date(2014, 1, 1) + datetime.timedelta(export_id)
    return (export_id, day, number, "01/05/2010", "10:00:00", "01/06/2010", "341", "COMPLETED", level, "BRONX")


def test_current_complaints_follow_the_latest_version_in_any_order(spark, tmp_path):
    src, table, cp = str(tmp_path / "in"), str(tmp_path / "current"), str(tmp_path / "cp")
    arrivals = [
        [version(5, "100000001", "FELONY"), version(2, "100000002", "FELONY"), version(3, "100000003", "VIOLATION")],
        # An older version arrives late, a valid one is replaced by an invalid one.
        [version(1, "100000001", "VIOLATION"), version(6, "100000002", "INFRACTION"), version(4, "100000004", "")],
        [version(7, "100000004", "FELONY"), version(8, None, "FELONY")],
    ]
    for rows in arrivals:
        land(spark, rows, src, COMPLAINT_EXPORT_SCHEMA)
        start_current_complaints(spark, src, table, cp).awaitTermination()
    start_current_complaints(spark, src, table, cp).awaitTermination()
    current = current_complaints(spark, table).select("export_id", "cmplnt_num").collect()
    assert sorted(map(tuple, current)) == [(3, "100000003"), (5, "100000001"), (7, "100000004")]
    assert sorted(r.export_id for r in quarantined_complaints(spark, table).collect()) == [6, 8]

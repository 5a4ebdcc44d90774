"""CSV extract parsing, JDBC round trips and file sinks."""

import csv
import datetime as dt
import io
import os

import pytest
from pricelens.schema import PANEL_SCHEMA
from pricelens.sources.storage import read_report_files, write_report_files
from pricelens.operators import quality as Q

HEADER = ",".join(f.name for f in PANEL_SCHEMA.fields)
# Made-up extract lines for the test, with the defects extract files are known to carry.
LINES = [
    "﻿" + HEADER,
    "AAA,2020-01-02,1.5,1.6,1000,1,2020,1,2,3,4,5,6",
    '"BBB", 2020-01-03 ,NA,n/a,"1,234",2,2020,,NULL,null,NaN,None,-',
    "NA,2020/01/04,1e2,2.5E1,7,3,2020,#N/A,<NA>,nan,N/A,1,2\r",
    "",
    "   \r",
    "CCC,2020-01-05,1,2,3,4",
    "DDD,2020-01-06,1,2,3,4,2020,1,2,3,4,5,6,7",
    "Vendor note: prices restated, see the attached memo",
    'EEE,2020-01-07,x,2,3,q,2020,1,2,3,4,5,"6"',
]


def lines_frame(spark, files=("a.csv",)):
    rows = []
    lid = 0
    for f in files:
        for i, text in enumerate(LINES):
            lid += 1
            rows.append((lid, f, i + 1, text))
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def brute_parse(text):
    """Parse one line with Python's csv module and the onboarding rules."""
    text = text[:-1] if text.endswith("\r") else text
    fields = next(csv.reader(io.StringIO(text), skipinitialspace=False))
    return fields


def test_report_files_round_trip_per_dimension(spark, scratch_dir):
    df = spark.createDataFrame([("AAA", "2020-01-01", 1.0, 1.1, 5.0, 1, 2020), (None, "x", None, None, None, 9, 1999)],
                               "ticker string, trade_date string, open_price double, close_price double, volume double, quarter int, year int")
    report = Q.consolidated_report(df, dt.date(2026, 1, 2))
    path = os.path.join(scratch_dir, "report")
    write_report_files(report, path)
    write_report_files(report, path)
    back = read_report_files(spark, path)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in report.schema]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, report.collect()))
    validity = read_report_files(spark, os.path.join(path, "check_type=Validity"))
    assert validity.count() == 7


def test_quarantine_and_clean_tables_partition_the_panel(spark, data_root, scratch_dir):
    from pricelens.plans import quality_jobs

    data = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "split")
    clean = quality_jobs.quarantine_split_job(spark, data, out)
    quarantined = quality_jobs.quarantine_table(spark, out)
    total = spark.read.parquet(f"{data}/daily_prices.parquet").count()
    assert clean.count() + quarantined.count() == total
    assert quarantined.where("size(failed_rules) = 0").count() == 0


def split_outside_quotes(text):
    """Split on commas that are not inside double quotes, scanning character by character."""
    fields, current, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return fields

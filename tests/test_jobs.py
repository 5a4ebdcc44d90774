"""Stored-table jobs that write results: history appends, dimension choice and the profiling run."""

import datetime as dt
import os
import pathlib

import pytest
from pyspark.sql import functions as F

from pricelens.operators import quality as Q
from pricelens.operators.feed import merge_latest
from pricelens.plans import  profile_jobs, quality_jobs
from pricelens.plans.tables import REPORT_DATE, panel
from pricelens.sources.storage import write_months


def test_report_history_appends_each_run(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    history = os.path.join(scratch_dir, "history")
    spark.read.parquet(f"{data}/dq_report_history.parquet").write.parquet(history)
    before = spark.read.parquet(history).count()
    first = quality_jobs.dq_report_run_job(spark, data, history_path=history, show=False).count()
    second = quality_jobs.dq_single_dimension_run_job(spark, data, "Conformity", history_path=history).count()
    stored = spark.read.parquet(history)
    assert (first, second) == (26, 5)
    assert stored.count() == before + 31
    runs = stored.groupBy("run_id").count().orderBy("run_id").collect()[-2:]
    assert [r["count"] for r in runs] == [26, 5]


@pytest.mark.parametrize("dimension,rows", [("completeness", 13), ("UNIQUENESS", 1), ("validity", 7), ("Conformity", 5)])
def test_single_dimension_rows(spark, data_root, dimension, rows):
    p = panel(spark, os.path.join(data_root, "sf0.001"))
    assert Q.single_dimension_report(p, dimension, REPORT_DATE).count() == rows


def test_unknown_dimension_is_an_error(spark, data_root):
    p = panel(spark, os.path.join(data_root, "sf0.001"))
    with pytest.raises(ValueError):
        Q.single_dimension_report(p, "timeliness", REPORT_DATE)


def test_profile_run_writes_every_figure(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "profile")
    index = {r["figure"]: r for r in profile_jobs.eda_profile_run_job(spark, data, out, show=False).collect()}
    assert len(index) == 18
    stored = spark.read.parquet(index["quality_summary"]["path"]).collect()
    assert [tuple(r) for r in stored] == [tuple(r) for r in profile_jobs.quality_summary_job(spark, data).collect()]
    assert index["histogram_close"]["rows"] == 100


def files_by_month(table):
    """File names of every month of a table stored by month."""
    return {m.name: sorted(f.name for f in m.glob("*.parquet")) for m in pathlib.Path(table).glob("trade_month=*")}


def test_a_failed_merge_leaves_the_old_table(spark, scratch_dir):
    """Made-up rows: a value of the second month cannot be computed."""
    table = os.path.join(scratch_dir, "panel")
    old = spark.createDataFrame([("A", "2025-01-02", 1), ("A", "2025-02-03", 2), ("A", "no date", 3)], "ticker string, trade_date string, x int")
    write_months(old, table)
    files = files_by_month(table)
    broken = old.withColumn("x", F.when(F.col("x") == 2, F.raise_error(F.lit("made to fail"))).otherwise(9).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        write_months(broken, table)
    assert files_by_month(table) == files and set(files) == {"trade_month=202501", "trade_month=202502", "trade_month=0"}

"""Jobs over tables stored in several files, and exact figures of small made-up panels."""

import datetime as dt

from pyspark.sql import functions as F

from pricelens.operators.feed import merge_latest
from pricelens.operators.profiling import missing_values
from pricelens.operators.quality import rule_report
from pricelens.plans import quality_jobs, stream_jobs
from pricelens.plans.tables import read_table


def test_streams_read_a_feed_of_several_files(spark, data_root, scratch_dir):
    one = f"{data_root}/sf0.001"
    read_table(spark, one, "price_feed").repartition(5).write.parquet(f"{scratch_dir}/price_feed.parquet")
    for job in (stream_jobs.stream_feed_upsert_restart_job, stream_jobs.stream_dq_counts_job, stream_jobs.stream_portfolio_returns_job, stream_jobs.stream_batch_quality_job):
        whole, parts = ([tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in job(spark, d).collect()] for d in (one, scratch_dir))
        assert whole and sorted(map(repr, whole)) == sorted(map(repr, parts)), job.__name__


def test_replaced_rows_keep_the_columns_a_feed_lacks(spark):
    columns = "ticker string, trade_date string, open_price double, close_price double, volume double, quarter int, year int, current_ratio double"
    panel = spark.createDataFrame([("AAAA", "2025-07-01", 1.0, 1.0, 5.0, 3, 2025, 0.5), ("AAAA", "2025-07-01", 1.0, 2.0, 5.0, 3, 2025, 0.7), ("BBBB", "2025-07-01", 1.0, 1.0, 5.0, 3, 2025, 0.9)], columns)
    loaded = dt.datetime(2025, 7, 2)
    feed = spark.createDataFrame([("AAAA", "2025-07-01", 1.0, 3.0, 5.0, 3, 2025, loaded), ("CCCC", "2025-07-01", 1.0, 4.0, 5.0, 3, 2025, loaded)], columns.replace("current_ratio double", "loaded_at timestamp"))
    merged = merge_latest(panel, feed, keep_columns=panel.columns)
    wanted = {("AAAA", 3.0, 0.7), ("BBBB", 1.0, 0.9), ("CCCC", 4.0, None)}
    for df in (merged, merge_latest(merged, feed, keep_columns=panel.columns)):
        assert {(r["ticker"], r["close_price"], r["current_ratio"]) for r in df.collect()} == wanted


def test_missing_share_is_rounded_once(spark):
    df = spark.range(100_001).select(F.when(F.col("id") >= 5, F.col("id")).alias("x"))
    assert [tuple(r) for r in missing_values(df).collect()] == [(1, "x", 5, 0.0)]


def test_no_rules_give_no_rows(spark):
    assert rule_report(spark.range(3), []).count() == 0


def test_report_keeps_its_order_when_read_back(spark, data_root):
    rows = quality_jobs.dq_report_run_job(spark, f"{data_root}/sf0.001", show=False).select("check_type", "logical_attribute").collect()
    assert [r[0] for r in rows] == ["Completeness"] * 13 + ["Uniqueness"] + ["Validity"] * 7 + ["Conformity"] * 5
    assert [r[1] for r in rows[:3]] == ["ticker", "trade_date", "open_price"]

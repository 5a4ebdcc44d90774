"""Streaming jobs: stops and restarts, batch splits, and agreement with batch results."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from pricelens.operators import feed as FD
from pricelens.operators import quality as Q
from pricelens.operators.returns import log_returns, portfolio_returns
from pricelens.schema import FEED_SCHEMA
from pricelens.streaming import feed_stream as S
from tests.frames import diff_rows, spark_rows

DAY = dt.date(2026, 1, 2)


def made_up_feed(n_loads=6, seed=11):
    """Feed rows invented for the test: restatements, late rows, ties on load time and odd values."""
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2025, 7, 1, 18, 0)
    for load in range(n_loads):
        at = base + dt.timedelta(days=load)
        for _ in range(25):
            t = rnd.choice(["AAA", "BBB", "QVZRX", "QVZRX", None, "bad"])
            d = (dt.date(2025, 7, 1) + dt.timedelta(days=rnd.randint(0, load))).isoformat()
            d = rnd.choice([d, d, d, None, "2025/07/02"])
            close = rnd.choice([10.0, 11.0, 12.0, None, float("nan"), -1.0])
            rows.append((load, at if rnd.random() < 0.7 else at + dt.timedelta(minutes=1), t, d,
                         rnd.choice([9.0, None]), close, 100.0, rnd.choice([3, 5]), 2025))
    return rows


def write_loads(spark, folder, rows, loads):
    for load in loads:
        part = [r for r in rows if r[0] == load]
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"load={load:03d}"))


def stream_of(spark, folder):
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def run(query):
    query.awaitTermination()


def test_latest_values_survive_restarts(spark, scratch_dir):
    rows = made_up_feed()
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    write_loads(spark, landing, rows, range(3))
    run(S.start_latest_values(stream_of(spark, landing), out, os.path.join(out, "_cp")))
    run(S.start_latest_values(stream_of(spark, landing), out, os.path.join(out, "_cp")))
    write_loads(spark, landing, rows, range(3, 6))
    run(S.start_latest_values(stream_of(spark, landing), out, os.path.join(out, "_cp")))
    got = S.latest_values(spark, out)
    expected = FD.latest_per_key(spark.createDataFrame(rows, FEED_SCHEMA), payload=S.LATEST_PAYLOAD).select(*got.columns)
    assert diff_rows(*spark_rows(got), *spark_rows(expected)) is None
    assert got.count() == got.select("ticker", "trade_date").distinct().count()


def test_report_counts_independent_of_batches(spark, scratch_dir):
    rows = made_up_feed(seed=5)
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    write_loads(spark, landing, rows, range(6))
    run(S.start_report_counts(stream_of(spark, landing), out, os.path.join(out, "_cp"), compact_every=2))
    got = S.report_from_counts(spark, out, DAY)
    whole = spark.createDataFrame(rows, FEED_SCHEMA).drop("batch_id", "loaded_at")
    expected = Q.consolidated_report(whole, DAY)
    assert diff_rows(*spark_rows(got), *spark_rows(expected)) is None


def test_portfolio_follows_latest_values(spark, scratch_dir):
    rows = made_up_feed(seed=9)
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    write_loads(spark, landing, rows, range(4))
    run(S.start_portfolio_returns(stream_of(spark, landing), out, os.path.join(out, "_cp")))
    write_loads(spark, landing, rows, range(4, 6))
    run(S.start_portfolio_returns(stream_of(spark, landing), out, os.path.join(out, "_cp")))
    got = S.portfolio_from_table(spark, out)
    latest = FD.latest_per_key(spark.createDataFrame(rows, FEED_SCHEMA), payload=S.LATEST_PAYLOAD)
    expected = portfolio_returns(log_returns(latest))
    assert diff_rows(*spark_rows(got), *spark_rows(expected)) is None


def test_batch_quality_matches_batch_aggregate(spark, scratch_dir):
    rows = made_up_feed(seed=13)
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    write_loads(spark, landing, rows, range(3))
    run(S.start_batch_quality(stream_of(spark, landing), out, os.path.join(scratch_dir, "_cp")))
    write_loads(spark, landing, rows, range(3, 6))
    run(S.start_batch_quality(stream_of(spark, landing), out, os.path.join(scratch_dir, "_cp")))
    got = S.batch_quality(spark, out)
    expected = S.batch_quality_aggregate(spark.createDataFrame(rows, FEED_SCHEMA))
    assert diff_rows(*spark_rows(got), *spark_rows(expected)) is None


def test_feed_merge_is_idempotent(spark):
    rows = made_up_feed(seed=21)
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    panel = spark.createDataFrame(
        [("AAA", "2025-07-01", 1.0, 2.0, 3.0, 3, 2025), ("ZZZ", "2025-07-01", 1.0, 2.0, 3.0, 3, 2025),
         ("ZZZ", "2025-07-01", 1.0, 2.0, 3.0, 3, 2025), (None, None, 1.0, 1.0, 1.0, 1, 2025)],
        "ticker string, trade_date string, open_price double, close_price double, volume double, quarter int, year int",
    )
    once = FD.merge_latest(panel, feed)
    twice = FD.merge_latest(once, feed)
    assert diff_rows(*spark_rows(once), *spark_rows(twice)) is None
    assert once.where(F.col("ticker") == "ZZZ").count() == 2 and once.where(F.col("ticker").isNull()).count() == 1


def test_compaction_keeps_latest_values(spark, scratch_dir):
    rows = made_up_feed(seed=17)
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    write_loads(spark, landing, rows, range(3))
    query = S.start_latest_values(stream_of(spark, landing), out, os.path.join(out, "_cp"))
    run(query)
    S.compact_latest_values(spark, out, query.lastProgress["batchId"])
    write_loads(spark, landing, rows, range(3, 6))
    run(S.start_latest_values(stream_of(spark, landing), out, os.path.join(out, "_cp")))
    got = S.latest_values(spark, out)
    expected = FD.latest_per_key(spark.createDataFrame(rows, FEED_SCHEMA), payload=S.LATEST_PAYLOAD).select(*got.columns)
    assert diff_rows(*spark_rows(got), *spark_rows(expected)) is None


def test_periodic_compaction_during_the_stream(spark, scratch_dir):
    rows = made_up_feed(seed=23)
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    write_loads(spark, landing, rows, range(6))
    run(S.start_latest_values(stream_of(spark, landing), out, os.path.join(out, "_cp"), compact_every=2))
    assert spark.read.parquet(os.path.join(out, "snapshots")).select("upto").distinct().count() >= 2
    got = S.latest_values(spark, out)
    expected = FD.latest_per_key(spark.createDataFrame(rows, FEED_SCHEMA), payload=S.LATEST_PAYLOAD).select(*got.columns)
    assert diff_rows(*spark_rows(got), *spark_rows(expected)) is None


def test_incremental_portfolio_with_late_rows_and_compaction(spark, scratch_dir):
    rows = made_up_feed(n_loads=9, seed=31)
    # A late restatement of the very first session, delivered last (made up for the test).
    late = dt.datetime(2025, 7, 20, 18, 0)
    rows += [(8, late, "AAA", "2025-07-01", 9.0, 15.0, 100.0, 3, 2025), (8, late, "BBB", "2025-06-30", 9.0, 3.0, 100.0, 2, 2025)]
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    for loads in (range(3), range(3, 7), range(7, 9)):
        write_loads(spark, landing, rows, loads)
        run(S.start_portfolio_returns(stream_of(spark, landing), out, os.path.join(out, "_cp"), compact_every=3))
    got = S.portfolio_from_table(spark, out)
    latest = FD.latest_per_key(spark.createDataFrame(rows, FEED_SCHEMA), payload=S.LATEST_PAYLOAD)
    expected = portfolio_returns(log_returns(latest))
    assert diff_rows(*spark_rows(got), *spark_rows(expected), rel=1e-9, abs_=1e-12) is None


def test_repeated_compaction_does_not_read_the_snapshot_it_replaces(spark, scratch_dir):
    rows = made_up_feed(seed=37)
    landing = os.path.join(scratch_dir, "landing")
    values, counts = os.path.join(scratch_dir, "values"), os.path.join(scratch_dir, "counts")
    write_loads(spark, landing, rows, range(4))
    run(S.start_latest_values(stream_of(spark, landing), values, os.path.join(values, "_cp"), compact_every=None))
    run(S.start_report_counts(stream_of(spark, landing), counts, os.path.join(counts, "_cp"), compact_every=None))
    last = 3
    S.compact_latest_values(spark, values, last)
    S.compact_report_counts(spark, counts, last)
    # A snapshot that was cut short, as by a lost job: the repetition must not build on it.
    nothing = spark.read.parquet(f"{values}/snapshots/upto={last}").where("false")
    nothing.write.mode("overwrite").parquet(f"{values}/snapshots/upto={last}")
    zero = spark.read.parquet(f"{counts}/counts_snapshots/upto={last}").where("false")
    zero.write.mode("overwrite").parquet(f"{counts}/counts_snapshots/upto={last}")
    S.compact_latest_values(spark, values, last)
    S.compact_report_counts(spark, counts, last)
    feed = spark.createDataFrame([r for r in rows if r[0] <= last], FEED_SCHEMA)
    got = S.latest_values(spark, values)
    expected = FD.latest_per_key(feed, payload=S.LATEST_PAYLOAD).select(*got.columns)
    assert diff_rows(*spark_rows(got), *spark_rows(expected)) is None
    report = Q.consolidated_report(feed.drop("batch_id", "loaded_at"), DAY)
    assert diff_rows(*spark_rows(S.report_from_counts(spark, counts, DAY)), *spark_rows(report)) is None

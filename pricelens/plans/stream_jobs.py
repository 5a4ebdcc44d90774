"""Streaming jobs over the stored price feed.

The feed table is read as a file stream.  Each job runs the stream to the end of
the available data, then starts it again on the same checkpoint -- the restart
must resume after the committed batches and add nothing -- and returns the
final table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricelens.plans.tables import FEED, REPORT_DATE
from pricelens.sources.storage import run_dir
from pricelens.streaming import feed_stream as S


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    # As a pattern, the path may be one file or a folder of part files.
    return S.read_feed_stream(spark, f"{data_dir.rstrip('/')}/{FEED}.parque[t]")


def _run_twice(start) -> None:
    for _ in range(2):
        query = start()
        query.awaitTermination()


def stream_feed_upsert_restart_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest value per (ticker, trade_date) from the streamed feed, across a stop and restart."""
    out = out_dir or run_dir(spark, "stream_feed_upsert")
    _run_twice(lambda: S.start_latest_values(_feed(spark, data_dir), f"{out}/table", f"{out}/checkpoint"))
    return S.latest_values(spark, f"{out}/table")


def stream_portfolio_returns_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Equal-weighted portfolio return kept current from the streamed feed."""
    out = out_dir or run_dir(spark, "stream_portfolio_returns")
    _run_twice(lambda: S.start_portfolio_returns(_feed(spark, data_dir), f"{out}/table", f"{out}/checkpoint"))
    return S.portfolio_from_table(spark, f"{out}/table")


def stream_dq_counts_job(spark: SparkSession, data_dir: str, checked_on: dt.date = REPORT_DATE,
                         out_dir: str | None = None) -> DataFrame:
    """Consolidated quality report of the streamed feed's price columns."""
    out = out_dir or run_dir(spark, "stream_dq_counts")
    _run_twice(lambda: S.start_report_counts(_feed(spark, data_dir), f"{out}/counts", f"{out}/checkpoint"))
    return S.report_from_counts(spark, f"{out}/counts", checked_on)


def stream_batch_quality_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per load batch quality figures of the streamed feed."""
    out = out_dir or run_dir(spark, "stream_batch_quality")
    _run_twice(lambda: S.start_batch_quality(_feed(spark, data_dir), f"{out}/batches", f"{out}/checkpoint"))
    return S.batch_quality(spark, f"{out}/batches")

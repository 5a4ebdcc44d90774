"""Access to the stored tables of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

PANEL = "daily_prices"
EXTRACT_LINES = "price_csv"
FEED = "price_feed"
REPORT_HISTORY = "dq_report_history"
LIMITS = "quality_limits"
MEMBERS = "portfolio_members"

# Date stamped on reports by the stored-table jobs unless the caller gives one;
# fixed so that reruns reproduce the same rows.
REPORT_DATE = dt.date(2026, 1, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored price panel of ``data_dir``."""
    return read_table(spark, data_dir, PANEL)

"""Profiling jobs over the stored price panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import approx as A
from pricelens.operators import profiling as P
from pricelens.operators import returns as RT
from pricelens.plans.tables import panel
from pricelens.schema import DEFAULT_COLUMNS
from pricelens.sources.storage import run_dir

TOP_K = 10


def column_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-missing count of every panel column, with the row count."""
    return P.column_overview(panel(spark, data_dir))


def preview_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` panel rows in a stable order."""
    return P.preview(panel(spark, data_dir), n)


def describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary statistics of every numeric panel column."""
    return P.describe(panel(spark, data_dir))


def required_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and missing values of the columns risk needs."""
    return P.required_columns(panel(spark, data_dir))


def missing_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with missing values, worst first."""
    return P.missing_values(panel(spark, data_dir))


def temporal_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range, span, distinct dates, stored years and distinct tickers."""
    return P.temporal_coverage(panel(spark, data_dir))


def duplicate_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier (ticker, trade_date) key, and their share."""
    return P.duplicate_summary(panel(spark, data_dir))


def duplicate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row whose key occurs more than once."""
    return P.duplicate_rows(panel(spark, data_dir))


def sign_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative, zero and missing counts of close, volume and open."""
    return P.sign_profile(panel(spark, data_dir))


def entity_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per ticker."""
    return P.entity_counts(panel(spark, data_dir))


def entity_count_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of rows per ticker."""
    return P.entity_count_stats(panel(spark, data_dir))


def histogram_ticker_counts_job(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Histogram of rows per ticker."""
    return P.histogram(P.entity_counts(panel(spark, data_dir)), "n", bins)


def histogram_close_job(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Histogram of closing prices."""
    return P.histogram(panel(spark, data_dir), DEFAULT_COLUMNS.close, bins)


def _top_returns(p: DataFrame, k: int = TOP_K) -> tuple[DataFrame, DataFrame]:
    """Returns of the top-k tickers, and the (rank, ticker, n) table; at most k tickers, so broadcast."""
    top = P.top_entities(P.entity_counts(p), k)
    chosen = p.join(F.broadcast(top.select(F.col("ticker").alias(DEFAULT_COLUMNS.ticker))),
                    DEFAULT_COLUMNS.ticker, "left_semi")
    return RT.entity_returns(RT.entity_daily_close(chosen)), top


def histogram_returns_job(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Histogram of the busiest ticker's daily simple returns."""
    returns, top = _top_returns(panel(spark, data_dir), 1)
    return P.histogram(returns, "simple_return", bins)


def box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of closing prices with exact quartiles."""
    return P.box_stats(panel(spark, data_dir), DEFAULT_COLUMNS.close)


def top_entities_job(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` tickers with the most rows."""
    return P.top_entities(P.entity_counts(panel(spark, data_dir)), k)


def entity_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily simple and log returns of the ten busiest tickers."""
    returns, _ = _top_returns(panel(spark, data_dir))
    return returns


def return_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each busy ticker's daily simple returns (std is its volatility)."""
    returns, _ = _top_returns(panel(spark, data_dir))
    return P.summary(returns, "simple_return", ["ticker"])


def ratio_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the financial ratio columns."""
    p = panel(spark, data_dir)
    return P.describe(p, P.ratio_columns(p))


def column_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of ratio columns."""
    return P.column_correlation(panel(spark, data_dir))


def cell_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table completeness of cells."""
    return P.cell_completeness(panel(spark, data_dir))


def quality_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality summary with flags."""
    return P.quality_summary(panel(spark, data_dir))


def sufficient_history_job(spark: SparkSession, data_dir: str, min_obs: int = 250) -> DataFrame:
    """Tickers with at least ``min_obs`` dated rows."""
    return P.sufficient_history(panel(spark, data_dir), min_obs)


def return_matrix_job(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Date by rank matrix of the busiest tickers' log returns."""
    returns, top = _top_returns(panel(spark, data_dir), k)
    return P.return_matrix(returns, top, k)


def return_correlation_job(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Pearson correlation of log returns between the busiest tickers."""
    returns, top = _top_returns(panel(spark, data_dir), k)
    return P.return_correlation(returns, top, k)


def approx_describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with estimated quartiles."""
    return A.approx_describe(panel(spark, data_dir))


def approx_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of closing prices from estimated quartiles."""
    return A.approx_box_stats(panel(spark, data_dir), DEFAULT_COLUMNS.close)


def approx_distinct_tickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tickers per stored year."""
    return A.approx_distinct_tickers(panel(spark, data_dir))


def approx_top_entities_job(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Estimated heaviest tickers from one frequent-items sketch."""
    return A.approx_top_entities(panel(spark, data_dir), k)


def eda_profile_run_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        show: bool = True) -> DataFrame:
    """Whole profiling run: every figure written as its own Parquet table, then an index.

    The panel is read from storage by each figure's own narrow scan (column
    pruning keeps each scan to the columns it needs).  The returned index lists
    each figure with its row count and location; the one-row quality summary is
    printed.
    """
    out = out_dir or run_dir(spark, "eda_profile_run")
    p = panel(spark, data_dir)
    returns, top = _top_returns(p)
    figures = {
        "column_overview": P.column_overview(p),
        "describe": P.describe(p),
        "missing_values": P.missing_values(p),
        "temporal_coverage": P.temporal_coverage(p),
        "duplicate_summary": P.duplicate_summary(p),
        "sign_profile": P.sign_profile(p),
        "entity_count_stats": P.entity_count_stats(p),
        "histogram_ticker_counts": P.histogram(P.entity_counts(p), "n", 50),
        "histogram_close": P.histogram(p, DEFAULT_COLUMNS.close, 100),
        "box_stats": P.box_stats(p, DEFAULT_COLUMNS.close),
        "top_entities": top,
        "return_stats": P.summary(returns, "simple_return", ["ticker"]),
        "ratio_summary": P.describe(p, P.ratio_columns(p)),
        "column_correlation": P.column_correlation(p),
        "cell_completeness": P.cell_completeness(p),
        "quality_summary": P.quality_summary(p),
        "sufficient_history": P.sufficient_history(p),
        "return_correlation": P.return_correlation(returns, top),
    }
    index = []
    for name, fig in figures.items():
        path = f"{out}/{name}"
        fig.write.mode("overwrite").parquet(path)
        index.append((name, path))
    if show:
        spark.read.parquet(f"{out}/quality_summary").show(truncate=False)
    entries = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit(name).alias("figure"), "rows", F.lit(path).alias("path"))
        for name, path in index
    ]
    result = entries[0]
    for e in entries[1:]:
        result = result.unionByName(e)
    return result

"""Returns and risk jobs over the stored price panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricelens.operators import returns as RT
from pricelens.operators import risk as R
from pricelens.plans.tables import panel
from pricelens.sources.storage import read_risk_series, run_dir, write_risk_series

RISK_SERIES_SCHEMA = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("PortfolioLogReturn", T.DoubleType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in R.VAR_COLUMNS + R.SVAR_COLUMNS]
)


def log_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker daily log returns of the stored panel."""
    return RT.log_returns(panel(spark, data_dir))


def portfolio_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weighted portfolio log return per date."""
    return RT.portfolio_returns(RT.log_return_groups(panel(spark, data_dir)))


def portfolio_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio returns with one stored (quarter, year) label per date."""
    return R.portfolio_series(panel(spark, data_dir))


def rolling_var_job(spark: SparkSession, data_dir: str,
                    report_years: Sequence[int] | None = R.STRESS_YEARS) -> DataFrame:
    """Rolling 252-day 99% VaR of the portfolio for ``report_years``."""
    return R.rolling_var(R.portfolio_series(panel(spark, data_dir)), report_years)


def stressed_returns_job(spark: SparkSession, data_dir: str,
                         stress_years: Sequence[int] = R.STRESS_YEARS) -> DataFrame:
    """Portfolio returns of the stress years."""
    return R.stressed_returns(R.portfolio_series(panel(spark, data_dir)), stress_years)


def rolling_stressed_var_job(spark: SparkSession, data_dir: str,
                             stress_years: Sequence[int] = R.STRESS_YEARS) -> DataFrame:
    """Rolling stressed VaR over the previous 252 stress-year returns."""
    return R.rolling_stressed_var(R.portfolio_series(panel(spark, data_dir)), stress_years)


def var_svar_all_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """VaR and SVaR for every date with a full VaR window."""
    return R.var_svar(R.portfolio_series(panel(spark, data_dir)), report_years=None)


def var_svar_run_job(spark: SparkSession, data_dir: str, stress_years: Sequence[int] = R.STRESS_YEARS,
                     report_years: Sequence[int] | None = R.STRESS_YEARS, out_dir: str | None = None,
                     show: bool = True) -> DataFrame:
    """Risk run: VaR and SVaR of the portfolio, written as Parquet partitioned by year and quarter.

    The whole output folder is replaced, so a rerun after a failure leaves one
    copy of the rows.  The returned rows are read back from the written files.
    """
    out = out_dir or run_dir(spark, "var_svar_run") + "/risk"
    series = R.var_svar(R.portfolio_series(panel(spark, data_dir)), stress_years, report_years)
    write_risk_series(series, out)
    stored = read_risk_series(spark, out, RISK_SERIES_SCHEMA)
    if show:
        stored.orderBy("trade_date").show(20)
        print(f"risk rows written: {stored.count()}")
    return stored


def entity_var_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """VaR and SVaR per ticker for the stress years."""
    return R.entity_var(panel(spark, data_dir))


def var_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, days whose portfolio loss exceeded the 1-day VaR."""
    return R.var_backtest(R.var_svar(R.portfolio_series(panel(spark, data_dir)), report_years=None))


def clean_panel_var_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """VaR and SVaR after removing rule-failing rows and collapsing repeated keys."""
    clean = R.clean_panel(panel(spark, data_dir))
    return R.var_svar(R.clean_portfolio_series(clean))

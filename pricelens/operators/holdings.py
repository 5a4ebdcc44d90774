"""Risk of weighted portfolios from their current holdings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.columns import as_date, col, nan_to_null
from pricelens.operators.risk import STRESS_YEARS, SVAR_COLUMNS, VAR_COLUMNS, add_var_svar, in_years
from pricelens.schema import DEFAULT_COLUMNS, PanelColumns


def holdings(members: DataFrame) -> DataFrame:
    """One row per portfolio and ticker with its share of the portfolio's weight.

    Rows without a ticker or a positive finite weight are left out, rows written twice
    count once, and the other rows of one position add up.
    """
    weight = F.col("weight")
    valid = members.where(F.col("ticker").isNotNull() & (weight > 0) & (weight < float("inf")))
    held = valid.select("portfolio_id", "ticker", "weight").distinct().groupBy("portfolio_id", "ticker").agg(F.sum("weight").alias("weight"))
    portfolio = Window.partitionBy("portfolio_id")  # one row per ticker held
    return held.select("portfolio_id", "ticker", (F.col("weight") / F.sum("weight").over(portfolio)).alias("weight_share"))


def portfolio_var(members: DataFrame, returns: DataFrame, stress_years: Sequence[int] = STRESS_YEARS,
                  report_years: Sequence[int] = STRESS_YEARS) -> DataFrame:
    """VaR and SVaR of every portfolio on its return dates in ``report_years``.

    ``returns`` holds (ticker, trade_date, r).  A portfolio's return is the weighted mean over
    the held tickers that have one that day; ``weight_covered`` is their share of its weight.
    """
    share = F.col("weight_share")
    series = (
        returns.where(F.col("r").isNotNull()).join(holdings(members), "ticker")
        .groupBy("portfolio_id", "trade_date")
        .agg((F.sum(share * F.col("r")) / F.sum(share)).alias("PortfolioLogReturn"), F.sum(share).alias("weight_covered"))
    )
    year = F.year("trade_date")
    rated = add_var_svar(series, stressed=in_years(year, stress_years), group_keys=["portfolio_id"], report=in_years(year, report_years))
    return rated.where(F.col(VAR_COLUMNS[0]).isNotNull()).select(
        "portfolio_id", "trade_date", "PortfolioLogReturn", "weight_covered", *VAR_COLUMNS, *SVAR_COLUMNS
    )


def uncovered_holdings(members: DataFrame, panel: DataFrame, min_observations: int = 250,
                       cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Holdings whose ticker has a close on fewer than ``min_observations`` dates, with the reason."""
    priced = panel.select(
        col(cols.ticker).alias("ticker"), as_date(panel, cols.date).alias("trade_date"), nan_to_null(col(cols.close).cast("double")).alias("close")
    ).where("ticker is not null and trade_date is not null and close is not null")
    # Repeated rows go before the shuffle by ticker, so a hot ticker brings one row per date.
    dates = priced.select("ticker", "trade_date").distinct().groupBy("ticker").agg(F.count("*").alias("n"))
    observations = F.coalesce("n", F.lit(0).cast("long"))
    return (
        holdings(members).join(dates, "ticker", "left")
        .withColumn("observations", observations)
        .where(F.col("observations") < min_observations)
        .select("portfolio_id", "ticker", "observations",
                F.when(F.col("observations") == 0, "no_prices").otherwise("short_history").alias("reason"), "weight_share")
    )

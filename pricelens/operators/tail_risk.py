"""What is derived from VaR: losses beyond it, the causes of breaches, and regulatory capital.

All inputs but the per-ticker returns have one row per trading date, so the ordered
windows over them are bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.stats import mean_beyond_rank
from pricelens.operators.risk import (
    CONFIDENCE,
    STRESS_YEARS,
    SVAR_COLUMNS,
    SVAR_MIN_OBS,
    VAR_COLUMNS,
    VAR_MIN_OBS,
    WINDOW,
    horizon_scaled,
    in_years,
    quantile_of_tail,
    with_loss_tails,
)

BACKTEST_DAYS = 250
AVERAGING_DAYS = 60
BASE_MULTIPLIER = 3.0
# Basel add-on to the multiplier by number of backtest exceptions; 0 up to 4, 1 from 10 on.
MULTIPLIER_ADD_ONS = {5: 0.40, 6: 0.50, 7: 0.65, 8: 0.75, 9: 0.85}


def expected_shortfall(series: DataFrame, stress_years: Sequence[int] = STRESS_YEARS, window: int = WINDOW,
                       var_min_obs: int = VAR_MIN_OBS, svar_min_obs: int = SVAR_MIN_OBS,
                       confidence: float = CONFIDENCE) -> DataFrame:
    """Mean loss beyond VaR and SVaR for every date with a VaR.

    The mean covers the losses ranked after the quantile in the very window it is drawn
    from; where none ranks after it (few stressed losses), it equals the quantile.
    """
    var, svar = VAR_COLUMNS[0], SVAR_COLUMNS[0]
    ranked = with_loss_tails(series, stressed=in_years(F.col("year"), stress_years), window=window, confidence=confidence)

    def beyond(losses: str, quantile: str):
        return F.when(F.col(quantile).isNotNull(), mean_beyond_rank(F.col(losses), F.col(f"{losses}_n"), confidence))

    rated = ranked.withColumns({
        var: quantile_of_tail("__tail", var_min_obs, confidence),
        svar: quantile_of_tail("__stail", svar_min_obs, confidence),
    }).where(F.col(var).isNotNull())
    means = rated.withColumns({"ES1Day99Rolling": beyond("__tail", var), "SES1Day99Rolling": beyond("__stail", svar)})
    return means.select(
        "trade_date",
        var, "ES1Day99Rolling", horizon_scaled(F.col("ES1Day99Rolling")).alias("ES10Day99Rolling"),
        svar, "SES1Day99Rolling", horizon_scaled(F.col("SES1Day99Rolling")).alias("SES10Day99Rolling"),
    )


def breach_drivers(return_groups: DataFrame, var_series: DataFrame) -> DataFrame:
    """What every ticker contributed to the portfolio return of days that lost more than their VaR.

    ``return_groups`` are counted log returns.  The contributions of a day add up to its
    portfolio return: a ticker's sum of returns over the day's number of returns.
    """
    breaches = var_series.where(-F.col("PortfolioLogReturn") > F.col(VAR_COLUMNS[0])).select(
        "trade_date", "PortfolioLogReturn", VAR_COLUMNS[0]
    )
    tickers = (
        return_groups.where(F.col("LogReturn").isNotNull())
        .join(breaches, "trade_date")
        .groupBy("trade_date", "ticker", "PortfolioLogReturn", VAR_COLUMNS[0])
        .agg(F.sum(F.col("LogReturn") * F.col("copies")).alias("total"), F.sum("copies").alias("n"))
    )
    day = Window.partitionBy("trade_date")  # one row per ticker
    return tickers.withColumn("contribution", F.col("total") / F.sum("n").over(day)).select(
        "trade_date", "ticker", "contribution", "PortfolioLogReturn", VAR_COLUMNS[0]
    )


def market_risk_capital(var_series: DataFrame) -> DataFrame:
    """Basel capital charge per day, as a share of portfolio value.

    Each charge is the larger of the day's 10-day figure and the multiplier times its
    60-day mean.  The multiplier rises with the VaR breaches of the 250 days before.  A day without SVaR
    takes over the latest earlier one.  Days need 250 earlier rows and an SVaR on all of the last 60.
    """
    order = Window.orderBy("trade_date")
    before = order.rowsBetween(-BACKTEST_DAYS, -1)
    recent = order.rowsBetween(1 - AVERAGING_DAYS, 0)
    breach = -F.col("PortfolioLogReturn") > F.col(VAR_COLUMNS[0])
    held = var_series.select(
        "trade_date",
        F.col(VAR_COLUMNS[1]).alias("var"),
        F.last(SVAR_COLUMNS[1], ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("svar"),
        F.count_if(breach).over(before).alias("exceptions"),
        F.count("*").over(before).alias("earlier"),
    )
    rated = held.withColumns({
        "var_mean": F.avg("var").over(recent), "svar_mean": F.avg("svar").over(recent), "svars": F.count("svar").over(recent),
    }).where((F.col("earlier") == BACKTEST_DAYS) & (F.col("svars") == AVERAGING_DAYS))
    add_on = F.when(F.col("exceptions") < min(MULTIPLIER_ADD_ONS), 0.0)
    for exceptions, value in MULTIPLIER_ADD_ONS.items():
        add_on = add_on.when(F.col("exceptions") == exceptions, value)
    charged = rated.withColumn("multiplier", F.lit(BASE_MULTIPLIER) + add_on.otherwise(1.0)).withColumns({
        "var_charge": F.greatest("var", F.col("multiplier") * F.col("var_mean")),
        "svar_charge": F.greatest("svar", F.col("multiplier") * F.col("svar_mean")),
    })
    return charged.select(
        "trade_date", "exceptions", "multiplier", "var_charge", "svar_charge",
        (F.col("var_charge") + F.col("svar_charge")).alias("capital"),
    )

"""How tickers trade: misprinted closes, skipped sessions, liquidity and performance.

Repeated deliveries are reduced to one row per (ticker, date), or to counted distinct
closes, before any window over a ticker; such a window is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricelens.functions.columns import as_date, col
from pricelens.functions.multiset import expand_copies
from pricelens.schema import DEFAULT_COLUMNS, PanelColumns

TRADING_DAYS = 252
SPIKE = 0.5


def _dated(panel: DataFrame, cols: PanelColumns, **values: str) -> DataFrame:
    """Rows with a ticker and an ISO date, with the named columns as doubles."""
    return panel.select(
        col(cols.ticker).alias("ticker"), as_date(panel, cols.date).alias("trade_date"),
        *[col(source).cast("double").alias(name) for name, source in values.items()],
    ).where("ticker is not null and trade_date is not null")


def _by_date() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("trade_date")


def _priced(close: str = "close_price") -> Column:
    # NaN sorts above infinity, so it fails the second test.
    return (F.col(close) > 0) & (F.col(close) < float("inf"))


def price_spikes(panel: DataFrame, limit: float = SPIKE, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Closes that deviate by ``limit`` or more from the ticker's usual close around that date.

    The usual close is the median of all closes of the date and of the ticker's nearest dates
    before and after it.  Repeated rows stay.
    """
    closes = _dated(panel, cols, close_price=cols.close).where(_priced()).groupBy("ticker", "trade_date", "close_price").agg(F.count("*").alias("copies"))
    # Reading the count keeps this on the shuffle of the counted closes instead of a second scan.
    dates = closes.groupBy("ticker", "trade_date").agg(F.sum("copies").alias("n")).where("n > 0").select(
        "ticker", "trade_date", F.array("trade_date", F.lag("trade_date").over(_by_date()), F.lead("trade_date").over(_by_date())).alias("near")
    )
    usual = (
        closes.join(dates, ["ticker", "trade_date"])
        .select("ticker", F.explode("near").alias("trade_date"), "close_price", "copies").where("trade_date is not null")
        .groupBy("ticker", "trade_date").agg(F.percentile("close_price", 0.5, F.col("copies")).alias("usual_close"))
    )
    rated = closes.join(usual, ["ticker", "trade_date"]).withColumn("deviation", F.col("close_price") / F.col("usual_close") - 1)
    spikes = rated.where(F.abs("deviation") >= limit)
    return expand_copies(spikes, "copies").select("ticker", "trade_date", "close_price", "usual_close", "deviation")


def missing_sessions(panel: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Gaps of each ticker: runs of sessions, between two of its dates, on which only others were delivered."""
    days = _dated(panel, cols).distinct()
    # One row per trading date: small enough to number in order and to broadcast.
    sessions = days.select("trade_date").distinct().withColumn("session", F.row_number().over(Window.orderBy("trade_date")))
    follow = days.join(F.broadcast(sessions), "trade_date").select(
        "ticker", F.col("trade_date").alias("last_date"), F.lead("trade_date").over(_by_date()).alias("next_date"),
        (F.lead("session").over(_by_date()) - F.col("session") - 1).cast("long").alias("sessions_missed"),
    )
    return follow.where("sessions_missed > 0")


def liquidity_profile(panel: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Traded value, days without trading and price impact per ticker and year.

    A date counts once, with the means of its valid closes and volumes.  Price impact is the mean
    absolute return per unit of traded value over days with trades and an earlier date.
    """
    valid = _dated(panel, cols, close_price=cols.close, volume=cols.volume).where(
        _priced() & (F.col("volume") >= 0) & (F.col("volume") < float("inf"))
    )
    daily = valid.groupBy("ticker", "trade_date").agg(F.avg("close_price").alias("close"), F.avg("volume").alias("volume"))
    value = F.col("close") * F.col("volume")
    change = F.abs(F.col("close") / F.lag("close").over(_by_date()) - 1)
    rated = daily.withColumn("value", value).withColumn("impact", F.when(F.col("volume") > 0, F.try_divide(change, F.col("value"))))
    return rated.groupBy("ticker", F.year("trade_date").alias("year")).agg(
        F.count("*").alias("days"), F.count_if(F.col("volume") == 0).alias("zero_volume_days"),
        F.avg("value").alias("avg_traded_value"), F.avg("impact").alias("price_impact"),
    )


def performance_report(panel: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Yearly return, volatility, return per unit of risk and worst drawdown per ticker with two returns or more.

    A date counts once, with the mean of its valid closes.  The drawdown is measured from the
    highest close of the same year.
    """
    valid = _dated(panel, cols, close_price=cols.close).where(_priced())
    daily = valid.groupBy("ticker", "trade_date").agg(F.avg("close_price").alias("close")).withColumn("year", F.year("trade_date"))
    so_far = Window.partitionBy("ticker", "year").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    rated = daily.withColumn("r", F.ln(F.col("close") / F.lag("close").over(_by_date()))).withColumn(
        "drawdown", 1 - F.col("close") / F.max("close").over(so_far)
    )
    years = rated.groupBy("ticker", "year").agg(
        F.count("r").alias("returns"),
        (TRADING_DAYS * F.avg("r")).alias("annual_return"),
        F.when(F.min("r") == F.max("r"), 0.0).otherwise(F.sqrt(F.lit(float(TRADING_DAYS))) * F.stddev_samp("r")).alias("annual_volatility"),
        F.max("drawdown").alias("max_drawdown"),
    )
    return years.where("returns >= 2").select(
        "ticker", "year", "returns", "annual_return", "annual_volatility",
        F.try_divide("annual_return", "annual_volatility").alias("return_to_risk"), "max_drawdown",
    )

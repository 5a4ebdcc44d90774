"""Rolling historical value at risk (VaR) and stressed VaR (SVaR).

VaR for day t is an empirical quantile of the losses (negated returns) in the
``window`` rows before t; day t itself is excluded.  The quantile is nearest-rank:
sort the n non-NULL losses ascending and take the k-th, k = ceil(confidence * n).
The 10-day figure scales the 1-day one by sqrt(horizon).

SVaR uses the same quantile over the previous ``window`` *stressed* rows only,
so the window runs across the gap between stress years.

Both are windows over a series with one row per date (per group for
``entity_var``).  Such a series is bounded by the trading calendar, not by the
size of the panel it was aggregated from, so the ordered window stays small
however large the panel grows; ``group_keys`` partition it for many series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.columns import as_date, col
from pricelens.functions.rules import passes_all, preset_rules
from pricelens.functions.stats import nearest_rank_of_tail, tail_length, with_sliding_tail
from pricelens.operators.returns import (
    entity_daily_close,
    log_return_groups,
    log_returns_of_days,
    pack_pair,
    portfolio_calendar,
    portfolio_returns,
    unpack_pair,
)
from pricelens.schema import DEFAULT_COLUMNS, PanelColumns

STRESS_YEARS = (2008, 2020)
WINDOW = 252
VAR_MIN_OBS = 252
SVAR_MIN_OBS = 20
CONFIDENCE = 0.99
HORIZON_DAYS = 10

VAR_COLUMNS = ["VaR1Day99Rolling", "VaR10Day99Rolling"]
SVAR_COLUMNS = ["SVaR1Day99Rolling", "SVaR10Day99Rolling"]


def horizon_scaled(one_day: Column, horizon_days: int = HORIZON_DAYS) -> Column:
    """A 1-day figure scaled to ``horizon_days`` by the square-root-of-time rule."""
    return F.sqrt(F.lit(float(horizon_days))) * one_day


def in_years(year: Column, years: Sequence[int] | None) -> Column:
    """Whether ``year`` is one of ``years`` (any year when None); NULL years never are."""
    if years is None:
        return F.lit(True)
    return F.coalesce(year.isin(*years), F.lit(False))


def quantile_of_tail(tail: str, min_obs: int, confidence: float) -> Column:
    """Nearest-rank quantile of a window from its tail column (``with_loss_tails``); NULL below ``min_obs`` losses."""
    n = F.col(f"{tail}_n")
    return F.when(n >= min_obs, nearest_rank_of_tail(F.col(tail), n, confidence))


def _reachable_rows(series: DataFrame, report: Column, keys: list[Column], date_col: str, window: int) -> DataFrame:
    """Drop rows that no reported row's windows can reach.

    A reported row looks back ``window`` rows (and ``window`` stressed rows), so
    a row is needed only when a reported row follows it within ``window``
    positions, or when it is stressed and some reported row follows it.  The
    next reported position comes from a running minimum in reverse date order.
    """
    forward = Window.partitionBy(*keys).orderBy(date_col)
    backward = Window.partitionBy(*keys).orderBy(F.desc(date_col)).rowsBetween(Window.unboundedPreceding, 0)
    ranked = series.withColumn("__rn", F.row_number().over(forward)).withColumn(
        "__report", F.coalesce(report, F.lit(False))
    )
    nxt = ranked.withColumn("__next", F.min(F.when(F.col("__report"), F.col("__rn"))).over(backward))
    needed = F.col("__next").isNotNull() & (F.col("__stressed") | (F.col("__next") - F.col("__rn") <= window))
    return nxt.where(needed).drop("__rn", "__report", "__next")


def with_loss_tails(
    series: DataFrame,
    return_col: str = "PortfolioLogReturn",
    date_col: str = "trade_date",
    stressed: Column | None = None,
    group_keys: Sequence[str] = (),
    report: Column | None = None,
    window: int = WINDOW,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Add the largest losses of the windows that VaR (``__tail``) and SVaR (``__stail``) are drawn from.

    A quantile near the end of its window depends on few losses: at 99% and 252 rows, on
    the largest three.  ``__tail_n`` and ``__stail_n`` count all losses of a window.  The stressed
    window covers the previous ``window`` stressed rows and is NULL on other rows.
    """
    stressed = F.lit(False) if stressed is None else F.coalesce(stressed, F.lit(False))
    keys = [col(k) for k in group_keys]
    loss, keep = -F.col(return_col), tail_length(window, confidence)
    out = series.withColumn("__stressed", stressed)
    # Pruning pays off for many long series (one per group); a single portfolio
    # series is one row per date, and extra ordering passes would cost more.
    if report is not None and group_keys:
        out = _reachable_rows(out, report, keys, date_col, window)
    out = with_sliding_tail(out, loss, keys, date_col, window, keep, "__tail")
    out = with_sliding_tail(out, loss, [*keys, F.col("__stressed")], date_col, window, keep, "__stail")
    if report is not None:
        out = out.where(report)
    return out.withColumns({c: F.when(F.col("__stressed"), F.col(c)) for c in ("__stail", "__stail_n")})


def add_var_svar(
    series: DataFrame,
    return_col: str = "PortfolioLogReturn",
    date_col: str = "trade_date",
    stressed: Column | None = None,
    group_keys: Sequence[str] = (),
    report: Column | None = None,
    window: int = WINDOW,
    var_min_obs: int = VAR_MIN_OBS,
    svar_min_obs: int = SVAR_MIN_OBS,
    confidence: float = CONFIDENCE,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Add VaR and SVaR columns (1-day and ``horizon_days``) to a dated return series.

    ``stressed`` flags the rows that form the stressed sample; SVaR is NULL on
    other rows and where fewer than ``svar_min_obs`` stressed losses precede.  VaR
    is NULL where fewer than ``var_min_obs`` losses precede.  When ``report`` is
    given only rows where it holds are returned; for grouped series, rows no
    returned window can reach are dropped before the windows run.
    """
    out = with_loss_tails(series, return_col, date_col, stressed, group_keys, report, window, confidence)
    out = out.withColumn("__var", quantile_of_tail("__tail", var_min_obs, confidence)).withColumn(
        "__svar", quantile_of_tail("__stail", svar_min_obs, confidence)
    )
    return out.select(
        *series.columns,
        F.col("__var").alias(VAR_COLUMNS[0]),
        horizon_scaled(F.col("__var"), horizon_days).alias(VAR_COLUMNS[1]),
        F.col("__svar").alias(SVAR_COLUMNS[0]),
        horizon_scaled(F.col("__svar"), horizon_days).alias(SVAR_COLUMNS[1]),
    )


def portfolio_series(panel: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """trade_date, quarter, year, PortfolioLogReturn: the labelled portfolio return series."""
    return portfolio_calendar(portfolio_returns(log_return_groups(panel, cols)), panel, cols)


def stressed_returns(series: DataFrame, stress_years: Sequence[int] = STRESS_YEARS) -> DataFrame:
    """Portfolio rows whose stored year is a stress year, unchanged; NULL years are never stressed."""
    return series.where(in_years(F.col("year"), stress_years))


def var_svar(
    series: DataFrame,
    stress_years: Sequence[int] = STRESS_YEARS,
    report_years: Sequence[int] | None = STRESS_YEARS,
    **params,
) -> DataFrame:
    """VaR and SVaR for every date with a full VaR window whose year is in ``report_years``.

    ``report_years=None`` reports every such date.  History before the reported
    years still fills the windows.
    """
    report = None if report_years is None else in_years(F.col("year"), report_years)
    out = add_var_svar(series, stressed=in_years(F.col("year"), stress_years), report=report, **params)
    return out.where(F.col(VAR_COLUMNS[0]).isNotNull()).select(
        "trade_date", "quarter", "year", "PortfolioLogReturn", *VAR_COLUMNS, *SVAR_COLUMNS
    )


def rolling_var(series: DataFrame, report_years: Sequence[int] | None = STRESS_YEARS, **params) -> DataFrame:
    """Rolling VaR of the portfolio, reported for ``report_years``."""
    return var_svar(series, stress_years=(), report_years=report_years, **params).select(
        "trade_date", "quarter", "year", "PortfolioLogReturn", *VAR_COLUMNS
    )


def rolling_stressed_var(series: DataFrame, stress_years: Sequence[int] = STRESS_YEARS, **params) -> DataFrame:
    """Rolling SVaR over the stressed rows, for stressed dates with enough history."""
    out = add_var_svar(stressed_returns(series, stress_years), stressed=F.lit(True), **params)
    return out.where(F.col(SVAR_COLUMNS[0]).isNotNull()).select(
        "trade_date", "quarter", "year", "PortfolioLogReturn", *SVAR_COLUMNS
    )


def clean_portfolio_series(clean: DataFrame) -> DataFrame:
    """The labelled portfolio series of a panel from ``clean_panel``.

    A clean panel has one row per ticker and date, so the row before is the ticker's
    previous day, and one aggregate per date gives both the mean return and the label.
    """
    returns = log_returns_of_days(clean)
    return returns.groupBy("trade_date").agg(
        F.avg("LogReturn").alias("PortfolioLogReturn"),
        F.count("PrevClose").alias("__n"),
        F.min(pack_pair(F.col("year"), F.col("quarter"))).alias("__label"),
    ).where(F.col("__n") > 0).select("trade_date", "PortfolioLogReturn", unpack_pair(F.col("__label")).alias("__label")).select(
        "trade_date", F.col("__label.q").alias("quarter"), F.col("__label.y").alias("year"), "PortfolioLogReturn"
    )


def clean_panel(panel: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Rows passing all preset rules with an ISO date, one row per (ticker, date).

    The close is the mean of the key's closes and the labels its smallest
    (year, quarter) pair.
    """
    passing = panel.where(passes_all(preset_rules(cols))).select(
        col(cols.ticker).alias("ticker"),
        as_date(panel, cols.date).alias("trade_date"),
        col(cols.close).cast("double").alias("close_price"),
        col(cols.open).cast("double").alias("open_price"),
        col(cols.year).cast("int").alias("y"),
        col(cols.quarter).cast("int").alias("q"),
    ).where(F.col("trade_date").isNotNull())
    return passing.groupBy("ticker", "trade_date").agg(
        F.avg("close_price").alias("close_price"),
        F.min("open_price").alias("open_price"),
        F.min(pack_pair(F.col("y"), F.col("q"))).alias("__label"),
    ).select(
        "ticker", "trade_date", "close_price", "open_price", unpack_pair(F.col("__label")).alias("__label"),
    ).select(
        "ticker", "trade_date", "close_price", "open_price",
        F.col("__label.q").alias("quarter"), F.col("__label.y").alias("year"),
    )


def entity_return_series(panel: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """(ticker, trade_date, r): log returns of each ticker's mean valid close per date, from its second date on."""
    daily = entity_daily_close(panel, cols, drop_missing=True)
    order = Window.partitionBy("ticker").orderBy("trade_date")
    return (
        daily.withColumn("__prev", F.lag("close_price").over(order))
        .withColumn("__n", F.row_number().over(order))
        .where(F.col("__n") > 1)
        .select("ticker", "trade_date", F.ln(F.try_divide(F.col("close_price"), F.col("__prev"))).alias("r"))
    )


def entity_var(
    panel: DataFrame,
    cols: PanelColumns = DEFAULT_COLUMNS,
    stress_years: Sequence[int] = STRESS_YEARS,
    report_years: Sequence[int] = STRESS_YEARS,
    **params,
) -> DataFrame:
    """VaR and SVaR per ticker and date.

    Each (ticker, date) is first reduced to its mean valid close, so a ticker's
    series has one row per trading date.  Stress and report years are calendar
    years of the date.  Windows are partitioned by ticker.
    """
    returns = entity_return_series(panel, cols)
    cal_year = F.year("trade_date")
    out = add_var_svar(returns, return_col="r", stressed=in_years(cal_year, stress_years),
                       group_keys=["ticker"], report=in_years(cal_year, report_years), **params)
    return out.where(F.col(VAR_COLUMNS[0]).isNotNull()).select(
        "ticker", "trade_date", *VAR_COLUMNS, *SVAR_COLUMNS
    )


def var_backtest(var_series: DataFrame) -> DataFrame:
    """Per year: days with a VaR and a return, and days whose loss exceeded the VaR."""
    ret, var = F.col("PortfolioLogReturn"), F.col(VAR_COLUMNS[0])
    usable = ret.isNotNull() & ~F.isnan(ret) & var.isNotNull() & ~F.isnan(var)
    return (
        var_series.where(usable)
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("days"),
            F.count_if(-ret > var).cast("bigint").alias("exceptions"),
        )
        .withColumn("exception_rate", F.col("exceptions") / F.col("days"))
    )


def entity_var_backtest(panel: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS, **params) -> DataFrame:
    """Per ticker and calendar year, days with a return and a VaR, and those whose loss exceeded the VaR."""
    rated = add_var_svar(entity_return_series(panel, cols), return_col="r", group_keys=["ticker"], **params)
    return (
        rated.where(F.col("r").isNotNull() & F.col(VAR_COLUMNS[0]).isNotNull())
        .groupBy("ticker", F.year("trade_date").alias("year"))
        .agg(F.count("*").alias("days"), F.count_if(-F.col("r") > F.col(VAR_COLUMNS[0])).alias("exceptions"))
        .withColumn("exception_rate", F.col("exceptions") / F.col("days"))
    )

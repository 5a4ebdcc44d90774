"""Per-ticker returns, the equal-weighted portfolio return and its calendar labels.

Ordering rows within a ticker is naturally a window over the whole ticker, and a
single ticker can hold a large share of a panel and deliver the same (ticker,
date) many times.  ``log_return_groups`` therefore never windows over a whole
ticker's raw rows:

1. exact copies are collapsed into counted groups by a partial aggregate, so a
   hot group of copies shrinks to one row before any shuffle;
2. the window that orders rows by close and open runs per (ticker, date), so a
   window partition holds one trading day of one ticker;
3. the first row of each day takes the last close of the ticker's previous day,
   found by a window over one row per (ticker, date).

Within a group of n identical rows the first row follows the row before the
group and the other n - 1 follow a row with the same close (a return of
ln(1) = 0).  The portfolio mean is computed straight from the counted groups;
``log_returns`` expands them when every row must be listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.columns import as_date, col, nan_to_null
from pricelens.functions.multiset import expand_copies
from pricelens.schema import DEFAULT_COLUMNS, PanelColumns

RETURN_COLUMNS = ["ticker", "trade_date", "close_price", "quarter", "year", "PrevClose", "LogReturn"]


def _close_as_double(df: DataFrame, name: str):
    return nan_to_null(col(name).cast("double"))


def _optional(df: DataFrame, name: str, dtype: str):
    """The column cast to ``dtype``, or NULL when the panel lacks it (open prices are optional)."""
    return col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)


def counted_rows(panel: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Rows with a ticker and an ISO date, collapsed into distinct values with a ``copies`` count.

    Columns: ticker, trade_date, close_price (NaN as NULL), open_price, quarter, year, copies.
    """
    rows = panel.select(
        col(cols.ticker).alias("ticker"),
        as_date(panel, cols.date).alias("trade_date"),
        _close_as_double(panel, cols.close).alias("close_price"),
        _optional(panel, cols.open, "double").alias("open_price"),
        _optional(panel, cols.quarter, "int").alias("quarter"),
        _optional(panel, cols.year, "int").alias("year"),
    ).where(F.col("ticker").isNotNull() & F.col("trade_date").isNotNull())
    return rows.groupBy("ticker", "trade_date", "close_price", "open_price", "quarter", "year").agg(
        F.count(F.lit(1)).alias("copies")
    )


def log_return_groups(panel: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Log returns as counted groups: the columns of ``log_returns`` plus ``copies``."""
    return returns_of_counted(counted_rows(panel, cols))


def returns_of_counted(groups: DataFrame) -> DataFrame:
    """Log returns from the counted rows of ``counted_rows``."""
    within_day = Window.partitionBy("ticker", "trade_date").orderBy(
        F.col("close_price").asc_nulls_first(),
        F.col("open_price").asc_nulls_first(),
        F.col("quarter").asc_nulls_first(),
        F.col("year").asc_nulls_first(),
    )
    # The last close of a day: NULL closes sort first, so it is the day's largest
    # close, or NULL when the day has only NULL closes.
    ordered = (
        groups.withColumn("__prev_in_day", F.lag("close_price").over(within_day))
        .withColumn("__pos", F.row_number().over(within_day))
        .withColumn("__day_last", F.max("close_price").over(Window.partitionBy("ticker", "trade_date")))
    )
    # One row per (ticker, date) carrying the previous day's last close.  It is
    # taken from the same counted groups; reading ``copies`` here keeps both
    # branches on one aggregated shuffle instead of a second scan of the panel.
    days = ordered.where((F.col("__pos") == 1) & (F.col("copies") > 0)).select(
        "ticker", "trade_date",
        F.lag("__day_last").over(Window.partitionBy("ticker").orderBy("trade_date")).alias("__prev_day"),
    )
    joined = ordered.join(days, ["ticker", "trade_date"])
    first_prev = F.when(F.col("__pos") == 1, F.col("__prev_day")).otherwise(F.col("__prev_in_day"))
    entries = F.array(
        F.struct(first_prev.alias("PrevClose"), F.lit(1).cast("long").alias("copies")),
        F.struct(F.col("close_price").alias("PrevClose"), (F.col("copies") - 1).alias("copies")),
    )
    out = joined.select("ticker", "trade_date", "close_price", "quarter", "year", F.inline(entries)).where(
        F.col("PrevClose").isNotNull() & (F.col("copies") > 0)
    )
    return out.select(
        *RETURN_COLUMNS[:6],
        F.ln(F.try_divide(F.col("close_price"), F.col("PrevClose"))).alias("LogReturn"),
        "copies",
    )


def log_return_groups_after(earlier: DataFrame, later: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Log returns of the panel rows ``later``, as counted groups, when ``earlier`` holds the rows of all dates before theirs.

    Of the earlier rows only each ticker's last close is used, so they are aggregated but never ordered.
    """
    rows = earlier.select(
        col(cols.ticker).alias("ticker"), as_date(earlier, cols.date).alias("d"), _close_as_double(earlier, cols.close).alias("c")
    ).where(F.col("ticker").isNotNull() & F.col("d").isNotNull())
    last = rows.groupBy("ticker").agg(F.max(F.struct("d", "c")).alias("last"))
    groups = counted_rows(later, cols)
    opening = last.select(
        "ticker", F.col("last.d").alias("trade_date"), F.col("last.c").alias("close_price"),
        *[F.lit(None).cast(groups.schema[c].dataType).alias(c) for c in ("open_price", "quarter", "year")], F.lit(1).cast("long").alias("copies"),
    )
    # An opening row has no row before it, so it gives no return of its own.
    return returns_of_counted(groups.unionByName(opening))


def log_returns(panel: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per-ticker log returns from consecutive closes, one row per kept panel row.

    Rows need a non-NULL ticker and an ISO date; NaN closes count as NULL.  Within
    a ticker, rows are ordered by date, close and open (ascending, NULL first) and
    PrevClose is the close of the previous row.  Rows without a PrevClose (the
    first row of each ticker and the row after a NULL close) are dropped;
    LogReturn is ln(close / PrevClose), NULL when that is undefined.  Repeated
    rows remain separate rows.
    """
    return expand_copies(log_return_groups(panel, cols), "copies").select(*RETURN_COLUMNS)


def log_returns_of_days(daily: DataFrame) -> DataFrame:
    """Log returns of a panel with one row per (ticker, date), in the columns of ``log_returns``.

    Rows without a PrevClose stay, with a NULL return.
    """
    order = Window.partitionBy("ticker").orderBy("trade_date")
    closes = daily.where(F.col("ticker").isNotNull() & F.col("trade_date").isNotNull()).select(
        "ticker", "trade_date", _close_as_double(daily, "close_price").alias("close_price"), "quarter", "year"
    )
    return closes.withColumn("PrevClose", F.lag("close_price").over(order)).withColumn(
        "LogReturn", F.ln(F.try_divide(F.col("close_price"), F.col("PrevClose")))
    )


def portfolio_returns(returns: DataFrame, date_col: str = "trade_date", value_col: str = "LogReturn") -> DataFrame:
    """Equal-weighted portfolio return per date: the mean of that date's log returns.

    Each row counts once, so a repeated row weighs twice; NULL returns are skipped
    and a date whose returns are all NULL gets NULL.  Counted groups (a
    ``copies`` column) are weighted by their count without being expanded.
    """
    if "copies" not in returns.columns:
        return returns.groupBy(date_col).agg(F.avg(value_col).alias("PortfolioLogReturn"))
    value = F.col(value_col)
    weight = F.when(value.isNotNull(), F.col("copies"))
    return returns.groupBy(date_col).agg(
        F.try_divide(F.sum(value * F.col("copies")), F.sum(weight)).alias("PortfolioLogReturn")
    )


def date_labels(panel: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per ISO trading date, the smallest stored (year, quarter) pair with both labels set.

    The pair is packed into one long that orders like the pair, so the minimum is
    a plain hash aggregate.
    """
    return (
        panel.select(
            as_date(panel, cols.date).alias("trade_date"),
            col(cols.year).cast("int").alias("y"),
            col(cols.quarter).cast("int").alias("q"),
        )
        .where(F.col("trade_date").isNotNull() & F.col("y").isNotNull() & F.col("q").isNotNull())
        .groupBy("trade_date")
        .agg(F.min(pack_pair(F.col("y"), F.col("q"))).alias("__label"))
        .select("trade_date", unpack_pair(F.col("__label")).alias("__label"))
    )


def pack_pair(high, low):
    """Two ints packed into one long whose order is the order of (high, low)."""
    return high.cast("long") * F.lit(1 << 32) + (low.cast("long") + F.lit(1 << 31))


def unpack_pair(packed):
    """struct(y, q) from a long made by ``pack_pair``."""
    return F.struct(
        F.shiftright(packed, 32).cast("int").alias("y"),
        ((packed - F.shiftleft(F.shiftright(packed, 32), 32)) - F.lit(1 << 31)).cast("int").alias("q"),
    )


def portfolio_calendar(portfolio: DataFrame, panel: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS,
                       labels: DataFrame | None = None) -> DataFrame:
    """Attach one stored (quarter, year) label to every portfolio date.

    Both sides hold one row per trading date, so the join is bounded by the
    calendar, not by the panel.  Labels are carried as stored, not derived.
    ``labels`` (trade_date, __label) replaces the labels read from ``panel``.
    """
    labels = date_labels(panel, cols) if labels is None else labels
    return portfolio.join(labels, "trade_date", "left").select(
        "trade_date",
        F.col("__label.q").alias("quarter"),
        F.col("__label.y").alias("year"),
        "PortfolioLogReturn",
    )


def entity_daily_close(panel: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS,
                       drop_missing: bool = False) -> DataFrame:
    """One close per (ticker, ISO date): the mean of its closes that are neither NULL nor NaN.

    With ``drop_missing`` rows without a valid close are removed first, so keys
    that have none disappear instead of carrying a NULL close.
    """
    rows = panel.select(
        col(cols.ticker).alias("ticker"),
        as_date(panel, cols.date).alias("trade_date"),
        _close_as_double(panel, cols.close).alias("close_price"),
    ).where(F.col("ticker").isNotNull() & F.col("trade_date").isNotNull())
    if drop_missing:
        rows = rows.where(F.col("close_price").isNotNull())
    return (
        rows.groupBy("ticker", "trade_date")
        .agg(F.avg("close_price").alias("close_price"))
    )


def entity_returns(daily: DataFrame) -> DataFrame:
    """Simple and log returns per ticker from one close per (ticker, date).

    The first date of each ticker and dates after a NULL close get NULL returns;
    nothing is filled forward.
    """
    order = Window.partitionBy("ticker").orderBy("trade_date")
    prev = F.lag("close_price").over(order)
    ratio = F.try_divide(F.col("close_price"), F.col("__prev"))
    return daily.withColumn("__prev", prev).select(
        "ticker",
        "trade_date",
        "close_price",
        (ratio - F.lit(1.0)).alias("simple_return"),
        F.ln(ratio).alias("log_return"),
    )

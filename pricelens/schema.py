"""Column names and schemas of the daily price panel and its companion tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class PanelColumns:
    """Names of the seven core columns of a price panel.

    Every operator takes one of these so that panels with other column names can
    be checked without renaming them first.
    """

    ticker: str = "ticker"
    date: str = "trade_date"
    open: str = "open_price"
    close: str = "close_price"
    volume: str = "volume"
    quarter: str = "quarter"
    year: str = "year"

    @property
    def core(self) -> list[str]:
        return [self.ticker, self.date, self.open, self.close, self.volume, self.quarter, self.year]

    @property
    def key(self) -> list[str]:
        return [self.ticker, self.date]


DEFAULT_COLUMNS = PanelColumns()

# Financial ratio columns of the stored panel, in table order.
RATIO_COLUMNS = [
    "current_ratio",
    "debt_equity_ratio",
    "return_on_equity",
    "return_on_assets",
    "net_profit_margin",
    "gross_margin",
]

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.StringType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
    + [T.StructField(name, T.DoubleType()) for name in RATIO_COLUMNS]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
    + PANEL_SCHEMA.fields[:7]
)

EXTRACT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("logical_attribute", T.StringType()),
        T.StructField("pass_count", T.LongType()),
        T.StructField("fail_count", T.LongType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("percentage_pass", T.DecimalType(10, 4)),
        T.StructField("percentage_fail", T.DecimalType(10, 4)),
        T.StructField("check_type", T.StringType()),
        T.StructField("date_checked", T.DateType()),
    ]
)

REPORT_COLUMNS = REPORT_SCHEMA.fieldNames()

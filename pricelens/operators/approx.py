"""Estimated figures for panels too large for exact answers, each in one pass.

Quantiles come from Spark's bounded quantile sketch, distinct counts from
HyperLogLog++, and heavy tickers from a frequent-items sketch.  Each sketch is a
fixed-size partial aggregate merged across tasks, so memory does not grow with
the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import col
from pricelens.operators.profiling import _numeric_columns, box_stats, describe
from pricelens.schema import DEFAULT_COLUMNS, PanelColumns

# Relative rank error of estimated quantiles: 1 / QUANTILE_ACCURACY of the count.
QUANTILE_ACCURACY = 1_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Counters kept by the frequent-items sketch; its count error is at most a small
# multiple of rows / FREQUENT_ITEMS_CAPACITY.
FREQUENT_ITEMS_CAPACITY = 20_000


def approx_describe(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``describe`` with estimated quartiles; counts, moments and extremes stay exact."""
    return describe(df, _numeric_columns(df), exact=False, accuracy=accuracy)


def approx_box_stats(values: DataFrame, value_col: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Box-plot figures from estimated quartiles."""
    return box_stats(values, value_col, exact=False, accuracy=accuracy)


def approx_distinct_tickers(df: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct tickers per stored year."""
    return (
        df.where(col(cols.year).isNotNull())
        .groupBy(col(cols.year).cast("int").alias("year"))
        .agg(F.approx_count_distinct(col(cols.ticker), rsd).cast("double").alias("distinct_tickers"))
    )


def approx_top_entities(df: DataFrame, k: int = 10, cols: PanelColumns = DEFAULT_COLUMNS,
                        capacity: int = FREQUENT_ITEMS_CAPACITY) -> DataFrame:
    """Estimated ``k`` heaviest tickers by row count, from one frequent-items sketch.

    The sketch keeps ``capacity`` counters per task and merges them, so the whole
    answer is one aggregate over the panel.
    """
    sketch = df.where(col(cols.ticker).isNotNull()).agg(
        F.expr(f"approx_top_k(`{cols.ticker}`, {int(k)}, {int(capacity)})").alias("top")
    )
    items = sketch.select(F.posexplode("top").alias("pos", "item"))
    return items.select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.item").alias("ticker"),
        F.col("item.count").cast("double").alias("n_est"),
    )

"""Statistical column expressions: percentages, nearest-rank quantiles and summaries."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def percent_of(count: str, total: str) -> Column:
    """100 * count / total rounded half up to 4 places, as decimal(10,4); NULL when total is 0.

    ``count`` and ``total`` name bigint columns.  The rounding is done in integer
    arithmetic, so it is exact for any row count.
    """
    p, t = f"`{count}`", f"`{total}`"
    scaled = F.expr(f"(cast({p} as decimal(38,0)) * 2000000 + {t}) div (2 * cast({t} as decimal(38,0)))")
    return F.when(F.col(total) > 0, (scaled.cast("decimal(20,0)") / F.lit(10_000)).cast("decimal(10,4)"))


def percent_double(count: Column, total: Column) -> Column:
    """100 * count / total as a double; NULL when total is 0."""
    return F.try_divide(count.cast("double") * F.lit(100.0), total.cast("double"))


def quantile_rank(n: Column, confidence: float) -> Column:
    """ceil(confidence * n) in decimal arithmetic, so that 0.99 * 100 gives exactly 99."""
    return F.ceil(F.lit(Decimal(str(confidence))) * n).cast("int")


def nearest_rank(sorted_values: Column, n: Column, confidence: float) -> Column:
    """The k-th smallest element, counting from 1, with k = ceil(confidence * n); no interpolation."""
    return F.get(sorted_values, quantile_rank(n, confidence) - 1)


def tail_length(n: int, confidence: float) -> int:
    """How many of the largest of up to ``n`` values the quantile and the mean beyond it depend on."""
    return n - math.ceil(Decimal(str(confidence)) * n) + 1


def nearest_rank_of_tail(largest: Column, n: Column, confidence: float) -> Column:
    """``nearest_rank`` of ``n`` values, from only the largest of them in descending order."""
    return F.get(largest, (n - quantile_rank(n, confidence)).cast("int"))


def mean_beyond_rank(largest: Column, n: Column, confidence: float) -> Column:
    """Mean of the values that rank after the one ``nearest_rank`` takes; that value itself where none does."""
    beyond = (n - quantile_rank(n, confidence)).cast("int")
    total = F.aggregate(F.slice(largest, F.lit(1), beyond), F.lit(0.0), lambda total, x: total + x)
    return F.when(beyond > 0, total / beyond).otherwise(F.get(largest, 0))


def with_sliding_tail(df: DataFrame, value: Column, keys: Sequence[Column], order_column: str, window: int, keep: int, name: str) -> DataFrame:
    """Add the ``keep`` largest non-NULL values of the ``window`` rows before each row, and their number.

    ``name`` holds the values in descending order and ``name_n`` counts all non-NULL ones.
    Every row first gets the largest values of a short block that ends at it, then of a
    block of such blocks; a few of those make up the window, so no row ever holds it whole.
    """
    order = Window.partitionBy(*keys).orderBy(order_column)
    none = F.expr("cast(array() as array<double>)")

    def largest(blocks: list[Column]) -> Column:
        return F.slice(F.sort_array(F.flatten(F.array(*(F.coalesce(b, none) for b in blocks))), asc=False), 1, keep)

    radix = max(2, math.ceil(round(window ** (1 / 3), 9)))
    sizes = [1, radix, radix * radix]
    seen = F.count(value).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = df.withColumns({f"{name}_1": F.array_compact(F.array(value.cast("double"))), f"{name}_seen": seen})
    for size in sizes[:-1]:
        block = F.col(f"{name}_{size}")
        out = out.withColumn(f"{name}_{size * radix}", largest([F.lag(block, k * size).over(order) for k in range(radix)]))
    blocks, before = [], 1
    for size in reversed(sizes):
        while before + size <= window + 1:
            blocks.append(F.lag(f"{name}_{size}", before).over(order))
            before += size
    count = F.coalesce(F.lag(f"{name}_seen", 1).over(order), F.lit(0)) - F.coalesce(F.lag(f"{name}_seen", window + 1).over(order), F.lit(0))
    return out.withColumns({name: largest(blocks), f"{name}_n": count}).drop(f"{name}_seen", *(f"{name}_{s}" for s in sizes))


def summary_aggs(value: Column, prefix: str, exact: bool = True, accuracy: int = 10_000) -> list[Column]:
    """Aggregates count, mean, std, min, p25, p50, p75, max of a double column.

    ``value`` must already hold NULL for missing values.  Exact quartiles use linear
    interpolation at position q * (count - 1); the estimated ones come from a
    bounded quantile sketch with relative rank error 1 / accuracy.
    """
    if exact:
        quartiles = F.percentile(value, F.array(*[F.lit(q) for q in QUARTILES]))
    else:
        quartiles = F.percentile_approx(value, list(QUARTILES), accuracy)
    return [
        F.count(value).alias(f"{prefix}count"),
        F.avg(value).alias(f"{prefix}mean"),
        F.stddev_samp(value).alias(f"{prefix}std"),
        F.min(value).alias(f"{prefix}min"),
        quartiles.alias(f"{prefix}q"),
        F.max(value).alias(f"{prefix}max"),
    ]


def summary_struct(prefix: str, name: str | None = None) -> Column:
    """Struct of one column's summary from the aggregates of ``summary_aggs``."""
    q = F.col(f"{prefix}q")
    fields = []
    if name is not None:
        fields.append(F.lit(name).alias("column"))
    fields += [
        F.col(f"{prefix}count").cast("bigint").alias("count"),
        F.col(f"{prefix}mean").cast("double").alias("mean"),
        F.col(f"{prefix}std").cast("double").alias("std"),
        F.col(f"{prefix}min").cast("double").alias("min"),
        F.get(q, 0).cast("double").alias("p25"),
        F.get(q, 1).cast("double").alias("p50"),
        F.get(q, 2).cast("double").alias("p75"),
        F.col(f"{prefix}max").cast("double").alias("max"),
    ]
    return F.struct(*fields)

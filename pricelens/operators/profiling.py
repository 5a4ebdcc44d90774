"""Exploratory profiling of a price panel, each figure as a small DataFrame.

Wide figures are computed in one aggregation over the panel and turned long with
``inline``; per-ticker figures aggregate map-side before any shuffle.  Tables
behind charts (histograms, box plots, correlation heat maps) are returned
instead of the charts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.columns import (
    as_date,
    col,
    is_missing,
    is_numeric_type,
    non_missing_value,
    simple_type_name,
)
from pricelens.functions.quantiles import exact_quantiles
from pricelens.functions.stats import QUARTILES, percent_double, summary_aggs, summary_struct
from pricelens.operators.quality import duplicate_surplus, key_counts
from pricelens.schema import DEFAULT_COLUMNS, PanelColumns

def _numeric_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    names = list(columns) if columns is not None else df.columns
    return [c for c in names if is_numeric_type(df.schema[c].dataType)]


def ratio_columns(df: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> list[str]:
    """Every column that is not one of the seven core price columns."""
    core = set(cols.core)
    return [c for c in df.columns if c not in core]


def column_overview(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, simple type, non-missing values, and the row count."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(~is_missing(col(c), df.schema[c].dataType)).alias(f"__n{i}") for i, c in enumerate(df.columns)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.lit(simple_type_name(df.schema[c].dataType)).alias("data_type"),
                F.col(f"__n{i}").cast("bigint").alias("non_missing"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(F.inline(entries), F.col("__rows").cast("bigint").alias("rows"))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows ordered by every column ascending (NULL first, NaN after numbers)."""
    order = [col(c).asc_nulls_first() for c in df.columns]
    head = df.orderBy(*order).limit(n)
    numbered = head.withColumn("row_number", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("row_number", *[col(c) for c in df.columns])


def describe(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True,
             accuracy: int = 10_000) -> DataFrame:
    """count, mean, std, min, quartiles, max per numeric column; NULL and NaN are skipped.

    Rows are turned into one (column, value) entry per numeric column and
    aggregated per column.  Exact quartiles come from ``exact_quantiles``, which
    never gathers a column's values in one task; ``exact=False`` instead
    estimates them with a bounded sketch whose rank error is 1 / ``accuracy``.
    """
    names = _numeric_columns(df, columns)
    entries = F.array(
        *[F.struct(F.lit(i).alias("__i"), non_missing_value(col(c), df.schema[c].dataType).alias("v"))
          for i, c in enumerate(names)]
    )
    long = df.select(F.inline(entries))
    v = F.col("v")
    moments = {"count": F.count(v), "mean": F.avg(v), "std": F.stddev_samp(v), "min": F.min(v), "max": F.max(v)}
    if exact:
        stats = exact_quantiles(long, ["__i"], "v", QUARTILES, extra=moments).withColumnRenamed("quantiles", "__q")
    else:
        stats = long.groupBy("__i").agg(*[m.alias(k) for k, m in moments.items()],
                                        F.percentile_approx(v, list(QUARTILES), accuracy).alias("__q"))
    # Columns without a single row still get their (empty) summary row.
    grid = df.sparkSession.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("__i"), F.lit(c).alias("column")) for i, c in enumerate(names)]))
    )
    return grid.join(stats, "__i", "left").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.col("mean").cast("double").alias("mean"),
        F.col("std").cast("double").alias("std"),
        F.col("min").cast("double").alias("min"),
        *[F.get("__q", j).cast("double").alias(name) for j, name in enumerate(("p25", "p50", "p75"))],
        F.col("max").cast("double").alias("max"),
    )


def required_columns(df: DataFrame, required: Sequence[str] = ("ticker", "trade_date", "close_price", "volume")) -> DataFrame:
    """Per required column: present or not, missing values (NULL or NaN), PASS or FAIL."""
    required = list(required)
    present = [c for c in required if c in df.columns]
    counts = df.agg(
        F.lit(0).alias("__unused"),
        *[F.count_if(is_missing(col(c), df.schema[c].dataType)).alias(f"__m{required.index(c)}") for c in present],
    )
    entries = []
    for i, c in enumerate(required):
        missing = F.col(f"__m{i}").cast("bigint") if c in df.columns else F.lit(None).cast("bigint")
        entries.append(
            F.struct(F.lit(c).alias("column"), F.lit(c in df.columns).alias("present"), missing.alias("missing"))
        )
    long = counts.select(F.inline(F.array(*entries)))
    status = F.when(F.col("present") & (F.col("missing") == 0), "PASS").otherwise("FAIL")
    return long.withColumn("status", status)


def _missing_long(df: DataFrame) -> DataFrame:
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_missing(col(c), df.schema[c].dataType)).alias(f"__m{i}") for i, c in enumerate(df.columns)],
    )
    entries = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"),
                     F.col(f"__m{i}").cast("bigint").alias("missing"))
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(F.col("__rows").cast("bigint").alias("rows"), F.inline(entries))


def missing_values(df: DataFrame) -> DataFrame:
    """Columns with missing values (NULL or NaN), worst first, ties by column order."""
    long = _missing_long(df).where(F.col("missing") > 0)
    rank = F.row_number().over(Window.orderBy(F.desc("missing"), "position")).cast("int")
    # Whole numbers throughout, so the percentage is rounded half up only once.
    hundredths = F.expr("(cast(missing as decimal(38,0)) * 20000 + rows) div (2 * rows)")
    return long.select(rank.alias("rank"), "column", "missing", (hundredths.cast("double") / 100).alias("missing_pct"))


def cell_completeness(df: DataFrame) -> DataFrame:
    """Total and missing cells, completeness percentage and columns with a missing cell."""
    long = _missing_long(df)
    n_cols = len(df.columns)
    return long.agg(
        (F.max("rows") * F.lit(n_cols)).cast("bigint").alias("total_cells"),
        F.sum("missing").cast("bigint").alias("missing_cells"),
        F.count_if(F.col("missing") > 0).cast("int").alias("columns_affected"),
    ).select(
        "total_cells",
        "missing_cells",
        F.try_divide((F.col("total_cells") - F.col("missing_cells")).cast("double") * 100.0,
                     F.col("total_cells").cast("double")).alias("completeness_pct"),
        "columns_affected",
    )


def temporal_coverage(df: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """First and last ISO date, span in days, distinct dates, stored year range, distinct tickers."""
    d = as_date(df, cols.date)
    return df.agg(
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.count_distinct(d).cast("bigint").alias("distinct_dates"),
        F.min(col(cols.year)).cast("int").alias("first_year"),
        F.max(col(cols.year)).cast("int").alias("last_year"),
        F.count_distinct(col(cols.ticker)).cast("bigint").alias("distinct_tickers"),
    ).select(
        "first_date", "last_date", F.datediff("last_date", "first_date").cast("int").alias("span_days"),
        "distinct_dates", "first_year", "last_year", "distinct_tickers",
    )


def duplicate_summary(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Rows beyond the first per key, and their share of all rows."""
    keys = list(keys or DEFAULT_COLUMNS.key)
    return duplicate_surplus(df, keys).select(
        "rows", "duplicate_rows", percent_double(F.col("duplicate_rows"), F.col("rows")).alias("duplicate_pct")
    )


def duplicate_rows(df: DataFrame, keys: Sequence[str] | None = None, limit: int | None = None) -> DataFrame:
    """Every row whose key occurs more than once, with the number of rows sharing its key.

    Keys are counted with a partial aggregate and joined back with NULL-safe
    equality; adaptive execution splits the partitions of a hot key.  ``limit``
    keeps only the first rows in key order, for a quick look.
    """
    keys = list(keys or DEFAULT_COLUMNS.key)
    repeated = (
        key_counts(df, keys).where(F.col("occurrences") > 1)
        .select(*[col(k).alias(f"__k{i}") for i, k in enumerate(keys)], F.col("occurrences").alias("key_rows"))
    )
    cond = [col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)]
    rows = df.join(repeated, cond, "inner").select(*[col(c) for c in df.columns], F.col("key_rows").cast("bigint"))
    if limit is None:
        return rows
    return rows.orderBy(*[col(k).asc_nulls_first() for k in keys]).limit(limit)


def sign_profile(df: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Negative, zero and missing counts of close, volume and open; range of close and volume."""
    names = [cols.close, cols.volume, cols.open]
    aggs = []
    for i, c in enumerate(names):
        v = non_missing_value(col(c), df.schema[c].dataType)
        aggs += [
            F.count_if(v < 0).alias(f"__neg{i}"),
            F.count_if(v == 0).alias(f"__zero{i}"),
            F.count_if(v.isNull()).alias(f"__miss{i}"),
            F.min(v).alias(f"__min{i}"),
            F.max(v).alias(f"__max{i}"),
        ]
    stats = df.agg(*aggs)
    entries = []
    for i, c in enumerate(names):
        with_range = c != cols.open
        entries.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"__neg{i}").cast("bigint").alias("negative"),
                F.col(f"__zero{i}").cast("bigint").alias("zero"),
                F.col(f"__miss{i}").cast("bigint").alias("missing"),
                (F.col(f"__min{i}") if with_range else F.lit(None)).cast("double").alias("min_value"),
                (F.col(f"__max{i}") if with_range else F.lit(None)).cast("double").alias("max_value"),
            )
        )
    return stats.select(F.inline(F.array(*entries)))


def entity_counts(df: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Rows per non-NULL ticker text, repeats included."""
    return (
        df.where(col(cols.ticker).isNotNull())
        .groupBy(col(cols.ticker).alias("ticker"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def summary(values: DataFrame, value_col: str, group_keys: Sequence[str] = (), exact: bool = True) -> DataFrame:
    """count, mean, std, min, quartiles, max of one column, optionally per group."""
    v = non_missing_value(col(value_col), values.schema[value_col].dataType)
    grouped = values.groupBy(*[col(k) for k in group_keys]) if group_keys else values.groupBy()
    stats = grouped.agg(*summary_aggs(v, "__s_", exact))
    return stats.select(*[col(k) for k in group_keys], summary_struct("__s_").alias("__s")).select(
        *[col(k) for k in group_keys], "__s.*"
    )


def entity_count_stats(df: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Distribution of rows per ticker."""
    return summary(entity_counts(df, cols), "n")


def histogram(values: DataFrame, value_col: str, bins: int) -> DataFrame:
    """Equal-width histogram with ``bins`` bins; the last bin includes the maximum.

    A constant column spans value +/- 0.5.  Empty bins are returned with count 0;
    no values give no rows.  The value range is a one-row aggregate joined to
    every value, so only that single row is broadcast.
    """
    v = non_missing_value(col(value_col), values.schema[value_col].dataType)
    vals = values.select(v.alias("v")).where(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"), F.count(F.lit(1)).alias("n")).where("n > 0")
    rng = rng.select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    b = F.lit(bins)
    bin_of = F.least(b, F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * b).cast("int") + 1)
    counts = vals.crossJoin(F.broadcast(rng)).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("lo", "hi", F.explode(F.sequence(F.lit(1), b)).alias("bin"))
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / b).alias("lower"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / b).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def box_stats(values: DataFrame, value_col: str, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts.

    ``exact=False`` takes the quartiles from a bounded quantile sketch; whiskers
    and outliers are then exact for those quartiles.
    """
    v = non_missing_value(col(value_col), values.schema[value_col].dataType)
    vals = values.select(v.alias("v")).where(F.col("v").isNotNull())
    if exact:
        quart = exact_quantiles(vals, [], "v", QUARTILES).select(F.col("quantiles").alias("q"))
    else:
        quart = vals.agg(F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"))
    # An empty column still gets one row of NULL quartiles.
    quart = values.sparkSession.range(1).join(quart, F.lit(True), "left").select("q") if exact else quart
    quart = quart.select(
        F.get("q", 0).cast("double").alias("q1"),
        F.get("q", 1).cast("double").alias("median"),
        F.get("q", 2).cast("double").alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    low = F.col("q1") - 1.5 * F.col("iqr")
    high = F.col("q3") + 1.5 * F.col("iqr")
    # ``quart`` is exactly one row, so broadcasting it is bounded.
    joined = vals.crossJoin(F.broadcast(quart))
    figures = joined.groupBy().agg(
        F.min(F.when(F.col("v") >= low, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= high, F.col("v"))).alias("upper_whisker"),
        F.count_if(F.col("v") < low).cast("bigint").alias("outliers_low"),
        F.count_if(F.col("v") > high).cast("bigint").alias("outliers_high"),
    )
    return quart.crossJoin(figures).select(
        "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers_low", "outliers_high"
    )


def top_entities(counts: DataFrame, k: int = 10, entity_col: str = "ticker", count_col: str = "n") -> DataFrame:
    """The ``k`` entities with the largest counts, ties by name; rank 1..k."""
    order = [F.desc(count_col), F.asc(entity_col)]
    head = counts.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), entity_col, count_col)


def correlation_pairs(df: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation and pair count for every ordered pair of columns.

    Each row is turned into one (pair, x, y) entry per unordered column pair
    where both values are present, and a partial aggregate per pair follows
    straight away, so only one small row per pair and task is shuffled.  The
    mirror rows are filled from the unordered pair; the diagonal is 1 unless
    NULL.  Correlation is NULL below two pairs or when either side is constant
    over the pairs (tested with min < max, which rounding cannot fool).
    """
    columns = list(columns)
    names = list(names or columns)
    k = len(columns)
    unordered = [(i, j) for i in range(k) for j in range(i, k)]
    pair_id = {pair: n for n, pair in enumerate(unordered)}
    values = [non_missing_value(col(c), df.schema[c].dataType) for c in columns]
    vals = df.select(*[v.alias(f"__v{i}") for i, v in enumerate(values)])
    entries = F.array(
        *[F.struct(F.lit(n).alias("pair"), F.col(f"__v{i}").alias("x"), F.col(f"__v{j}").alias("y"))
          for (i, j), n in pair_id.items()]
    )
    long = vals.select(F.inline(entries)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    x, y = F.col("x"), F.col("y")
    stats = long.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"),
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varying"),
        F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))).alias("r"),
    )
    # All ordered pairs, as a fixed list of k * k literal rows on a one-row frame.
    grid = df.sparkSession.range(1).select(
        F.inline(F.array(*[
            F.struct(F.lit(names[i]).alias("a"), F.lit(names[j]).alias("b"),
                     F.lit(pair_id[(min(i, j), max(i, j))]).alias("pair"), F.lit(i == j).alias("diagonal"))
            for i in range(k) for j in range(k)
        ]))
    )
    valid = (F.col("n") >= 2) & F.col("varying")
    corr = F.when(valid, F.when(F.col("diagonal"), F.lit(1.0)).otherwise(F.col("r")))
    return grid.join(stats, "pair", "left").select(
        "a", "b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), corr.cast("double").alias("corr")
    )


def column_correlation(df: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Pearson correlation of every pair of ratio columns."""
    return correlation_pairs(df, ratio_columns(df, cols))


def quality_summary(df: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """One-row summary with flags for duplicates, non-positive closes and missing cells."""
    d = as_date(df, cols.date)
    close = col(cols.close)
    any_missing = F.lit(False)
    for c in df.columns:
        any_missing = any_missing | is_missing(col(c), df.schema[c].dataType)
    main = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(col(cols.ticker)).cast("bigint").alias("distinct_tickers"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.count_if(close < 0).cast("bigint").alias("negative_close"),
        F.count_if(close == 0).cast("bigint").alias("zero_close"),
        F.count_if(col(cols.volume) < 0).cast("bigint").alias("negative_volume"),
        F.count_if(any_missing).alias("__missing_rows"),
    )
    dups = duplicate_surplus(df, cols.key).select("duplicate_rows")
    return main.crossJoin(dups).select(
        "rows",
        F.lit(len(df.columns)).cast("int").alias("columns"),
        "distinct_tickers",
        "first_date",
        "last_date",
        "duplicate_rows",
        "negative_close",
        "zero_close",
        "negative_volume",
        (F.col("duplicate_rows") > 0).alias("has_duplicates"),
        ((F.col("negative_close") + F.col("zero_close")) > 0).alias("has_nonpositive_close"),
        (F.col("__missing_rows") > 0).alias("has_missing"),
    )


def sufficient_history(df: DataFrame, min_obs: int = 250, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Tickers with at least ``min_obs`` rows carrying a trade date, repeats included."""
    return (
        df.where(col(cols.ticker).isNotNull())
        .groupBy(col(cols.ticker).alias("ticker"))
        .agg(F.count(col(cols.date)).cast("bigint").alias("n_dates"))
        .where(F.col("n_dates") >= min_obs)
    )


def return_matrix(returns: DataFrame, ranked: DataFrame, k: int = 10) -> DataFrame:
    """trade_date by rank matrix of log returns: column rank_i holds the rank-i ticker's return.

    ``ranked`` holds at most ``k`` (rank, ticker) rows, so it is broadcast.
    """
    joined = returns.join(F.broadcast(ranked.select("rank", "ticker")), "ticker")
    return joined.groupBy("trade_date").agg(
        *[F.max(F.when(F.col("rank") == i, F.col("log_return"))).alias(f"rank_{i}") for i in range(1, k + 1)]
    )


def return_correlation(returns: DataFrame, ranked: DataFrame, k: int = 10) -> DataFrame:
    """Pearson correlation of log returns between every ordered pair of the ranked tickers.

    Built on the date-by-rank matrix, so each date is one row and every pair is an
    aggregate over it; tickers with no rank slot are left out.
    """
    matrix = return_matrix(returns, ranked, k)
    ranks = ranked.select("rank", "ticker")
    pairs = correlation_pairs(matrix, [f"rank_{i}" for i in range(1, k + 1)], [str(i) for i in range(1, k + 1)])
    # Replace rank numbers with ticker names; ranks without a ticker drop out.
    ra = ranks.select(F.col("rank").cast("string").alias("a"), F.col("ticker").alias("ta"))
    rb = ranks.select(F.col("rank").cast("string").alias("b"), F.col("ticker").alias("tb"))
    return (
        pairs.join(F.broadcast(ra), "a").join(F.broadcast(rb), "b")
        .select(F.col("ta").alias("a"), F.col("tb").alias("b"), "n", "corr")
    )

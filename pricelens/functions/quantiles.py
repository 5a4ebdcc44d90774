"""Exact quantiles by selection, without holding a column's values in one task.

For each group and quantile q the value needed sits at position h = q * (n - 1)
of the sorted values (0-based), interpolated linearly between positions
floor(h) and floor(h) + 1.  A fine quantile sketch (rank error n / accuracy)
gives two bracket values around those positions; exact counts of the values
below the lower bracket fix the offset, and only the distinct values inside the
bracket -- a few per ten thousand of the column, with their counts -- are
ranked.  Should the sketch have erred by more than that, the counts show on which side
of its bracket the position lies, and the values there are ranked too.  Every step
is a partial aggregate or a window over one bracket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rank error of the bracketing sketch, as a fraction of the count.
BRACKET_ACCURACY = 100_000
# Brackets are widened to this many sketch errors on each side of the target rank.
BRACKET_MARGIN = 3


def exact_quantiles(values: DataFrame, keys: Sequence[str], value_col: str, qs: Sequence[float],
                    accuracy: int = BRACKET_ACCURACY, extra: dict[str, Column] | None = None) -> DataFrame:
    """Per group of ``keys``: ``n``, an array of the interpolated quantiles ``qs`` and ``extra`` aggregates.

    NULL values are skipped; groups without values get no row.  The result
    equals linear interpolation at position q * (n - 1) of the sorted values.
    ``extra`` maps output names to aggregates over ``value_col``; they ride along
    in the sketch pass, so summaries need no further scan.
    """
    if not keys:
        grouped = exact_quantiles(values.withColumn("__all", F.lit(0)), ["__all"], value_col, qs, accuracy, extra)
        return grouped.drop("__all")
    keys = list(keys)
    extra = dict(extra or {})
    extra_names = list(extra)
    v = F.col(value_col)
    vals = values.select(*keys, v.alias("__v")).where(F.col("__v").isNotNull())
    margin = BRACKET_MARGIN / accuracy
    lows = [max(0.0, q - margin) for q in qs]
    highs = [min(1.0, q + margin) for q in qs]
    vals = vals.withColumn(value_col, F.col("__v")) if value_col != "__v" else vals
    sketch = vals.groupBy(*keys).agg(
        *[agg.alias(name) for name, agg in extra.items()],
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx("__v", lows + highs, accuracy).alias("__br"),
        F.min("__v").alias("__min"),
        F.max("__v").alias("__max"),
    )
    k = len(qs)
    big = F.col("__n") >= accuracy
    # One row per group with the bracket [a_i, b_i] of every quantile.
    brackets = sketch.select(
        *keys, "__n", "__min", "__max",
        *[
            # Below ``accuracy`` values the sketch's error can exceed one position,
            # so small groups (and the extreme quantiles) bracket from the extremes.
            (F.col("__min") if lows[i] == 0.0 else F.when(big, F.get("__br", i)).otherwise(F.col("__min"))).alias(f"__a{i}")
            for i in range(k)
        ],
        *[
            (F.col("__max") if highs[i] == 1.0 else F.when(big, F.get("__br", k + i)).otherwise(F.col("__max"))).alias(f"__b{i}")
            for i in range(k)
        ],
    )
    # One row for each group; callers group by a handful of columns at most, so the values stay where they are.
    joined = vals.join(F.broadcast(brackets.drop("__min", "__max")), keys)
    # Per quantile, a value below its bracket counts as one NULL entry (the rank
    # offset) and a value inside as itself; values above the bracket drop out.
    entries = F.array(*[
        F.when(
            F.col("__v") <= F.col(f"__b{i}"),
            F.struct(F.lit(i).alias("__qi"), F.when(F.col("__v") >= F.col(f"__a{i}"), F.col("__v")).alias("__x")),
        )
        for i in range(k)
    ])
    tagged = joined.select(*keys, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("__e")).select(
        *keys, "__e.__qi", "__e.__x"
    )
    targets = brackets.select(
        *keys, "__n", "__min", "__max",
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("__qi"), F.lit(float(q)).alias("__q"), F.col(f"__a{i}").alias("__a"), F.col(f"__b{i}").alias("__b"))
            for i, q in enumerate(qs)
        ])),
    ).withColumn("__h", F.col("__q") * (F.col("__n") - 1)).withColumn("__lo", F.floor("__h").cast("long")).drop("__q")
    picked = _at_positions(tagged, targets, keys)
    found = F.col("__x_lo").isNotNull() & F.col("__x_hi").isNotNull()
    # Usually empty, and then the values are not read again.
    missed = picked.where(~found).select(
        *keys, "__qi", "__n", "__h", "__lo", "__min", "__max",
        F.when(F.col("__lo") < F.col("__below"), F.col("__min")).otherwise(F.least("__a", "__b")).alias("__a"),
        F.when(F.least(F.col("__lo") + 1, F.col("__n") - 1) >= F.col("__upto"), F.col("__max")).otherwise(F.col("__b")).alias("__b"),
    )
    again = vals.join(F.broadcast(missed.select(*keys, "__qi", "__a", "__b")), keys).where(F.col("__v") <= F.col("__b")).select(
        *keys, "__qi", F.when(F.col("__v") >= F.col("__a"), F.col("__v")).alias("__x")
    )
    value = F.col("__x_lo") + (F.col("__h") - F.col("__lo")) * (F.col("__x_hi") - F.col("__x_lo"))
    per_q = picked.where(found).unionByName(_at_positions(again, missed, keys)).select(*keys, "__qi", value.alias("__value"))
    return (
        per_q.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("__qi", "__value"))).alias("__vals"))
        .join(sketch.select(*keys, "__n", *extra_names), keys)
        .select(*keys, F.col("__n").alias("n"), F.transform("__vals", lambda s: s["__value"]).alias("quantiles"),
                *extra_names)
    )


def _at_positions(tagged: DataFrame, targets: DataFrame, keys: list[str]) -> DataFrame:
    """``targets`` with the values at positions ``__lo`` and ``__lo`` + 1 of each group's sorted values.

    ``tagged`` holds the values inside each bracket and a NULL for every value below it.  Also
    returns how many values lie below the bracket and how many up to its end.
    """
    counted = tagged.groupBy(*keys, "__qi", "__x").agg(F.count(F.lit(1)).alias("__c"))
    # Cumulative counts in value order, NULL (below the bracket) first, give global positions.
    order = Window.partitionBy(*keys, "__qi").orderBy(F.col("__x").asc_nulls_first())
    ranked = counted.withColumn("__end", F.sum("__c").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "__start", F.col("__end") - F.col("__c")
    )
    next_position = F.least(F.col("__lo") + 1, F.col("__n") - 1)
    return ranked.join(targets, keys + ["__qi"]).groupBy(*keys, "__qi").agg(
        *[F.first(c).alias(c) for c in targets.columns if c.startswith("__") and c != "__qi" and c not in keys],
        F.max(F.when((F.col("__start") <= F.col("__lo")) & (F.col("__lo") < F.col("__end")), F.col("__x"))).alias("__x_lo"),
        F.max(F.when((F.col("__start") <= next_position) & (next_position < F.col("__end")), F.col("__x"))).alias("__x_hi"),
        F.coalesce(F.max(F.when(F.col("__x").isNull(), F.col("__c"))), F.lit(0)).alias("__below"),
        F.max("__end").alias("__upto"),
    )

"""Data quality scoring: completeness, uniqueness, validity and conformity.

All row rules of a report are counted in a single aggregation, so the panel is
scanned once for them however many rules there are; the uniqueness check groups by
the key columns in a second, narrow scan (only the key columns are read).  Every
count is a partial aggregate, so a hot key or ticker never lands in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.columns import col, is_missing, is_present, iso_date
from pricelens.functions.rules import (
    COMPLETENESS,
    UNIQUENESS,
    Rule,
    check_unique_labels,
    conformity_rules,
    failed_labels,
    fails_any,
    passes_all,
    preset_rules,
    validity_rules,
)
from pricelens.functions.stats import percent_double, percent_of
from pricelens.schema import DEFAULT_COLUMNS, REPORT_COLUMNS, REPORT_SCHEMA, PanelColumns

DIMENSIONS = ("completeness", "uniqueness", "validity", "conformity")


def _date_lit(checked_on: dt.date | None) -> Column:
    return F.current_date() if checked_on is None else F.lit(checked_on).cast("date")


# --------------------------------------------------------------------------- counts


def present_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One wide row: per column, the values that are neither NULL nor the text NULL/Null/null."""
    columns = list(columns or df.columns)
    return df.agg(*[F.count_if(is_present(col(c), dtype=df.schema[c].dataType)).alias(c) for c in columns])


def total_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One wide row repeating the row count under every column name."""
    columns = list(columns or df.columns)
    total = F.count(F.lit(1))
    return df.agg(total.alias("__rows")).select(*[F.col("__rows").alias(c) for c in columns])


def transpose(df: DataFrame, by: Sequence[str] = (), name_col: str = "LogicalAttribute",
              value_col: str = "val") -> DataFrame:
    """Wide to long: one row per non-key column with its value; NULL values are kept.

    All transposed columns must share one type; mixing types is an error rather
    than a silent widening.
    """
    by = list(by)
    values = [c for c in df.columns if c not in by]
    types = {df.schema[c].dataType.simpleString() for c in values}
    if len(types) > 1:
        raise ValueError(f"cannot transpose columns of different types: {sorted(types)}")
    return df.unpivot([col(c) for c in by], [col(c) for c in values], name_col, value_col)


# --------------------------------------------------------------------------- reports


def _rule_entries(rules: Sequence[Rule], total: str, offset: int = 0, first_ordinal: int | None = None) -> list[Column]:
    """Report entries (ordinal, label, pass, total, check type) for rules counted as ``__p<offset+i>``."""
    start = offset if first_ordinal is None else first_ordinal
    return [
        F.struct(
            F.lit(start + i).alias("ordinal"),
            F.lit(r.label).alias("logical_attribute"),
            F.col(f"__p{offset + i}").cast("bigint").alias("pass_count"),
            F.col(total).cast("bigint").alias("total_count"),
            F.lit(r.check_type).alias("check_type"),
        )
        for i, r in enumerate(rules)
    ]


def _counts_to_report(counts: DataFrame, rules: Sequence[Rule], total: str, checked_on, offset: int = 0) -> DataFrame:
    """Long report rows from a one-row frame of per-rule pass counts and a total."""
    long = counts.select(F.inline(F.array(*_rule_entries(rules, total, offset))))
    return _finish_report(long, checked_on)


def _finish_report(long: DataFrame, checked_on) -> DataFrame:
    return long.select(
        "ordinal",
        "logical_attribute",
        "pass_count",
        (F.col("total_count") - F.col("pass_count")).alias("fail_count"),
        "total_count",
        "check_type",
    ).select(
        "ordinal",
        "logical_attribute",
        "pass_count",
        "fail_count",
        "total_count",
        percent_of("pass_count", "total_count").alias("percentage_pass"),
        percent_of("fail_count", "total_count").alias("percentage_fail"),
        "check_type",
        _date_lit(checked_on).alias("date_checked"),
    )


def _rule_counts(df: DataFrame, rules: Sequence[Rule], offset: int = 0) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(r.passed()).alias(f"__p{offset + i}") for i, r in enumerate(rules)],
    )


def _ordered(report: DataFrame) -> DataFrame:
    return report.orderBy("ordinal").select(*REPORT_COLUMNS)


def rule_report(df: DataFrame, rules: Sequence[Rule], checked_on: dt.date | None = None) -> DataFrame:
    """Report for any list of labelled row rules, one row per rule in list order.

    pass_count counts rows whose condition is TRUE; fail_count = total - pass.
    """
    rules = list(rules)
    if not rules:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA).select(*REPORT_COLUMNS)
    check_unique_labels(rules)
    return _ordered(_counts_to_report(_rule_counts(df, rules), rules, "__total", checked_on))


def completeness_rules(df: DataFrame, columns: Sequence[str] | None = None) -> list[Rule]:
    """One completeness rule per column: present values pass."""
    return [Rule(c, COMPLETENESS, is_present(col(c), dtype=df.schema[c].dataType)) for c in (columns or df.columns)]


def completeness_report(df: DataFrame, checked_on: dt.date | None = None,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """One report row per column: present values pass, NULL and text NULLs fail."""
    return rule_report(df, completeness_rules(df, columns), checked_on)


def validity_report(df: DataFrame, checked_on: dt.date | None = None,
                    cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The seven validity rules as report rows."""
    return rule_report(df, validity_rules(cols), checked_on)


def conformity_report(df: DataFrame, checked_on: dt.date | None = None,
                      cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The five conformity rules as report rows."""
    return rule_report(df, conformity_rules(cols), checked_on)


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Occurrences per key; NULL keys group together."""
    return df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("occurrences"))


def uniqueness_from_occurrences(occurrences: DataFrame, keys: Sequence[str], checked_on,
                                ordinal: int = 0) -> DataFrame:
    """The uniqueness report row from per-key occurrence counts (column ``occurrences``)."""
    summary = occurrences.agg(
        F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("total_count"),
        F.count_if(F.col("occurrences") > 1).cast("bigint").alias("repeated_keys"),
    )
    long = summary.select(
        F.lit(ordinal).alias("ordinal"),
        F.lit(" + ".join(keys)).alias("logical_attribute"),
        (F.col("total_count") - F.col("repeated_keys")).alias("pass_count"),
        "total_count",
        F.lit(UNIQUENESS).alias("check_type"),
    )
    return _finish_report(long, checked_on)


def _uniqueness(df: DataFrame, keys: Sequence[str], checked_on, ordinal: int) -> DataFrame:
    return uniqueness_from_occurrences(key_counts(df, keys), keys, checked_on, ordinal)


def uniqueness_report(df: DataFrame, checked_on: dt.date | None = None,
                      keys: Sequence[str] | None = None) -> DataFrame:
    """One row: fail_count is the number of distinct keys that occur in two or more rows."""
    keys = list(keys or DEFAULT_COLUMNS.key)
    return _ordered(_uniqueness(df, keys, checked_on, 0))


def report_rules(columns: Sequence[str], cols: PanelColumns = DEFAULT_COLUMNS,
                 schema: T.StructType | None = None) -> tuple[list[Rule], list[Rule]]:
    """Completeness rules for ``columns`` and the twelve validity and conformity rules."""
    types = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
    completeness = [Rule(c, COMPLETENESS, is_present(col(c), dtype=types.get(c))) for c in columns]
    row_rules = validity_rules(cols) + conformity_rules(cols)
    check_unique_labels(completeness + row_rules)
    return completeness, row_rules


def rule_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row: ``__total`` rows and ``__p<i>`` passing rows per rule.  Counts add across row subsets."""
    return _rule_counts(df, list(rules))


def consolidated_from_counts(counts: DataFrame, occurrences: DataFrame, completeness: Sequence[Rule],
                             row_rules: Sequence[Rule], keys: Sequence[str], checked_on) -> DataFrame:
    """The consolidated report from one row of rule counts and per-key occurrence counts.

    ``counts`` holds the columns of ``rule_counts`` for completeness followed by
    the row rules.  Both inputs are additive, so counts gathered over separate
    batches of rows can be summed first.  The two one-row summaries are joined
    and turned into all report rows by a single ``inline``.
    """
    n_comp = len(completeness)
    summary = occurrences.agg(
        F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("__keys_total"),
        F.count_if(F.col("occurrences") > 1).cast("bigint").alias("__keys_repeated"),
    )
    uniqueness = F.struct(
        F.lit(n_comp).alias("ordinal"),
        F.lit(" + ".join(keys)).alias("logical_attribute"),
        (F.col("__keys_total") - F.col("__keys_repeated")).alias("pass_count"),
        F.col("__keys_total").alias("total_count"),
        F.lit(UNIQUENESS).alias("check_type"),
    )
    entries = (
        _rule_entries(completeness, "__total")
        + [uniqueness]
        + _rule_entries(row_rules, "__total", offset=n_comp, first_ordinal=n_comp + 1)
    )
    # Both sides are single rows, so this join pairs exactly one row with one row.
    long = counts.crossJoin(summary).select(F.inline(F.array(*entries)))
    return _ordered(_finish_report(long, checked_on))


def consolidated_report(df: DataFrame, checked_on: dt.date | None = None,
                        cols: PanelColumns = DEFAULT_COLUMNS,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Completeness, uniqueness, validity and conformity sections, in that order.

    Completeness, validity and conformity counts come from one aggregation over
    the panel; uniqueness groups the two key columns in a second, narrow scan.
    """
    completeness, row_rules = report_rules(list(columns or df.columns), cols, df.schema)
    counts = _rule_counts(df, completeness + row_rules)
    return consolidated_from_counts(counts, key_counts(df, cols.key), completeness, row_rules, cols.key, checked_on)


def single_dimension_report(df: DataFrame, dimension: str, checked_on: dt.date | None = None,
                            cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The report rows of one dimension, named case-insensitively."""
    name = dimension.strip().lower() if isinstance(dimension, str) else dimension
    if name == "completeness":
        return completeness_report(df, checked_on)
    if name == "uniqueness":
        return uniqueness_report(df, checked_on, cols.key)
    if name == "validity":
        return validity_report(df, checked_on, cols)
    if name == "conformity":
        return conformity_report(df, checked_on, cols)
    raise ValueError(f"unknown quality dimension {dimension!r}; expected one of {DIMENSIONS}")


# --------------------------------------------------------------------------- row level


def rule_violation_rows(df: DataFrame, rules: Sequence[Rule] | None = None,
                        cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Every row failing at least one rule, with the failed labels in rule order."""
    rules = list(preset_rules(cols) if rules is None else rules)
    labels = failed_labels(rules)
    return (
        df.select(*[col(c) for c in df.columns], labels.alias("failed_rules"))
        .where(F.size("failed_rules") > 0)
        .withColumn("n_failed", F.size("failed_rules").cast("int"))
    )


def clean_rows(df: DataFrame, rules: Sequence[Rule] | None = None,
               cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Rows passing every rule, unchanged."""
    rules = list(preset_rules(cols) if rules is None else rules)
    return df.where(passes_all(rules))


def ticker_quality_scorecard(df: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per raw ticker text: rows, rows failing any rule, missing closes, repeated dates.

    Aggregated first per (ticker, date), so a ticker holding a large share of the
    panel is combined map-side before the shuffle.
    """
    rules = preset_rules(cols)
    close_type = df.schema[cols.close].dataType
    per_key = df.groupBy(col(cols.ticker).alias("ticker"), col(cols.date).alias("__date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(fails_any(rules)).alias("failing_rows"),
        F.count_if(is_missing(col(cols.close), close_type)).alias("missing_close"),
    )
    return per_key.groupBy("ticker").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("failing_rows").cast("bigint").alias("failing_rows"),
        F.sum("missing_close").cast("bigint").alias("missing_close"),
        F.count_if(F.col("rows") > 1).cast("bigint").alias("repeated_dates"),
    ).withColumn(
        "pass_pct",
        F.try_divide((F.col("rows") - F.col("failing_rows")).cast("double") * 100.0, F.col("rows").cast("double")),
    )


def calendar_conflicts(df: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """ISO trading dates whose stored (year, quarter) labels disagree with each other or the date."""
    d = iso_date(col(cols.date))
    y, q = col(cols.year), col(cols.quarter)
    mismatched = ~F.coalesce((y == F.year(d)) & (q == F.quarter(d)), F.lit(False))
    per_label = (
        df.select(d.alias("trade_date"), y.alias("y"), q.alias("q"), mismatched.alias("bad"))
        .where(F.col("trade_date").isNotNull())
        .groupBy("trade_date", "y", "q")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("bad"))
    )
    return (
        per_label.groupBy("trade_date")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_labels"),
            F.sum("bad").cast("bigint").alias("n_mismatched"),
        )
        .where((F.col("n_labels") > 1) | (F.col("n_mismatched") > 0))
    )


# --------------------------------------------------------------------------- limits


def duplicate_surplus(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, and rows beyond the first per key (a key seen 3 times adds 2)."""
    return key_counts(df, keys).agg(
        F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("occurrences") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def threshold_gate(df: DataFrame, limits: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS,
                   checked_on: dt.date | None = None) -> DataFrame:
    """Compare missing-value, duplicate and history figures with configured limits.

    ``limits`` holds (limit_name, limit_value) rows named missingDataPercentage,
    duplicatePercentage and minObservationsPerTicker.  Equality passes.
    """
    lim = limits.groupBy().agg(
        *[F.max(F.when(F.col("limit_name") == name, F.col("limit_value").cast("double"))).alias(name)
          for name in ("missingDataPercentage", "duplicatePercentage", "minObservationsPerTicker")]
    )
    missing = completeness_report(df, checked_on).select(
        F.lit("missing").alias("check"),
        F.col("logical_attribute").alias("subject"),
        F.col("percentage_fail").cast("double").alias("observed"),
        F.lit("missingDataPercentage").alias("__limit"),
        F.lit(True).alias("__at_most"),
    )
    dups = duplicate_surplus(df, cols.key).select(
        F.lit("duplicates").alias("check"),
        F.lit(" + ".join(cols.key)).alias("subject"),
        percent_double(F.col("duplicate_rows"), F.col("rows")).alias("observed"),
        F.lit("duplicatePercentage").alias("__limit"),
        F.lit(True).alias("__at_most"),
    )
    history = (
        df.where(col(cols.ticker).isNotNull())
        .groupBy(col(cols.ticker).alias("subject"))
        .agg(F.count(col(cols.date)).cast("double").alias("observed"))
        .select(
            F.lit("history").alias("check"), "subject", "observed",
            F.lit("minObservationsPerTicker").alias("__limit"), F.lit(False).alias("__at_most"),
        )
    )
    # The limits frame is one row after the global aggregate, so the cross join is a broadcast of one row.
    gated = missing.unionByName(dups).unionByName(history).crossJoin(F.broadcast(lim))
    limit_value = (
        F.when(F.col("__limit") == "missingDataPercentage", F.col("missingDataPercentage"))
        .when(F.col("__limit") == "duplicatePercentage", F.col("duplicatePercentage"))
        .otherwise(F.col("minObservationsPerTicker"))
    )
    passed = F.when(F.col("__at_most"), F.col("observed") <= limit_value).otherwise(F.col("observed") >= limit_value)
    return gated.select(
        "check", "subject", "observed", limit_value.alias("limit"), F.coalesce(passed, F.lit(False)).alias("passed")
    )


# --------------------------------------------------------------------------- history


def report_trend(current: DataFrame, history: DataFrame, checked_on: dt.date) -> DataFrame:
    """Compare a report with the last stored run on or before ``checked_on``.

    The previous run is the run with the latest date_checked not after
    ``checked_on``, ties to the greatest run_id.  One row per (check_type,
    logical_attribute) found in either report.
    """
    runs = (
        history.where(F.col("date_checked") <= F.lit(checked_on).cast("date"))
        .groupBy("run_id")
        .agg(F.max("date_checked").alias("date_checked"))
    )
    # One row: the (date_checked, run_id) of the previous run.
    last = runs.agg(F.max(F.struct("date_checked", "run_id")).alias("last")).select(F.col("last.run_id").alias("run_id"))
    # Rows repeated within one run are copies, so one row per attribute is kept.
    previous = history.join(F.broadcast(last), "run_id", "left_semi").select(
        "check_type", "logical_attribute", F.col("percentage_fail").alias("previous_fail_pct")
    ).dropDuplicates(["check_type", "logical_attribute"])
    now = current.select("check_type", "logical_attribute", F.col("percentage_fail").alias("current_fail_pct"))
    joined = previous.join(now, ["check_type", "logical_attribute"], "full")
    return joined.select(
        "check_type",
        "logical_attribute",
        F.col("previous_fail_pct").cast("decimal(10,4)").alias("previous_fail_pct"),
        F.col("current_fail_pct").cast("decimal(10,4)").alias("current_fail_pct"),
        (F.col("current_fail_pct") - F.col("previous_fail_pct")).cast("double").alias("change_pct"),
    )

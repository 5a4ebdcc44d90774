"""Quality jobs over the stored price panel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.rules import Rule, failed_labels, preset_rules
from pricelens.operators import quality as Q
from pricelens.plans.tables import LIMITS, REPORT_DATE, REPORT_HISTORY, panel, read_table
from pricelens.sources.jdbc import append_report
from pricelens.sources.storage import append_report_history, run_dir
from pricelens.schema import REPORT_COLUMNS


def present_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel column, values neither NULL nor the text NULL/Null/null."""
    return Q.present_counts(panel(spark, data_dir))


def total_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel's row count under every column name."""
    return Q.total_counts(panel(spark, data_dir))


def transpose_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present counts in long form, one row per column name."""
    return Q.transpose(Q.present_counts(panel(spark, data_dir)))


def completeness_report_job(spark: SparkSession, data_dir: str, checked_on: dt.date = REPORT_DATE) -> DataFrame:
    """Completeness section of the quality report."""
    return Q.completeness_report(panel(spark, data_dir), checked_on)


def uniqueness_report_job(spark: SparkSession, data_dir: str, checked_on: dt.date = REPORT_DATE) -> DataFrame:
    """Uniqueness section of the quality report."""
    return Q.uniqueness_report(panel(spark, data_dir), checked_on)


def validity_report_job(spark: SparkSession, data_dir: str, checked_on: dt.date = REPORT_DATE) -> DataFrame:
    """Validity section of the quality report."""
    return Q.validity_report(panel(spark, data_dir), checked_on)


def conformity_report_job(spark: SparkSession, data_dir: str, checked_on: dt.date = REPORT_DATE) -> DataFrame:
    """Conformity section of the quality report."""
    return Q.conformity_report(panel(spark, data_dir), checked_on)


def custom_rule_report_job(spark: SparkSession, data_dir: str, rules: list[Rule] | None = None,
                           checked_on: dt.date = REPORT_DATE) -> DataFrame:
    """Report for caller-supplied rules; the twelve preset rules by default."""
    return Q.rule_report(panel(spark, data_dir), preset_rules() if rules is None else rules, checked_on)


def rule_violation_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows failing any of the twelve rules, with the failed labels."""
    return Q.rule_violation_rows(panel(spark, data_dir))


def quarantine_split_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean and quarantine tables; return the clean table read back.

    Both tables come from one pass that tags each row with its failed rules; the
    tagged rows are written once, split into the folders ``table=clean`` and
    ``table=quarantine``, so the panel is read a single time and no row can land
    in both tables.
    """
    out = out_dir or run_dir(spark, "quarantine_split")
    p = panel(spark, data_dir)
    tagged = p.withColumn("failed_rules", failed_labels(preset_rules())).withColumn(
        "table", F.when(F.size("failed_rules") > 0, "quarantine").otherwise("clean")
    )
    tagged.write.mode("overwrite").partitionBy("table").parquet(out)
    return spark.read.parquet(out).where(F.col("table") == "clean").select(*p.columns)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined rows with their failed rule labels, from a quarantine_split output."""
    return spark.read.parquet(out_dir).where(F.col("table") == "quarantine").drop("table")


def ticker_quality_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker rows, failing rows, missing closes and repeated dates."""
    return Q.ticker_quality_scorecard(panel(spark, data_dir))


def threshold_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed figures against the stored quality limits."""
    return Q.threshold_gate(panel(spark, data_dir), read_table(spark, data_dir, LIMITS))


def calendar_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading dates whose stored labels conflict with each other or the date."""
    return Q.calendar_conflicts(panel(spark, data_dir))


def _seed_history(spark: SparkSession, data_dir: str, history_path: str) -> int:
    """Copy the stored report history into ``history_path``; return the next run id."""
    history = read_table(spark, data_dir, REPORT_HISTORY)
    history.write.mode("overwrite").parquet(history_path)
    last = spark.read.parquet(history_path).agg(F.max("run_id")).first()[0]
    return 1 if last is None else int(last) + 1


def dq_report_run_job(spark: SparkSession, data_dir: str, checked_on: dt.date = REPORT_DATE,
                      history_path: str | None = None, show: bool = True, url: str | None = None,
                      table: str = "DQ_REPORT") -> DataFrame:
    """Nightly run: score the panel on all four dimensions and append the report to the history.

    The report is computed once, appended under a new run id, and returned as
    read back from the history, so showing and returning it costs no second pass.
    With ``url``, it is also appended to ``table`` of that database under the same run id.
    """
    if history_path is None:
        history_path = run_dir(spark, "dq_report_history") + "/history"
        run_id = _seed_history(spark, data_dir, history_path)
    else:
        last = spark.read.parquet(history_path).agg(F.max("run_id")).first()[0]
        run_id = 1 if last is None else int(last) + 1
    report = Q.consolidated_report(panel(spark, data_dir), checked_on)
    append_report_history(report, history_path, run_id)
    # Files come back in any order: sections first, then columns and rules in theirs.
    completeness, row_rules = Q.report_rules(panel(spark, data_dir).columns)
    labels = F.array(*[F.lit(r.label) for r in completeness + row_rules])
    sections = F.array(*[F.lit(d) for d in Q.DIMENSIONS])
    order = [F.array_position(sections, F.lower("check_type")), F.array_position(labels, F.col("logical_attribute"))]
    stored = spark.read.parquet(history_path).where(F.col("run_id") == run_id).orderBy(*order).select(*REPORT_COLUMNS)
    if url:
        append_report(stored, url, table, run_id)
    if show:
        stored.show(40, truncate=False)
    return stored


def dq_single_dimension_run_job(spark: SparkSession, data_dir: str, dimension: str = "validity",
                                checked_on: dt.date = REPORT_DATE, history_path: str | None = None) -> DataFrame:
    """Score one dimension and append only its rows to the report history."""
    report = Q.single_dimension_report(panel(spark, data_dir), dimension, checked_on)
    if history_path is None:
        history_path = run_dir(spark, "dq_report_history") + "/history"
        run_id = _seed_history(spark, data_dir, history_path)
    else:
        last = spark.read.parquet(history_path).agg(F.max("run_id")).first()[0]
        run_id = 1 if last is None else int(last) + 1
    append_report_history(report, history_path, run_id)
    return spark.read.parquet(history_path).where(F.col("run_id") == run_id).select(*REPORT_COLUMNS)


def dq_report_trend_job(spark: SparkSession, data_dir: str, checked_on: dt.date = REPORT_DATE) -> DataFrame:
    """Today's report against the last stored run on or before ``checked_on``."""
    current = Q.consolidated_report(panel(spark, data_dir), checked_on)
    history = read_table(spark, data_dir, REPORT_HISTORY)
    return Q.report_trend(current, history, checked_on)

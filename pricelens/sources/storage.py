"""Working folders and file sinks for reports and risk series.

Jobs that must write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``, which is shared by all executors.
Only in local mode, where the driver's disk is the cluster's disk, is a private
temporary folder created when the setting is absent.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.columns import as_date
from pricelens.schema import REPORT_COLUMNS, REPORT_SCHEMA

RISK_PARTITIONS = ("year", "quarter")

# Partition column of tables stored by month: 202501 for January 2025, 0 for texts that are no ISO date.
MONTH = "trade_month"


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` or the context's checkpoint folder."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="pricelens-")
        sc.setCheckpointDir(local)
        return (sc.getCheckpointDir() or local).rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared working folder."""
    return f"{shared_dir(spark)}/pricelens/{job}/{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared working folder and read back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def month_number(date: Column) -> Column:
    """A date's month as stored in ``MONTH``."""
    return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(0))


def write_months(df: DataFrame, path: str, date_column: str = "trade_date") -> None:
    """Store ``df`` in one folder per month of ``date_column``, replacing the months it holds rows of.

    Other months keep their files.  The rows are first computed into a staged copy, which
    may read the table itself; the stored months change only when all of it is written
    again, so a run that fails on the way leaves the table as it was.
    """
    rows = staged(df.withColumn(MONTH, month_number(as_date(df, date_column))), "months")
    rows.hint("rebalance", MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)


def write_report_files(report: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a quality report as headered files, one folder per check_type; overwrites ``path``."""
    writer = report.select(*REPORT_COLUMNS).write.mode("overwrite").partitionBy("check_type")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)


def read_report_files(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read report files back with the report's types, columns in report order."""
    data_schema = T.StructType([f for f in REPORT_SCHEMA.fields if f.name != "check_type"])
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).schema(data_schema)
    df = reader.load(path)
    if "check_type" not in df.columns:
        # A single dimension's folder: the dimension is named by the folder itself.
        found = re.search(r"check_type=([^/]+)/?$", path)
        df = df.withColumn("check_type", F.lit(unquote(found.group(1)) if found else None).cast("string"))
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in REPORT_SCHEMA.fields]
    )


def write_risk_series(risk: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a risk series partitioned by year then quarter, replacing the whole output.

    Overwriting the whole folder makes a rerun after a failure leave exactly one
    copy of the rows.  They are computed before the old output is touched.
    """
    writer = staged(risk, "risk_series").write.mode("overwrite").partitionBy(*RISK_PARTITIONS)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)


def read_risk_series(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned risk series back with ``schema``'s column order and types."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        data_schema = T.StructType([f for f in schema.fields if f.name not in RISK_PARTITIONS])
        reader = reader.option("header", True).schema(data_schema)
    df = reader.load(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_report_history(report: DataFrame, path: str, run_id: int) -> None:
    """Append a report, tagged with ``run_id``, to a stored report history.

    Earlier runs are never rewritten; a rerun appends another dated copy.
    """
    report.select(F.lit(run_id).cast("bigint").alias("run_id"), *REPORT_COLUMNS).write.mode("append").parquet(path)

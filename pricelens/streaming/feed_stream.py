"""Streaming jobs over the price feed.

Every job writes each micro-batch's result into its own ``epoch=<id>`` folder
with mode overwrite, inside ``foreachBatch``.  Spark replays an unfinished
micro-batch with the same epoch id after a restart, so a replay replaces its own
folder instead of adding a second copy, and the checkpoint makes a restart
resume after the last committed batch.  Readers combine the epoch folders:

* latest values: the row with the latest ``loaded_at`` per key over all epochs
  (ties by close, open, volume), which is the same whatever the batch split;
* portfolio returns: additive per-date deltas (sum, non-NULL count, row count)
  of the tickers each batch touched, summed over epochs;
* report counts: additive counters summed over epochs;
* per-load-batch figures: a stateful streaming aggregation whose updated rows
  are written per epoch; the last epoch holding a load batch has its final row.

Latest values and report counts are compacted into snapshots every
``COMPACT_EVERY`` batches, and readers take the newest snapshot plus the epochs
after it.  Nothing here holds per-key state in the streaming engine: the
latest-value table is resolved from the change folders, so late rows of any age
still win.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from pricelens.functions.columns import col, iso_date
from pricelens.functions.rules import fails_any, preset_rules
from pricelens.operators import quality as Q
from pricelens.operators.feed import latest_per_key
from pricelens.operators.returns import log_return_groups
from pricelens.schema import DEFAULT_COLUMNS, FEED_SCHEMA, PanelColumns

LATEST_PAYLOAD = ["open_price", "close_price", "volume", "quarter", "year", "loaded_at", "batch_id"]


def read_feed_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed files of ``folder`` as a stream, in arrival order of the files."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _write_epoch(df: DataFrame, root: str, epoch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/epoch={epoch_id}")


def _start(stream: DataFrame, step, checkpoint: str, available_now: bool = True,
           processing_time: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


# --------------------------------------------------------------------------- latest values


COMPACT_EVERY = 50


def _upsert(batch: DataFrame, epoch_id: int, table_dir: str, cols: PanelColumns, compact_every: int | None) -> None:
    _write_epoch(latest_per_key(batch, cols, LATEST_PAYLOAD), f"{table_dir}/changes", epoch_id)
    if compact_every and epoch_id > 0 and epoch_id % compact_every == 0:
        compact_latest_values(batch.sparkSession, table_dir, epoch_id, cols)


def start_latest_values(stream: DataFrame, table_dir: str, checkpoint: str, cols: PanelColumns = DEFAULT_COLUMNS,
                        available_now: bool = True, compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Upsert the feed into a latest-value table per (ticker, trade_date).

    Each micro-batch is reduced to its winner per key before it is written, so a
    key delivered many times in one load costs one row.  Every ``compact_every``
    batches the table is compacted into a snapshot, so reads stay proportional to
    the table plus the batches since the last snapshot.
    """

    def step(batch: DataFrame, epoch_id: int) -> None:
        _upsert(batch, epoch_id, table_dir, cols, compact_every)

    return _start(stream, step, checkpoint, available_now)


def _last_snapshot(spark: SparkSession, table_dir: str) -> int | None:
    """Epoch covered by the newest compacted snapshot, or None when there is none."""
    try:
        found = spark.read.parquet(f"{table_dir}/snapshots").agg(F.max("upto")).first()[0]
    except AnalysisException:
        return None
    return None if found is None else int(found)


def latest_values(spark: SparkSession, table_dir: str, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The latest-value table: one row per key, the latest load over all written epochs.

    Reads the newest compacted snapshot, if any, plus the change folders of later
    epochs, so the read cost follows the data since the last compaction.
    """
    upto = _last_snapshot(spark, table_dir)
    changes = spark.read.parquet(f"{table_dir}/changes")
    if upto is None:
        rows = changes.drop("epoch")
    else:
        snapshot = spark.read.parquet(f"{table_dir}/snapshots").where(F.col("upto") == upto).drop("upto")
        rows = snapshot.unionByName(changes.where(F.col("epoch") > upto).drop("epoch"))
    return latest_per_key(rows, cols, LATEST_PAYLOAD).select(*cols.key, *LATEST_PAYLOAD)


def compact_latest_values(spark: SparkSession, table_dir: str, upto_epoch: int,
                          cols: PanelColumns = DEFAULT_COLUMNS) -> None:
    """Write the latest values of all epochs up to ``upto_epoch`` as a snapshot.

    ``upto_epoch`` must be a committed batch (for example the stream's last
    progress ``batchId``).  The snapshot folder is written with overwrite, so
    repeating a compaction replaces it.  It is built from an earlier snapshot, never
    from the one it replaces; change folders are left in place.
    """
    rows = _rows_upto(spark, table_dir, upto_epoch, _snapshot_upto(spark, table_dir, upto_epoch - 1))
    latest = latest_per_key(rows, cols, LATEST_PAYLOAD).select(*cols.key, *LATEST_PAYLOAD)
    latest.write.mode("overwrite").parquet(f"{table_dir}/snapshots/upto={upto_epoch}")


# --------------------------------------------------------------------------- portfolio


def _snapshot_upto(spark: SparkSession, table_dir: str, max_epoch: int) -> int | None:
    """The newest snapshot covering no epoch after ``max_epoch``, or None."""
    try:
        found = (
            spark.read.parquet(f"{table_dir}/snapshots").where(F.col("upto") <= max_epoch).agg(F.max("upto")).first()[0]
        )
    except AnalysisException:
        return None
    return None if found is None else int(found)


def _rows_upto(spark: SparkSession, table_dir: str, max_epoch: int, upto: int | None) -> DataFrame:
    """Unresolved latest-value rows of every epoch up to ``max_epoch``: the snapshot ``upto``, if any, and later changes."""
    changes = spark.read.parquet(f"{table_dir}/changes").where(F.col("epoch") <= max_epoch)
    if upto is None:
        return changes.drop("epoch")
    snapshot = spark.read.parquet(f"{table_dir}/snapshots/upto={upto}")
    return snapshot.unionByName(changes.where(F.col("epoch") > upto).drop("epoch"))


def _contributions(rows: DataFrame, bounds: DataFrame, cols: PanelColumns) -> DataFrame:
    """Per date: sum, non-NULL count and row count of the touched tickers' log returns from their first changed date."""
    d = iso_date(col(cols.date))
    scoped = rows.join(bounds, cols.ticker).where(
        d.isNotNull() & (F.col("__from").isNull() | (d >= F.col("__from")))
    )
    returns = (
        log_return_groups(latest_per_key(scoped, cols, LATEST_PAYLOAD), cols)
        .join(bounds.select(F.col(cols.ticker).alias("ticker"), "__first"), "ticker")
        .where(F.col("trade_date") >= F.col("__first"))
    )
    return returns.groupBy("trade_date").agg(
        F.coalesce(F.sum(F.col("LogReturn") * F.col("copies")), F.lit(0.0)).alias("d_sum"),
        F.sum(F.when(F.col("LogReturn").isNotNull(), F.col("copies")).otherwise(0)).alias("d_values"),
        F.sum("copies").alias("d_rows"),
    )


def start_portfolio_returns(stream: DataFrame, table_dir: str, checkpoint: str,
                            cols: PanelColumns = DEFAULT_COLUMNS, available_now: bool = True,
                            compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep the equal-weighted portfolio return current as feed loads arrive.

    The portfolio is kept as additive per-date deltas.  For each ticker a
    micro-batch touches, returns can only change from its earliest changed date
    on (that date and every later one whose previous close moved), so the batch
    recomputes that ticker's returns from the last date before it, under the
    table before and after the batch, and writes the difference of the per-date
    sums and counts.  Late or restated prices thus revise their own date and the
    dates after it without recomputing untouched tickers.
    """

    def step(batch: DataFrame, epoch_id: int) -> None:
        _upsert(batch, epoch_id, table_dir, cols, compact_every)
        spark = batch.sparkSession
        changed = spark.read.parquet(f"{table_dir}/changes/epoch={epoch_id}")
        d = iso_date(col(cols.date))
        # Each touched ticker's earliest changed ISO date.
        first = changed.where(d.isNotNull()).groupBy(cols.ticker).agg(F.min(d).alias("__first"))
        after = _rows_upto(spark, table_dir, epoch_id, _snapshot_upto(spark, table_dir, epoch_id))
        keys = after.select(cols.ticker, d.alias("__d")).where(F.col("__d").isNotNull())
        # The last date before each touched ticker's first changed date (unchanged by the batch).
        previous = keys.join(first, cols.ticker).where(F.col("__d") < F.col("__first")).groupBy(cols.ticker).agg(
            F.max("__d").alias("__from")
        )
        bounds = first.join(previous, cols.ticker, "left")
        new = _contributions(after, bounds, cols)
        if epoch_id > 0:
            before = _rows_upto(spark, table_dir, epoch_id - 1, _snapshot_upto(spark, table_dir, epoch_id - 1))
            old = _contributions(before, bounds, cols)
            deltas = new.unionByName(
                old.select("trade_date", (-F.col("d_sum")).alias("d_sum"), (-F.col("d_values")).alias("d_values"),
                           (-F.col("d_rows")).alias("d_rows"))
            )
        else:
            deltas = new
        _write_epoch(deltas, f"{table_dir}/portfolio_deltas", epoch_id)

    return _start(stream, step, checkpoint, available_now)


def portfolio_from_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The portfolio return per date: the sum of all written deltas."""
    deltas = spark.read.parquet(f"{table_dir}/portfolio_deltas")
    totals = deltas.groupBy("trade_date").agg(
        F.sum("d_sum").alias("s"), F.sum("d_values").alias("v"), F.sum("d_rows").alias("r")
    )
    return totals.where(F.col("r") > 0).select(
        "trade_date", F.when(F.col("v") > 0, F.col("s") / F.col("v")).alias("PortfolioLogReturn")
    )


# --------------------------------------------------------------------------- report counts


def _report_rules(cols: PanelColumns):
    return Q.report_rules(cols.core, cols, FEED_SCHEMA)


def _additive_parts(spark: SparkSession, out_dir: str, part: str, max_epoch: int | None = None) -> DataFrame:
    """Rows of one additive part (``counts`` or ``keys``): newest snapshot plus the epochs after it.

    With ``max_epoch``, later epochs are left out, and so is a snapshot of that epoch itself,
    which a repeated compaction replaces.
    """
    epochs = spark.read.parquet(f"{out_dir}/{part}")
    if max_epoch is not None:
        epochs = epochs.where(F.col("epoch") <= max_epoch)
    try:
        snapshots = spark.read.parquet(f"{out_dir}/{part}_snapshots")
        if max_epoch is not None:
            snapshots = snapshots.where(F.col("upto") < max_epoch)
        upto = snapshots.agg(F.max("upto")).first()[0]
    except AnalysisException:
        upto = None
    if upto is None:
        return epochs.drop("epoch")
    later = epochs.where(F.col("epoch") > upto).drop("epoch")
    return snapshots.where(F.col("upto") == upto).drop("upto").unionByName(later)


def _summed_counts(rows: DataFrame) -> DataFrame:
    return rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in rows.columns])


def _summed_keys(rows: DataFrame, cols: PanelColumns) -> DataFrame:
    return rows.groupBy(*[col(k) for k in cols.key]).agg(F.sum("occurrences").cast("bigint").alias("occurrences"))


def compact_report_counts(spark: SparkSession, out_dir: str, upto_epoch: int,
                          cols: PanelColumns = DEFAULT_COLUMNS) -> None:
    """Sum the report counts and key occurrences of all epochs up to ``upto_epoch`` into snapshots."""
    counts = _summed_counts(_additive_parts(spark, out_dir, "counts", upto_epoch))
    keys = _summed_keys(_additive_parts(spark, out_dir, "keys", upto_epoch), cols)
    counts.write.mode("overwrite").parquet(f"{out_dir}/counts_snapshots/upto={upto_epoch}")
    keys.write.mode("overwrite").parquet(f"{out_dir}/keys_snapshots/upto={upto_epoch}")


def start_report_counts(stream: DataFrame, out_dir: str, checkpoint: str, cols: PanelColumns = DEFAULT_COLUMNS,
                        available_now: bool = True, compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep the consolidated quality counts of the feed's seven price columns current.

    Each micro-batch writes one row of rule counts and its per-key occurrences;
    both are additive, and every ``compact_every`` batches they are summed into
    snapshots.
    """
    completeness, row_rules = _report_rules(cols)

    def step(batch: DataFrame, epoch_id: int) -> None:
        core = batch.select(*[col(c) for c in cols.core])
        _write_epoch(Q.rule_counts(core, completeness + row_rules), f"{out_dir}/counts", epoch_id)
        _write_epoch(Q.key_counts(core, cols.key), f"{out_dir}/keys", epoch_id)
        if compact_every and epoch_id > 0 and epoch_id % compact_every == 0:
            compact_report_counts(batch.sparkSession, out_dir, epoch_id, cols)

    return _start(stream, step, checkpoint, available_now)


def report_from_counts(spark: SparkSession, out_dir: str, checked_on: dt.date | None = None,
                       cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The consolidated report of everything streamed so far."""
    completeness, row_rules = _report_rules(cols)
    totals = _summed_counts(_additive_parts(spark, out_dir, "counts"))
    keys = _summed_keys(_additive_parts(spark, out_dir, "keys"), cols)
    return Q.consolidated_from_counts(totals, keys, completeness, row_rules, cols.key, checked_on)


# --------------------------------------------------------------------------- per load batch


def batch_quality_aggregate(stream: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS,
                            max_delay_days: int = 1) -> DataFrame:
    """Per feed load batch: rows, rows failing any rule, late rows and load time range."""
    late = F.datediff(F.to_date(F.col("loaded_at")), iso_date(col(cols.date))) > max_delay_days
    return stream.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(fails_any(preset_rules(cols))).cast("bigint").alias("failing_rows"),
        F.count_if(F.coalesce(late, F.lit(False))).cast("bigint").alias("late_rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def start_batch_quality(stream: DataFrame, out_dir: str, checkpoint: str, cols: PanelColumns = DEFAULT_COLUMNS,
                        available_now: bool = True) -> StreamingQuery:
    """Stateful per-load-batch quality figures; updated rows are written per epoch."""

    def step(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(batch, out_dir, epoch_id)

    agg = batch_quality_aggregate(stream, cols)
    writer = agg.writeStream.outputMode("update").foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def batch_quality(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final per-load-batch figures: for each batch_id the row of its last epoch."""
    rows = spark.read.parquet(out_dir)
    last = Window.partitionBy("batch_id").orderBy(F.desc("epoch"))
    return (
        rows.withColumn("__r", F.row_number().over(last))
        .where(F.col("__r") == 1)
        .select("batch_id", "rows", "failing_rows", "late_rows", "first_loaded_at", "last_loaded_at")
    )

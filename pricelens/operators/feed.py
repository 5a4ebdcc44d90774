"""Incremental price loads: latest value per key, merges into the panel, late loads.

The latest value per (ticker, trade_date) is the row with the latest
``loaded_at``; ties go to the greatest close, then open, then volume, with NULL
lowest and NaN highest -- exactly Spark's ordering of structs, so the winner is
one ``max`` over a struct and aggregates partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import col, iso_date
from pricelens.schema import DEFAULT_COLUMNS, PanelColumns


def _order_struct(cols: PanelColumns, payload: Sequence[str]):
    ranking = ["loaded_at", cols.close, cols.open, cols.volume]
    rest = [c for c in payload if c not in ranking]
    return F.struct(*[col(c) for c in ranking + rest])


def latest_per_key(feed: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS,
                   payload: Sequence[str] | None = None) -> DataFrame:
    """One row per (ticker, trade_date) with both set: the latest load of that key."""
    keys = cols.key
    payload = [c for c in (payload or feed.columns) if c not in keys]
    winner = (
        feed.where(col(cols.ticker).isNotNull() & col(cols.date).isNotNull())
        .groupBy(*[col(k) for k in keys])
        .agg(F.max(_order_struct(cols, payload)).alias("__w"))
    )
    return winner.select(*[col(k) for k in keys], *[F.col("__w").getField(c).alias(c) for c in payload])


def merge_latest(panel: DataFrame, feed: DataFrame, cols: PanelColumns = DEFAULT_COLUMNS,
                 keep_columns: Sequence[str] | None = None) -> DataFrame:
    """Panel rows whose key is not in the feed, plus the feed's latest row per key.

    Keys compare exactly; panel rows with a NULL key never match and are kept.
    Inserted and replaced keys take the feed's values for ``keep_columns`` (the
    core columns by default).  Panel columns that the feed lacks are NULL for new keys
    and keep their values for replaced ones; where a key had several rows, those of
    the row that is largest in column order.
    Applying the same feed twice gives the same result.
    """
    keep = list(keep_columns or cols.core)
    winners = latest_per_key(feed, cols, [c for c in keep if c in feed.columns])
    keys = cols.key
    untouched = panel.join(winners.select(*keys), keys, "left_anti")
    own = [c for c in panel.columns if c not in winners.columns]
    if own:
        replaced = panel.join(winners.select(*keys), keys, "left_semi")
        held = replaced.groupBy(*[col(k) for k in keys]).agg(F.max(F.struct(*[col(c) for c in own])).alias("__held"))
        winners = winners.join(held, keys, "left")
    new_rows = winners.select(*[F.col("__held").getField(c).alias(c) if c in own else col(c) for c in panel.columns])
    return untouched.unionByName(new_rows).select(*[col(c) for c in keep])


def late_rows(feed: DataFrame, max_delay_days: int = 1, cols: PanelColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Feed rows loaded more than ``max_delay_days`` whole days after midnight of their ISO trade date."""
    d = iso_date(col(cols.date))
    delay = F.datediff(F.to_date(F.col("loaded_at")), d)
    return (
        feed.select("batch_id", "loaded_at", col(cols.ticker).alias("ticker"), col(cols.date).alias("trade_date"),
                    delay.cast("int").alias("delay_days"))
        .where(F.col("delay_days") > max_delay_days)
    )

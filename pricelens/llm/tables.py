"""Intermediate tables and bounded key filters shared by the text operators."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.sources.storage import run_dir

# A key filter has at most two to the power of this many bits at any input size: 16 MB in every
# Python worker that uses it.  For few keys it is smaller, but lets at most one other key in ``FILTER_ROOM`` through.
FILTER_BITS = 27
FILTER_ROOM = 512
_LEAST_WORDS = 1 << 14

# Rows that Spark sends to a Python worker at a time.  Texts and sets of runs take kilobytes each,
# and executors hold several batches outside their heap.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """From now on the session sends at most ``BATCH_ROWS`` rows to Python workers at a time."""
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, BATCH_ROWS)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Cuts the lineage, so a lost executor never repeats the work before it.
    """
    small_batches(df.sparkSession)
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ``documents`` table."""
    small_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


class KeyFilter:
    """A bitmap of keys that is compressed whenever it is sent or stored."""

    def __init__(self, packed: bytes):
        self.bits = np.frombuffer(zlib.decompress(packed), np.uint64)
        self._packed = packed

    def __reduce__(self):
        return KeyFilter, (self._packed,)


def key_filter(keys: DataFrame, column: str) -> KeyFilter:
    """A bitmap in which the bit of every key (a hashed 64-bit number) is set.

    Its size is bounded, so it can be broadcast at any input size.  More keys make it
    let more other keys through; it never loses one, and callers check exactly later.
    """
    bit = F.shiftrightunsigned(F.col(column), 64 - FILTER_BITS)
    words = keys.select(bit.alias("bit")).select(
        F.shiftright("bit", 6).alias("word"), F.expr("shiftleft(1L, cast(bit & 63 as int))").alias("bits")
    )
    found = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    used = int(np.bitwise_count(out).sum(dtype=np.int64))
    while len(out) > _LEAST_WORDS and 64 * len(out) >= 2 * FILTER_ROOM * used:
        out = out[: len(out) // 2] | out[len(out) // 2 :]
    return KeyFilter(zlib.compress(out, 1))


def passes(wanted: KeyFilter, keys: np.ndarray) -> np.ndarray:
    """For each key, whether it may be one of those the filter was built from."""
    bit = (keys.astype(np.uint64, copy=False) >> np.uint64(64 - FILTER_BITS)) & np.uint64(64 * len(wanted.bits) - 1)
    return (wanted.bits[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1

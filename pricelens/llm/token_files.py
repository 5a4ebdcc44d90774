"""Token ids of documents in Parquet files made for selective reads.

Rows are in ascending order of id, with the ids of a document in one list column.  List
values are dictionary encoded while the vocabulary fits a dictionary page, and delta
encoded otherwise; lengths and positions stand in columns of their own.  Small row
groups and pages with page indexes let a reader fetch the tokens of a few documents, or
all lengths without any token.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm import bytetext as B
from pricelens.llm.tables import documents
from pricelens.llm.tokens import SLICE_BYTES, tokenizer, with_end
from pricelens.sources.storage import run_dir

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def _encode(name: str, end_id: int):
    @B.returns_memory
    def run(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in B.slices(batch.column(1), SLICE_BYTES):
                ids, bounds = with_end(*tokenizer(name).encode(texts), end_id)
                n = len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, n), pa.array(np.full(n, part, np.int32)), pa.array(before + bounds[:-1]),
                        pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))),
                    ],
                    ["id", "part", "part_start", "n_tokens", "tokens"],
                )
                before += int(bounds[-1])

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the token ids of all texts, each ended by ``end_id``, to the new folder ``path``.

    The stored columns are ``id``, ``part`` (number of the file in id order),
    ``part_start`` (ids before the document in its file), ``n_tokens`` and ``tokens``.
    NULL counts as empty text; other columns of ``docs`` are ignored.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    files = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        source.repartitionByRange(files, "id").sortWithinPartitions("id")
        .mapInArrow(_encode(tokenizer_file, end_id), "id long, part int, part_start long, n_tokens long, tokens array<int>")
        .write.option("parquet.writer.version", "v2").option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files as ``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens``.

    The files' own totals, one row each, give every file its first position.
    """
    files = spark.read.schema("id long, part int, part_start long, n_tokens long, tokens array<int>").parquet(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    starts = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return files.join(F.broadcast(starts), "part").select("id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens")


@B.returns_memory
def _checksums(batches):
    for batch in batches:
        tokens = batch.column(3)
        raw = memoryview(tokens.flatten().to_numpy().astype("<u4").tobytes())
        bounds = (tokens.offsets.to_numpy().astype(np.int64) - tokens.offsets[0].as_py()) * 4
        crc = [zlib.crc32(raw[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all stored documents as token files of the 50k byte vocabulary, ended by id 2, and check them as read back."""
    path = run_dir(spark, "token_files")
    write_token_files(documents(spark, data_dir), path, "byte_bpe_50k.json", end_id=2)
    return read_token_files(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")

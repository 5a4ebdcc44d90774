"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a table with the columns
of ``documents``, and the last returns the pieces of the packed sequences.  Ids are unique.
Documents with a NULL text go in the first stage; NULLs in other columns stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.decontamination import leaked_items
from pricelens.llm.language_id import UNKNOWN, predict, train
from pricelens.llm.near_duplicates import near_duplicate_groups
from pricelens.llm.packing import pack_documents
from pricelens.llm.repeated_spans import without_repeats
from pricelens.llm.tables import documents, stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which a language can be told: those without text or without any letter go."""
    found = predict(docs, train(docs), keep=tuple(docs.columns))
    return found.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates: that with the smallest id."""
    return docs.join(near_duplicate_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def unrepeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the strings of 200 bytes that occur more than once; a text may become empty."""
    left = without_repeats(docs, keep=("lang", "source"), characters=True).withColumn("text", F.col("kept").cast("string"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no item of the evaluation set stands."""
    leaks = leaked_items(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 4096 tokens."""
    return pack_documents(docs, "word_bpe_49k.json", end_id=1)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated text", unrepeated_text),
    ("evaluation leaks", without_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, writing each result before the next begins."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs

"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id, as (``id``, ``component``).

    ``links`` has the integer columns ``a`` and ``b``; repeated, reversed and self links
    do no harm, and ids without links to others are not returned.  Each step hangs the
    larger neighbours of every id on its smallest one, then the smaller ones, until only
    stars are left; that takes about as many steps as the logarithm of the longest path.
    Links stay distributed: only a count and a checksum reach the driver.
    """
    edges = _down(links)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = _down(large)
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        small = hung.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
        edges = stored(_down(small), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller id."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

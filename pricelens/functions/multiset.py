"""Counted rows: collapsing exact copies into a count and expanding them again.

Panels can hold many exact copies of one row.  Operators that only need to know
how many copies exist work on one row per distinct value with a ``copies``
count, which a partial aggregate builds map-side; ``expand_copies`` turns such
rows back into individual rows when a result must list every copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of one input row that are produced together; the chunks of a row go to different tasks.
COPIES_PER_CHUNK = 100_000


def expand_copies(df: DataFrame, count_col: str = "copies", chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Each row repeated ``count_col`` times, without the count column.

    Every row is cut into chunks of at most ``chunk`` copies, which a shuffle spreads
    over the tasks before they are expanded.  One very common row therefore never makes
    one task emit all of its copies, and no array longer than ``chunk`` is built.
    """
    n = F.col(count_col).cast("long")
    keep = [F.col(f"`{c}`") for c in df.columns if c != count_col]
    chunks = df.where(n > 0).select(*keep, n.alias("__n"), F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk))).alias("__chunk"))
    size = F.least(F.lit(chunk).cast("long"), F.col("__n") - F.col("__chunk") * chunk).cast("int")
    return chunks.repartition(*keep, "__chunk").select(*keep, F.explode(F.array_repeat(F.lit(True), size)).alias("__copy")).drop("__copy")

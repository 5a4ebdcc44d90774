"""Documents packed into training sequences of a fixed number of tokens.

Only how many pieces there are of each length matters for a good packing, and that table
has at most one row for each length.  The driver plans on it: it takes the longest piece
left and looks for one, two or three lengths that fill the gap exactly, by asking a
bitmap of the lengths still available for their complements.  Where none do, the
longest piece that fits goes in and the search goes on with the smaller gap.  A
combination is used as often as the counts allow.  The pieces, numbered within their
length, then look up their places in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm import bytetext as B
from pricelens.llm.tables import documents, stored
from pricelens.llm.tokens import SLICE_BYTES, release, tokenizer, with_end

SEQUENCE_TOKENS = 4096


class _Lengths:
    """How many pieces of each length are left, with a bitmap of the lengths and its mirror image."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.capacity, self.bits, self.mirror = Counter(), capacity, 0, 0
        for length, n in counts.items():
            self.take(length, -n)

    def take(self, length: int, n: int = 1) -> None:
        self.left[length] -= n
        bit, image = 1 << length, 1 << (self.capacity - length)
        if self.left[length] > 0:
            self.bits, self.mirror = self.bits | bit, self.mirror | image
        else:
            self.bits, self.mirror = self.bits & ~bit, self.mirror & ~image

    def largest(self, most: int) -> int:
        """The largest length left of at most ``most``; 0 if there is none."""
        return (self.bits & ((2 << most) - 1)).bit_length() - 1 if self.bits & ((2 << most) - 1) else 0

    def pair(self, total: int) -> tuple[int, ...]:
        """Two lengths left that add up to ``total``."""
        both = self.bits & (self.mirror >> (self.capacity - total))
        if total % 2 == 0 and self.left[total // 2] == 1:
            both &= ~(1 << (total // 2))
        return (both.bit_length() - 1, total - both.bit_length() + 1) if both else ()

    def exact(self, gap: int) -> tuple[int, ...]:
        """One, two or three lengths left that fill ``gap``."""
        if self.left[gap] > 0:
            return (gap,)
        if found := self.pair(gap):
            return found
        first = self.largest(gap - 2) if gap > 2 else 0
        while 3 * first >= gap:
            self.take(first)
            found = self.pair(gap - first)
            self.take(first, -1)
            if found:
                return (first, *found)
            first = self.largest(first - 1)
        return ()


def plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, list[int]]]:
    """Combinations of lengths that use up ``counts``, each with the number of sequences it fills."""
    lengths, out = _Lengths(counts, capacity), []
    while longest := lengths.largest(capacity):
        lengths.take(longest)
        found, gap = [longest], capacity - longest
        while gap:
            more = lengths.exact(gap) or tuple(filter(None, (lengths.largest(gap),)))
            if not more:
                break
            for x in more:
                lengths.take(x)
            found += more
            gap -= sum(more)
        times = 1 + min(lengths.left[x] // n for x, n in Counter(found).items())
        for x, n in Counter(found).items():
            lengths.take(x, n * (times - 1))
        out.append((times, found))
    return out


def _places(combinations: list[tuple[int, list[int]]]) -> dict[str, np.ndarray]:
    """The plan as sorted arrays: for each length, which ranks go to which sequences and offsets."""
    rows, used, sequence = [], Counter(), 0
    for times, found in combinations:
        offset = 0
        for length, n in Counter(found).items():
            rows.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    rows.sort()
    return dict(zip(("length", "rank", "times", "sequence", "offset"), np.array(rows, np.int64).reshape(-1, 5).T.copy()))


def _pieces(name: str, end_id: int, capacity: int):
    @B.returns_memory
    def run(batches):
        for batch in batches:
            for texts in B.slices(batch.column(1), SLICE_BYTES):
                ids, bounds = with_end(*tokenizer(name).encode(texts), end_id)
                raw, rows = memoryview(ids.astype("<u4").tobytes()), []
                for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    for piece, at in enumerate(range(a, b, capacity)):
                        to = min(b, at + capacity)
                        rows.append((texts.first + k, piece, at - a, to - at, zlib.crc32(raw[4 * at : 4 * to])))
                row, piece, start, length, crc = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc)],
                    ["id", "piece", "start", "length", "ids_crc32"],
                )
        release()

    return run


def _placed(places):
    @B.returns_memory
    def run(batches):
        at = places.value
        keys = (at["length"] << 44) + at["rank"]
        for batch in batches:
            length, rank = (batch.column(k).to_numpy() for k in ("length", "rank"))
            k = np.searchsorted(keys, (length << 44) + rank, "right") - 1
            turn = rank - at["rank"][k]
            columns = [batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")]
            sequence = at["sequence"][k] + turn // at["times"][k]
            offset = at["offset"][k] + turn % at["times"][k] * length
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)], ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return run


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack texts into as few sequences of at most ``capacity`` tokens as the plan finds.

    Each text is its tokens and ``end_id``; NULL counts as empty text.  Only a longer
    text is cut, into pieces of ``capacity`` tokens and a last one.  Returns one row for
    each piece: ``id_column``, ``piece`` (from 0), ``start`` (tokens of the text before
    it), ``length``, ``ids_crc32`` (checksum of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` (its place there, without gaps from 0).  Other columns
    of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    pieces = stored(source.mapInArrow(_pieces(tokenizer_file, end_id, capacity), "id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    # One length may be that of most pieces: pieces are numbered within parts of a length.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(parts)))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(plan(total, capacity)))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece", "ids_crc32")) - 1
    return (
        pieces.withColumn("rank", rank.cast("long")).join(counts.select("length", "part", before.alias("before")), ["length", "part"])
        .select("id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
        .mapInArrow(_placed(places), "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
        .withColumnRenamed("id", id_column)
    )


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents in sequences of 4096 tokens of the 49k word vocabulary, each ended by id 1."""
    return pack_documents(documents(spark, data_dir), "word_bpe_49k.json", end_id=1)

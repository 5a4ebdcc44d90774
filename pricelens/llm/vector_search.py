"""Exact search for the vectors with the highest inner products, on a bit-sliced index.

Components are whole numbers.  The index keeps them as slices: one bitmap for each
component and binary digit, with a bit for each row.  A query adds the slices that its
own digits name, all rows of a block at once, with bitwise operations only; the sums are
slices again.  Reading them from the most significant one down splits the rows into those
surely among the best, those surely not, and the few that tie at the border, which the
smaller id decides.

Most words of the bitmaps hold none of a query's best rows.  A first pass finds the highest
score in each word, for many queries by one matrix product, and from all blocks together the
score that a query's best rows reach at least.  Slices are added only in words that reach it.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.tables import stored

BLOCK_ROWS = 8192
# Components of the queries that are sent to the executors at a time: 32 MB.
QUERY_COMPONENTS = 4 << 20
# Queries multiplied with a block at a time: 8 MB of scores.
_TOGETHER = 256
# Components beyond this size could push a score over 64 bits.
_LARGEST = 1 << 24
_BLOCK = "ids array<long>, width int, digits int, low array<long>, slices binary"
_FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vectors: DataFrame, scale: float, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector``, each component multiplied by ``scale`` and rounded down, where all of them are finite."""
    usable = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < _LARGEST))
    rows = vectors.where(F.col(id_column).isNotNull() & F.coalesce(usable, F.lit(False)) & (F.size(vector_column) > 0))
    return rows.select(F.col(id_column).cast("long").alias("id"), F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _sliced(batches):
    """Blocks of rows with vectors of one length, ids ascending."""
    waiting: dict[int, list] = {}

    def block(width: int):
        ids, rows = (np.concatenate(x) for x in zip(*waiting.pop(width)))
        order = np.argsort(ids, kind="stable")
        ids, rows = ids[order], rows[order]
        low = rows.min(0)
        rows = rows - low
        digits = max(1, int(rows.max()).bit_length())
        bits = np.zeros((width, digits, -(-len(ids) // 64) * 64), bool)
        for k in range(digits):
            bits[:, k, : len(ids)] = (rows.T >> k) & 1
        packed = np.packbits(bits, axis=2, bitorder="little").tobytes()
        return pa.RecordBatch.from_pylist([{"ids": ids, "width": width, "digits": digits, "low": low, "slices": packed}], schema=_schema)

    _schema = pa.schema([("ids", pa.list_(pa.int64())), ("width", pa.int32()), ("digits", pa.int32()), ("low", pa.list_(pa.int64())), ("slices", pa.binary())])
    for batch in batches:
        for k in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(k, BLOCK_ROWS)
            ids, sizes = part.column(0).to_numpy(), np.diff(part.column(1).offsets.to_numpy())
            values = part.column(1).flatten().to_numpy()
            for width in np.unique(sizes).tolist():
                same = sizes == width
                waiting.setdefault(width, []).append((ids[same], values[np.repeat(same, sizes)].reshape(-1, width)))
                if sum(len(x[0]) for x in waiting[width]) >= BLOCK_ROWS:
                    yield block(width)
    for width in list(waiting):
        yield block(width)


def build_index(vectors: DataFrame, scale: float = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The bit slices of all vectors, stored once for any number of searches.

    Each row holds a block of up to two times ``BLOCK_ROWS`` vectors.
    """
    spread = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(whole_numbers(vectors, scale, id_column, vector_column).mapInArrow(_sliced, _BLOCK).repartition(spread), "bit_slices")


def add_slices(numbers: np.ndarray) -> np.ndarray:
    """The sums, as slices, of numbers given as slices: an array of (number, digit, word) becomes (digit, word).

    Three numbers become two at a time, their digit sums and their carries; a last pass
    carries through.  The top digits must leave room for the sum.
    """
    while len(numbers) > 2:
        third = len(numbers) // 3
        a, b, c = numbers[:third], numbers[third : 2 * third], numbers[2 * third : 3 * third]
        differ = a ^ b
        left = np.empty((len(numbers) - third, *numbers.shape[1:]), np.uint64)
        np.bitwise_xor(differ, c, out=left[:third])
        left[third : 2 * third, 0] = 0
        left[third : 2 * third, 1:] = ((a & b) | (differ & c))[:, :-1]
        left[2 * third :] = numbers[3 * third :]
        numbers = left
    if len(numbers) < 2:
        return numbers[0]
    a, b = numbers
    carry, out = np.zeros_like(a[0]), np.empty_like(a)
    for k in range(len(a)):
        differ = a[k] ^ b[k]
        out[k] = differ ^ carry
        carry = (a[k] & b[k]) | (differ & carry)
    return out


def highest(sums: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest sums in the bitmap ``among``, ties to the first."""
    sure, tied = np.zeros_like(among), among
    for digit in sums[::-1]:
        one = tied & digit
        n = int(np.bitwise_count(sure | one).sum())
        if n > k:
            tied = one
        else:
            sure, tied = sure | one, tied & ~digit
            if n == k:
                return _positions(sure)
    sure = _positions(sure)
    return np.concatenate((sure, _positions(tied)[: k - len(sure)]))


def _positions(bitmap: np.ndarray) -> np.ndarray:
    word = np.flatnonzero(bitmap)
    bits = np.unpackbits(bitmap[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    which, bit = np.nonzero(bits)
    return word[which] * 64 + bit


def _best_of_block(ids: np.ndarray, among: np.ndarray, low: np.ndarray, slices: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best rows of a block for one query, from the rows in the bitmap ``among``.

    Where the query is negative, the slices are inverted, so that only positive numbers
    are added; what that shifts is the same for every row.
    """
    digits = slices.shape[1]
    size = np.abs(query)
    most = (1 << digits) - 1
    room = max(1, (int(size.sum()) * most).bit_length())
    signed = np.where((query < 0)[:, None, None], ~slices, slices)
    terms = []
    for shift in range(int(size.max()).bit_length()):
        named = np.flatnonzero((size >> shift) & 1)
        part = np.zeros((len(named), room, slices.shape[2]), np.uint64)
        part[:, shift : shift + digits] = signed[named]
        terms.append(part)
    sums = add_slices(np.concatenate(terms)) if terms else np.zeros((1, slices.shape[2]), np.uint64)
    at = highest(sums, among, k)
    bits = (sums[:, at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)
    scores = (bits.astype(np.int64) << np.arange(len(sums))[:, None]).sum(0)
    return ids[at], scores + int(query @ low) - most * int(size[query < 0].sum())


def _numbers(low: np.ndarray, slices: np.ndarray, kind: type) -> np.ndarray:
    """The components of a block, one row for each, read back from the slices."""
    out = np.repeat(low.astype(kind)[:, None], slices.shape[2] * 64, 1)
    for k in range(slices.shape[1]):
        out += np.unpackbits(np.ascontiguousarray(slices[:, k]).view(np.uint8), axis=1, bitorder="little") * kind(1 << k)
    return out


def words_that_matter(tops: np.ndarray, least: np.ndarray, k: int) -> np.ndarray:
    """Which words can hold one of a query's ``k`` best rows, given the highest score in each word (-inf: no row, inf: unknown).

    ``tops`` has a row for each query, and ``least`` the score that its rows must reach.  ``k``
    words reach the k-th highest top, so lower ones cannot matter; of the words that just
    reach it the first ``k`` are enough, as ties go to the smaller id.
    """
    border = np.partition(tops, -k, axis=1)[:, -k:][:, :1] if tops.shape[1] > k else np.full((len(tops), 1), -np.inf)
    tied = (tops == border) & (tops < np.inf)
    return (tops > -np.inf) & (tops >= least[:, None]) & ((tops > border) | (tops == np.inf) | (tied & (np.cumsum(tied, axis=1) <= k)))


def _tops(ids: np.ndarray, low: np.ndarray, slices: np.ndarray, query_ids: np.ndarray, queries: np.ndarray):
    """The highest score in each word of a block's bitmaps, for some queries at a time: the first one's number and a row for each.

    Products are exact, since all sums are whole numbers that the chosen type holds.  Where
    no type does, every word may hold any score.
    """
    largest = int((np.abs(queries) @ np.maximum(np.abs(low), np.abs(low + (1 << slices.shape[1])))).max())
    kind = np.float32 if largest < 1 << 24 else np.float64
    numbers = _numbers(low, slices, kind) if largest < 1 << 53 else None
    own = np.searchsorted(ids, query_ids, "left"), np.searchsorted(ids, query_ids, "right")
    for first in range(0, len(queries), _TOGETHER):
        part = slice(first, first + _TOGETHER)
        if numbers is None:
            yield first, np.full((len(queries[part]), slices.shape[2]), np.inf)
            continue
        scores = queries[part].astype(kind) @ numbers
        scores[:, len(ids) :] = -np.inf
        for n in np.flatnonzero(own[0][part] < own[1][part]).tolist():
            scores[n, own[0][first + n] : own[1][first + n]] = -np.inf
        yield first, scores.reshape(len(scores), -1, 64).max(2)


def _blocks(batches, wanted: dict):
    """Width, ids, lowest components and slices of the blocks that some query fits."""
    for batch in batches:
        for block in batch.to_pylist():
            if block["width"] in wanted:
                slices = np.frombuffer(block["slices"], np.uint64).reshape(block["width"], block["digits"], -1)
                yield block["width"], np.array(block["ids"], np.int64), np.array(block["low"], np.int64), slices


def _reached(queries, k: int):
    """For every query the ``k`` highest scores that a task finds in different words."""
    def run(batches):
        wanted = queries.value
        best = {w: np.full((len(ids), k), -np.inf) for w, (ids, _) in wanted.items()}
        for width, ids, low, slices in _blocks(batches, wanted):
            for first, tops in _tops(ids, low, slices, *wanted[width]):
                part = best[width][first : first + len(tops)]
                part[:] = np.partition(np.hstack((part, np.where(tops < np.inf, tops, -np.inf))), -k, axis=1)[:, -k:]
        for width, scores in best.items():
            n, at = np.nonzero(scores > -np.inf)
            yield pa.RecordBatch.from_arrays([pa.array(wanted[width][0][n]), pa.array(scores[n, at])], ["query_id", "score"])

    return run


def _searched(queries, least, k: int):
    """The best rows of a task's blocks for every query, of those that reach its score in ``least``; they are merged block by block."""
    def run(batches):
        wanted, best = queries.value, {}
        floors = {w: np.array([least.value.get(x, -np.inf) for x in ids.tolist()]) for w, (ids, _) in wanted.items()}
        for width, ids, low, slices in _blocks(batches, wanted):
            query_ids, vectors = wanted[width]
            padded = np.pad(ids, (0, slices.shape[2] * 64 - len(ids))).reshape(-1, 64)
            filled = (np.arange(padded.size) < len(ids)).reshape(-1, 64)
            for first, tops in _tops(ids, low, slices, query_ids, vectors):
                matter = words_that_matter(tops, floors[width][first : first + len(tops)], k)
                for n in np.flatnonzero(matter.any(1)).tolist():
                    query_id, words = int(query_ids[first + n]), np.flatnonzero(matter[n])
                    some = padded[words]
                    among = np.packbits(filled[words] & (some != query_id), axis=1, bitorder="little").view(np.uint64).ravel()
                    found = _best_of_block(some.ravel(), among, low, slices[:, :, words], vectors[first + n], k)
                    if query_id in best:
                        found = tuple(np.concatenate(x) for x in zip(best[query_id], found))
                        order = np.lexsort((found[0], -found[1]))[:k]
                        found = found[0][order], found[1][order]
                    best[query_id] = found
        if best:
            sizes = [len(x[0]) for x in best.values()]
            ids, scores = (np.concatenate(x) for x in zip(*best.values()))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(list(best), np.int64), sizes)), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

    return run


def _by_width(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    ids, vectors = rows["id"].to_numpy(), rows["vector"].to_pylist()
    sizes = np.array([len(v) for v in vectors])
    return {w: (ids[sizes == w], np.array([v for v in vectors if len(v) == w], np.int64)) for w in np.unique(sizes).tolist()}


def nearest(index: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``index`` with the highest inner products for every query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Equal scores go to the smaller id.  Rows with the query's own id are left out, and rows
    with vectors of another length are not compared.  Vectors that are NULL, empty or hold
    a NULL or non-finite component take no part, nor do rows without an id or with a component of
    2**24 or more after scaling.  Repeated rows of the index each take a rank; of several
    queries with one id the smallest vector counts.  Other columns are ignored.

    Queries are sent to the executors in groups of a fixed size, and every group reads the
    index twice; no row of the index leaves its task unless it is among a query's best there.
    """
    context = index.sparkSession.sparkContext
    wanted = stored(whole_numbers(queries, scale, id_column, vector_column).groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    components = wanted.agg(F.sum(F.size("vector"))).first()[0] or 0
    groups = -(-components // QUERY_COMPONENTS) or 1
    highest_first = Window.partitionBy("query_id").orderBy(F.desc("score"))
    found = []
    for group in range(groups):
        part = context.broadcast(_by_width(wanted.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow()))
        reached = index.mapInArrow(_reached(part, k), "query_id long, score double").withColumn("n", F.row_number().over(highest_first)).where(F.col("n") == k)
        least = context.broadcast(dict(zip(*(c.to_pylist() for c in reached.select("query_id", "score").toArrow().columns))))
        found.append(stored(index.mapInArrow(_searched(part, least, k), _FOUND), "nearest"))
        part.destroy()
        least.destroy()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest of all stored vectors to every fiftieth of them."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return nearest(build_index(vectors), vectors.where("vec_id % 50 = 0"))

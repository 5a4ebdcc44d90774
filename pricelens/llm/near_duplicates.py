"""Groups of near-identical texts by one-permutation MinHash.

A text's set holds its distinct runs of five words.  One hash pass spreads the set over
bins and keeps the smallest value of each; an empty bin takes the value of a bin drawn
for it alone, which keeps the chance of agreement equal to the sets' similarity.  Bins
form bands, texts that agree in a band share a bucket, and a bucket links its members
to one centre instead of to each other.  Every link is confirmed on the full sets.

Texts with equal sets are folded into one before any bucket is built, so groups of
exact copies cost one text.  A member that fails against its centre may still belong to
another member, so buckets go on with new centres, more of them in each pass, until all
members that were not yet a centre are in one group.  Texts that share most buckets with
others come first: the original of many edited copies is alike to all of them, while the
copies may not be alike to each other.

After the first pass, the texts still apart get new buckets, one for each of their rarest
runs.  Two alike sets have one of these in common, whatever else they share, so texts
that only have frequent runs in common are never paired, and no alike pair is lost.
Runs that are rarer than a bucket's bound what a text can share there: it leaves the
buckets whose members are all too large for it to be alike to any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import bytetext as B
from pricelens.llm.components import connected_components
from pricelens.llm.tables import documents, key_filter, passes, stored

SHINGLE_WORDS = 5
BANDS, ROWS = 20, 5
_BINS = BANDS * ROWS
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: B.Texts, width: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct ``width``-word runs; a shorter text is one run, an empty one none."""
    w = B.words(texts)
    first = np.searchsorted(w.text, np.arange(len(texts.offsets)))
    runs = w.hash.copy()
    for k in range(1, width):
        runs[:-k] = runs[:-k] * _STEP + w.hash[k:]
    runs = B.mix(runs)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            found = np.sort(runs[a : b - width + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for h in w.hash[a:b]:
                    whole = whole * _STEP + h
            yield B.mix(np.array([whole], np.uint64))
        else:
            yield runs[:0]


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin; empty bins take the value of the first filled bin that their own draws hit."""
    bins = ((found >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
    out, full = np.zeros(_BINS, np.uint64), np.zeros(_BINS, bool)
    out[bins[first]], full[bins[first]] = found[first], True
    empty, draw = np.flatnonzero(~full), 1
    while len(empty):
        hit = (B.mix(empty.astype(np.uint64) + np.uint64(draw * _BINS)) % np.uint64(_BINS)).astype(np.int64)
        ok = full[hit]
        out[empty[ok]] = out[hit[ok]]
        empty, draw = empty[~ok], draw + 1
    return out


def _signatures(width: int):
    number = np.arange(BANDS, dtype=np.uint64)

    @B.returns_memory
    def run(batches):
        for batch in batches:
            for texts in B.slices(batch.column(1), B.SMALL_SLICE_BYTES):
                rows = []
                for found in shingle_sets(texts, width):
                    if not len(found):
                        rows.append((0, 0, 0, None))
                        continue
                    bands = signature(found).reshape(BANDS, ROWS)
                    key = number
                    for k in range(ROWS):
                        key = key * _STEP + bands[:, k]
                    rows.append((len(found), int(found.sum().view(np.int64)), int(np.bitwise_xor.reduce(B.mix(found)).view(np.int64)), B.mix(key).view(np.int64)))
                n, h1, h2, bands = zip(*rows)
                ids = batch.column(0).slice(texts.first, len(rows))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n, pa.int64()), pa.array(h1, pa.int64()), pa.array(h2, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                    ["id", "n", "h1", "h2", "bands"],
                )

    return run


def _sets(width: int, wanted):
    @B.returns_memory
    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            keep = passes(wanted.value, B.mix(ids.astype(np.int64).view(np.uint64)))
            batch = batch.filter(pa.array(keep))
            for texts in B.slices(batch.column(1), B.SMALL_SLICE_BYTES):
                found = [x.tobytes() for x in shingle_sets(texts, width)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(found)), pa.array(found, pa.binary())], ["id", "found"])

    return run


def _runs(width: int, wanted):
    sets = _sets(width, wanted)

    @B.returns_memory
    def run(batches):
        for batch in sets(batches):
            found = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(1)]
            ends = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
            values = pa.array(np.concatenate([np.zeros(0, np.int64), *found]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], ["rep", "runs"])

    return run


def _confirm(percent: int):
    @B.returns_memory
    def run(batches):
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                keep = []
                for x, y in zip(part.column(2), part.column(3)):
                    x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                    both = np.sort(np.concatenate((x, y)))
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _mixed(column: str):
    """The same spreading of ids as ``bytetext.mix``, so that a filter built here can be asked there."""
    @B.returns_memory
    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(B.mix(ids.view(np.uint64)).view(np.int64))], [column])

    return run


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80, width: int = SHINGLE_WORDS) -> DataFrame:
    """Group texts whose sets of word runs overlap by at least ``percent`` of their union.

    Returns ``id_column``, ``n_shingles`` (size of the set), ``component_id`` (smallest id
    reachable over links, itself included) and ``kept`` (true for that id).  ``id_column``
    holds unique integers.  NULL, empty and blank texts have an empty set and are linked
    with nothing.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(source.mapInArrow(_signatures(width), "id long, n long, h1 long, h2 long, bands array<long>"), "signatures")
    same = ["h1", "h2", "n"]
    folded = stored(signed.where("n > 0").groupBy(*same).agg(F.min_by("bands", "id").alias("bands"), F.min("id").alias("rep")), "folded")
    rows = folded.select("rep", "n", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(rows.join(sizes, "band"), "buckets")
    # Texts that meet in a bucket share at most ``most`` runs.
    columns = ["rep", "n", "most", "band", "weight"]
    waiting = shared.join(shared.groupBy("rep").agg(F.sum("size").alias("weight")), "rep").withColumn("most", F.col("n")).select(*columns)

    links, groups, tried, centres_each = None, None, None, 1
    while True:
        if groups is None:
            placed = waiting.withColumn("group", F.col("rep"))
        else:
            placed = waiting.join(groups.withColumnRenamed("id", "rep"), "rep", "left").withColumn("group", F.coalesce("component", "rep")).drop("component")
        buckets = placed.groupBy("band").agg(
            F.min("group").alias("low"), F.max("group").alias("high"), F.min("n").alias("least_n"), F.max("most").alias("most_shared")
        )
        able = _may_overlap(F.col("n"), F.col("least_n"), F.least("most", "most_shared"), percent)
        placed = stored(placed.join(buckets.where("low <> high"), "band").where(able).select(*columns, "group"), "waiting")
        if placed.isEmpty():
            break
        slot = F.pmod(F.xxhash64("rep", F.lit(centres_each)), F.lit(centres_each))
        centres = placed.groupBy("band", slot.alias("slot")).agg(F.max(F.struct("weight", F.xxhash64("rep").alias("order"), "rep", "n", "most", "group")).alias("c")).drop("slot")
        # Sets of too different sizes, or with too many runs of their own, cannot overlap enough.
        near = _may_overlap(F.col("n"), F.col("c.n"), F.least("most", "c.most"), percent)
        pairs = placed.join(centres, "band").where((F.col("group") != F.col("c.group")) & near).select(F.greatest("rep", "c.rep").alias("a"), F.least("rep", "c.rep").alias("b")).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        waiting = placed.join(centres.select("band", F.col("c.rep").alias("rep")), ["band", "rep"], "left_anti").select(*columns)
        if centres_each == 1:
            waiting = _by_rare_runs(source, waiting, percent, width)
        centres_each *= 8
        if pairs.isEmpty():
            continue
        tried = pairs if tried is None else tried.unionByName(pairs)
        new = stored(_confirmed(source, pairs, percent, width), "links")
        if not new.isEmpty():
            links = new if links is None else links.unionByName(new)
            groups = connected_components(links)

    whole = signed.select("id", *same).join(folded.select(*same, "rep"), same, "left")
    if groups is not None:
        whole = whole.join(groups.select(F.col("id").alias("rep"), "component"), "rep", "left")
    else:
        whole = whole.withColumn("component", F.lit(None).cast("long"))
    component = F.coalesce("component", "rep", "id")
    return whole.select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def _may_overlap(n: Column, other: Column, shared: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``other`` runs can be alike when they share at most ``shared``."""
    return 100 * shared >= percent * (n + F.greatest(other, shared) - shared)


def _by_rare_runs(source: DataFrame, waiting: DataFrame, percent: int, width: int) -> DataFrame:
    """New buckets for the texts of ``waiting``: the rarest runs of each, as many as an alike text cannot all lack."""
    texts = stored(waiting.select("rep", "n", "weight").distinct(), "apart")
    wanted = source.sparkSession.sparkContext.broadcast(key_filter(texts.select(F.col("rep").alias("id")).mapInArrow(_mixed("key"), "key long"), "key"))
    runs = source.mapInArrow(_runs(width, wanted), "rep long, runs array<long>").join(texts, "rep", "left_semi")
    runs = stored(runs.select("rep", F.explode("runs").alias("band")), "runs")
    counted = runs.join(runs.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band")
    ranked = counted.groupBy("rep").agg(F.sort_array(F.collect_list(F.struct("size", "band"))).alias("runs")).join(texts, "rep")
    shared = F.size("runs").cast("long")
    # The rarest runs begin with those that only this text has.
    enough = (F.col("n") - F.ceil(F.col("n") * percent / 100 - 1e-6) + 1 - (F.col("n") - shared)).cast("int")
    placed = ranked.where(enough > 0).select("rep", "n", "weight", shared.alias("shared"), F.posexplode(F.slice("runs", F.lit(1), enough)).alias("at", "run"))
    # Two texts are paired for the rarest run they share, so they share none of the rarer ones before it.
    return placed.select("rep", "n", (F.col("shared") - F.col("at")).alias("most"), F.col("run.band").alias("band"), "weight")


def _confirmed(source: DataFrame, pairs: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs whose full sets are alike enough."""
    ends = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))
    wanted = source.sparkSession.sparkContext.broadcast(key_filter(ends.mapInArrow(_mixed("key"), "key long"), "key"))
    sets = source.mapInArrow(_sets(width, wanted), "id long, found binary")
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("found").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("found").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(_confirm(percent), "a long, b long")
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents at a similarity of 0.85."""
    return near_duplicate_groups(documents(spark, data_dir), percent=85)

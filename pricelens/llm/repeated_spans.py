"""Removal of long byte strings that occur more than once in a collection.

Every string of the minimum length is filed under an anchor: the piece inside it with
the smallest hash.  Equal strings have equal anchors, so each anchor's texts can be
searched alone.  Consecutive strings with the same anchor form one segment.  The steps:

1. count the anchors; a string can only be repeated if its anchor is;
2. where an anchor has different segments, send them, equal ones folded, to the anchor's
   task, which finds the repeated strings from a Burrows-Wheeler transform (``bwt``);
3. carry the findings back to the documents and remove what they cover.

An anchor with very many different segments is split: strings at nearly the same
distance from the anchor share a long core, whose hash becomes their key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import bytetext as B
from pricelens.llm.bwt import repeated_windows
from pricelens.llm.tables import documents, key_filter, passes, stored

MIN_BYTES = 200
_ANCHOR = 32  # bytes of an anchor, where the minimum length allows
_STRIPE = 16  # start positions that share a core when an anchor is split
_CROWDED = 4096  # different segments of an anchor from which it is split
_CHUNK = 1 << 20  # bytes searched at a time


def _segments(texts: B.Texts, length: int, crowded: np.ndarray | None = None):
    """Segments of a slice: key, first string's start, number of strings, hash of the bytes."""
    n, piece = len(texts.data), min(_ANCHOR, max(1, length // 2))
    none = np.zeros(0, np.int64)
    if n < length:
        return none.view(np.uint64), none, none, none.view(np.uint64)
    hasher = B.Hasher(texts.data)
    anchors = hasher.every(piece)
    bits = np.uint64(max(1, int(n).bit_length()))
    best = (anchors >> bits << bits) | np.arange(len(anchors), dtype=np.uint64)
    width, span = length - piece + 1, 1
    while 2 * span <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    if span < width:
        best = np.minimum(best[: len(best) - (width - span)], best[width - span :])
    at = (best & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    room = np.repeat(texts.offsets[1:], np.diff(texts.offsets))[: len(at)]
    valid = np.arange(len(at)) + length <= room
    change = np.concatenate(([True], (at[1:] != at[:-1]) | (valid[1:] != valid[:-1])))
    if crowded is not None:
        split = passes(crowded, anchors[at])
        stripe = (at - np.arange(len(at))) // _STRIPE
        change[1:] |= split[1:] & (stripe[1:] != stripe[:-1])
    first = np.flatnonzero(change)
    many = np.diff(np.append(first, len(at)))
    first, many = first[valid[first]], many[valid[first]]
    at, keys = at[first], anchors[at[first]]
    if crowded is not None:
        k = np.flatnonzero(split[first])
        core = at[k] - stripe[first[k]] * _STRIPE
        keys[k] = B.mix(hasher.of(core, core + length - _STRIPE + 1) + stripe[first[k]].astype(np.uint64))
    return keys, first, many, hasher.of(first, first + many + length - 1), anchors[at]


def _count(length: int):
    @B.returns_memory
    def run(batches):
        for batch in batches:
            found = [_segments(texts, length)[::3] for texts in B.slices(batch.column(1), B.SMALL_SLICE_BYTES)]
            if not found:
                continue
            keys, digest = map(np.concatenate, zip(*found))
            order = np.lexsort((digest, keys))
            keys, digest = keys[order], digest[order]
            new = np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)]
            other = new | np.concatenate(([True], digest[1:] != digest[:-1]))[: len(keys)]
            start = np.flatnonzero(new)
            n = np.diff(np.append(start, len(keys)))
            kinds = np.add.reduceat(other.astype(np.int64), start) if len(start) else n
            low, high = digest[start].view(np.int64), digest[start + n - 1].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[start].view(np.int64)), pa.array(n), pa.array(kinds), pa.array(np.minimum(low, high)), pa.array(np.maximum(low, high))],
                ["key", "n", "kinds", "low", "high"],
            )

    return run


def _candidates(length: int, mixed, crowded):
    """Segments whose anchor has different ones; a task sends the bytes of equal ones once."""
    @B.returns_memory
    def run(batches):
        sent = np.zeros(0, np.uint64)
        for batch in batches:
            for texts in B.slices(batch.column(1), B.SMALL_SLICE_BYTES):
                found = _segments(texts, length, crowded.value)
                if not len(found[0]):
                    continue
                keep = passes(mixed.value, found[4]) | passes(crowded.value, found[4])
                keys, first, many, digest = (x[keep] for x in found[:4])
                digest, at, n = np.unique(digest, return_index=True, return_counts=True)
                place = np.searchsorted(sent, digest)
                old = np.searchsorted(sent, digest, "right") > place
                sent = np.insert(sent, place[~old], digest[~old])
                raw = texts.data.tobytes()
                data = [None if o else raw[a : a + m + length - 1] for o, a, m in zip(old, first[at], many[at])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at].view(np.int64)), pa.array(digest.view(np.int64)), pa.array(n), pa.array(data, pa.binary())], ["key", "digest", "n", "data"]
                )

    return run


def _search(length: int):
    """Repeated strings of the segments, which arrive sorted by key and hash."""
    def spans(found: np.ndarray):
        edges = np.flatnonzero(np.diff(np.concatenate(([0], found.view(np.int8), [0]))))
        return edges.astype(np.int32)

    def result(pending):
        out_digest, out = [], []
        hard = []
        for group in pending:
            if len(group) == 1:  # a string cannot repeat inside one segment: its anchor would too
                digest, n, data = group[0]
                if n > 1:
                    out_digest.append(digest)
                    out.append(np.array([0, len(data) - length + 1], np.int32))
            else:
                hard += group
        if hard:
            size = np.array([len(x[2]) for x in hard])
            offsets = np.concatenate(([0], np.cumsum(size)))
            found = repeated_windows(np.frombuffer(b"".join(x[2] for x in hard), np.uint8), offsets, np.array([x[1] for x in hard]), length)
            for x, a, b in zip(hard, offsets[:-1], offsets[1:]):
                if len(s := spans(found[a:b])):
                    out_digest.append(x[0])
                    out.append(s)
        return pa.RecordBatch.from_arrays([pa.array(out_digest, pa.int64()), pa.array(out, pa.list_(pa.int32()))], ["digest", "found"])

    @B.returns_memory
    def run(batches):
        pending, size, last = [], 0, None
        for batch in batches:
            for key, digest, n, data in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last:
                    if size > _CHUNK:
                        yield result(pending)
                        pending, size = [], 0
                    pending.append([])
                    last = key
                group = pending[-1]
                if group and group[-1][0] == digest:
                    group[-1][1] += n
                    group[-1][2] = group[-1][2] or data
                else:
                    group.append([digest, n, data])
                    size += len(data or b"") or 2 * length
        if pending:
            yield result(pending)

    return run


def _places(length: int, repeated, crowded):
    @B.returns_memory
    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in B.slices(batch.column(1), B.SMALL_SLICE_BYTES):
                found = _segments(texts, length, crowded.value)
                if not len(found[0]):
                    continue
                keep = passes(repeated.value, found[4]) | passes(crowded.value, found[4])
                first, many, digest = (x[keep] for x in found[1:4])
                text = np.searchsorted(texts.offsets, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digest.view(np.int64)), pa.array(ids[texts.first + text]), pa.array(first - texts.offsets[text]), pa.array(many)], ["digest", "id", "start", "many"]
                )

    return run


def _covered(found: list, length: int) -> np.ndarray:
    """Maximal byte ranges covered by strings whose first starts lie in the given ranges."""
    if not found:
        return np.zeros((0, 2), np.int64)
    spans = np.array(sorted((x["low"], x["high"] + length - 1) for x in found), np.int64)
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate(([True], spans[1:, 0] > reach[:-1]))
    first = np.flatnonzero(new)
    return np.stack((spans[first, 0], reach[np.append(first[1:], len(spans)) - 1]), 1)


def _whole_characters(data: bytes, ranges: np.ndarray) -> np.ndarray:
    """The ranges, widened to the characters that they begin or end in."""
    out = ranges.copy()
    for k, (a, b) in enumerate(ranges.tolist()):
        while data[a] & 0xC0 == 0x80 and a:
            a -= 1
        while b < len(data) and data[b] & 0xC0 == 0x80:
            b += 1
        out[k] = a, b
    return out


def _cut(length: int, characters: bool):
    @B.returns_memory
    def run(batches):
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                sizes, spans, kept = [], [], []
                for text, found in zip(part.column(0), part.column(1)):
                    data = text.as_buffer().to_pybytes() if text.is_valid else b""
                    ranges = _covered(found.as_py(), length)
                    if characters:
                        ranges = _whole_characters(data, ranges)
                    at, left = 0, []
                    for a, b in ranges.tolist():
                        left.append(data[at:a])
                        at = b
                    kept.append(b"".join([*left, data[at:]]))
                    sizes.append(len(data))
                    spans.append([{"start": a, "end": b} for a, b in ranges.tolist()])
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([*part.columns[2:], pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())], [*part.schema.names[2:], "n_bytes", "spans", "kept"])

    return run


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = MIN_BYTES, keep: tuple[str, ...] = (), characters: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` UTF-8 bytes that also starts elsewhere.

    Strings lie within one text, may overlap, and are judged on the input; all places of
    a repeated string are removed, the first included.  Returns ``id_column`` (unique
    integers), the columns ``keep``, ``n_bytes``, ``spans`` (removed ranges, start and end in bytes) and ``kept``
    (the remaining bytes, joined).  A range may begin or end inside a character; with
    ``characters`` such characters are removed whole, so that valid text stays valid.  NULL
    counts as empty text; texts shorter than ``length`` are kept whole.
    """
    context = docs.sparkSession.sparkContext
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    counted = source.mapInArrow(_count(length), "key long, n long, kinds long, low long, high long").groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("kinds").alias("kinds"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    anchors = stored(counted.where("n > 1"), "anchors")
    different = anchors.where("low <> high")
    repeated, mixed = (context.broadcast(key_filter(keys, "key")) for keys in (anchors, different))
    crowded = context.broadcast(key_filter(different.where(F.col("kinds") > _CROWDED), "key"))

    searched = (
        source.mapInArrow(_candidates(length, mixed, crowded), "key long, digest long, n long, data binary")
        .repartition("key").sortWithinPartitions("key", "digest")
        .mapInArrow(_search(length), "digest long, found array<int>")
    )
    # Where all segments of an anchor are equal, each is repeated whole.
    equal = anchors.where("low = high").select(F.col("low").alias("digest"), F.lit(None).cast("array<int>").alias("found"))
    found = stored(searched.unionByName(equal), "repeats")
    places = source.mapInArrow(_places(length, repeated, crowded), "digest long, id long, start long, many long")
    runs = F.coalesce("found", F.array(F.lit(0), F.col("many").cast("int")))
    spans = (
        places.join(found, "digest").select("id", "start", runs.alias("found"))
        .select("id", "start", "found", F.explode(F.expr("sequence(0, size(found) - 2, 2)")).alias("k"))
        .select("id", F.struct((F.col("start") + F.get("found", "k")).alias("low"), (F.col("start") + F.get("found", F.col("k") + 1)).alias("high")).alias("span"))
        .groupBy(F.col("id").alias("__id")).agg(F.collect_list("span").alias("__found"))
    )
    empty = F.expr("cast(array() as array<struct<low: bigint, high: bigint>>)")
    whole = docs.select(F.col(text_column).alias("__text"), F.col(id_column).cast("long").alias("__id"), *keep)
    cut = whole.join(spans, "__id", "left").select("__text", F.coalesce("__found", empty).alias("__found"), F.col("__id").alias(id_column), *keep)
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in cut.schema.fields[2:])
    return cut.mapInArrow(_cut(length, characters), f"{fields}n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def repeated_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all stored documents without repeated strings of 200 bytes, as sizes and hashes."""
    removed = F.expr("aggregate(spans, 0L, (total, x) -> total + x.end - x.start)")
    return without_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )

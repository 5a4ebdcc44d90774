"""Word groups that stand together more often than their parts suggest.

Occurrences are kept as relations: sorted runs of (place, phrase), where words that
follow each other in one piece of text have consecutive places.  A relation joined with
itself on adjacent places gives the occurrences of phrases that are one word longer.
These are counted, and only occurrences of frequent phrases stay for the next length:
no phrase can be more frequent than its parts.

The phrases of a run are numbered, and its relation holds the numbers, compressed; the words
of each phrase stand beside it once.  A word's identity is a 64-bit hash of it and its language.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm import bytetext as B
from pricelens.llm.tables import KeyFilter, documents, key_filter, passes, stored

MAX_WORDS = 4
MIN_COUNT = 30
UNKNOWN = "und"

# Characters that end a piece: . , ; : ! ? and the line ends 10 to 13.
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(10, 14)]] = True
_PLAIN = np.where(_ENDS, 32, B.LOWER).astype(np.uint8)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_RELATION = "place binary, phrase binary, words array<long>"


def _relation(place: np.ndarray, phrase: np.ndarray, words: np.ndarray) -> list[pa.Array]:
    """One run as columns: steps between places, numbers of the phrases, and the words of each phrase."""
    packed = (zlib.compress(x.astype(np.int32), 1) for x in (np.diff(place, prepend=0), phrase))
    return [*(pa.array([x], pa.binary()) for x in packed), pa.array([words.reshape(-1).view(np.int64)], pa.list_(pa.int64()))]


def _read(batch: pa.RecordBatch, row: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The run that ``_relation`` was given."""
    steps, phrase = (np.frombuffer(zlib.decompress(batch.column(c)[row].as_buffer()), np.int32) for c in range(2))
    return np.cumsum(steps), phrase, batch.column(2).slice(row, 1).flatten().to_numpy().view(np.uint64).reshape(-1, length)


def _runs(batches):
    """Runs of single words, with the language, text and number of each distinct word."""
    for batch in batches:
        language = batch.column(1).to_numpy().view(np.uint64)
        for texts in B.slices(batch.column(0)):
            found = B.words(texts._replace(data=_PLAIN[texts.data]))
            if not len(found.start):
                continue
            piece = np.cumsum(_ENDS[texts.data])[found.start]
            gap = (piece[1:] != piece[:-1]) | (found.text[1:] != found.text[:-1])
            place = np.arange(len(found.start)) + np.concatenate(([0], np.cumsum(gap)))
            words, first, phrase, count = np.unique(B.mix(found.hash ^ language[texts.first + found.text]), return_index=True, return_inverse=True, return_counts=True)
            raw = B.LOWER[texts.data].tobytes()
            written = pa.array([raw[a:b] for a, b in zip(found.start[first].tolist(), found.end[first].tolist())], pa.binary()).view(pa.string())
            langs = batch.column(2).take(pa.array(texts.first + found.text[first]))
            ends = pa.array([0, len(words)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*_relation(place, phrase, words), *(pa.ListArray.from_arrays(ends, x) for x in (langs, written, pa.array(count)))],
                ["place", "phrase", "words", "lang", "text", "n"],
            )


def _key(words: np.ndarray) -> np.ndarray:
    """One number for the words of each phrase."""
    key = np.zeros(len(words), np.uint64)
    for k in range(words.shape[1]):
        key = key * _STEP + words[:, k]
    return B.mix(key)


def _only(wanted: KeyFilter, place: np.ndarray, phrase: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The part of a run whose phrases pass the filter."""
    keep = passes(wanted, _key(words))
    stays = keep[phrase]
    return place[stays], (np.cumsum(keep) - 1)[phrase[stays]], words[keep]


def _longer(place: np.ndarray, phrase: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The run joined with itself on adjacent places, and how often each of its phrases occurs."""
    at = np.flatnonzero(place[1:] == place[:-1] + 1)
    pairs, number, count = np.unique(phrase[at].astype(np.int64) * len(words) + phrase[at + 1], return_inverse=True, return_counts=True)
    left, right = np.divmod(pairs, max(1, len(words)))
    return place[at], number, np.concatenate((words[left], words[right, -1:]), 1), count


def _extended(length: int, before, after=None):
    """Runs of phrases of ``length`` words from runs one word shorter.

    Only phrases that pass ``before`` are extended.  Without ``after``, returns counts of
    the longer phrases; with it, the runs of those that pass it.
    """
    names = [f"w{k}" for k in range(1, length + 1)]

    def run(batches):
        for batch in batches:
            for k in range(len(batch)):
                short = _read(batch, k, length - 1)
                *made, count = _longer(*(_only(before.value, *short) if before else short))
                if after is None:
                    yield pa.RecordBatch.from_arrays([*(pa.array(made[2][:, c].view(np.int64)) if len(count) else pa.array([], pa.int64()) for c in range(length)), pa.array(count, pa.int64())], [*names, "n"])
                else:
                    yield pa.RecordBatch.from_arrays(_relation(*_only(after.value, *made)), ["place", "phrase", "words"])

    return run


def _keys(batches):
    for batch in batches:
        words = np.stack([c.to_numpy() for c in batch.columns], 1).astype(np.int64).view(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(_key(words).view(np.int64))], ["key"])


def _filter_of(phrases: DataFrame, length: int):
    words = phrases.select(*(F.col("words")[k].alias(f"w{k}") for k in range(length)))
    return phrases.sparkSession.sparkContext.broadcast(key_filter(words.mapInArrow(_keys, "key long"), "key"))


def frequent_phrases(docs: DataFrame, text_column: str, lang_column: str, max_words: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Phrases that occur ``min_count`` times or more, as (``words``, ``n``), and every word as (``word``, ``lang``, ``text``, ``n``)."""
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN))
    source = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.xxhash64(lang).alias("id"), lang.alias("lang"))
    runs = stored(source.mapInArrow(_runs, f"{_RELATION}, lang array<string>, text array<string>, n array<long>"), "word_runs")
    entry = F.explode(F.arrays_zip("words", "lang", "text", "n")).alias("w")
    words = runs.select(entry).groupBy(F.col("w.words").alias("word"), F.col("w.lang").alias("lang"), F.col("w.text").alias("text")).agg(F.sum("w.n").alias("n"))
    words = stored(words, "words")
    relation, found = runs.select("place", "phrase", "words"), [words.where(F.col("n") >= min_count).select(F.array("word").alias("words"), "n")]
    before = _filter_of(found[0], 1)
    for length in range(2, max_words + 1):
        names = [f"w{k}" for k in range(1, length + 1)]
        counts = relation.mapInArrow(_extended(length, before), ", ".join(f"{w} long" for w in [*names, "n"]))
        frequent = counts.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        found.append(stored(frequent.select(F.array(*names).alias("words"), "n"), "phrases"))
        if length < max_words:
            relation = stored(relation.mapInArrow(_extended(length, before, _filter_of(found[-1], length)), _RELATION), "phrase_runs")
            before = None
    return reduce(DataFrame.unionByName, found), words


def scored_phrases(phrases: DataFrame, covered_percent: int) -> DataFrame:
    """Phrases of two words or more with the score of their weakest cut, without those that mostly stand inside a longer one.

    ``phrases`` holds ``words`` and ``n`` of every frequent phrase, single words included.
    Returns ``words``, ``a``, ``l``, ``r`` and ``score``.
    """
    size = F.size("words")
    groups = phrases.where(size > 1).withColumnRenamed("n", "a")
    # A phrase inside any longer one is also inside one that is a single word longer and at least as frequent.
    inner = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words")
    longer = phrases.where(size > 2).select("n", inner).groupBy("words").agg(F.max("n").alias("most"))
    exact = "decimal(38,0)"
    covered = 100 * F.col("most").cast(exact) >= covered_percent * F.col("a").cast(exact)
    kept = groups.join(longer, "words", "left").where(~F.coalesce(covered, F.lit(False))).select("words", "a")
    cuts = kept.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    parts = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        parts = parts.join(phrases.select(F.col("words").alias(part), F.col("n").alias(count)), part)
    score = F.expr(f"cast((cast(a as {exact}) * 2000000) div (cast(l as {exact}) + r) as long)")
    weakest = parts.withColumn("score", score).groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("words", "a", "cut.l", "cut.r", "cut.score")


def collocations(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, covered_percent: int = 80, top: int = 2000
) -> DataFrame:
    """The ``top`` word groups of every language, the most strongly bound first.

    Texts are lower-cased (A-Z), split into pieces at punctuation and line ends, and those
    into words at spaces and tabs.  A phrase of 2 to ``max_words`` words that occurs ``a``
    times, ``min_count`` or more, scores 2,000,000 a / (l + r), rounded down, where ``l`` and
    ``r`` count the two parts at its weakest cut.  Phrases of which ``covered_percent`` stand
    inside one longer phrase are left out.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (words of the language) and ``score``; equal scores are ordered by ``a``, then by phrase.

    NULL texts count as empty, and texts without a language belong to ``und``.  Repeated
    rows count each time.  Other columns are ignored.
    """
    phrases, words = frequent_phrases(docs, text_column, lang_column, max_words, min_count)
    scored = stored(scored_phrases(phrases, covered_percent), "scored_phrases")
    places = scored.select("*", F.posexplode("words").alias("at", "word"))
    named = places.join(words.where(F.col("n") >= min_count).select("word", "lang", "text"), "word").groupBy("words", "a", "l", "r", "score", "lang").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "text"))), lambda w: w["text"]), " ").alias("phrase")
    )
    # Every share of a language sends on only its own best, so no task orders a whole language.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    few = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most strongly bound word groups of every language in the stored documents."""
    return collocations(documents(spark, data_dir))

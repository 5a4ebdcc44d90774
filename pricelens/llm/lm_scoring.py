"""Log-probability of texts under prediction by partial matching.

The model is a trie of byte contexts of up to five bytes.  A byte is predicted from the
longest context in which it was seen; each context that has not seen it is left by an
escape, whose chance grows with the number of different bytes seen there, and bytes that
the longer context knows are excluded below it.  Counts come from all training texts.
The most frequent contexts of every length, up to a fixed number of entries, are sent
to the executors.  The rare rest stays a table: bytes whose longest context is not among
the frequent ones are counted by text and looked up there by joins, so scores do not
depend on where the line is drawn.

Beside it stands a unigram word model.  Counts of frequent words travel with the trie,
and the rare rest is looked up by a join.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import bytetext as B
from pricelens.llm.tables import documents, stored

ORDER = 5
TRIE_ENTRIES = 1 << 21
FREQUENT_WORDS = 1 << 20
_SCORED_BYTES = 1 << 19  # bytes scored at a time: each needs some hundred bytes of arrays
_EDGE = 0xFF  # never part of UTF-8: stands before a text and ends it
_END_WORD = 0


class Table(NamedTuple):
    """A lookup from 64-bit keys to row numbers, by buckets of a fixed hash."""

    keys: np.ndarray
    start: np.ndarray
    bits: int

    @classmethod
    def of(cls, keys: np.ndarray) -> tuple[Table, np.ndarray]:
        """The table, and the order in which it holds ``keys``."""
        bits = max(4, int(len(keys)).bit_length() + 1)
        bucket = B.mix(keys) >> np.uint64(64 - bits)
        order = np.argsort(bucket, kind="stable")
        start = np.searchsorted(bucket[order], np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)
        return cls(np.append(keys[order], np.uint64(0)), start, bits), order

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key; -1 if it is not there."""
        bucket = (B.mix(keys) >> np.uint64(64 - self.bits)).astype(np.int64)
        at, end = self.start[bucket], self.start[bucket + 1]
        out = np.where((self.keys[at] == keys) & (at < end), at, -1)
        left = np.flatnonzero((out < 0) & (at + 1 < end))
        at = at[left] + 1
        while len(left):
            hit = self.keys[at] == keys[left]
            out[left[hit]] = at[hit]
            more = ~hit & (at + 1 < end[left])
            left, at = left[more], at[more] + 1
        return out


class Level(NamedTuple):
    """Contexts of one length: what followed them how often, and what they exclude from the next shorter length."""

    grams: Table
    counts: np.ndarray
    contexts: Table
    total: np.ndarray
    kinds: np.ndarray
    excluded: np.ndarray

    def find(self, grams: np.ndarray) -> np.ndarray:
        """For each context with its next byte: that byte's count, and the context's total, kinds and exclusions; 0 where unknown."""
        gram, context = self.grams.find(grams), self.contexts.find(grams >> np.uint64(8))
        found = ((gram, self.counts), (context, self.total), (context, self.kinds), (context, self.excluded))
        return np.array([np.where(row >= 0, values[row], 0.0) if len(values) else np.zeros(len(grams)) for row, values in found])


def _framed(texts: B.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bytes with edges between the texts, and the positions to predict: every byte and one edge after each text."""
    n = len(texts.offsets) - 1
    size = np.diff(texts.offsets)
    data = np.full(len(texts.data) + ORDER * (n + 1), _EDGE, np.uint8)
    at = np.arange(len(texts.data)) + np.repeat(ORDER * np.arange(1, n + 1), size)
    data[at] = texts.data
    scored = np.zeros(len(data), bool)
    scored[at] = True
    scored[texts.offsets[1:] + ORDER * np.arange(1, n + 1)] = True
    return data, np.flatnonzero(scored)


def _grams(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each position's byte with the ``ORDER`` bytes before it, as one number."""
    out = data[at].astype(np.uint64)
    for k in range(1, ORDER + 1):
        out |= data[at - k].astype(np.uint64) << np.uint64(8 * k)
    return out


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))[: len(values)])
    return values[first], np.diff(np.append(first, len(values)))


def _count_grams(batches):
    for batch in batches:
        for texts in B.slices(batch.column(0)):
            gram, n = _runs(_grams(*_framed(texts)))
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n)], ["gram", "n"])


def _count_words(batches):
    for batch in batches:
        for texts in B.slices(batch.column(0)):
            word, n = _runs(B.words(texts).hash)
            word, n = np.append(word, np.uint64(_END_WORD)), np.append(n, len(texts.offsets) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


def _shorter(gram: np.ndarray, k: int) -> np.ndarray:
    """The last ``k`` bytes of the context, with the byte after it."""
    return gram & np.uint64((1 << 8 * (k + 1)) - 1)


def train_trie(texts: DataFrame, entries: int = TRIE_ENTRIES) -> tuple[list[Level], DataFrame | None]:
    """Byte contexts of all ``texts`` (one text column): frequent ones as a trie, the rest as a table.

    Level k of the trie holds the contexts of k bytes.  A context's shorter forms occur at
    least as often as it does, so they are in the trie whenever it is.  The table is None
    if every context is in the trie.
    """
    longest = stored(texts.mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    level = F.explode(F.array(*(F.struct(F.lit(k).alias("level"), F.col("gram").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("gram")) for k in range(ORDER + 1))))
    grams = longest.select("n", level.alias("g")).groupBy("g.level", "g.gram").agg(F.sum("n").alias("n"))
    grams = stored(grams.withColumn("context", F.shiftright("gram", 8)), "levels")
    contexts = grams.groupBy("level", "context").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    # The least total of kept contexts, to an eighth of a doubling: a table of a few hundred rows.
    sizes = contexts.groupBy(F.floor(8 * F.log2("total")).alias("size")).agg(F.sum("kinds").alias("n")).orderBy(F.desc("size")).collect()
    room, least = entries, 0
    for r in sizes:
        room -= r["n"]
        if room < 0:
            least = r["size"] + 1
            break
    frequent = (F.floor(8 * F.log2("total")) >= least) | (F.col("level") == 0)
    kept = contexts.where(frequent)
    found = grams.join(kept.select("level", "context"), ["level", "context"], "left_semi").select("level", "gram", "n").toArrow()
    number, gram, n = (found[c].to_numpy() for c in ("level", "gram", "n"))
    out: list[Level] = []
    for k in range(ORDER + 1):
        own, counts = gram[number == k].view(np.uint64), n[number == k]
        table, order = Table.of(own)
        own, counts = own[order], counts[order]
        context, which = np.unique(own >> np.uint64(8), return_inverse=True)
        excluded = np.zeros(len(context))
        if k:
            lower = out[-1].counts[out[-1].grams.find(own & np.uint64((1 << 8 * k) - 1))]
            excluded = np.bincount(which, lower, len(context))
        contexts_table, at = Table.of(context)
        total, kinds = np.bincount(which, counts, len(context)), np.bincount(which, minlength=len(context))
        out.append(Level(table, counts.astype(np.float64), contexts_table, total[at], kinds[at].astype(np.float64), excluded[at]))
    return out, _rare_contexts(grams, contexts.where(~frequent)) if room < 0 else None


def _rare_contexts(grams: DataFrame, contexts: DataFrame) -> DataFrame:
    """One row for each of ``contexts``: its total, kinds and exclusions, and the count of every byte seen after it."""
    shorter = grams.select((F.col("level") + 1).alias("level"), F.col("gram").alias("shorter"), F.col("n").alias("lower"))
    after = grams.join(contexts, ["level", "context"]).withColumn("shorter", F.expr("gram & (shiftleft(1L, 8 * level) - 1)"))
    rows = after.join(shorter, ["level", "shorter"]).groupBy("level", "context").agg(
        F.first("total").alias("total"), F.first("kinds").alias("kinds"), F.sum("lower").alias("excluded"),
        F.map_from_entries(F.collect_list(F.struct(F.col("gram").bitwiseAND(255).alias("byte"), "n"))).alias("next"),
    )
    return stored(rows, "rare_contexts")


def _log_chances(n: int, find) -> np.ndarray:
    """Log10 chance of each of ``n`` bytes; ``find(k, which)`` is ``Level.find`` of some of them in their contexts of k bytes."""
    out, left = np.zeros(n), np.arange(n)
    excluded, known = np.zeros(n), np.zeros(n)
    for k in range(ORDER, -1, -1):
        count, total, kinds, lower = find(k, left)
        # Every kind of byte gives half a count to the escape.
        total = 2 * (total - excluded)
        seen = count > 0
        out[left[seen]] += np.log10((2 * count[seen] - 1) / total[seen])
        escaped = ~seen & (kinds > known)
        out[left[escaped]] += np.log10((kinds - known)[escaped] / total[escaped])
        left, excluded, known = left[~seen], lower[~seen], kinds[~seen]
    out[left] -= np.log10(256 - known)
    return out


class Unsettled(NamedTuple):
    """Bytes whose longest context is not in the trie: their text, their context with them, and how often it occurs there."""

    text: np.ndarray
    gram: np.ndarray
    times: np.ndarray


def text_scores(trie: list[Level], texts: B.Texts, whole: bool) -> tuple[np.ndarray, Unsettled]:
    """Log10 probability of each text, its end included, without the bytes that only rare contexts can settle.

    There are none of those if the trie is ``whole``.
    """
    gram = _grams(*_framed(texts))
    longest = trie[ORDER].find(gram)
    chances = _log_chances(len(gram), lambda k, which: longest if k == ORDER else trie[k].find(_shorter(gram[which], k)))
    first = np.concatenate(([0], texts.offsets[1:-1] + np.arange(1, len(texts.offsets) - 1)))
    open_at = np.flatnonzero(longest[1] == 0) if not whole else np.zeros(0, np.int64)
    chances[open_at] = 0
    text, gram = np.searchsorted(first, open_at, "right") - 1, gram[open_at]
    order = np.lexsort((gram, text))
    text, gram = text[order], gram[order]
    new = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (gram[1:] != gram[:-1])))[: len(text)])
    return np.add.reduceat(chances, first), Unsettled(text[new], gram[new], np.diff(np.append(new, len(text))))


def log_probability(trie: list[Level], texts: B.Texts) -> np.ndarray:
    """Log10 probability of each text, its end included, under a trie that holds all contexts."""
    return text_scores(trie, texts, whole=True)[0]


def _settle(model):
    """Chances of bytes from the trie and from what was found of their rare contexts, by length from 1 on."""
    def run(batches):
        trie = model.value[0]
        for batch in batches:
            gram = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            found = batch.column(1).flatten()
            rare = np.array([found.field(c).to_numpy(zero_copy_only=False) for c in range(1, 5)]).reshape(4, len(gram), ORDER)

            def find(k, which, gram=gram, rare=rare):
                frequent = trie[k].find(_shorter(gram[which], k))
                return frequent + rare[:, which, k - 1] if k else frequent

            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_log_chances(len(gram), find))], ["key", "chance"])

    return run


def _settled(asked: DataFrame, rare: DataFrame, model) -> DataFrame:
    """The ``chance`` (log10) of each ``key``: a byte with the bytes before it."""
    forms = F.array(*(
        F.struct(F.lit(k).alias("level"), F.shiftright(F.col("key").bitwiseAND((1 << 8 * (k + 1)) - 1), 8).alias("context")) for k in range(1, ORDER + 1)
    ))
    each = asked.select("key").distinct().select("key", F.inline(forms)).join(rare, ["level", "context"], "left")
    count = F.try_element_at("next", F.col("key").bitwiseAND(255))
    known = (F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for name, c in (("n", count), *((c, F.col(c)) for c in ("total", "kinds", "excluded"))))
    found = each.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("level", *known))).alias("found"))
    return found.mapInArrow(_settle(model), "key long, chance double")


def _score(model):
    def run(batches):
        trie, whole, frequent, counts, end_count = model.value
        logs = np.log10(counts + 0.5)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for texts in B.slices(batch.column(1), _SCORED_BYTES):
                n = len(texts.offsets) - 1
                own = ids[texts.first : texts.first + n]
                w = B.words(texts)
                row = frequent.find(w.hash)
                seen = row >= 0
                known = np.bincount(w.text[seen], minlength=n) + (end_count > 0)
                base = np.bincount(w.text[seen], logs[row[seen]], n) + np.log10(end_count + 0.5)
                rare = w.text[~seen]
                score, unsettled = text_scores(trie, texts, whole)
                none, zero = np.zeros(len(rare) + len(unsettled.text)), np.zeros(len(rare) + len(unsettled.text), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate((own, own[rare], own[unsettled.text]))),
                        pa.array(np.concatenate((B.mix(own.view(np.uint64)), w.hash[~seen], unsettled.gram)).view(np.int64)),
                        pa.array(np.concatenate((np.zeros(n + len(rare), np.int64), unsettled.times))),
                        pa.array(np.concatenate((np.bincount(w.text, minlength=n) + 1, zero))),
                        pa.array(np.concatenate((known, zero))),
                        pa.array(np.concatenate((base, none))),
                        pa.array(np.concatenate((score, none))),
                    ],
                    ["id", "key", "times", "n_tokens", "n_known", "base", "score"],
                )

    return run


def score_documents(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", entries: int = TRIE_ENTRIES) -> DataFrame:
    """Score every text under models learned from the rows for which ``training`` is true.

    Returns ``id_column`` (unique integers), ``n_tokens`` (words and one end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (log10 probability under
    word counts with half a count added) and ``score`` (log10 probability of the text's
    bytes and its end under the contexts).  NULL counts as empty text.  Without training
    texts every byte is equally likely.  ``entries`` bounds the trie sent to the executors
    and changes no score.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    learned = docs.where(training).select(text_column)
    vocabulary = stored(learned.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    size = F.floor(8 * F.log2("n"))
    room, least, tokens, words = FREQUENT_WORDS, 0, 0, 0
    for r in vocabulary.groupBy(size.alias("size")).agg(F.count("*").alias("v"), F.sum("n").alias("n")).orderBy(F.desc("size")).collect():
        tokens, words, room = tokens + r["n"], words + r["v"], room - r["v"]
        if room < 0:
            least = max(least, r["size"] + 1)
    found = vocabulary.where((size >= least) | (F.col("word") == _END_WORD)).toArrow()
    word, n = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    end_count = int(n[word == _END_WORD].sum())
    frequent, order = Table.of(word[word != _END_WORD])
    trie, rare_contexts = train_trie(learned, entries)
    model = spark.sparkContext.broadcast((trie, rare_contexts is None, frequent, n[word != _END_WORD][order], end_count))

    # One row for each text, for each of its rare words and for each of its bytes in rare contexts.
    # A text's own row carries a spread key that no word has.
    rows = source.mapInArrow(_score(model), "id long, key long, times long, n_tokens long, n_known long, base double, score double")
    if rare_contexts is not None:
        rows = stored(rows, "scores")
    rest = vocabulary.where(size < least).select(F.col("word").alias("key"), F.col("n").alias("count"))
    rare, count = F.col("n_tokens") == 0, F.coalesce("count", F.lit(0))
    looked_up = rows.where("times = 0").join(rest, "key", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.when(rare & (count > 0), 1).otherwise(0)).alias("n_known"),
        (F.col("base") + F.when(rare, F.log10(count + 0.5)).otherwise(0.0)).alias("base"), "score",
    )
    if rare_contexts is not None:
        asked = rows.where("times > 0")
        settled = asked.join(_settled(asked, rare_contexts, model), "key")
        looked_up = looked_up.union(settled.select("id", "n_tokens", "n_known", "base", F.col("times") * F.col("chance")))
    scored = looked_up.groupBy("id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")))
    whole = float(np.log10(tokens + 0.5 * (words + 1)))
    return scored.select(
        F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(whole)).alias("base_score"), "score",
    )


def lm_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all stored documents, learned from four fifths of them; the others are marked as held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_documents(documents(spark, data_dir), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

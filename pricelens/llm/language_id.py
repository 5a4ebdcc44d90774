"""Language of texts by hierarchical discrimination.

A first set of linear support vector machines tells language families apart.  Inside the
chosen family, one machine for each pair of languages votes, so each boundary between
close relatives is learned from those two alone.  Features are relative frequencies of
hashed byte triples of the whole text, with digits and marks read as spaces.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import bytetext as B
from pricelens.llm.tables import documents

UNKNOWN = "und"
FEATURES = 4096
# The classifiers are fitted on about this many labelled texts, shared out evenly among the languages.
TRAINING_TEXTS = 4000

# Families of languages by their two-letter codes; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "semitic": ("ar", "he", "mt"),
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

_SYMBOL = B.LOWER.copy()
_SYMBOL[[k for k in range(128) if not chr(k).isalpha()]] = 32


class Model(NamedTuple):
    """Languages, families, the pairs decided inside families, and the weights of all machines."""

    languages: list[str]
    family_of: np.ndarray
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    bias: np.ndarray
    n_families: int


def features(texts: B.Texts) -> np.ndarray:
    """Relative frequencies of byte triples, a row for each text."""
    n = len(texts.offsets) - 1
    d = _SYMBOL[texts.data].astype(np.uint32)
    triple = np.full(len(d), 32 * 0x10101, np.uint32)
    if len(d) > 2:
        triple[1:-1] = (d[:-2] << 16) | (d[1:-1] << 8) | d[2:]
    size = np.diff(texts.offsets)
    edges = np.concatenate((texts.offsets[:-1][size > 0], texts.offsets[1:][size > 0] - 1))
    triple[edges] = 32 * 0x10101
    slot = (triple * np.uint32(2654435761)) >> np.uint32(20)
    out = np.bincount(np.repeat(np.arange(n) * FEATURES, size) + slot, triple != 32 * 0x10101, n * FEATURES).reshape(n, FEATURES)
    return (out / np.maximum(1, out.sum(1, keepdims=True))).astype(np.float32)


def _blocks(column: pa.Array):
    """Slices of at most 125 texts, which bounds the feature matrix."""
    for k in range(0, len(column), 125):
        for texts in B.slices(column.slice(k, 125)):
            yield texts._replace(first=k + texts.first)


@B.returns_memory
def _examples(batches):
    """Each training text whole, and a short piece from its middle, since many texts are short."""
    for batch in batches:
        langs = batch.column(0)
        for texts in _blocks(batch.column(1)):
            middle = (texts.offsets[:-1] + texts.offsets[1:]) // 2
            ends = np.minimum(middle + 60, texts.offsets[1:])
            size = ends - middle
            at = np.arange(size.sum()) + np.repeat(middle - np.cumsum(size) + size, size)
            pieces = B.Texts(0, texts.data[at], np.concatenate(([0], np.cumsum(size))))
            for part in (texts, pieces):
                x = features(part)
                used = np.flatnonzero(x.any(1))
                rows = [row.tobytes() for row in x[used].astype(np.float16)]
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(texts.first + used)), pa.array(rows, pa.binary())], ["lang", "x"])


def _machine(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge loss) by accelerated gradient steps.

    Both classes weigh the same, and rows with 0 in ``y`` nothing.
    """
    weight = (np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * (y != 0)).astype(np.float32)
    w, last, n, penalty = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32), 400, 1e-4
    step = 1 / (2 * float(weight @ np.einsum("ij,ij->i", x, x)) + penalty)
    for k in range(n):
        ahead = w + (k / (k + 3)) * (w - last)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        last, w = w, ahead - step * (penalty * ahead - 2 * ((weight * y * slack) @ x))
    return w[:-1], float(w[-1])


def train(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", size: int = TRAINING_TEXTS) -> Model | None:
    """Fit the classifiers on about ``size`` of the texts that have a language; None if there are none.

    Languages get equal shares.  Texts are chosen by a hash of their content, so equal
    tables give equal models.
    """
    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    share = {lang: min(1.0, size / len(counts) / n) for lang, n in counts.items()}
    wanted = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))[F.col("lang")]
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < wanted * (1 << 20))
    found = chosen.mapInArrow(_examples, "lang string, x binary").toArrow()
    label = np.array(found["lang"].to_pylist())
    x = np.ones((len(label), FEATURES + 1), np.float32)  # the last column carries the bias
    for k, row in enumerate(found["x"]):
        x[k, :-1] = np.frombuffer(row.as_buffer(), np.float16)
    del found
    languages = sorted(set(label))
    if not languages:
        return None
    scale = 1 / np.sqrt(x[:, :-1].mean(0) + 1e-5)
    x[:, :-1] *= scale
    families = sorted({_FAMILY_OF.get(lang, lang) for lang in languages})
    family_of = np.array([families.index(_FAMILY_OF.get(lang, lang)) for lang in languages])
    code = np.array([languages.index(lang) for lang in label])
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if family_of[a] == family_of[b]]
    machines = [_machine(x, np.where(family_of[code] == f, 1, -1).astype(np.float32)) for f in range(len(families))] if len(families) > 1 else [(np.zeros(FEATURES), 1.0)]
    for a, b in pairs:
        machines.append(_machine(x, (code == a).astype(np.float32) - (code == b)))
    weights = np.stack([w for w, _ in machines], 1) * scale[:, None]
    return Model(languages, family_of, pairs, weights.astype(np.float32), np.array([b for _, b in machines], np.float32), len(families))


def _decide(model: Model, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The language number of each row and how sure it is, from 0 to 1."""
    margin = x @ model.weights + model.bias
    sure = 1 / (1 + np.exp(-3 * np.clip(margin, -9, 9)))
    family = margin[:, : model.n_families].argmax(1)
    votes = np.where(model.family_of[None, :] == family[:, None], 1e-6, -1.0)
    least = np.ones((len(x), len(model.languages)))
    for k, (a, b) in enumerate(model.pairs, model.n_families):
        votes[:, a] += sure[:, k]
        votes[:, b] += 1 - sure[:, k]
        least[:, a] = np.minimum(least[:, a], sure[:, k])
        least[:, b] = np.minimum(least[:, b], 1 - sure[:, k])
    best, at = votes.argmax(1), np.arange(len(x))
    return best, sure[at, family] * least[at, best]


def _has_letter(texts: B.Texts) -> np.ndarray:
    """Whether each text has a letter of any script."""
    letters = np.concatenate(([0], np.cumsum(_SYMBOL[texts.data] != 32)))
    found = letters[texts.offsets[1:]] > letters[texts.offsets[:-1]]
    ascii_letters = np.concatenate(([0], np.cumsum((_SYMBOL[texts.data] != 32) & (texts.data < 128))))
    for k in np.flatnonzero(found & (ascii_letters[texts.offsets[1:]] == ascii_letters[texts.offsets[:-1]])):
        found[k] = any(map(str.isalpha, texts.data[texts.offsets[k] : texts.offsets[k + 1]].tobytes().decode("utf-8", "ignore")))
    return found


def _predict(shared):
    @B.returns_memory
    def run(batches):
        model = shared.value
        for batch in batches:
            for texts in _blocks(batch.column(0)):
                n = len(texts.offsets) - 1
                ok = _has_letter(texts) if model else np.zeros(n, bool)
                best, score = _decide(model, features(texts)) if model else (np.zeros(n, int), np.zeros(n))
                names = [model.languages[b] if o else UNKNOWN for b, o in zip(best, ok)]
                kept = batch.slice(texts.first, n)
                yield pa.RecordBatch.from_arrays([*kept.columns[1:], pa.array(names), pa.array(np.where(ok, score, 0.0))], [*batch.schema.names[1:], "lang_pred", "score"])

    return run


def predict(docs: DataFrame, model: Model | None, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, and ``lang_pred`` and ``score`` (0 to 1) of every text, read whole.

    Texts that are NULL or have no letter, and all texts where no language was learned,
    get ``und`` and 0.  Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(text_column).alias("__text"), *keep)
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields[1:])
    return source.mapInArrow(_predict(shared), f"{fields}lang_pred string, score double")


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all stored documents, learned from two thirds of them; the others are marked as held out."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = predict(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

"""Passages of an evaluation set found in documents by latent semantic search.

Documents are cut into passages, and their TF-IDF matrix over hashed words is reduced by
a randomised singular value decomposition: every task multiplies its passages with a
fixed random matrix, and the sum of the products yields the leading singular vectors.
Overlapping passages of the documents and of the evaluation items are then compared by
cosine in that space, which also finds reworded copies.  Each candidate is checked on
the words themselves: the longest common subsequence must cover enough of the item, and
where items have an answer, it must stand there too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import bytetext as B
from pricelens.llm.tables import documents

FEATURES = 1 << 13
RANK = 96
STEP = 8  # words from one passage to the next
ROWS = 3  # steps in a passage; shorter items are compared with shorter passages
COSINE = 0.6
OVERLAP = 0.6  # share of an item's words, in order, that make a leak
# The evaluation set is sent to every executor whole; a larger one must be split by the caller.
MOST_ITEM_BYTES = 64 << 20


def _blocks(texts: B.Texts) -> tuple[B.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words; their features in rows of ``STEP``, each text beginning a row and the last row filled up; each row's text and first word."""
    w = B.words(texts)
    n = len(texts.offsets) - 1
    size = np.bincount(w.text, minlength=n)
    rows = -(-size // STEP)
    first_row, first_word = np.cumsum(rows) - rows, np.cumsum(size) - size
    grid = np.full(int(rows.sum()) * STEP, FEATURES, np.int64)
    grid[np.arange(len(w.text)) + (first_row * STEP - first_word)[w.text]] = _features(w.hash)
    text = np.repeat(np.arange(n), rows)
    return w, grid.reshape(-1, STEP), text, first_word[text] + (np.arange(len(text)) - first_row[text]) * STEP


def _passages(grid: np.ndarray, text: np.ndarray) -> np.ndarray:
    """A number for each row of ``grid``: passages of up to three rows that do not overlap."""
    new = np.concatenate(([True], text[1:] != text[:-1]))[: len(text)]
    start = np.flatnonzero(new)
    within = np.arange(len(text)) - np.repeat(start, np.diff(np.append(start, len(text))))
    return np.cumsum(within % (ROWS) == 0) - 1


@B.returns_memory
def _frequencies(batches):
    """In how many passages each feature occurs; feature ``FEATURES`` counts the passages."""
    total = np.zeros(FEATURES + 1, np.int64)
    for batch in batches:
        for texts in B.slices(batch.column(0)):
            _, grid, text, _ = _blocks(texts)
            if not len(grid):
                continue
            passage = _passages(grid, text)
            pairs = np.sort((passage[:, None] * (FEATURES + 1) + grid).ravel())
            feature = pairs[np.concatenate(([True], pairs[1:] != pairs[:-1]))] % (FEATURES + 1)
            total += np.bincount(feature, minlength=FEATURES + 1)
            total[FEATURES] += passage[-1] + 1 - np.count_nonzero(feature == FEATURES)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(total)], ["feature", "n"])


def _row_sums(vectors: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """For each row of ``grid``, the sum of the vectors that it names; 512 rows at a time stay in the processor's cache."""
    out = np.empty((len(grid), vectors.shape[1]), vectors.dtype)
    for k in range(0, len(grid), 512):
        names, part = grid[k : k + 512], out[k : k + 512]
        part[:] = vectors[names[:, 0]]
        for column in range(1, grid.shape[1]):
            part += vectors[names[:, column]]
    return out


def _group_sums(vectors: np.ndarray, member: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the vectors named in ``member``, whose groups begin at ``first``.

    Groups are cut into runs of 1, 2 and 4 members and any number of 8, so that runs of
    one length are summed together; the sums of the eights are then grouped the same way.
    """
    size = np.diff(first, append=len(member))
    out = np.zeros((len(first), vectors.shape[1]), vectors.dtype)
    for width in (1, 2, 4):
        group = np.flatnonzero(size & width)
        begin = first[group] + (size[group] & (width - 1))
        out[group] += _row_sums(vectors, member[begin[:, None] + np.arange(width)])
    large = np.flatnonzero(size >= 8)
    if len(large):
        runs = size[large] // 8
        before = np.cumsum(runs) - runs
        begin = np.repeat(first[large] + size[large] % 8 - 8 * before, runs) + 8 * np.arange(runs.sum())
        eights = _row_sums(vectors, member[begin[:, None] + np.arange(8)])
        out[large] += _group_sums(eights, np.arange(len(eights)), before)
    return out


def _products(shared):
    """The task's share of AᵀAΩ, in blocks of 64 features."""
    @B.returns_memory
    def run(batches):
        weight, omega = shared.value
        weighted = np.vstack((omega * weight[:, None], np.zeros((1, RANK), np.float32)))
        total = np.zeros((FEATURES, RANK), np.float64)
        for batch in batches:
            for texts in B.slices(batch.column(0)):
                _, grid, text, _ = _blocks(texts)
                if not len(grid):
                    continue
                passage = _passages(grid, text)
                start = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1])))
                whole = np.full((len(start), ROWS, STEP), FEATURES, np.int64)
                whole[passage, np.arange(len(passage)) - start[passage]] = grid
                seen = _row_sums(weighted, whole.reshape(-1, ROWS * STEP))
                flat = grid.ravel()
                order = np.argsort(flat.astype(np.int16), kind="stable")  # a radix sort
                order = order[: np.count_nonzero(flat != FEATURES)]
                feature = flat[order]
                first = np.flatnonzero(np.concatenate(([True], feature[1:] != feature[:-1]))[: len(feature)])
                total[feature[first]] += _group_sums(seen, np.repeat(passage, STEP)[order], first)
        total *= weight[:, None]
        blocks = total.reshape(-1, 64 * RANK)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks))), pa.array([b.tobytes() for b in blocks], pa.binary())], ["block", "part"])

    return run


@B.returns_memory
def _summed(batches):
    """Sums of the parts of each block; a task holds one sum for each of its blocks."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            value = np.frombuffer(part.as_buffer(), np.float64)
            sums[block] = sums[block] + value if block in sums else value.copy()
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["block", "part"])


def latent_space(texts: DataFrame) -> np.ndarray:
    """Weights that carry the features of a passage into the leading ``RANK`` latent dimensions.

    ``texts`` has one text column; all of them count.
    """
    counted = texts.mapInArrow(_frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(FEATURES + 1)
    n[counted["feature"].to_numpy()] = counted["n"].to_numpy()
    weight = np.log((1 + n[FEATURES]) / (1 + n[:FEATURES])).astype(np.float32)
    omega = np.random.default_rng(7).standard_normal((FEATURES, RANK)).astype(np.float32)
    shared = texts.sparkSession.sparkContext.broadcast((weight, omega))
    found = texts.mapInArrow(_products(shared), "block long, part binary").repartition("block").mapInArrow(_summed, "block long, part binary").toArrow()
    product = np.zeros((FEATURES // 64, 64 * RANK))
    for block, part in zip(found["block"].to_pylist(), found["part"].to_pylist()):
        product[block] = np.frombuffer(part, np.float64)
    product = product.reshape(FEATURES, RANK)
    # Nystroem's formula gives the singular vectors of A from AᵀAΩ alone.
    values, vectors = np.linalg.eigh((omega.T @ product + product.T @ omega) / 2)
    good = values > 1e-9 * max(values.max(), 1e-30)
    left, strength, _ = np.linalg.svd(product @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    # Dividing by the singular values gives rare topics the same say as common words.
    return (left / np.maximum(strength, 1e-12) * weight[:, None]).astype(np.float32)


def _vectors(space: np.ndarray, grid: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """Unit vectors of the passages of 1 to ``ROWS`` steps that begin at each row of ``grid``, ended by their text."""
    parts = _row_sums(space, grid)
    total, out = parts.copy(), []
    for k in range(ROWS):
        if 0 < k < len(parts):
            total[:-k] += parts[k:] * (text[k:] == text[:-k])[:, None]
        out.append(total / np.maximum(np.sqrt(np.einsum("ij,ij->i", total, total)), 1e-12)[:, None])
    return out


class _Queries:
    """Passages of the items, by their number of steps.

    Where an item stands in a document, some passage of the document of ``rows`` steps
    lies wholly inside it if it has ``STEP`` - 1 words more; the item's own passages
    begin often enough for one to lie close to that.
    """

    def __init__(self, space: np.ndarray, items: list[list[int]]):
        self.owner, self.shift, self.vectors = ([[] for _ in range(ROWS)] for _ in range(3))
        for item, words in enumerate(items):
            rows = max(1, min(ROWS, (len(words) + 1) // STEP - 1))
            for at in range(0, max(1, len(words) - rows * STEP + 1), 1 << rows) if words else ():
                vector = space[_features(np.array(words[at : at + rows * STEP], np.uint64))].sum(0)
                self.vectors[rows - 1].append(vector / max(float(np.linalg.norm(vector)), 1e-12))
                self.owner[rows - 1].append(item)
                self.shift[rows - 1].append(at)
        own = [np.unique(np.array(words, np.uint64)) for words in items]
        # Words of each item, mixed with its number: which words of a passage stand in an item is one search.
        self.words = np.sort(np.concatenate([np.zeros(1, np.uint64), *(B.mix(w + np.uint64(k)) for k, w in enumerate(own))]))

    def candidates(self, vectors: list[np.ndarray], hashes: np.ndarray, word: np.ndarray, cosine: float) -> set[tuple[int, int, int]]:
        """(row, item, first word of the item) where a passage is close and shares half of its words with the item."""
        found = set()
        for rows in range(1, ROWS + 1):
            for k in range(0, len(self.owner[rows - 1]), 256):  # bounds the matrix of cosines
                part = slice(k, k + 256)
                wanted = np.array(self.vectors[rows - 1][part], np.float32)
                row, query = np.divmod(np.flatnonzero(vectors[rows - 1] @ wanted.T >= cosine), len(wanted))
                item, shift = np.array(self.owner[rows - 1][part])[query], np.array(self.shift[rows - 1][part])[query]
                at = np.minimum(word[row][:, None] + np.arange(rows * STEP), len(hashes) - 1)
                keys = B.mix(hashes[at] + item[:, None].astype(np.uint64))
                near = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
                ok = (self.words[near] == keys).sum(1) * 2 >= rows * STEP
                found.update(zip(row[ok].tolist(), item[ok].tolist(), (word[row] - shift)[ok].tolist()))
        return found


def _features(hashes: np.ndarray) -> np.ndarray:
    """The hashed feature of each word."""
    return (hashes >> np.uint64(64 - FEATURES.bit_length() + 1)).astype(np.int64)


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one machine word operation for many cells at once."""
    places: dict[int, int] = {}
    for k, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << k
    row = full = (1 << len(a)) - 1
    for x in b:
        if hit := row & places.get(x, 0):
            row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def _search(shared, overlap: float, cosine: float):
    @B.returns_memory
    def run(batches):
        space, items, answers, queries = shared.value
        for batch in batches:
            for texts in B.slices(batch.column(1), B.SLICE_BYTES // 2):
                w, grid, text, word = _blocks(texts)
                if not len(grid):
                    continue
                found = queries.candidates(_vectors(space, grid, text), w.hash, word, cosine)
                first = np.searchsorted(w.text, np.arange(len(texts.offsets)))
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for row, item, at in found:
                    t, words = int(text[row]), items[item]
                    low, high = max(first[t], at - STEP), min(first[t + 1], at + len(words) + STEP)
                    share = common_words(words, w.hash[low:high].tolist()) / len(words)
                    if share >= overlap and share > best.get((t, item), (0.0, 0))[0] and _answered(answers[item], w.hash[low : min(first[t + 1], high + 64)]):
                        best[t, item] = share, int(low - first[t])
                if best:
                    rows = sorted((t, item, share, at) for (t, item), (share, at) in best.items())
                    t, item, share, at = zip(*rows)
                    ids = batch.column(0).take(pa.array([texts.first + k for k in t]))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(item, pa.int64()), pa.array(share, pa.float64()), pa.array(at, pa.int64())], ["id", "item", "overlap", "word"])

    return run


def _answered(answer: list[int], words: np.ndarray) -> bool:
    """Whether the answer's words stand together among ``words``; an item without answer needs none."""
    n = len(answer)
    return not n or any(words[k : k + n].tolist() == answer for k in np.flatnonzero(words == np.uint64(answer[0])))


def _hashes(texts: list[str | None]) -> list[list[int]]:
    out: list[list[int]] = [[] for _ in texts]
    for part in B.slices(pa.array(texts, pa.string())):
        w = B.words(part)
        for t, h in zip(w.text.tolist(), w.hash.tolist()):
            out[part.first + t].append(h)
    return out


def leaked_items(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", answer_column: str | None = None,
    overlap: float = OVERLAP, cosine: float = COSINE,
) -> DataFrame:
    """Evaluation items that stand in documents, word for word or reworded.

    Returns ``id_column``, ``item_column``, ``overlap`` (share of the item's words found in
    order) and ``word`` (about where in the document, in words), one row for each document
    and item.  NULL and blank texts match nothing.  With ``answer_column``, items that
    have an answer only count where it stands within or soon after the passage.
    """
    spark = docs.sparkSession
    chosen = items.select(F.col(item_column).cast("long").alias("id"), F.col("text"), (F.col(answer_column) if answer_column else F.lit(None).cast("string")).alias("answer"))
    size = chosen.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > MOST_ITEM_BYTES:
        raise ValueError(f"the evaluation set has {size} bytes of text; at most {MOST_ITEM_BYTES} are searched at a time")
    rows = sorted(chosen.where("text is not null").distinct().collect(), key=lambda r: (r["id"] is not None, r["id"], r["text"]))
    words, answers = _hashes([r["text"] for r in rows]), _hashes([r["answer"] for r in rows])
    space = latent_space(docs.select(text_column))
    space = np.vstack((space, np.zeros((1, space.shape[1]), np.float32)))  # filled-up rows weigh nothing
    shared = spark.sparkContext.broadcast((space, words, answers, _Queries(space, words)))
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = source.mapInArrow(_search(shared, overlap, cosine), "id long, item long, overlap double, word long")
    names = spark.createDataFrame([(k, r["id"]) for k, r in enumerate(rows)], f"item long, `{item_column}` long")
    return (
        found.join(F.broadcast(names), "item").groupBy(F.col("id").alias(id_column), item_column)
        .agg(F.max("overlap").alias("overlap"), F.max_by("word", "overlap").alias("word"))
    )


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the stored evaluation set found in all stored documents."""
    return leaked_items(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))

"""Phrase mining, vector search and fill-in-the-middle texts against plain SQL and brute force, on small made-up rows."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelens.llm import collocations, middle_fill, vector_search
from pricelens.llm.sql_text import operator_sql
from tests.frames import diff_rows, spark_rows


def by_sql(name: str, **tables):
    """What ``llm/<name>.sql`` returns over the given DataFrames."""
    con = duckdb.connect()
    for table, df in tables.items():
        con.register(table, df.toArrow())
    found = con.execute(operator_sql(name))
    return [d[0] for d in found.description], found.fetchall()


@pytest.fixture(scope="module")
def docs(spark):
    """Made up: few words in many orders, so that phrases repeat; marks, accents, other scripts, NULL and empty texts, repeated rows."""
    rnd = random.Random(3)
    words = ["Über", "new", "York", "city", "hall", "of", "the", "x"]
    texts = [" ".join(rnd.choice(words) + rnd.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(rnd.randrange(200))) for _ in range(60)]
    texts += [None, "", " \t ", ".,;", "a <P> b", "日本語のテキスト", "é😀" * 40, "New York city hall " * 50, "New York city hall " * 50, "\x0b\x0c x"]
    rows = [(k * 7 - 20, t, [None, "en", "und", "de"][k % 4], "other", 5) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string, n int")


@pytest.mark.parametrize("parts", [1, 9])
def test_collocations_match_sql(docs, parts):
    assert diff_rows(*spark_rows(collocations.collocations(docs.repartition(parts))), *by_sql("collocations", documents=docs)) is None


def test_collocations_of_nothing(docs):
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_a_long_text_mines_as_many_short_ones(spark):
    """Made up: the same sentence in one text and in a thousand."""
    one = spark.createDataFrame([("red fox runs. " * 1000, "en")], "text string, lang string")
    many = spark.createDataFrame([("red fox runs.", "en")] * 1000, "text string, lang string")
    found = [[tuple(r) for r in collocations.collocations(d).collect()] for d in (one, many)]
    assert found[0] == found[1] == [("en", 1, "red fox runs", 1000, 1000, 1000, 3000, 1000000)]


@pytest.fixture(scope="module")
def vectors(spark):
    """Made up: random vectors, copies, zeros, and rows that take no part."""
    rnd = np.random.default_rng(1)
    rows = [(k, [float(x) for x in rnd.normal(size=6)], "r") for k in range(300)]
    rows += [(300, rows[0][1], "copy"), (350, rows[0][1], "copy"), (400, [0.0] * 6, "zero"), (450, None, "null"), (500, [1.0, None] + [0.0] * 4, "null"),
             (550, [float("nan")] * 6, "nan"), (600, [float("inf")] * 6, "inf"), (651, [1.0] * 6, "ones")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")


def test_nearest_match_sql(vectors):
    index = vector_search.build_index(vectors)
    found = vector_search.nearest(index, vectors.where("vec_id % 50 = 0"))
    assert diff_rows(*spark_rows(found), *by_sql("vector_search", embeddings=vectors)) is None
    assert vector_search.nearest(index, vectors.limit(0)).count() == 0
    assert vector_search.nearest(vector_search.build_index(vectors.limit(0)), vectors).count() == 0


def test_queries_in_many_groups_and_vectors_of_other_lengths(spark, vectors, monkeypatch):
    more = vectors.unionByName(spark.createDataFrame([(700, [1.0, 2.0], ""), (701, [3.0, 1.0], ""), (702, [], ""), (None, [1.0, 1.0], "")], vectors.schema))
    queries = more.where("vec_id % 50 = 0")
    index = vector_search.build_index(more)
    whole = spark_rows(vector_search.nearest(index, queries))
    assert [r[2:] for r in whole[1] if r[0] == 700] == [(701, 256 * 256 * 5)]
    monkeypatch.setattr(vector_search, "QUERY_COMPONENTS", 12)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 70)
    assert diff_rows(*whole, *spark_rows(vector_search.nearest(vector_search.build_index(more), queries))) is None


def test_slices_add_up():
    rnd = np.random.default_rng(2)
    for many in (1, 2, 3, 7, 20):
        numbers = rnd.integers(0, 100, (many, 128))
        bits = np.stack([np.packbits((numbers >> k) & 1, axis=1, bitorder="little") for k in range(12)], 1)
        sums = vector_search.add_slices(np.ascontiguousarray(bits).view(np.uint64))
        back = np.unpackbits(sums.view(np.uint8), axis=1, bitorder="little").astype(int)
        assert ((back << np.arange(12)[:, None]).sum(0) == numbers.sum(0)).all()
        best = vector_search.highest(sums, np.full(2, 2**64 - 1, np.uint64), 9)
        assert sorted(best) == sorted(np.lexsort((np.arange(128), -numbers.sum(0)))[:9])


def test_slices_are_added_only_in_words_that_matter(spark, monkeypatch):
    """Made up: 4000 random vectors, and 300 copies of one; every query needs few of the 68 words."""
    rnd = np.random.default_rng(3)
    numbers = np.vstack((rnd.integers(-90, 90, (4000, 8)), np.repeat(rnd.integers(-90, 90, (1, 8)), 300, 0)))
    ids, chosen = np.arange(len(numbers)), np.arange(0, len(numbers), 50)
    blocks = list(vector_search._sliced([pa.RecordBatch.from_arrays([pa.array(ids), pa.array(list(numbers))], ["id", "vector"])]))
    added, add = [], vector_search.add_slices
    monkeypatch.setattr(vector_search, "add_slices", lambda x: added.append(x.shape[2]) or add(x))
    queries = spark.sparkContext.broadcast({8: (chosen, numbers[chosen])})
    (found,) = vector_search._searched(queries, spark.sparkContext.broadcast({}), 5)(blocks)
    assert max(added) < 10 and len(added) == len(chosen)
    scores = numbers[chosen] @ numbers.T
    expected = {(int(q), int(k), int(s[k])) for q, s in zip(chosen, scores) for k in [k for k in np.lexsort((ids, -s))[:6] if k != q][:5]}
    assert set(zip(*(c.to_pylist() for c in found.columns))) == expected


def test_large_numbers_are_ranked_exactly(spark):
    """Made up: components whose scores need more digits than a float has."""
    rows = [(k, [float((1 << 23) - k % 7), float((1 << 23) - k % 5), 1.0 + k % 3] * 30) for k in range(200)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(vector_search.build_index(vectors, 1), vectors.where("vec_id = 50"), 7, 1).orderBy("rank").collect()
    scores = sorted((-sum(int(a) * int(b) for a, b in zip(rows[50][1], v)), k) for k, v in rows if k != 50)
    assert [(-r["score"], r["vec_id"]) for r in found] == scores[:7]


def test_middles_match_sql(docs):
    made = middle_fill.fill_in_middle(docs)
    rows = made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(middle_fill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
    assert diff_rows(*spark_rows(rows), *by_sql("middle_fill", documents=docs)) is None
    assert {r[0] for r in made.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    assert middle_fill.fill_in_middle(docs.limit(0)).count() == 0


def test_marks_that_could_be_mistaken_are_refused(docs):
    for marks in (("<P>", "<P>", "<M>"), ("<<", "<S>", "<M>"), ("<P", "<P>", "<M>"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError):
            middle_fill.fill_in_middle(docs, marks=marks)


def test_characters_are_found_by_number():
    text = "aé日😀" * 5 + "\x00" + "z" * 9
    found = middle_fill.Characters(np.frombuffer(text.encode(), np.uint8))
    ends = np.array([len(text[:k].encode()) for k in range(len(text) + 1)])
    assert (found.end(np.arange(len(text) + 1)) == ends).all()
    assert (found.number(ends) == np.arange(len(text) + 1)).all()

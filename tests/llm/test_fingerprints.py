"""Fingerprints of long texts; all texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from pricelens.llm.fingerprints import likeness, longest_passage, with_fingerprint


def words(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    return [f"{rnd.choice('bcdfgklmnprst')}{rnd.choice('aeiou')}{rnd.randrange(2000)}" for _ in range(n)]


def compared(spark, a, b):
    rows = spark.createDataFrame([(a, b)], "a string, b string")
    rows = with_fingerprint(with_fingerprint(rows, "a", "x"), "b", "y")
    return rows.select(likeness(F.col("x"), F.col("y")).alias("like"), longest_passage(F.col("x"), F.col("y")).alias("passage"), "x", "y").first()


def test_a_passage_shared_by_two_long_texts_is_found_in_its_place(spark):
    passage = words(1, 200)
    a, b = words(2, 9000) + passage + words(3, 7000), words(4, 2500) + passage + words(5, 12000)
    found = compared(spark, " ".join(a), " ".join(b))
    assert found["passage"]["start"] - found["passage"]["other_start"] == 6500
    assert 9000 <= found["passage"]["start"] and found["passage"]["start"] + found["passage"]["length"] <= 9200
    assert found["passage"]["length"] > 100
    assert 0 < found["like"] < 0.05


def test_light_edits_of_a_long_text_show(spark):
    a = words(6, 12000)
    b = [w if k % 200 else "edited" for k, w in enumerate(a)]
    assert 0.9 < compared(spark, " ".join(a), " ".join(b))["like"] < 1


def test_the_sample_grows_with_the_text(spark):
    short, long = (compared(spark, " ".join(words(7, n)), "")["x"].split("|")[0].split("/")[0].split(" ") for n in (400, 40000))
    assert len(short) == 64
    assert len(long) == pytest.approx(40000 / 2 / 8, rel=0.15)


@pytest.mark.parametrize(("a", "b", "like"), [(None, "", 1), ("", "x", 0), ("one two three", "one two three", 1), (" ", "\n", 0)])
def test_texts_without_anchors(spark, a, b, like):
    found = compared(spark, a, b)
    assert found["like"] == like
    assert found["passage"] is None

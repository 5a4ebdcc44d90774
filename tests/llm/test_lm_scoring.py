"""Text scores against a plain model that keeps every context in dictionaries."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pricelens.llm.lm_scoring import ORDER, score_documents

EDGE = b"\xff"


def plain_scores(training: list[str], texts: list[str]) -> list[float]:
    seen = defaultdict(Counter)
    for text in training:
        data = EDGE * ORDER + text.encode() + EDGE
        for at in range(ORDER, len(data)):
            for k in range(ORDER + 1):
                seen[data[at - k : at]][data[at]] += 1

    def chance(before: bytes, byte: int) -> float:
        out, known = 1.0, set()
        for k in range(ORDER, -1, -1):
            after = seen.get(before[len(before) - k :], Counter())
            total, kinds = sum(n for b, n in after.items() if b not in known), len(set(after) - known)
            if byte in after:
                return out * (after[byte] - 0.5) / total
            out *= kinds / 2 / total if kinds else 1
            known = set(after)
        return out / (256 - len(known))

    framed = [EDGE * ORDER + text.encode() + EDGE for text in texts]
    return [sum(math.log10(chance(d[at - ORDER : at], d[at])) for at in range(ORDER, len(d))) for d in framed]


@pytest.mark.parametrize("entries", [1, 60, 400, 1 << 21])
def test_scores_do_not_depend_on_the_size_of_the_trie(spark, entries):
    """The texts are made up."""
    texts = ["the cat sat on the mat", "the dog sat on the log", None, "", "a cat and a dog", "ünïcode cät", "the cat sat on the dog", "zzzz zzzz", "the the the the", "qx"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in score_documents(docs, F.col("doc_id") < 6, entries=entries).collect()}
    wanted = plain_scores([t or "" for t in texts[:6]], [t or "" for t in texts])
    assert [got[k] for k in range(len(texts))] == pytest.approx(wanted)

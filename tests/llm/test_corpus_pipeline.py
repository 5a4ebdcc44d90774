"""Known documents followed through every stage of the corpus pipeline; all texts are made up."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def words(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(["stone", "river", "élan", "cloud", "wheel", "north"]) + str(rnd.randrange(90)) for _ in range(n))


def test_documents_through_every_stage(spark, scratch_dir):
    passage, item, base = words(1, 60), words(2, 50), words(3, 200)
    texts = {
        1: words(10, 80) + " � stays",  # clean, with a character that decoders leave behind
        2: None, 3: "", 4: "12 34 !?",  # no letter
        5: base, 6: base, 7: base.replace("stone", "Stone", 1) + " more",  # copies and a near copy
        8: words(11, 70) + " ü" + passage + "ü " + words(12, 70), 9: words(13, 70) + " ö" + passage + "ö " + words(14, 70),  # a shared passage
        10: words(15, 90) + " " + item + " " + words(16, 90),  # holds an item of the evaluation set
        11: words(17, 30),
    }
    rows = [(k, t, "en" if k % 2 else "de", "made up", len(t or "")) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept, left = [], docs
    for name, stage in corpus_pipeline.STAGES:
        left = corpus_pipeline.stored(stage(spark, left, scratch_dir), name.replace(" ", "_"))
        kept.append({r["doc_id"] for r in left.select("doc_id").collect()})
        if name == "repeated text":
            assert left.columns == docs.columns
            now = {r["doc_id"]: r["text"] for r in left.collect()}
    assert kept == [{1, 5, 6, 7, 8, 9, 10, 11}, {1, 5, 8, 9, 10, 11}, {1, 5, 8, 9, 10, 11}, {1, 5, 8, 9, 11}, {1, 5, 8, 9, 11}]
    assert all(now[k] == texts[k] for k in (1, 5, 10, 11))
    for k in (8, 9):
        assert passage[5:-5] not in now[k] and "�" not in now[k] and texts[k].startswith(now[k][:300])
    assert left.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, "an item")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0

"""Toxicity scores on held-out texts, and the defined results for odd rows."""

import random

from pyspark.sql import functions as F

from riskflow.llm import toxicity

PLAIN = [f"{a}{b}" for a in ("lo", "mi", "ta", "ren", "so") for b in ("ra", "ne", "tu", "vil", "dor")]
#: Insults made up for the test.
INSULTS = ["grumbleface", "snotling", "dungwit"]


def made_up_corpus(n=400):
    rng, documents, labels = random.Random(4), [], []
    for doc_id in range(n):
        toxic, words = doc_id % 4 == 0, rng.choices(PLAIN, k=rng.choice([8, 60, 300]))
        if toxic:
            for _ in range(2 + len(words) // 50):
                words.insert(rng.randrange(len(words)), f"you {rng.choice(INSULTS)}!")
        documents.append((doc_id, " ".join(words), "x"))
        labels.append((doc_id, int(toxic)))
    return documents, labels


def test_held_out_accuracy(spark, tmp_path):
    documents, labels = made_up_corpus()
    documents += [(1000, None, "x"), (1001, "", "x"), (None, "lora mine", "x"), (1, "lora mine " * 20_000, "x")]
    labels += [(None, 1), (1, None), (5, None), (5000, 1)]
    spark.createDataFrame(documents, "doc_id long, text string, features string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = toxicity.toxicity_scores(spark, str(tmp_path)).collect()
    assert len(rows) == len(documents) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert len(held) > 80
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.97 * len(held)
    assert not any(r.predicted for r in rows if r.doc_id is None or r.doc_id >= 1000)


def test_one_class_and_no_rows(spark):
    documents = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert [r.toxicity for r in toxicity.scored(documents, documents, labels).collect()] == [0.0, 0.0]
    assert toxicity.civil_documents(documents.withColumn("row", F.lit(1)), documents, labels.limit(0)).columns == ["doc_id", "text", "row"]


def test_disguised_insults_count():
    core = frozenset([b"dungwit"])
    assert toxicity.features("you d*ng dungw1t d.u.n.g.w.i.t".encode(), core, core)[4] > 0
    assert toxicity.features(None, core, core) == [0.0] * 9

"""Benchmark phrases found through the positional index against a scan of every text."""

import hashlib
import random
import re

from riskflow.llm import decontaminate


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def scan(documents, items):
    """Every window of every item looked for at every position."""
    out = []
    for doc_id, text in documents:
        doc, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            item = words_of(item)
            length = min(13, len(item))
            for first in range(len(item) - length + 1 if item else 0):
                for start in range(len(doc) - length + 1):
                    if doc[start:start + length] == item[first:first + length]:
                        hit.update(range(start, start + length))
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(doc), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(doc)))
    return sorted(out)


def made_up_tables():
    """Documents with planted item passages, in other case and punctuation; short and repeated items."""
    rng = random.Random(2)
    vocabulary = [f"W{n}é" if n % 5 else f"v{n}" for n in range(40)]
    items = [(n, " ".join(rng.choices(vocabulary, k=rng.choice([3, 13, 30])))) for n in range(9)]
    items += [(10, items[3][1]), (11, ""), (12, None), (13, "!!"), (14, "ÉCOLE v5")]
    documents = [(0, None), (1, ""), (2, ", . !"), (3, "école v5"), (4, "ÉCOLE V5"), (5, "very long " * 20_000)]
    for n in range(6, 60):
        words = rng.choices(vocabulary, k=rng.choice([2, 30, 300]))
        for _ in range(n % 3):
            passage = rng.choice(items[:9])[1].upper().replace("É", "é").split()
            at = rng.randrange(len(words))
            words[at:at] = passage[rng.randrange(3):]
        documents.append((n, rng.choice([" ", ", ", "-"]).join(words)))
    return documents, items


def test_equals_scan(spark, tmp_path):
    documents, items = made_up_tables()
    spark.createDataFrame([(*row, 7, "x") for row in documents], "doc_id long, text string, position int, item_id string"
                          ).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = decontaminate.benchmark_overlap(spark, str(tmp_path)).drop("n_near").collect()
    assert sorted(map(tuple, found)) == scan(documents, items)


def test_repeated_rows_empty_tables_and_null_ids(spark):
    phrase = "a b c d e f g h i j k l m n"
    documents = spark.createDataFrame([(1, phrase), (1, phrase), (None, phrase), (1, "other")], "doc_id long, text string")
    items = spark.createDataFrame([(5, phrase), (None, phrase)], "item_id long, text string")
    found = decontaminate.contamination(documents, items).collect()
    assert sorted((r.n_hit, r.items) for r in found) == [(0, [])] + [(14, ["5"])] * 3
    assert [r.text for r in decontaminate.clean_documents(documents, items).collect()] == ["other"]
    assert decontaminate.contamination(documents.limit(0), items).count() == 0
    assert {r.n_hit for r in decontaminate.contamination(documents, items.limit(0)).collect()} == {0}


def test_proximity_matches_in_any_order(spark):
    documents = spark.createDataFrame([(1, "x red green blue y"), (2, "blue a red b green"), (3, "red " + "a " * 30 + "green blue"),
                                       (4, "red green")], "doc_id long, text string")
    placed = decontaminate.item_terms(spark.createDataFrame([(1, "red green blue")], "item_id long, text string"))
    index = decontaminate.positional_index(documents, placed)
    found = decontaminate.proximity_matches(decontaminate.rarest_terms(placed, index), index)
    assert sorted((r.doc_id, r.span) for r in found.collect()) == [(1, 3), (2, 5)]

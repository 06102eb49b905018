"""Repeated passages removed through block anchors against a comparison of all windows."""

import hashlib
import random

from riskflow.llm import substrings


def compared_directly(rows, window=50):
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first = {}
    for doc_id, words in split:
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, words in split:
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at:at + window])] < doc_id:
                gone.update(range(at, at + window))
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def made_up_documents():
    """Random words with shared passages of 49 to 120 words, whole copies, and odd texts."""
    rng = random.Random(9)
    words = [f"w{n}é" for n in range(500)]
    passages = [rng.choices(words, k=k) for k in (49, 50, 51, 75, 120)]
    rows = [(0, None), (1, ""), (2, "short text"), (3, "same " * 3_000), (4, "same " * 60), (5, " ".join(passages[1]))]
    for n in range(6, 70):
        text = rng.choices(words, k=rng.choice([10, 100, 400]))
        for _ in range(n % 3):
            passage, at = rng.choice(passages), rng.randrange(len(text))
            text[at:at] = passage[rng.choice([0, 0, 1]):]
        rows.append((n, rng.choice([" ", "\n", " \t "]).join(text)))
    return rows + [(100 + n, rows[-n][1]) for n in range(1, 6)]


def test_equals_all_windows(spark, tmp_path):
    rows = made_up_documents()
    random.Random(1).shuffle(rows)
    spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, number int, hashes string").repartition(6).write.parquet(
        str(tmp_path / "documents.parquet"))
    found = substrings.repeated_passages(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == compared_directly(rows)


def test_a_full_filter_only_costs_time(spark, monkeypatch):
    monkeypatch.setattr(substrings, "FILTER_BITS", 2 ** 6)
    rows = made_up_documents()
    found = substrings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found.collect()) == compared_directly(rows)


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"a{n}" for n in range(60))
    table = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "x " + text)], "doc_id long, text string")
    found = substrings.without_repeats(table)
    assert sorted((r.doc_id or 9, r.n_removed, r.spans) for r in found.collect()) == [
        (1, 0, None), (1, 0, None), (2, 60, [[1, 61]]), (9, 60, [[0, 60]])]
    assert substrings.without_repeats(table.limit(0)).count() == 0

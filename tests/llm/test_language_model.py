"""Backoff-automaton scores: exact base scores, a proper distribution, and held-out gains."""

import random
import zlib
from collections import Counter
from functools import cache
from math import isclose, log10

from riskflow.llm import language_model


def made_up_texts(n=300):
    """Sentences that walk a fixed word graph, with odd rows."""
    rng, texts = random.Random(1), [None, "", "A a A", "word " * 30_000, "unseen ÉÉ"]
    for _ in range(n):
        word, words = rng.randrange(30), []
        for _ in range(rng.choice([3, 40])):
            words.append(f"W{word}")
            word = (word * 7 + rng.choice([1, 1, 1, 5])) % 30
        texts.append(" ".join([*words, f"once{rng.random()}"]))
    return list(enumerate(texts))


def test_base_scores_are_exact_and_context_helps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "WORD_SHARE", 5e-4)  # so that words seen once take the other way
    rows = made_up_texts()
    spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, word string, n int").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in language_model.document_scores(spark, str(tmp_path)).collect()}
    split = {d: "".join(c.lower() if c.isascii() else c for c in text or "").split() + [""] for d, text in rows}
    held = {d for d in split if zlib.crc32(str(d).encode()) % 7 == 2}
    counts = Counter(w for d, words in split.items() if d not in held for w in words)
    total = sum(counts.values())
    assert len(found) == len(rows) and {d for d, r in found.items() if r.held_out} == held
    for d, words in split.items():
        base = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        r = found[d]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert isclose(r.base_score, base, abs_tol=1e-6)
    assert sum(found[d].score - found[d].base_score for d in held) > 0.1 * sum(len(split[d]) for d in held)


def test_each_state_is_a_distribution(spark):
    """Scores equal those of a plain recursion over counts, whose states each sum to one."""
    texts = made_up_texts(60)
    table = spark.createDataFrame(texts, "doc_id long, text string")
    model = language_model.fit(table)
    split = {d: language_model.tokens((text or "").encode()) for d, text in texts}
    counts, following = Counter(), {}
    for words in split.values():
        stream = [b"", *words]
        counts.update((word,) for word in words)
        for size in (2, 3):
            counts.update(gram for gram in zip(*(stream[k:] for k in range(size))) if b"" not in gram[1:-1])
    for gram, n in counts.items():
        if len(gram) > 1 and n > 1:
            following.setdefault(gram[:-1], []).append(gram[-1])
    n_tokens, vocabulary = sum(map(len, split.values())), [gram[0] for gram in counts if len(gram) == 1]
    assert (model.n_tokens, model.n_words) == (n_tokens, len(vocabulary))

    @cache
    def backoff(context):
        kept = following.get(context, [])
        return (1 - sum(chance(context, word) for word in kept)) / (1 - sum(chance(context[1:], word) for word in kept))

    def chance(context, word):
        n = counts[*context, word]
        if not context:
            return (n + 1) / (n_tokens + len(vocabulary) + 1)
        return (n - 0.5) / counts[context] if n > 1 else backoff(context) * chance(context[1:], word)

    for context in following:
        assert isclose(sum(chance(context, word) for word in [*vocabulary, b"never seen"]), 1, abs_tol=1e-6), context
    for r in language_model.score(table, model).collect():
        stream = [b"", *split[r.row.doc_id]]
        expected = sum(log10(chance(tuple(stream[max(0, k - 2):k]), stream[k])) for k in range(1, len(stream)))
        assert isclose(r.score, expected, rel_tol=1e-9, abs_tol=1e-6), r.row.doc_id


def test_pairs_count_however_large_the_corpus_is(spark):
    """A pair seen three times among 600,000 tokens, and texts too long for their ends to be frequent."""
    rows = [(n, "filler " * 200_000 + "rare pair") for n in range(3)]
    model = language_model.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    found = language_model.score(spark.createDataFrame([(1, "rare pair")], "doc_id long, text string"), model).first()
    assert found.n_known == 3 and found.score > found.base_score + 5


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    model = language_model.fit(table)
    assert language_model.score(table, model).count() == 0
    one = language_model.score(spark.createDataFrame([(1, "a")], "doc_id long, text string"), model).first()
    assert (one.n_tokens, one.n_known, one.score) == (2, 0, 0.0)

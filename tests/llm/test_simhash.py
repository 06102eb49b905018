"""SimHash near-duplicates against a direct computation over all pairs."""

import random

import numpy as np
import xxhash

from riskflow.llm import simhash

WORDS = [f"w{n}" for n in range(60)]


def direct_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def direct_groups(rows):
    prints = [direct_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    ids = {}
    for (doc_id, _), g in zip(rows, group):
        ids.setdefault(g, []).append(doc_id)
    return sorted((doc_id, f"{p:016x}", min(ids[g])) for (doc_id, _), p, g in zip(rows, prints, group))


def sample_rows():
    """Made-up texts: copies, near copies in chains, empty, null, short and very long ones."""
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "One", "two words", "é ü ß x y"]
    for _ in range(12):
        words = rng.choices(WORDS, k=rng.choice([5, 40, 400]))
        for _ in range(4):
            texts.append(" ".join(words))
            words = words.copy()
            words[rng.randrange(len(words))] = "Changed"
    texts.append("long text " * 30_000)
    return [(n, text) for n, text in enumerate(texts)]


def test_groups_equal_all_pairs(spark, tmp_path):
    rows = sample_rows()
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, fingerprint string, node int")
    table.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    found = simhash.near_duplicates(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == direct_groups(rows)


def test_repeated_and_null_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, None), (None, None), (3, "x y z q r s")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert simhash.near_duplicate_groups(table).count() == len(rows)
    kept = simhash.one_per_group(table)
    assert kept.columns == table.columns and kept.count() == 3


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(table).count() == 0 == simhash.one_per_group(table).count()


def test_bit_sliced_distances_equal_popcounts():
    rng = np.random.default_rng(3)
    for n, radius in ((1, 0), (63, 1), (200, 2), (130, 5)):
        base = rng.integers(0, 2**63, 8, dtype=np.uint64)
        values = base[rng.integers(0, 8, n)] ^ (np.uint64(1) << rng.integers(0, 64, n, dtype=np.uint64))
        a, b = simhash.within_radius(values[:50], values, radius)
        expected = {(i, j) for i in range(min(50, n)) for j in range(n)
                    if (int(values[i]) ^ int(values[j])).bit_count() <= radius}
        assert set(zip(a.tolist(), b.tolist())) == expected

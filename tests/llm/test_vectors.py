"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np

from riskflow.llm import vectors


def test_equals_all_pairs(spark, tmp_path):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((150, 32))
    near = base[rng.integers(0, 150, 250)] + rng.uniform(0, 0.45, (250, 1)) * rng.standard_normal((250, 32))
    rows = [(n, v.astype(np.float32).tolist()) for n, v in enumerate(np.concatenate([base, near, near[:20], 2 * near[:5]]))]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0]]
    rows += [(1000 + n, v) for n, v in enumerate(odd)]
    spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, node string").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = {r.vec_id: r for r in vectors.embedding_near_duplicates(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows) and all((found[n].n_links, found[n].component_id, found[n].kept) == (0, n, True) for n in range(1000, 1007))
    x = np.array([v for n, v in rows if n < 1000])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    links = np.array([found[n].n_links for n in range(len(x))])
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.97 * linked.sum() > 500


def test_repeated_ids_and_empty_table(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.1]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(table).collect())
    assert found == [(0, 2, 1), (1, 2, 1), (1, 2, 1), (2, 0, 2)]
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0

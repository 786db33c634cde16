"""Token counts, whitening and clustering on small made-up rows, against direct computations."""

import hashlib
import random

import numpy as np
import pytest

from pricelens.llm import centroid_clusters, token_counts, whitening

DOCUMENT = "doc_id long, text string, n_tokens string, text_key string"
VECTOR = "vec_id long, embedding array<double>, x string, label int"


def long_texts():
    r = random.Random(2)
    words = ["price", "Größe", " ", "\n", "naïve", "🎉🎉", "ﬁ", "1299,00", "aaaa", "données", "▁", "\x00"]
    return [
        " ".join(r.choice(words) for _ in range(900)), "".join(r.choice(words) for _ in range(900)),
        "".join(r.choice("ab01é") for _ in range(5000)), "a" * 5003, "=" * 2777 + "x" + "=" * 999, " " * 3001, "🎉" * 1500,
    ]


@pytest.mark.parametrize("chunk, overlap", [(100, 7), (512, 64), (10_000, 100)])
def test_chunked_counts_equal_the_library(spark, chunk, overlap):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=token_counts.default_model())
    texts = [None, "", " ", "one", *long_texts()]
    rows = [(i, t, "a", "b") for i, t in enumerate(texts)] + [(4, texts[4], "a", "b"), (None, texts[5], "a", "b"), (None, None, "a", "b")]
    counts = token_counts.token_counts(spark.createDataFrame(rows, DOCUMENT), token_counts.default_model(), chunk, overlap)
    expected = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, _, _ in rows]
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(expected, key=str)


def test_counts_of_an_empty_table(spark):
    assert token_counts.token_counts(spark.createDataFrame([], DOCUMENT), token_counts.default_model()).count() == 0


def vectors(spark, x):
    """Vectors with repeated rows, one without an id, and some that can't be used."""
    good = [(i, v, "a", 1) for i, v in enumerate(x.tolist())] + [(3, x[3].tolist(), "a", 1), (900, x[5].tolist(), "a", 1), (None, x[6].tolist(), "a", 1)]
    bad = [None, [], [None, *x[0][1:].tolist()], [float("nan")] * x.shape[1], [float("inf"), *x[0][1:].tolist()], x[0][:-1].tolist()]
    return good, spark.createDataFrame(good + [(1000 + i, b, "a", 1) for i, b in enumerate(bad)], VECTOR)


def test_whitened_components_equal_a_full_decomposition(spark):
    x = np.random.default_rng(1).normal(size=(300, 12)) * np.linspace(0.1, 1, 12)
    good, table = vectors(spark, x)
    fit = np.unique(np.floor(x * 256), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = {}
    for r in whitening.whitened(table).collect():
        got.setdefault(r.component, []).append((r.vec_id, r.deviation, r.whitened))
        assert r.n == n and r.identity_error < 1e-9 and abs(r.explained - values[-r.component] / values.sum()) < 1e-12
    assert sorted(got) == [1, 2, 3, 4]
    for k, rows in got.items():
        rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[2]))
        by_id = {i: np.floor(np.array(v) * 256) for i, v, _, _ in good}
        assert [r[0] for r in rows] == sorted((g[0] for g in good), key=lambda i: (i is None, i or 0))
        expected = np.array([(by_id[i] - sums / n) @ axes[:, -k] / values[-k] ** 0.5 for i, _, _ in rows])
        found = np.array([r[2] for r in rows])
        assert min(abs(found - expected).max(), abs(found + expected).max()) < 1e-9
        assert [int(r[1]) for r in rows] == [int(((n * by_id[i] - sums) ** 2).sum()) for i, _, _ in rows]


@pytest.mark.parametrize("eigenvalues", [[5, 5, 5, 1, 0, 0], [9, 4], [7, 7 - 1e-9, 3, 3, 3, 2], [1e-12, 1e-13, 0], [0, 0]])
def test_eigenpairs_with_ties_and_zeros(eigenvalues):
    e = np.array(eigenvalues, float)
    q = np.linalg.qr(np.random.default_rng(0).normal(size=(len(e), len(e))))[0]
    a = (q * e) @ q.T
    a = (a + a.T) / 2
    pairs = whitening.leading_eigenpairs(a, 4)
    assert np.allclose([v for v, _ in pairs], [v for v in e if v > 0][:4], rtol=1e-9)
    basis = np.array([v for _, v in pairs]).reshape(-1, len(e))
    assert np.allclose(basis @ basis.T, np.eye(len(pairs)), atol=1e-7)


def test_vectors_without_variance_have_no_components(spark):
    assert whitening.whitened(spark.createDataFrame([], VECTOR)).count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, [0.5, 0.5], "a", 1), (2, [0.5, 0.5], "a", 1)], VECTOR)).count() == 0


@pytest.mark.parametrize("size, dimensions, tile", [(400, 7, 50), (12, 4, 1 << 16)])
def test_clusters_equal_plain_rounds(spark, size, dimensions, tile):
    x = np.random.default_rng(4).normal(size=(size, dimensions)).round(1)
    good, table = vectors(spark, x)
    rows = [(i, np.floor(np.array(v) * 256).astype(int)) for i, v, _, _ in good]
    first = sorted((r for r in rows if r[0] is not None), key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    first += [r for r in rows if r[0] is None]
    points, centroids = np.array([v for _, v in rows]), np.array([v for _, v in first[:40]])
    for step in range(6):
        distance = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if step < 5:
            centroids = np.array([points[nearest == k].sum(0) // max((nearest == k).sum(), 1) if (nearest == k).any() else c for k, c in enumerate(centroids)])
    least = distance.min(axis=1)
    expected = [
        (i, int(k), int(d), int(least[nearest == k].sum()), int(least.sum()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for (i, _), k, d in zip(rows, nearest, least)
    ]
    got = centroid_clusters.clusters(table, dimensions=dimensions, tile_vectors=tile)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert centroid_clusters.clusters(table.limit(0)).count() == 0

import random
from zlib import crc32

import numpy as np

from marketlens.llm.quality import STATISTICS, isotonic, quality_scores, random_features, statistics


def made_texts(n=900):
    """Made-up prose, every fifth text spoilt in one of three ways."""
    rng, rows = random.Random(1), []
    for i in range(n):
        words = [f"w{rng.choice('aeiou')}{rng.choice('lmnrst')}" for _ in range(rng.randint(30, 300))]
        if i % 5 == 0:
            words = [[w.upper() + "!!" for w in words], [f"{w}###" for w in words],
                     [w for w in words[:9] for _ in range(12)]][i % 3]
        rows.append((i, " ".join(words)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    docs = spark.createDataFrame(made_texts(), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(900)], "doc_id long, quality int")
    scores = quality_scores(docs, labels).collect()
    unseen = [r for r in scores if crc32(str(r.doc_id).encode()) % 5 == 0]
    assert sum((r.score >= 0.5) == (r.doc_id % 5 > 0) for r in unseen) >= 0.98 * len(unseen) > 100
    assert all(0 <= r.score <= 1 for r in scores)


def test_features_approximate_a_gaussian_kernel():
    rows = np.random.default_rng(3).normal(size=(60, len(STATISTICS)))
    x = random_features(rows, np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))[:, :-1]
    distance = ((rows[:, None] - rows[None]) ** 2).sum(-1)
    assert np.abs(x @ x.T - np.exp(-distance / 32)).mean() < 0.07


def test_isotonic_pools_falling_shares():
    knots, values = isotonic(np.array([0.1, 0.2, 0.3, 0.4]), np.array([0, 9, 3, 10]), np.full(4, 10))
    assert np.allclose(knots, [0.1, 0.25, 0.4])
    assert np.allclose(values, [0.5 / 11, 12.5 / 21, 10.5 / 11])


def test_statistics_of_odd_texts():
    rows = statistics(["", "a", "é😀", "x" * 300_000, " \n" * 50])
    assert not rows[0].any() and np.isfinite(rows).all()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, None, 5), (None, "a", 5), (2, "", 5)],
                                 "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (2, 1), (2, 1), (None, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scores = quality_scores(docs, known).collect()
        assert len(scores) == 4 and all(0 <= r.score <= 1 for r in scores)
    assert quality_scores(docs.limit(0), labels).count() == 0

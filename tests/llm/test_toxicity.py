import random
from types import SimpleNamespace
from zlib import crc32

import numpy as np

from marketlens.llm import toxicity
from marketlens.llm.toxicity import ExampleIndex, toxicity_scores, without_toxic

# Made-up insults in made-up prose, so that nothing here addresses anyone.
INSULTS = ["blorf", "snarp", "gritch", "vunk"]


def made_corpus():
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(700):
        words = [f"w{int(rng.expovariate(0.02))}" for _ in range(rng.randint(20, 120))]
        toxic = i % 4 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return rows, labels


def test_index_finds_the_nearest_examples_exactly():
    rng = np.random.default_rng(2)
    idf = rng.uniform(1, 5, 40)
    rows = []
    for i in range(700):
        terms = np.sort(rng.choice(40, rng.integers(0, 6), replace=False))
        rows.append(SimpleNamespace(doc_id=i, label=i % 2, terms=terms.tolist(),
                                    counts=rng.integers(1, 9, len(terms)).tolist()))
    index = ExampleIndex.build(rows, idf, (1.0, 1.0))
    dense = np.zeros((700, 40))
    for r in rows:
        if r.terms:
            dense[r.doc_id, r.terms] = ExampleIndex._weigh(np.array(r.terms), np.array(r.counts), idf)
    for r in rows[:200]:
        if r.terms:
            _, cosines = index.nearest(np.array(r.terms), np.array(r.counts))
            exact = np.sort(dense @ dense[r.doc_id])[::-1]
            assert np.allclose(cosines, exact[exact > 0][:15])


def test_held_out_documents_are_told_apart(spark):
    rows, labels = made_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = toxicity_scores(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    unseen = [r for r in scores.collect() if crc32(str(r.doc_id).encode()) % 5 == 0]
    right = sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in unseen)
    assert right >= 0.97 * len(unseen) > 100
    assert all(e.toxic == (e.doc_id % 4 == 0) for r in unseen for e in r.evidence)


def test_one_chance_term_in_a_long_text_is_not_toxic(spark, monkeypatch):
    rows, labels = made_corpus()
    rng = random.Random(5)
    long = [f"w{int(rng.expovariate(0.002))}" for _ in range(3000)]
    rows += [(9000, " ".join([*long, "snarp"])), (9001, "w3 w5 snarp vunk blorf")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, labels).collect()}
    assert scores[9000] < 0.5 <= scores[9001]
    # The weights of rare words are the same whether they are in memory or joined.
    monkeypatch.setattr(toxicity, "COMMON_IN", 20)
    joined = {r.doc_id: r.score for r in toxicity_scores(docs, labels).collect()}
    assert joined.keys() == scores.keys()
    assert all(abs(joined[i] - scores[i]) < 1e-9 for i in scores)


def test_odd_rows(spark):
    rows, labels = made_corpus()
    odd = [(None, "blorf snarp vunk", "a"), (9001, None, "a"), (9002, "", "a"), (9003, "...", "a"),
           (9004, "w1 " * 60_000 + "blorf gritch " * 3, "a"), (1, rows[1][1], "again")]
    docs = spark.createDataFrame([(*r, "x") for r in rows] + odd,
                                 "doc_id long, text string, toxic_id string")
    labels = spark.createDataFrame(labels + [(None, 1), (1, 0), (9002, None), (9003, 7)],
                                   "doc_id long, toxic int")
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {9001, 9002, 9003} <= set(ids) and 9004 not in ids and ids.count(1) == 2
    nothing = toxicity_scores(docs.limit(5), labels.limit(0)).collect()
    assert [r.score for r in nothing] == [0.0] * 5
    assert toxicity_scores(docs.limit(0), labels).count() == 0

import math
import re
from collections import Counter

import numpy as np

from marketlens.llm.lexical_search import SortedLists, ranked_documents, search_report
from marketlens.llm.tables import corpus_table
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def ranking(docs, items, k=10):
    """Scores of all documents for all items, and the best of them."""
    counts = {d: Counter(words(t)) for d, t in docs}
    filled = sum(bool(c) for c in counts.values())
    total = sum(c.total() for c in counts.values())
    holders = Counter(w for c in counts.values() for w in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            n, score = c.total(), 0
            for word in words(text):
                if c[word]:
                    weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[word] + 1)))
                    length = 25 + 75 * n * filled // total
                    score += weight * (1_000_000_000 * c[word] // (1000 * c[word] + 8 * length))
            if score:
                scores.append((-score, doc))
        found += [(item, i, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_ranking_equals_brute_force(spark):
    root = data_dir("sf0.001")
    docs = corpus_table(spark, root, "documents")
    items = corpus_table(spark, root, "benchmark")
    expected = ranking([tuple(r) for r in docs.select("doc_id", "text").collect()],
                       [tuple(r) for r in items.select("item_id", "text").collect()])
    assert sorted(map(tuple, search_report(spark, root).collect())) == expected


def test_odd_rows(spark):
    texts = [None, "", "...", "Äpfel äpfel Apfel", "the cat", "THE cat", "the dog " * 3000, "the cat", "2024-x é"]
    docs = spark.createDataFrame([(i, t, 0, "w") for i, t in enumerate(texts)] + [(None, "the cat", 0, "w")],
                                 "doc_id long, text string, score int, words string")
    items = [(1, "the the cat"), (2, "Äpfel"), (3, "the the cat"), (4, None), (5, "?"), (6, "x é unknown")]
    found = ranked_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 2)
    assert sorted(map(tuple, found.collect())) == ranking(list(enumerate(texts)), items, 2)
    assert ranked_documents(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert ranked_documents(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def random_lists(rng, n_docs, n_words):
    held = rng.random((n_words, n_docs)) < rng.random((n_words, 1))
    gains = held * rng.integers(1, 30, held.shape)
    word, doc = np.nonzero(gains)
    return gains, SortedLists(doc, word, gains[word, doc], n_words)


def test_lists_give_all_that_can_be_among_the_best():
    rng = np.random.default_rng(5)
    for _ in range(200):
        gains, lists = random_lists(rng, 900, 6)
        wanted, times = np.array([0, 2, 3, 5]), rng.integers(1, 4, 4)
        scores = times @ gains[wanted]
        found, got, _ = lists.best(wanted, times, 5, 1)
        least = max(1, np.sort(scores)[-5])
        assert found.tolist() == np.flatnonzero(scores >= least).tolist()
        assert got.tolist() == scores[found].tolist()


def test_reading_stops_early():
    n = 100_000
    gains = np.concatenate([np.full(10, 1000), np.ones(n - 10, int)])
    lists = SortedLists(np.tile(np.arange(n), 2), np.repeat([0, 1], n), np.tile(gains, 2), 2)
    found, scores, read = lists.best(np.array([0, 1]), np.array([1, 1]), 10, 1)
    assert found.tolist() == list(range(10)) and set(scores) == {2000} and read < 1000

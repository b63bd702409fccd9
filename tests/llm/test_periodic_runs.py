import hashlib
import time
from fractions import Fraction

import numpy as np
import pytest

from marketlens.llm.periodic_runs import find_runs, periodic_runs, run_report
from marketlens.llm.tables import corpus_table
from tests.conftest import data_dir


def every_run(words, least_words=6, least_repeats=4):
    """All runs by trying each period on each place."""
    found = {}
    for q in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least_words, least_repeats * q):
                found.setdefault((start, end - start), q)  # smallest period first
            start = end - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_all_runs_are_found(letters):
    rng = np.random.default_rng(letters)
    for _ in range(1500):
        parts = [np.tile(rng.integers(0, letters, rng.integers(1, 9)), rng.integers(1, 8)) for _ in range(4)]
        words = np.concatenate(parts)
        assert [tuple(r) for r in find_runs(words).tolist()] == every_run(words.tolist())


def test_texts_in_a_row_stay_apart():
    assert find_runs(np.array([7, 7, 7, 7, 7, -1, 7, 7, 7, 7, 7, 7, -1])).tolist() == [[6, 6, 1]]


def test_a_million_equal_words_take_seconds():
    begin = time.monotonic()
    assert find_runs(np.zeros(1_000_000, np.int64)).tolist() == [[0, 1_000_000, 1]]
    assert time.monotonic() - begin < 30


def test_odd_texts(spark):
    texts = [None, "", " \t\n", "a", "a a\ta\na a  a", "x " + "b c " * 4 + "b d", " no break" * 4 + " joined" * 6,
             "é 😀 " * 5, "b c " * 4]
    docs = spark.createDataFrame([(i, t, "old", "kept") for i, t in enumerate(texts)],
                                 "doc_id long, text string, Runs string, result string")
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        assert [tuple(r) for r in rows[i].runs] == every_run(words)
        assert rows[i].collapsed == collapsed(words, every_run(words)) and rows[i].result == "kept"
    assert periodic_runs(docs.limit(0)).count() == 0


def test_report_equals_brute_force(spark):
    docs = corpus_table(spark, data_dir("sf0.01"), "documents").where("n_chars < 2000")
    # Made-up loops, as the corpus has few.
    docs = docs.selectExpr("doc_id", "if(doc_id % 3 = 0, repeat(concat(substr(text, 1, 90), ' '), 5), text) text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    looping = 0
    for row in run_report(docs).collect():
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = every_run(words)
        top = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert row[1:] == (len(runs), *(top or (None,) * 3), top and 1000 * top[1] // top[2],
                           hashlib.sha256(lines.encode()).hexdigest(),
                           hashlib.sha256(collapsed(words, runs).encode()).hexdigest())
        looping += bool(runs)
    assert looping > 100

import random
import re
from collections import Counter

import numpy as np
import pytest

from marketlens.llm import near_duplicates
from marketlens.llm.graph import components
from marketlens.llm.near_duplicates import (dart_signatures, duplicate_classes,
                                            without_near_duplicates)
from marketlens.llm.words import shingle_hashes, word_hashes


def shingles(text):
    words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (text or "").lower())
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)) if words)


def brute_force(texts, least=0.8):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(texts)):
        for j in range(i):
            union = (sets[i] | sets[j]).total()
            if (not union) or (sets[i] & sets[j]).total() >= least * union:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in range(len(texts))}


def edited(rng, words, share):
    return [f"new{rng.random()}" if rng.random() < share else w for w in words]


def made_texts():
    rng = random.Random(5)
    texts = [None, "", "...", "two words", "Two, words!", "é ü", "word " * 3000, "word " * 2900, "word " * 900]
    for family in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([30, 120, 900]))]
        texts += [" ".join(base), " ".join(base).upper()]
        texts += [" ".join(edited(rng, base, rng.choice([0.005, 0.02, 0.1, 0.3])))
                  for _ in range(rng.choice([1, 6, 25]))]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("pairs_per_document, members", [(0, 512), (0, 3), (99, 5)])
def test_classes_equal_brute_force(spark, monkeypatch, pairs_per_document, members):
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_DOCUMENT", pairs_per_document)
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", members)
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, node long, content string")
    expected = brute_force(texts)
    assert {r.doc_id: r.class_id for r in duplicate_classes(docs).collect()} == expected
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_blocks_are_bounded_by_shingles_and_crowded_buckets_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 900)
    for crowded_part in (1e-9, 1.0):
        monkeypatch.setattr(near_duplicates, "CROWDED_PART", crowded_part)
        texts = made_texts()
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = {r.doc_id: r.class_id for r in duplicate_classes(docs).collect()}
        assert got == brute_force(texts)


def test_map_of_ids_keeps_every_wanted_row_and_few_others(spark):
    rows = spark.range(-5000, 5000).withColumnRenamed("id", "doc_id")
    wanted = rows.where("doc_id % 7 = 0").withColumnRenamed("doc_id", "node")
    got = {r.doc_id for r in near_duplicates._perhaps_among(rows, wanted).collect()}
    expected = {i for i in range(-5000, 5000) if i % 7 == 0}
    assert expected <= got and len(got) < len(expected) + 10
    assert near_duplicates._perhaps_among(rows, wanted.limit(0)).count() == 0


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "other"), (2, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.class_id) for r in duplicate_classes(docs).collect()), key=str)
    assert got == [(1, 1), (1, 1), (2, 2), (None, 1), (None, None)]
    assert duplicate_classes(docs.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 2**63, 300).astype(np.uint64)
    weights = rng.uniform(0.2, 4, (2, 300)) * (rng.random((2, 300)) < 0.8)
    exact = weights.min(0).sum() / weights.max(0).sum()
    owner, element = np.nonzero(weights)
    got = dart_signatures(ids[element], weights[owner, element], owner, 2, 4000)
    assert (got[0] == got[1]).mean() == pytest.approx(exact, abs=0.04)


def test_word_hashes_do_not_depend_on_neighbours():
    texts = ["Ab cd,ef", "", "x" * 3_000_000 + " cd", "ef", "é-AB"]
    words, firsts = word_hashes(texts)
    assert np.diff(firsts).tolist() == [3, 0, 2, 1, 2]
    assert words[0] == words[7] and words[1] == words[4] and words[2] == words[5]
    assert len(set(words.tolist())) == 5
    assert shingle_hashes(words, firsts)[1].tolist() == [0, 2, 3, 4]


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(200) if i % 50 != 49] + [(7, 7)]
    random.Random(2).shuffle(chain)
    got = components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {i: i // 50 * 50 for i in range(201) if i != 200}

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm.packing import (pack_pieces, packed_documents, plan_sequences, read_tokenizer,
                                    solve_counts, token_pieces)
from marketlens.llm.tables import corpus_table
from tests.conftest import data_dir

TEXTS = [None, "", " ", "One, two;\tthree's  a crowd!\r\nÉté naïve 2024 😀", "word " * 9000,
         "x" * 3000, "a\u001cb ...,, don't Ó İSTANBUL ΣΑΣ", "<|endoftext|> end"] * 2


def check_sequences(rows, window):
    """Pieces fill their sequences without gap or overlap; returns the padded share."""
    used = defaultdict(list)
    for r in rows:
        used[r.sequence_id].append((r.offset, r.length))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= window
    return 1 - sum(r.length for r in rows) / (window * len(used))


def test_ids_round_trip(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, ids string")
    definition = read_tokenizer()
    plain = Tokenizer.from_str(definition)
    rows = pack_pieces(token_pieces(docs, definition, 64), 64).collect()
    check_sequences(rows, 64)
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(got[r.doc_id]) and r.length == len(r.ids) // 4
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for i, t in enumerate(TEXTS):
        assert got[i] == plain.encode(t or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    window = 256
    histogram = np.bincount(np.clip(rng.lognormal(3.5, 1, 5000).astype(int), 1, window),
                            minlength=window + 1)
    histogram[1] += 3000 * (seed == 1)
    plan, sequences = plan_sequences(histogram)
    for length, rows in plan.groupby("length"):
        assert rows["first"].tolist() == [0, *np.cumsum(rows["count"])[:-1]]
        assert rows["count"].sum() == histogram[length]
    assert sequences <= 1.02 * (histogram * np.arange(window + 1)).sum() / window + 1


def test_least_squares_finds_an_exact_mix():
    histogram = np.zeros(11)
    histogram[[3, 7, 2, 5]] = 40, 30, 5, 10
    uses = solve_counts(np.array([[3, 7, 0], [2, 3, 5]]), histogram, 200)
    assert uses == pytest.approx([31, 8], abs=1e-6)  # the zero of the gradient


def test_documents_are_packed_with_little_padding(spark):
    root = data_dir("sf0.01")
    rows = packed_documents(spark, root).collect()
    assert check_sequences(rows, 4096) < 0.01
    docs = {r.doc_id: r.text for r in corpus_table(spark, root, "documents").limit(20).collect()}
    plain = Tokenizer.from_str(read_tokenizer())
    for r in rows:
        if r.doc_id in docs:
            ids = plain.encode(docs[r.doc_id] or "", add_special_tokens=False).ids + [2]
            part = np.array(ids[r.start:r.start + r.length], "<u4")
            assert (r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(part.tobytes()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_pieces(token_pieces(docs, read_tokenizer())).count() == 0

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm.encoding import SpacedEncoder, WordEncoder, read_tokenizer
from marketlens.llm.tables import corpus_table
from marketlens.llm.token_files import read_token_files, token_file_report, write_token_files
from tests.conftest import data_dir

BYTE_LEVEL = "byte_bpe_50k.json"
TEXTS = [None, "", " ", "\n", "  two  blanks ", "One, two;\tthree's  a\r\n\r\ncrowd!", "no.\nBreak \n \nÉté 😀",
         "<|endoftext|> as text", "a  b　\n c\x1c d\0 e", "long " * 30_000, "x" * 3000]


def plain_ids(tokenizer, text, end=0):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


@pytest.mark.parametrize("kind, name", [(SpacedEncoder, BYTE_LEVEL), (WordEncoder, "word_bpe_49k.json")])
def test_remembered_words_give_the_tokenizer_s_ids(kind, name):
    encoder = kind(read_tokenizer(name=name), remembered=40)
    rng = np.random.default_rng(3)
    parts = [" ", "\n", "\t", "\r\n", " ", " ", "\x1c", "\0", "a", "b1", "'s", ".", "é", "😀",
             "Word", "word", ",", "İ", "क़", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(4000)]
    for i in range(0, len(texts), 20):
        for text, ids in zip(texts[i:i + 20], encoder.encode(texts[i:i + 20])):
            assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(
                text, add_special_tokens=False).ids, repr(text)


def test_words_of_letters_go_straight_to_the_model(monkeypatch):
    encoder = SpacedEncoder(read_tokenizer(name=BYTE_LEVEL))
    handed, cut = [], encoder._cut
    monkeypatch.setattr(encoder, "_cut", lambda words: cut(handed.extend(words) or words))
    text = "Some words, " + " ".join(f"x{chr(i)}y" for i in range(192, 256)) + " ªµº end. b2"
    ids, = encoder.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(
        text, add_special_tokens=False).ids
    assert not {"words", "xéy", "ªµº", "end"} & set(handed) and "b2" in handed


def test_added_tokens_of_letters_are_found_inside_words():
    added = Tokenizer.from_str(read_tokenizer(name=BYTE_LEVEL))
    added.add_tokens(["ord"])
    encoder, text = SpacedEncoder(added.to_str()), "a word in order"
    ids, = encoder.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == added.encode(text, add_special_tokens=False).ids


def test_ids_come_back_in_the_order_of_documents(spark, tmp_path):
    rows = [(7 * i % 11 + 100, t, "other", 1) for i, t in enumerate(TEXTS)] + [(None, "no id", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, start int")
    path = str(tmp_path / "ids")
    write_token_files(docs.repartition(3), path, read_tokenizer(name=BYTE_LEVEL))
    plain, at = Tokenizer.from_str(read_tokenizer(name=BYTE_LEVEL)), 0
    got = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = plain_ids(plain, text)
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids) == (at, len(ids), ids)
        at += len(ids)
    some = read_token_files(spark, path, [103, 105]).collect()
    assert {r.doc_id: r.start for r in some} == {i: got[i].start for i in (103, 105)}


def test_rows_that_share_an_id_all_stay(spark, tmp_path):
    docs = spark.createDataFrame([(5, "same"), (5, "same"), (5, "other one"), (4, "x")],
                                 "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "ids"), read_tokenizer(name=BYTE_LEVEL))
    rows = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [4, 5, 5, 5]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()


def test_files_have_row_indexes_and_bloom_filters(spark, tmp_path):
    path = str(tmp_path / "ids")
    docs = spark.range(5000).selectExpr("id * 3 as doc_id", "'word' as text").coalesce(1)
    write_token_files(docs, path, read_tokenizer(name=BYTE_LEVEL))
    jvm = spark._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    kinds, groups = set(), 0
    for file in (tmp_path / "ids").glob("*.orc"):
        reader = jvm.org.apache.orc.OrcFile.createReader(
            jvm.org.apache.hadoop.fs.Path(str(file)), jvm.org.apache.orc.OrcFile.readerOptions(conf))
        groups += reader.getNumberOfRows() / reader.getRowIndexStride()
        rows = reader.rows()
        for stripe in reader.getStripes():
            kinds |= {s.getKind().toString() for s in rows.readStripeFooter(stripe).getStreamsList()}
    assert groups >= 5 and "ROW_INDEX" in kinds and "BLOOM_FILTER_UTF8" in kinds
    plan = read_token_files(spark, path, [6])._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,6)" in plan.split("PushedFilters", 1)[1]


def test_report_covers_all_documents(spark):
    root = data_dir("sf0.01")
    plain, at = Tokenizer.from_str(read_tokenizer(name=BYTE_LEVEL)), 0
    rows = {r.doc_id: r for r in token_file_report(spark, root).collect()}
    docs = corpus_table(spark, root, "documents").orderBy("doc_id").collect()
    assert len(rows) == len(docs)
    for doc in docs[:150]:
        ids = np.array(plain_ids(plain, doc.text), "<u4")
        assert rows[doc.doc_id][1:] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "ids"), read_tokenizer(name=BYTE_LEVEL))
    assert read_token_files(spark, str(tmp_path / "ids")).count() == 0

import corpus_pipeline
from marketlens.llm.packing import read_tokenizer, token_pieces
from marketlens.llm.tables import corpus_table, stored
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_take_effect(spark):
    root = data_dir("sf0.001")
    docs = corpus_table(spark, root, "documents")
    columns, left = docs.columns, docs.count()
    benchmark = corpus_table(spark, root, "benchmark").first().text
    # Made-up additions: a copy, a benchmark passage and a credential that was never valid.
    added = [(900_001, "one two three four five six seven", "en", "x", 33),
             (900_002, "One two three four five six seven!", "en", "x", 34),
             (900_003, f"before {benchmark} after", "en", "x", 1),
             (900_004, "my token = 'abcdefabcdefabcdef' is here", "en", "x", 39),
             (900_005, None, None, None, None)]
    docs = docs.unionByName(spark.createDataFrame(added, docs.schema))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name)
        assert docs.columns == columns
    rows = {r.doc_id: r for r in docs.collect()}
    assert left * 0.5 < len(rows) < left + 5
    assert 900_001 in rows and 900_002 not in rows and 900_003 not in rows
    assert rows[900_004].text == "my [secret]' is here" and rows[900_004].n_chars == 20
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.count() == token_pieces(docs, read_tokenizer()).count()

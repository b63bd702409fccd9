import random

from marketlens.llm.decontamination import (ItemIndex, benchmark_leaks, edit_distance_within,
                                            without_benchmark)


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item):
        before, row = row, [i + 1]
        for j, y in enumerate(text):
            row.append(min(before[j] + (x != y), before[j + 1] + 1, row[j] + 1))
    return min(row)


def test_distance_equals_dynamic_programming():
    rng = random.Random(3)
    for _ in range(400):
        item = [rng.randrange(5) for _ in range(rng.randint(1, 80))]
        text = [rng.randrange(5) for _ in range(rng.randint(0, 90))]
        assert edit_distance_within(item, text) == plain_distance(item, text)


def edit(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        i = rng.randrange(len(words))
        kind = rng.randrange(3)
        if kind == 0:
            words[i] = "changed"
        elif kind == 1 and len(words) > 1:
            del words[i]
        else:
            words.insert(i, "added")
    return words


def recall(share):
    """Part of the edited items that are found, by share of edited words."""
    rng = random.Random(7)
    items = [[f"w{rng.randrange(400)}" for _ in range(rng.randint(15, 59))] for _ in range(300)]
    noise = [[f"w{rng.randrange(400)}" for _ in range(rng.randint(0, 300))] for _ in items]
    texts = [" ".join(n + edit(rng, i, int(share * len(i))) + n[::-1]) for n, i in zip(noise, items)]
    found = ItemIndex.build(list(range(300)), [" ".join(i) for i in items]).leaks(texts, 0.8)
    assert all(text == item for text, item, _, _ in found)
    return len(found) / len(items)


def test_recall():
    assert recall(0) == 1
    assert recall(0.1) == 1
    assert recall(0.2) == 1


def test_recall_at_the_limit_for_every_length():
    rng = random.Random(8)
    for size in [*range(5, 31), 40, 59, 200]:
        items = [[f"w{rng.randrange(400)}" for _ in range(size)] for _ in range(40)]
        noise = [f"w{rng.randrange(400)}" for _ in range(50)]
        texts = [" ".join(noise + edit(rng, i, size // 5) + noise) for i in items]
        found = ItemIndex.build(list(range(40)), [" ".join(i) for i in items]).leaks(texts, 0.8)
        assert {(i, i) for i in range(40)} <= {x[:2] for x in found}


def test_odd_rows(spark):
    item = "One two three four five, six seven eight nine ten eleven twelve thirteen fourteen"
    benchmark = spark.createDataFrame(
        [(1, item, "x"), (1, item, "x"), (2, None, ""), (3, "", ""), (4, "the", ""),
         (None, "short items match word for word", "")], "item_id long, text string, doc_id string")
    docs = spark.createDataFrame(
        [(1, "intro " + item.upper() + "!", 1), (2, None, 1), (3, "", 1), (4, "the one two", 1),
         (5, "so short items match word for word.", 1), (None, item, 1),
         (6, "x " * 50_000 + item.replace("six", "6"), 1), (7, "short items match word by word", 1)],
        "doc_id long, text string, leaked_id long")
    got = {(r.doc_id, r.item_id, r.word, r.distance) for r in benchmark_leaks(docs, benchmark).collect()}
    assert {x[:2] for x in got} == {(1, 1), (5, None), (None, 1), (6, 1), (7, None), (4, 4)}
    assert {x[0]: x[3] for x in got} == {1: 0, 5: 0, None: 0, 6: 1, 7: 1, 4: 0}
    assert all(abs(x[2] - {1: 1, 5: 1, None: 0, 6: 50_000, 7: 0, 4: 0}[x[0]]) <= 2 for x in got)
    clean = without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {2, 3, 4, None}
    assert {r.doc_id for r in without_benchmark(docs, benchmark, least_words=1).collect()} == {2, 3, None}
    assert benchmark_leaks(docs.limit(0), benchmark).count() == 0
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_many_items_with_one_text(spark):
    text = "these seven words are in every item"
    benchmark = spark.range(45_000).selectExpr("id as item_id", f"'{text}' as text")
    docs = spark.createDataFrame([(1, f"so {text} too"), (2, "nothing")], "doc_id long, text string")
    leaks = benchmark_leaks(docs, benchmark)
    assert leaks.select("item_id").distinct().count() == leaks.where("doc_id = 1").count() == 45_000

"""The best documents for each query by the words they share, from sorted lists.

Each word of the queries has a list of the documents that hold it, the greatest gain first.
A query reads the lists of its words from the top. What was read bounds a document's score
from below, and the next gain of each list bounds what may still come. Documents that
cannot reach the best ones drop out, and reading goes on until the scores of all that are
left are final.

The lists are built and read for one block of documents at a time. Each task carries the
best documents so far from block to block, as a mark that others must reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import corpus_table, prepare_workers, stored
from marketlens.llm.words import coded_word_hashes

#: Queries searched in one pass over the documents.
QUERIES_AT_ONCE = 20_000
#: List entries held by a task at a time, and those first read of each list.
ENTRIES_PER_BLOCK, FIRST_READ = 4_000_000, 256
LENGTH_SHARE = 75  # per cent of a word's weight that depends on the text's length


def terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and per text the index of its first.

    A word is a longest run of ASCII letters and digits and characters outside ASCII.
    Only ASCII letters are lower-cased.
    """
    return coded_word_hashes([(t or "").encode().lower() for t in texts])


class SortedLists:
    """For each word the documents of a block that hold it, by falling gain."""

    def __init__(self, docs: np.ndarray, words: np.ndarray, gains: np.ndarray, n_words: int) -> None:
        order = np.lexsort((-gains, words))
        self.docs, self.gains = docs[order], gains[order]
        self.begins = np.searchsorted(words[order], np.arange(n_words + 1))
        self.size = int(docs.max(initial=-1)) + 1

    def best(self, words: np.ndarray, times: np.ndarray, k: int,
             least: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Documents that are among the ``k`` best, or tie with them, and their scores.

        ``words`` count ``times`` each. Only scores of at least ``least`` (1 or more)
        matter. The third result is the number of list entries read.
        """
        at, ends = self.begins[words], self.begins[words + 1]
        score = np.zeros(self.size, np.int64)
        read_docs, read_lists = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        following = np.where(at < ends, self.gains[np.minimum(at, len(self.gains) - 1)], 0) * times
        lists, step = np.flatnonzero(at < ends), FIRST_READ
        while len(lists):
            stops = np.minimum(at[lists] + step, ends[lists])
            parts = [slice(a, b) for a, b in zip(at[lists], stops)]
            docs = np.concatenate([self.docs[p] for p in parts])
            owner = np.repeat(lists, stops - at[lists])
            np.add.at(score, docs, np.concatenate([self.gains[p] for p in parts]) * times[owner])
            read_docs.append(docs)
            read_lists.append(owner)
            at[lists] = stops
            more = lists[stops < ends[lists]]
            following[lists] = 0
            following[more] = self.gains[at[more]] * times[more]
            # The most that each document can reach: what it has and what its lists still hold.
            seen_docs, seen_lists = np.concatenate(read_docs), np.concatenate(read_lists)
            most = score + following.sum()
            np.subtract.at(most, seen_docs, following[seen_lists])
            if self.size > k:
                least = max(least, int(np.partition(score, self.size - k)[self.size - k]))
            if following.sum() < least:  # no document that is still unread can qualify
                left = most >= least
                if np.array_equal(most[left], score[left]):
                    break
                # Only lists in which one of those left has not been met matter now.
                met = np.bincount(seen_lists[left[seen_docs]], minlength=len(words))
                more = more[met[more] < left.sum()]
            lists, step = more, 4 * step
        found = np.flatnonzero(score >= least)
        return found, score[found], sum(map(len, read_docs))


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of words, and which of ``vocabulary`` it holds how often."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, firsts = terms(batch["text"].tolist())
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[place] == hashes
            owner = np.repeat(np.arange(len(batch)), np.diff(firsts))
            pairs, times = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(1, len(batch)) * len(vocabulary))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n": np.diff(firsts),
                "words": np.split((pairs % len(vocabulary)).astype(np.int32), cuts),
                "times": np.split(times.astype(np.int32), cuts)})

    return (docs.where("doc_id is not null").select("doc_id", "text")
            .mapInPandas(count, "doc_id long, n long, words array<int>, times array<int>"))


def _search(docs: DataFrame, texts: list[str], k: int) -> DataFrame:
    """``query`` (index in ``texts``), ``doc_id`` and ``score`` of the best documents of each task."""
    hashes, firsts = terms(texts)
    vocabulary = np.unique(hashes)
    queries = [np.unique(np.searchsorted(vocabulary, hashes[a:b]), return_counts=True)
               for a, b in zip(firsts, firsts[1:])]
    if not len(vocabulary):  # nothing to look for
        return docs.sparkSession.createDataFrame([], "query int, doc_id long, score long")
    postings = stored(_postings(docs, vocabulary), "postings")
    filled, total = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for word, n in postings.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holders[word] = n  # at most as many rows as the queries have words
    weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holders.tolist()])

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

        def read(block: pd.DataFrame) -> None:
            sizes = block["words"].map(len).to_numpy()
            if not sizes.sum():
                return
            ids, owner = block["doc_id"].to_numpy(), np.repeat(np.arange(len(block)), sizes)
            words = np.concatenate(block["words"].tolist()).astype(np.int64)
            times = np.concatenate(block["times"].tolist()).astype(np.int64)
            n = block["n"].to_numpy()
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * n * filled // total
            gains = weight[words] * (1_000_000_000 * times // (1000 * times + 8 * length[owner]))
            lists = SortedLists(owner[gains > 0], words[gains > 0], gains[gains > 0], len(vocabulary))
            if not lists.size:
                return
            for i, (wanted, repeats) in enumerate(queries):
                known, scores = best[i]
                found, more, _ = lists.best(wanted, repeats, k, int(scores[k - 1]) if len(known) >= k else 1)
                known, scores = np.append(known, ids[found]), np.append(scores, more)
                top = np.lexsort((known, -scores))[:k]
                best[i] = known[top], scores[top]

        waiting, entries = [], 0
        for batch in batches:
            waiting.append(batch)
            entries += sum(map(len, batch["words"]))
            if entries >= ENTRIES_PER_BLOCK:
                read(pd.concat(waiting, ignore_index=True))
                waiting, entries = [], 0
        if waiting:
            read(pd.concat(waiting, ignore_index=True))
        for i, (ids, scores) in enumerate(best):
            if len(ids):
                yield pd.DataFrame({"query": i, "doc_id": ids, "score": scores})

    return postings.mapInPandas(search, "query int, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score for each item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored, and so are documents without an id. Null texts have no words. Of
    items that share an id, the first text in code-point order counts. A word adds more to a
    score the fewer documents hold it, the more often the document repeats it and the
    shorter the document is. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``;
    equal scores are ranked by ``doc_id``. Items that share no word with a document have no
    row.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    items = items.where("text is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    passes = 1 + items.count() // QUERIES_AT_ONCE
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, query int"
    found = []
    for i in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect()
        query_of = {text: n for n, text in enumerate(dict.fromkeys(r.text for r in rows))}
        owners = spark.createDataFrame([(r.item_id, query_of[r.text]) for r in rows], schema)
        found.append(_search(docs, list(query_of), k).join(owners, "query"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", rank)
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def search_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The best documents for each benchmark item."""
    return ranked_documents(corpus_table(spark, root, "documents"),
                            corpus_table(spark, root, "benchmark"), k)

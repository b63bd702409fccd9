"""Benchmark passages in documents, found although some words were changed.

An item of which at most k words were changed, lost or added, and which is cut into
k + 1 pieces, has at least one piece that is unchanged. So every piece of every item is
looked up at every word of the documents, by a hash of its words, and no leak within the
limit is missed, whatever its length. Each candidate is then verified: first by how many
of the item's words stand near it, then by the exact edit distance between the item and
the text around it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import corpus_table, prepare_workers, unused
from marketlens.llm.words import mixed, word_hashes

SIMILARITY = 0.8
#: Shorter items can't be told from common phrases: they are only found word for word, and
#: don't make a document leave the corpus unless asked for.
LEAST_WORDS = 5
#: Distinct item texts held by a task at a time; larger benchmarks take several passes.
ITEMS_PER_PASS = 20_000
LEAK_SCHEMA = "doc_id long, item_id long, word long, distance int, item_words int"


def run_hashes(words: np.ndarray, last: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size`` words from every word on, and which lie within one text."""
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.full(len(words), size, np.uint64)
    for i in range(size):
        total = mixed(total) + padded[i:i + len(words)]
    return mixed(total), np.arange(len(words)) + size <= last


def allowed_edits(size: int, similarity: float) -> int:
    """How many words of an item of ``size`` words may differ."""
    return int((1 - similarity) * size + 1e-9) if size >= LEAST_WORDS else 0


def edit_distance_within(item: list[int], text: list[int]) -> int:
    """The least edit distance, in words, between ``item`` and any stretch of ``text``.

    Bit-parallel dynamic programming: one big-integer step for each word of the text.
    """
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    where: dict[int, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    plus, minus, score = full, 0, len(item)
    best = score
    for word in text:
        equal = where.get(word, 0)
        down = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up = minus | (full & ~(across | plus))
        low = plus & across
        score += bool(up & top) - bool(low & top)
        best = min(best, score)
        up, low = up << 1, low << 1
        plus = full & (low | ~(down | up))
        minus = up & down & full
    return best


@dataclass
class ItemIndex:
    """Benchmark items with the hashes of their pieces, by the pieces' number of words."""

    ids: list
    words: list[list[int]]
    tables: list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, ids: list, texts: list[str],
              similarity: float = SIMILARITY) -> ItemIndex:
        """An index that finds all leaks of at least ``similarity``."""
        words, firsts = word_hashes(texts)
        pieces: dict[int, list[tuple[int, int]]] = {}
        for item, size in enumerate(np.diff(firsts).tolist()):
            n = min(size, allowed_edits(size, similarity) + 1)
            cuts = [size * i // n for i in range(n + 1)] if size else []
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(end - start, []).append((item, start))
        tables = []
        for size, found in sorted(pieces.items()):
            owner, offset = np.array(found).T
            codes = run_hashes(words, np.full(len(words), len(words)), size)[0][firsts[owner] + offset]
            order = np.argsort(codes, kind="stable")
            present = np.zeros(1 << 20, bool)
            present[codes & np.uint64(0xFFFFF)] = True
            tables.append((size, codes[order], owner[order], offset[order], present))
        return cls(ids, [words[a:b].tolist() for a, b in zip(firsts[:-1], firsts[1:])], tables)

    def candidates(self, words: np.ndarray, last: np.ndarray):
        """Word positions at which a piece of an item stands, with the item and the piece's place."""
        for size, codes, owner, offset, present in self.tables:
            found, valid = run_hashes(words, last, size)
            at = np.flatnonzero(present[found & np.uint64(0xFFFFF)] & valid)
            low = np.searchsorted(codes, found[at], "left")
            count = np.searchsorted(codes, found[at], "right") - low
            at = np.repeat(at, count)
            row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(at))
            yield at, owner[row], offset[row]

    def likely(self, hits: np.ndarray, words: np.ndarray, similarity: float) -> np.ndarray:
        """The ``hits`` (text, item, start) with enough of the item's words around the start."""
        kept = [hits[:0]]
        hits = hits[np.argsort(hits[:, 1], kind="stable")]
        for part in np.split(hits, np.flatnonzero(np.diff(hits[:, 1])) + 1) if len(hits) else []:
            item = self.words[part[0, 1]]
            slack = allowed_edits(len(item), similarity)
            own, times = np.unique(np.array(item, np.uint64), return_counts=True)
            for at in range(0, len(part), 4096):
                some = part[at:at + 4096]
                span = some[:, 2:] + np.arange(-slack, len(item) + 2 * slack)
                near = words.take(span, mode="clip")
                place = np.minimum(np.searchsorted(own, near), len(own) - 1)
                row, column = np.nonzero(own[place] == near)
                seen = np.zeros((len(some), len(own)), bool)
                seen[row, place[row, column]] = True
                kept.append(some[seen @ times >= len(item) - slack])
        return np.concatenate(kept)

    def leaks(self, texts: list[str], similarity: float) -> list[tuple[int, int, int, int]]:
        """Text, item, first word and distance of the closest match of each item in each text.

        ``similarity`` must not be below the one that the index was built for.
        """
        words, firsts = word_hashes(texts)
        text_of = np.repeat(np.arange(len(texts)), np.diff(firsts))
        hits = [np.zeros((0, 3), np.int64)] + [
            np.stack([text_of[at], item, at - offset], 1) for at, item, offset in
            self.candidates(words, firsts[1:][text_of])]
        hits = self.likely(np.unique(np.concatenate(hits), axis=0), words, similarity)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        done: dict[tuple[int, int], int] = {}
        for text, item, start in np.unique(hits, axis=0).tolist():
            wanted = self.words[item]
            # The stretch compared around a start also covers starts a few words on.
            slack = allowed_edits(len(wanted), similarity)
            if (start - done.get((text, item), -1 << 60) <= slack
                    or best.get((text, item), (1, 0))[0] == 0):
                continue
            done[text, item] = start
            low, high = int(firsts[text]), int(firsts[text + 1])
            around = words[max(low, start - slack):min(high, start + len(wanted) + 2 * slack)]
            distance = edit_distance_within(wanted, around.tolist())
            if distance <= slack:
                best[text, item] = min(best.get((text, item), (distance, start)), (distance, start))
        return [(text, item, max(0, start - int(firsts[text])), distance)
                for (text, item), (distance, start) in best.items()]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame,
                    similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items that documents contain, in whole or nearly so.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored. An item leaks into a document if some stretch of the whole
    text is within an edit distance of ``1 - similarity`` of the item's words; case and
    punctuation don't count. Returns per document and item the closest match: its first
    word (roughly, where words were inserted or lost) and its distance in words. Null and
    empty texts match nothing. Items of fewer than five words, as ``item_words`` tells, are
    only found word for word; callers decide whether they count.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    # Items with the same text are searched for once.
    items = (benchmark.select("item_id", "text").where("text is not null").distinct()
             .groupBy("text").agg(F.collect_list(F.struct("item_id")).alias("ids")))
    passes = 1 + items.count() // ITEMS_PER_PASS
    found = None
    for i in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).collect()
        index = spark.sparkContext.broadcast(ItemIndex.build(
            [[x.item_id for x in r.ids] for r in rows], [r.text for r in rows], similarity))

        def run(batches, index=index):
            for batch in batches:
                ids = batch["doc_id"].astype("Int64")
                items = index.value
                rows = [(ids.iloc[text], item_id, word, distance, len(items.words[item]))
                        for text, item, word, distance in
                        items.leaks([t or "" for t in batch["text"]], similarity)
                        for item_id in items.ids[item]]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "word", "distance",
                                                  "item_words"]).astype(
                    {"doc_id": "Int64", "item_id": "Int64"})

        leaks = docs.select("doc_id", "text").mapInPandas(run, LEAK_SCHEMA)
        found = leaks if found is None else found.union(leaks)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                      least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item of at least ``least_words`` words."""
    leaked = unused(docs, "leaked_id")
    ids = (benchmark_leaks(docs, benchmark, similarity).where(F.col("item_words") >= least_words)
           .select(F.col("doc_id").alias(leaked)))
    return docs.join(ids.distinct(), docs["doc_id"] == F.col(leaked), "left_anti")


def leak_report(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items in the corpus: one row per document and item."""
    return benchmark_leaks(corpus_table(spark, root, "documents"),
                           corpus_table(spark, root, "benchmark"))

"""Toxicity by the nearest labelled examples.

Terms that toxic examples use far more often than others, in many contexts, span the
space; documents and examples are TF-IDF vectors in it, divided by the norm over all words
of the text, so that one chance term in a long text weighs little. The most similar examples by
cosine are found exactly: the inverted index is cut into blocks of examples, the
largest weight of each term in each block bounds what the block can score, and blocks
are read best first until none left can hold a nearer example. The examples vote with
their similarity as weight; those with the largest votes are the evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.labelled import held_out, training_labels
from marketlens.llm.tables import corpus_table, prepare_workers, stored, unused
from marketlens.llm.words import mixed, word_hashes

#: At most so many examples of each label are learnt from, chosen by a hash of their id.
TOXIC_EXAMPLES, OTHER_EXAMPLES = 5_000, 20_000
#: At most so many terms; each is so many times likelier in toxic examples than in others,
#: and its log-odds are so many standard errors above zero.
TERMS, LEAST_ODDS, LEAST_Z = 4_096, 20.0, 3.0
NEIGHBOURS = 15
BLOCK = 64
#: Votes of the average labelled document that every score starts from. Of several values,
#: this one errs least on training labels, each scored by the other examples.
PRIOR_VOTES = 0.1
#: Words in at least one of so many documents have their weights in memory; those of rarer
#: words, which may be any number, are joined.
COMMON_IN = 10_000
VECTOR_SCHEMA = ("doc_id long, terms array<int>, counts array<int>, rest double, "
                 "rare array<struct<word: bigint, count: int>>")
SCORE_SCHEMA = ("doc_id long, score double, "
                "evidence array<struct<doc_id: bigint, similarity: double, toxic: int>>")


def word_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of every distinct word of each text, sorted by text and hash."""
    words, firsts = word_hashes(texts)
    distinct, place = np.unique(words, return_inverse=True)
    size = max(1, len(distinct))
    text = np.repeat(np.arange(len(texts)), np.diff(firsts))
    keys, counts = np.unique(text * size + place, return_counts=True)
    return keys // size, distinct[keys % size], counts


def places(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where each word stands in the sorted hashes ``known``; -1 if it doesn't."""
    if not len(known):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at, -1)


def document_counts(docs: DataFrame) -> DataFrame:
    """Every ``word`` (its hash) of all texts, with the number of ``documents`` it is in."""
    def run(batches):
        for batch in batches:
            _, words, _ = word_counts([t or "" for t in batch["text"]])
            words, documents = np.unique(words, return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "documents": documents})

    return (docs.select("text").mapInPandas(run, "word long, documents long")
            .groupBy("word").agg(F.sum("documents").alias("documents")))


def vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Counts of ``terms`` (sorted word hashes) in every document's whole text.

    ``rest`` is the sum of the squared TF-IDF weights of all its other words.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    total = docs.count()
    used = stored(document_counts(docs), "words")
    is_common = F.col("documents") * COMMON_IN >= total
    table = used.where(is_common).toArrow()
    words = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    idf = np.log((1 + total) / (1 + table["documents"].to_numpy())) + 1
    common = spark.sparkContext.broadcast((words[order], idf[order]))

    def run(batches):
        known, idf = common.value
        for batch in batches:
            text, words, counts = word_counts([t or "" for t in batch["text"]])
            term, at = places(terms, words), places(known, words)
            weighed = (term < 0) & (at >= 0)
            squares = ((1 + np.log(counts[weighed])) * idf[at[weighed]])**2
            hit, rare = np.flatnonzero(term >= 0), np.flatnonzero((term < 0) & (at < 0))
            ends = np.arange(1, len(batch))
            hits = np.split(hit, np.searchsorted(text[hit], ends))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "terms": [term[i].astype(np.int32) for i in hits],
                "counts": [counts[i].astype(np.int32) for i in hits],
                "rest": np.bincount(text[weighed], squares, len(batch)),
                "rare": [[{"word": w, "count": c} for w, c in
                          zip(words[i].view(np.int64).tolist(), counts[i].tolist())]
                         for i in np.split(rare, np.searchsorted(text[rare], ends))]})

    found = stored(docs.select("doc_id", "text").mapInPandas(run, VECTOR_SCHEMA)
                   .withColumn("row", F.monotonically_increasing_id()), "vectors")
    if total <= COMMON_IN:  # every word is common
        return found.drop("row", "rare")
    weight = (1 + F.log("count")) * (F.log((1 + F.lit(total)) / (1 + F.col("documents"))) + 1)
    more = (found.select("row", F.inline("rare")).join(used.where(~is_common), "word")
            .groupBy("row").agg(F.sum(weight * weight).alias("more")))
    return stored(found.drop("rare").join(more, "row", "left").select(
        "doc_id", "terms", "counts", (F.col("rest") + F.coalesce("more", F.lit(0.0))).alias("rest")),
        "vectors")


def telling_terms(examples: DataFrame) -> np.ndarray:
    """Hashes of the words that toxic ``examples`` use more often, at most TERMS of them.

    Uses are counted by distinct preceding words, so that copies of one text, which
    repeat its words in the same places, don't make all of them telling.
    """
    def run(batches):
        for batch in batches:
            words, firsts = word_hashes([t or "" for t in batch["text"]])
            label = np.repeat(batch["label"].to_numpy(), np.diff(firsts))
            before = mixed(np.concatenate([[np.uint64(0)], words[:-1]])) >> np.uint64(40)
            yield pd.DataFrame({"word": words.view(np.int64), "before": before.astype(np.int32),
                                "label": label}).drop_duplicates()

    uses = examples.select("text", "label").mapInPandas(run, "word long, before int, label int")
    counts = uses.distinct().groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    counts = stored(counts.where("toxic + other > 2"), "terms")
    toxic, other = counts.agg(F.sum("toxic"), F.sum("other")).first()
    if not toxic or not other:
        return np.zeros(0, np.uint64)
    a, b = F.col("toxic") + 0.5, F.col("other") + 0.5
    odds = F.log(a / b) - float(np.log((toxic + 1) / (other + 1)))
    z = odds / F.sqrt(1 / a + 1 / b)
    best = (counts.withColumn("z", z).where((odds >= float(np.log(LEAST_ODDS))) & (z >= LEAST_Z))
            .orderBy(F.desc("z"), "word").limit(TERMS).select("word").collect())
    return np.sort(np.array([r.word for r in best], np.int64).view(np.uint64))


@dataclass
class ExampleIndex:
    """Labelled TF-IDF vectors as postings by term, in blocks of examples."""

    ids: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    idf: np.ndarray
    base: float
    empty: float
    starts: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(cls, rows: list, idf: np.ndarray, rates: tuple[float, float],
              rest: dict[int, float] | None = None) -> ExampleIndex:
        """``rows`` hold doc_id, label, terms and counts; ``rates`` say how many labelled
        documents each example with label 0 and 1 stands for; ``rest`` has, by doc_id, the
        sum of the squared weights of an example's other words, if it has any."""
        rest = rest or {}
        labels = np.array([r.label for r in rows], np.int64)
        votes = np.array(rates)[labels]
        filled = np.array([len(r.terms) > 0 for r in rows], bool)

        def share(of: np.ndarray) -> float:
            return float((votes[of] * labels[of]).sum() / (votes[of].sum() + 1.0))

        base, empty = share(np.ones(len(rows), bool)), share(~filled)
        # Examples with like terms stand together, so that few blocks score high.
        kept = sorted((r for r in rows if len(r.terms)),
                      key=lambda r: (r.terms[int(np.argmax(idf[r.terms]))], len(r.terms), r.doc_id))
        blocks = -(-len(kept) // BLOCK)
        bounds = np.zeros((len(idf), blocks))
        example = np.repeat(np.arange(len(kept)), [len(r.terms) for r in kept])
        term = np.array([t for r in kept for t in r.terms], np.int64)
        weight = np.concatenate([cls._weigh(np.array(r.terms), np.array(r.counts), idf,
                                            rest.get(r.doc_id, 0.0))
                                 for r in kept] or [np.zeros(0)])
        np.maximum.at(bounds, (term, example // BLOCK), weight)
        key = term * max(1, blocks) + example // BLOCK
        order = np.argsort(key, kind="stable")
        starts = np.searchsorted(key[order], np.arange(len(idf) * max(1, blocks) + 1))
        labels = np.array([r.label for r in kept], np.int64)
        return cls(np.array([r.doc_id for r in kept], np.int64), labels, np.array(rates)[labels], idf,
                   base, empty, starts, example[order], weight[order], bounds)

    @staticmethod
    def _weigh(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray,
               rest: float = 0.0) -> np.ndarray:
        weight = (1 + np.log(counts)) * idf[terms]
        return weight / np.sqrt((weight**2).sum() + rest)

    def nearest(self, terms: np.ndarray, counts: np.ndarray,
                k: int = NEIGHBOURS, rest: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest cosine above zero, and their cosines."""
        query = self._weigh(terms, counts, self.idf, rest)
        bounds = query @ self.bounds[terms]
        blocks = self.bounds.shape[1]
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            # The margin covers rounding: a bound may equal the cosine it bounds.
            if bounds[block] <= 0 or len(found) == k and bounds[block] < cosines[-1] - 1e-9:
                break
            score = np.zeros(BLOCK)
            for term, weight in zip(terms, query):
                a, b = self.starts[term * blocks + block:term * blocks + block + 2]
                score[self.examples[a:b] - block * BLOCK] += weight * self.weights[a:b]
            hit = np.flatnonzero(score)
            found = np.concatenate([found, hit + block * BLOCK])
            cosines = np.concatenate([cosines, score[hit]])
            best = np.lexsort((found, -np.round(cosines, 9)))[:k]
            found, cosines = found[best], cosines[best]
        return found, cosines

    def score(self, terms: np.ndarray, counts: np.ndarray,
              rest: float) -> tuple[float, list[dict]]:
        """Weighted vote of the nearest examples, and the examples."""
        if not len(terms):
            return self.empty, []
        found, cosines = self.nearest(terms, counts, rest=rest)
        votes = cosines * self.votes[found]
        toxic = (votes * self.labels[found]).sum()
        score = (toxic + PRIOR_VOTES * self.base) / (votes.sum() + PRIOR_VOTES)
        return float(score), [
            {"doc_id": int(self.ids[i]), "similarity": float(c), "toxic": int(self.labels[i])}
            for i, c in zip(found, cosines)]


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A toxicity score from 0 to 1 for every row of ``docs``, with its evidence.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic`` (0 or 1;
    other values are left out). Only labels outside the held-out fold are learnt from,
    at most TOXIC_EXAMPLES and OTHER_EXAMPLES of them; term statistics cover all
    documents. A text without any telling term, null or empty ones too, gets the share of
    toxic ones among such examples; without labels every score is 0.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    known = training_labels(labels, "toxic").join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi")
    known = stored(known, "labels")
    totals = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    mix = F.xxhash64("doc_id")
    chosen = (known.where("label = 1").orderBy(mix, "doc_id").limit(TOXIC_EXAMPLES)
              .union(known.where("label = 0").orderBy(mix, "doc_id").limit(OTHER_EXAMPLES)))
    chosen = stored(chosen, "examples")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded above
    terms = telling_terms(texts)
    found = vectors(docs, terms)
    documents = found.count()
    used = np.zeros(len(terms))
    for r in found.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        used[r.t] = r["count"]
    idf = np.log((1 + documents) / (1 + used)) + 1
    rows = (found.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
            .orderBy("doc_id").collect())
    picked = [sum(r.label == label for r in rows) for label in (0, 1)]
    rates = tuple(totals.get(label, 0) / max(1, picked[label]) for label in (0, 1))
    index = spark.sparkContext.broadcast(
        ExampleIndex.build(rows, idf, rates, {r.doc_id: r.rest for r in rows}))

    def run(batches):
        for batch in batches:
            scored = [index.value.score(*row) for row in
                      zip(batch["terms"], batch["counts"], batch["rest"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "score": [s for s, _ in scored], "evidence": [e for _, e in scored]})

    return found.mapInPandas(run, SCORE_SCHEMA)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose document scores below ``threshold``."""
    rejected = unused(docs, "toxic_id")
    toxic = (toxicity_scores(docs, labels).where(F.col("score") >= threshold)
             .select(F.col("doc_id").alias(rejected)).distinct())
    return docs.join(toxic, docs["doc_id"] == F.col(rejected), "left_anti")


def toxicity_report(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Score and decision for every document, with the examples that speak for it."""
    scores = toxicity_scores(corpus_table(spark, root, "documents"),
                             corpus_table(spark, root, "labels"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")

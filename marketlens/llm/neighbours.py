"""Exact nearest vectors by inner product, read from sorted lists.

Each dimension of a group of vectors is a list sorted by value. For a query the lists
are read in step, from the end that adds most to the score. What was read and what may
still follow bound every vector's score from below and above. Reading stops when only few
vectors can still be among the best, and their scores are then computed in full. The
bounds of many queries are computed together, as matrix products.

Vectors and queries are dealt into groups of bounded size, so a task never holds more
than one group of each; every query meets every group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import corpus_table, prepare_workers, stored

VECTORS_PER_GROUP, QUERIES_PER_GROUP, QUERIES_AT_ONCE = 8192, 2048, 128
#: Shares of each list after which the bounds are compared. In few dimensions or among
#: vectors of unequal length the first entries decide; in many alike ones, only the last do.
READ = (1 / 64, 1 / 8, 1 / 2, 7 / 8)
LONG = np.iinfo(np.int64)
#: Reading stops when no more vectors than so many for each one wanted can qualify.
OPEN_PER_RESULT = 16


def integer_vector(embedding: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null if one is missing or not finite.

    A component beyond the range of a long becomes the nearest long.
    """
    parts = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, parts)


class SortedLists:
    """The vectors of a group with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.exact, self.vectors = ids, vectors.astype(np.int64), vectors.astype(float)
        order = np.argsort(self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, order, 0)
        self.place = np.argsort(order, axis=0, kind="stable")
        self.entries_read = 0  # by all queries so far

    def bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest scores of all vectors after ``depth`` entries of each list.

        A list is read from its end where the query's component is positive, else from its
        start. An entry not read lies between the last one read and the far end.
        """
        n, up, down = len(self.ids), np.maximum(queries, 0), np.minimum(queries, 0)
        high_read, low_read = self.place >= n - depth, self.place < depth
        first, last = self.sorted[0], self.sorted[-1]
        low = (up @ np.where(high_read, self.vectors, first).T
               + down @ np.where(low_read, self.vectors, last).T)
        high = (up @ np.where(high_read, self.vectors, self.sorted[n - depth]).T
                + down @ np.where(low_read, self.vectors, self.sorted[depth - 1]).T)
        # The sums are rounded, so they may be off by a little.
        largest = np.maximum(np.abs(first), np.abs(last))
        error = (np.abs(queries) @ largest * (len(largest) + 4) * 2.0**-52)[:, None]
        return low - error, high + error

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products; one beyond the range of a long becomes the nearest long."""
        vectors = self.exact[rows]
        if np.abs(query.astype(float)) @ np.abs(vectors.astype(float)).max(0, initial=0) < 2.0**62:
            return vectors @ query
        exact = vectors.astype(object) @ query.astype(object)
        return np.array([min(max(x, LONG.min), LONG.max) for x in exact], np.int64)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
        """Per query its id, and ids and scores of the ``k`` best vectors besides its own row."""
        found, n = [], len(self.ids)
        waiting = np.arange(len(query_ids))
        for depth in sorted({max(1, int(n * share)) for share in READ} | {n}):
            if not len(waiting):
                break
            low, high = self.bounds(queries[waiting].astype(float), depth)
            unready = []
            for i, least, most in zip(waiting, low, high):
                own = self.ids == query_ids[i]
                least[own] = -np.inf
                left = np.flatnonzero((most >= np.partition(least, n - k)[n - k]) & ~own
                                      if n > k else ~own)
                if depth < n and len(left) > OPEN_PER_RESULT * k:
                    unready.append(i)
                    continue
                self.entries_read += depth * self.vectors.shape[1]
                scores = self.scores(left, queries[i])
                top = np.lexsort((self.ids[left], ~scores))[:k]
                found.append((query_ids[i], self.ids[left][top], scores[top]))
            waiting = np.array(unready, int)
        return found


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have ``vec_id`` (long) and ``vector`` (integers); rows with a null in
    either are left out, and so are vectors of another dimension than the query's. A row
    with the query's id is its own and no result. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores are ranked by ``vec_id``.
    """
    prepare_workers(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        return (df.where("vec_id is not null and vector is not null")
                .select("vec_id", "vector", F.size("vector").alias("dimension")))

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    vectors, queries = usable(vectors), usable(queries)
    groups = 1 + vectors.count() // VECTORS_PER_GROUP
    parts = 1 + queries.count() // QUERIES_PER_GROUP
    mix = F.xxhash64("vec_id")
    key = ["dimension", "part", "group"]
    vectors = (vectors.withColumn("group", F.pmod(mix, F.lit(groups)))
               .withColumn("part", numbers(parts)))
    queries = (queries.withColumn("part", F.pmod(mix, F.lit(parts)))
               .withColumn("group", numbers(groups)))

    def search(wanted: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(wanted) and len(group):
            lists = SortedLists(group["vec_id"].to_numpy(), np.stack(group["vector"]))
            ids, rows = wanted["vec_id"].to_numpy(), np.stack(wanted["vector"]).astype(np.int64)
            for at in range(0, len(ids), QUERIES_AT_ONCE):
                part = slice(at, at + QUERIES_AT_ONCE)
                found += [pd.DataFrame({"query_id": q, "vec_id": v, "score": s})
                          for q, v, s in lists.best(ids[part], rows[part], k)]
        return pd.concat(found) if found else pd.DataFrame(
            {c: np.zeros(0, np.int64) for c in ("query_id", "vec_id", "score")})

    best = (queries.groupBy(*key).cogroup(vectors.groupBy(*key))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, root: str, k: int = 5, every: int = 50) -> DataFrame:
    """The nearest embeddings of every row whose id is divisible by ``every``."""
    vectors = stored(corpus_table(spark, root, "embeddings").select(
        "vec_id", integer_vector(F.col("embedding")).alias("vector")), "vectors")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0), k)

"""Text quality from document statistics, by ridge regression in a random feature space.

Each text becomes a few statistics. Random cosine features of them approximate a
Gaussian kernel, so a linear model in those features is a smooth non-linear one in the
statistics. Its normal equations are sums over documents: every task adds up its own,
Spark adds the tasks', and only the small summed matrix is solved on the driver. Part of
the training documents is kept to turn raw scores into probabilities by isotonic
regression.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.labelled import held_out, training_labels
from marketlens.llm.tables import corpus_table, prepare_workers, stored
from marketlens.llm.words import word_hashes

#: Random features, width of the kernel in standard deviations, and ridge penalty per document.
FEATURES, WIDTH, PENALTY = 192, 4.0, 1e-5
#: Raw scores are grouped to this precision for calibration.
STEP = 1e-3
STATISTICS = ("log_bytes", "log_words", "word_bytes", "upper", "digits", "spaces", "lines", "periods",
              "commas", "bars", "exclamations", "other_marks", "marked_words", "distinct_words",
              "repeated_words", "beyond_ascii")

_UPPER, _LOWER, _DIGITS = slice(65, 91), slice(97, 123), slice(48, 58)
_ORDINARY = [*range(33), *range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256),
             *b".,|!'\"-;:?()"]


def statistics(texts: list[str]) -> np.ndarray:
    """One row of STATISTICS for each whole text; zeros for a text without a byte."""
    rows = np.zeros((len(texts), len(STATISTICS)))
    words, firsts = word_hashes(texts)
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace")
        if not data:
            continue
        n = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        own = words[firsts[i]:firsts[i + 1]]
        size, count = len(data), max(1, len(own))
        marks = size - n[_ORDINARY].sum()
        letters = max(1, n[_UPPER].sum() + n[_LOWER].sum())
        blanks = n[32] + n[10]
        rows[i] = (np.log1p(size), np.log1p(len(own)), min(size / count, 50), n[_UPPER].sum() / letters,
                   n[_DIGITS].sum() / size, n[32] / size, n[10] / size, n[46] / count, n[44] / count,
                   n[124] / count, n[33] / count, marks / size,
                   min(4.0, (marks + n[33] + n[124]) / (1 + blanks)),
                   len(np.unique(own)) / count, (own[1:] == own[:-1]).sum() / count,
                   n[128:].sum() / size)
    return rows


def random_features(rows: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Cosine features of standardised statistics, and a constant."""
    rng = np.random.default_rng(17)
    weights = rng.normal(0, 1 / WIDTH, (len(STATISTICS), FEATURES))
    phase = rng.uniform(0, 2 * np.pi, FEATURES)
    scaled = np.clip((rows - mean) / spread, -8, 8)
    return np.hstack([np.sqrt(2 / FEATURES) * np.cos(scaled @ weights + phase), np.ones((len(rows), 1))])


def isotonic(raw: np.ndarray, positive: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing shares of positives by raw score: knots and values.

    ``raw`` is sorted. Neighbours whose shares fall are pooled; each pool starts from half
    a positive in one document, so that no share is exactly 0 or 1.
    """
    pools: list[list[float]] = []
    for x, p, n in zip(raw, positive, count):
        pools.append([x * n, p, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    knots = np.array([x / n for x, _, n in pools])
    return knots, np.maximum.accumulate([(p + 0.5) / (n + 1) for _, p, n in pools])


def _matrix(batches, mean: np.ndarray, spread: np.ndarray):
    """Sums of products of a task's features and labels, as cells of one matrix."""
    total = np.zeros((FEATURES + 2, FEATURES + 2))
    for batch in batches:
        x = random_features(np.stack(batch["statistics"]), mean, spread)
        x = np.hstack([x, batch["label"].to_numpy(float)[:, None]])
        total += x.T @ x
    if total.any():
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and a quality ``score`` from 0 to 1 for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality`` (0 or 1; other
    values are left out). Only labels outside the held-out fold are learnt from. Null and
    empty texts are scored by their statistics, which are all zero. Without labels every
    score is 0.5.
    """
    prepare_workers(docs.sparkSession)

    def measure(batches):
        for batch in batches:
            rows = statistics([t or "" for t in batch["text"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "statistics": list(rows)})

    measured = stored(docs.select("doc_id", "text").mapInPandas(
        measure, "doc_id long, statistics array<double>"), "statistics")
    known = measured.join(training_labels(labels, "quality"), "doc_id")
    each = [F.element_at("statistics", i + 1) for i in range(len(STATISTICS))]
    moments = measured.agg(*map(F.avg, each), *map(F.stddev_pop, each)).first()
    moments = np.array([m or 0.0 for m in moments])
    mean, spread = moments[:len(STATISTICS)], np.maximum(moments[len(STATISTICS):], 1e-6)

    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    cells = (known.where(~calibrates).select("statistics", "label")
             .mapInPandas(lambda b: _matrix(b, mean, spread), "cell int, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).collect())
    size = FEATURES + 2
    total = np.zeros(size * size)
    for r in cells:
        total[r.cell] = r.value
    total = total.reshape(size, size)
    documents = max(1.0, total[-2, -2])
    model = np.linalg.solve(total[:-1, :-1] + PENALTY * documents * np.eye(size - 1), total[:-1, -1])

    def raw(batch: pd.DataFrame) -> np.ndarray:
        return random_features(np.stack(batch["statistics"]), mean, spread) @ model

    def grouped(batches):
        for batch in batches:
            group = np.round(np.clip(raw(batch), -1, 2) / STEP).astype(int)
            yield pd.DataFrame({"group": group, "label": batch["label"]})

    groups = (known.where(calibrates).select("statistics", "label")
              .mapInPandas(grouped, "group int, label int").groupBy("group")
              .agg(F.sum("label").alias("positive"), F.count("*").alias("n")).orderBy("group").collect())
    if groups:
        knots, values = isotonic(*np.array([[g["group"] * STEP, g.positive, g.n] for g in groups]).T)
    else:
        knots, values = np.zeros(1), np.full(1, 0.5)

    def score(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "score": np.interp(raw(batch), knots, values)})

    return measured.mapInPandas(score, "doc_id long, score double")


def quality_report(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality score and decision for every document."""
    scores = quality_scores(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))

"""Packing tokenised documents into training sequences of one fixed length.

Documents longer than a sequence are cut into full pieces and one remainder, so
only remainders need a place. How they combine depends on nothing but how many
there are of each length. That histogram, bounded by the sequence length, is all
that the planning sees:

1. list shallow combinations, two or three lengths that fill a sequence exactly;
2. find how often to use each by non-negative least squares against the histogram;
3. round down, and pack what is left greedily, longest first.

The plan says which sequence and offset the n-th piece of a length gets; numbering
the pieces of each length is a distributed job over narrow rows.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.encoding import WordEncoder, read_tokenizer
from marketlens.llm.tables import corpus_table, prepare_workers, stored, unused

WINDOW = 4096
END_OF_TEXT = 2
#: Lengths, the most frequent first, whose pairs are completed by a third length.
TRIPLE_LENGTHS = 160
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, window: int = WINDOW,
                 end_id: int = END_OF_TEXT) -> DataFrame:
    """Documents as pieces of at most ``window`` token ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text
    counts as empty. Every document ends with ``end_id``, so an empty one has one
    token. Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    """
    prepare_workers(docs.sparkSession)
    end = np.uint32(end_id).tobytes()
    full = 4 * window

    def cut(batches):
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            rows = []
            coded = encoder.encode([t or "" for t in batch["text"]])
            for doc_id, ids in zip(batch["doc_id"], coded):
                ids += end
                rows += [(doc_id, at // 4, min(full, len(ids) - at) // 4, len(ids) // 4,
                          ids[at:at + full]) for at in range(0, len(ids), full)]
            frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])
            yield frame.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECE_SCHEMA)


def combinations(histogram: np.ndarray, triple_lengths: int = TRIPLE_LENGTHS) -> np.ndarray:
    """Two or three present lengths that fill a sequence; 0 stands for no third.

    ``histogram[n]`` counts the pieces of length n; its last index is the window.
    """
    window = len(histogram) - 1
    present = np.flatnonzero(histogram[:window])
    pairs = present[(2 * present <= window) & (histogram[window - present] > 0)]
    found = [np.stack([pairs, window - pairs, np.zeros_like(pairs)], 1)]
    often = np.sort(present[np.argsort(-histogram[present], kind="stable")[:triple_lengths]])
    a, b = (x.ravel() for x in np.meshgrid(often, often))
    c = window - a - b
    fits = (a <= b) & (c > 0)
    a, b, c = a[fits], b[fits], c[fits]
    fits = histogram[c] > 0
    found.append(np.sort(np.stack([a, b, c], 1)[fits], 1))
    return np.unique(np.concatenate(found), axis=0)


def solve_counts(combos: np.ndarray, histogram: np.ndarray, sweeps: int = 12) -> np.ndarray:
    """How often to use each combination: non-negative least squares by coordinates.

    Minimises the squared difference between the histogram and the lengths used;
    one coordinate at a time is set to its best non-negative value.
    """
    left = histogram.astype(float)
    left[0] = 0.0
    left = left.tolist()
    uses = [0.0] * len(combos)
    columns = []
    for combo in combos.tolist():
        need: dict[int, int] = {}
        for n in combo:
            if n:
                need[n] = need.get(n, 0) + 1
        columns.append((list(need.items()), sum(k * k for k in need.values())))
    for _ in range(sweeps):
        for j, (need, norm) in enumerate(columns):
            step = max(-uses[j], sum(k * left[n] for n, k in need) / norm)
            if step:
                uses[j] += step
                for n, k in need:
                    left[n] -= k * step
    return np.array(uses)


def plan_sequences(histogram: np.ndarray) -> tuple[pd.DataFrame, int]:
    """Places for all pieces of a histogram, and the number of sequences.

    Each row places the pieces ``first`` to ``first + count - 1`` of a ``length``:
    ``per`` of them in each sequence from ``sequence`` on, the first at ``offset``.
    """
    window = len(histogram) - 1
    left = histogram.astype(np.int64)
    left[0] = 0
    used = np.zeros_like(left)
    rows, sequences = [], 0

    def place(need: list[tuple[int, int]], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length, per in need:
            rows.append((length, used[length], per * times, per, sequences, offset))
            used[length] += per * times
            left[length] -= per * times
            offset += per * length
        sequences += times

    if left[window]:
        place([(window, 1)], int(left[window]))
    combos = combinations(left)
    for combo, uses in zip(combos.tolist(), solve_counts(combos, left)):
        need = [(n, combo.count(n)) for n in sorted(set(combo) - {0}, reverse=True)]
        times = min(int(uses), *(int(left[n]) // k for n, k in need))
        if times > 0:
            place(need, times)
    # Greedy rest: the longest piece first, then always the longest that still fits.
    while (present := np.flatnonzero(left)).size:
        need, room = [], window
        while room and (i := np.searchsorted(present, room, "right")):
            length = int(present[i - 1])
            per = min(room // length, int(left[length]))
            need.append((length, per))
            room -= per * length
            present = present[:i - 1]
        place(need, min(int(left[n]) // k for n, k in need))
    columns = ["length", "first", "count", "per", "sequence", "offset"]
    plan = pd.DataFrame(rows, columns=columns, dtype="int64")
    return plan.sort_values(["length", "first"], ignore_index=True), sequences


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    ``pieces`` needs ``length``, from 1 to ``window``; all other columns are kept.
    Pieces in a sequence follow each other without a gap from offset 0. The rows
    are stored first, so the plan and the numbering see the same ones.
    """
    prepare_workers(pieces.sparkSession)
    pieces = stored(pieces, "pieces")
    bucket, nth, mix, before = (unused(pieces, n) for n in ("bucket", "nth", "mix", "before"))
    # A length that very many pieces share is numbered in parts.
    buckets = 8 + pieces.count() // 100_000
    mixed = pieces.withColumn(mix, F.xxhash64(*pieces.columns))
    mixed = mixed.withColumn(bucket, F.pmod(F.col(mix), F.lit(buckets)))
    counts = stored(mixed.groupBy("length", bucket).agg(F.count("*").alias(before)), "lengths")
    histogram = np.zeros(window + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum(before)).collect():  # at most `window` rows
        histogram[length] = n
    plan, _ = plan_sequences(histogram)

    earlier = Window.partitionBy("length").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("length", bucket).orderBy(mix))
    numbered = (mixed.withColumn(nth, rank).join(counts, ["length", bucket])
                .withColumn(nth, F.col(nth) - 1 + F.col(before)))

    at = {c: plan[c].to_numpy() for c in plan}
    keys = (at["length"] << 45) + at["first"]

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(), number.to_numpy()
        row = np.searchsorted(keys, (length << 45) + number, "right") - 1
        turn, slot = np.divmod(number - at["first"][row], at["per"][row])
        return pd.DataFrame({"sequence_id": at["sequence"][row] + turn,
                             "offset": at["offset"][row] + slot * length})

    place = unused(pieces, "place")
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    return (numbered.withColumn(place, placed("length", nth))
            .select(*kept, f"{place}.sequence_id", f"{place}.offset"))


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: one row per piece, with a
    checksum of its token ids in place of the ids."""
    pieces = token_pieces(corpus_table(spark, root, "documents"), read_tokenizer(tokenizer_dir))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(digests).select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                       "sequence_id", "offset")

"""Near-duplicate documents by weighted MinHash with thrown darts.

Every shingle of a document owns a region as wide as its weight. Hashed darts land
on it at random ranks, each on one coordinate of the signature; the earliest dart
per coordinate is the document's. Two documents share a coordinate with a
probability equal to their weighted Jaccard similarity, and a signature costs one
number per shingle and a few hundred darts, not shingles times coordinates. A
shingle weighs as much as the text repeats it.

Documents that share a band of coordinates are candidates. In each such bucket all
members are compared with one centre, the member with most company, by the exact
weighted similarity of their shingles. Where that leaves several classes in a bucket, their
members are compared in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.graph import components
from marketlens.llm.tables import corpus_table, prepare_workers, stored, unused
from marketlens.llm.words import mixed, shingle_hashes, word_hashes

SIMILARITY = 0.8
#: 24 bands of 6: a pair at similarity 0.8 shares none in one case of a thousand.
BANDS, ROWS = 24, 6
#: With no more candidate pairs than so many for each document, centres would save nothing.
PAIRS_PER_DOCUMENT = 4
#: Members of a bucket in a block, of which a task holds two, and their shingles (4 bytes each).
BLOCK_MEMBERS, BLOCK_SHINGLES = 512, 1 << 22
#: A bucket is crowded if it holds more than this part of all members; so few buckets are.
CROWDED_PART = 1 / 2000
#: Bits of the map of ids that spares most rows a shuffle; a task holds at most 8 MB of it.
ID_BITS = 1 << 26
_STEP = np.uint64(0xD1342543DE82EF95)
_SKETCH_SCHEMA = "doc_id long, content binary, bands array<long>, size int, shingles binary"


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, documents: int,
                    size: int) -> np.ndarray:
    """Signatures of ``size`` coordinates for ``documents`` weighted sets.

    Element i has a positive weight and belongs to the set ``owner[i]``; a set holds
    each element once. Sets without elements get zeros. Each unit of weight is a
    region of its own on which darts arrive as a Poisson process over the rank; on a
    last part of a unit only darts within that part count.
    """
    signatures = np.zeros((documents, size), np.uint64)
    units = np.ceil(weights).astype(np.int64)
    source = np.repeat(np.arange(len(elements)), units)
    nth = np.arange(len(source)) - np.repeat(np.cumsum(units) - units, units)
    cell = mixed(elements[source] + nth.astype(np.uint64) * _STEP)
    width = np.minimum(weights[source] - nth, 1.0)
    of = owner[source]
    total = np.bincount(owner, weights, documents)
    reach = np.zeros(documents)
    reach[total > 0] = size * (np.log(size) + 3) / total[total > 0]
    missing = total > 0
    while missing.any():
        best = np.full(documents * size, np.inf)
        value = np.zeros(documents * size, np.uint64)
        live = np.flatnonzero(missing[of])
        rank, turn = np.zeros(len(live)), 0
        while len(live):
            turn += 1
            dart = mixed(cell[live] + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
            rank = rank - np.log(((dart >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53)
            near = rank < reach[of[live]]
            live, rank, dart = live[near], rank[near], mixed(dart[near])
            on = (dart >> np.uint64(40)) * 2.0 ** -24 < width[live]
            slot = of[live[on]] * size + (dart[on] % np.uint64(size)).astype(np.int64)
            np.minimum.at(best, slot, rank[on])
            won = rank[on] == best[slot]
            value[slot[won]] = dart[on][won]
        full = missing & np.isfinite(best.reshape(documents, size)).all(axis=1)
        signatures[full] = value.reshape(documents, size)[full]
        missing &= ~full
        reach *= 2
    return signatures


def _sketch(texts: list[str]) -> dict[str, list]:
    """Per text: a digest of its shingles, its bands, and a set that stands for them.

    The set holds one number for each occurrence of a shingle, its first, second and so
    on, so the Jaccard similarity of two sets is that of the shingles weighted by count.
    """
    shingles, owner = shingle_hashes(*word_hashes(texts))
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    firsts = np.flatnonzero(fresh)
    counts = np.diff(firsts, append=len(shingles))
    n = len(texts)
    signature = dart_signatures(shingles[firsts], counts.astype(float), owner[firsts], n,
                                BANDS * ROWS)
    nth = np.arange(len(shingles)) - np.repeat(firsts, counts)
    shingles = np.where(nth > 0, mixed(shingles + nth.astype(np.uint64) * _STEP), shingles)
    bands = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        bands = mixed(bands) + signature[:, i::ROWS]
    bands = mixed(bands).view(np.int64)
    ends = np.searchsorted(owner, np.arange(n + 1))
    sets = [np.unique((shingles[a:b] >> np.uint64(32)).astype("<u4"))
            for a, b in zip(ends[:-1], ends[1:])]
    digests = []
    for a, b in zip(ends[:-1], ends[1:]):
        part = shingles[a:b]
        digests.append(np.array([part.sum(), mixed(part + np.uint64(1)).sum()], "<u8").tobytes()
                       if b > a else b"")
    return {"content": digests, "bands": [x if b > a else [] for x, a, b in
                                          zip(bands, ends[:-1], ends[1:])],
            "size": [len(s) for s in sets], "shingles": [s.tobytes() for s in sets]}


def sketches(docs: DataFrame) -> DataFrame:
    """Digest, bands and shingle set of every document's whole text."""
    prepare_workers(docs.sparkSession)

    def run(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64")}
                               | _sketch([t or "" for t in batch["text"]]))

    return docs.select("doc_id", "text").mapInPandas(run, _SKETCH_SCHEMA)


def _by_bucket(members: DataFrame, facts: DataFrame, crowded: DataFrame) -> DataFrame:
    """``members`` with the columns of their bucket in ``facts``; those without one go.

    Members of the ``crowded`` buckets, of which there are few, stay where they are; only
    the others are dealt out by bucket.
    """
    crowded = F.broadcast(crowded)
    return (members.join(crowded, "bucket", "left_anti").join(facts, "bucket").unionByName(
        members.join(F.broadcast(facts.join(crowded, "bucket", "left_semi")), "bucket")))


def _perhaps_among(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``rows`` whose ``doc_id`` is a ``node`` of ``nodes``, and a few others.

    Every task gets a map of ``ID_BITS`` bits, in which the hashes of the nodes are set, so
    other rows go before a join would shuffle them. The more nodes, the more others stay.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(ID_BITS)) + 1
    parts = (nodes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS)) + 1
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    return rows.join(F.broadcast(parts), (F.bitmap_bucket_number(place) == F.col("part"))
                     & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")


def _alike(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs whose shingles have a weighted Jaccard similarity of at least ``least``."""

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
            both = np.concatenate([x, y])
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            found.append(common >= least * (len(both) - common))
        return pd.Series(found, dtype=bool)

    joined = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("_x")), "a")
              .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("_y")), "b"))
    return joined.where(alike("_x", "_y")).select("a", "b")


def _compared(members: DataFrame, sets: DataFrame, crowded: DataFrame, least: float) -> DataFrame:
    """Links between members of different classes (``root``) that share a bucket.

    A bucket is dealt into blocks of bounded size, and every two blocks meet in a task that
    holds each member's shingles once. Only links leave it that join two classes anew.
    """
    company = members.groupBy("bucket").agg(
        (F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum("size") / BLOCK_SHINGLES).cast("long") + 1)
        .alias("blocks"))
    dealt = (_by_bucket(members, company, crowded)
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("bucket", "node", "root", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        size = group["shingles"].map(len).to_numpy() // 4
        order = np.argsort(size, kind="stable")
        group, size = group.iloc[order], size[order]
        node, root = group["node"].to_numpy(), group["root"].to_numpy(copy=True)
        block, across = group["block"].to_numpy(), group["low"].iloc[0] != group["high"].iloc[0]
        _, code = np.unique(np.frombuffer(b"".join(group["shingles"]), "<u4"), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(size)])
        present = np.zeros(len(code), bool)
        found = []
        for i in range(len(group) - 1):
            # Larger sets up to the size at which the similarity can still be reached.
            end = np.searchsorted(size, size[i] / least, "right")
            if end <= i + 1:
                continue
            own = code[starts[i]:starts[i + 1]]
            present[own] = True
            common = np.add.reduceat(present[code[starts[i + 1]:starts[end]]],
                                     starts[i + 1:end] - starts[i + 1], dtype=np.int64)
            present[own] = False
            later = slice(i + 1, end)
            alike = ((common >= least * (size[i] + size[later] - common)) & (root[later] != root[i])
                     & ((block[later] != block[i]) | (not across)))
            if alike.any():
                joined, first = np.unique(root[later][alike], return_index=True)
                found += [(node[i], other) for other in node[later][alike][first]]
                root[np.isin(root, joined)] = root[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return dealt.join(sets, "node").groupBy("bucket", "low", "high").applyInPandas(
        compare, "a long, b long")


def _links(sketched: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) that connect every class of different shingle sets."""
    # One document stands for all with its shingle set.
    nodes = (sketched.where("size > 0").groupBy("content")
             .agg(F.min_by(F.struct("doc_id", "bands", "size"), "doc_id").alias("n"))
             .select(F.col("n.doc_id").alias("node"), "n.bands", "n.size").where("node is not null"))
    nodes = stored(nodes, "nodes")
    members = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    company = stored(members.groupBy("bucket").agg(F.count("*").alias("company"))
                     .where("company > 1"), "buckets")
    count = nodes.count()
    crowded = company.where(F.col("company") > CROWDED_PART * BANDS * count).select("bucket")
    # One row per node, with the at most BANDS buckets that it shares.
    shared = stored(_by_bucket(members, company, crowded).groupBy("node").agg(
        F.first("size").alias("size"), F.sum("company").alias("crowd"),
        F.collect_list("bucket").alias("buckets")), "members")
    sets = stored(_perhaps_among(sketched, shared).join(shared, F.col("doc_id") == F.col("node"), "left_semi")
                  .select(F.col("doc_id").alias("node"), "shingles")
                  .dropDuplicates(["node"]), "shingles")
    pending = shared.select("node", "size", "crowd", F.explode("buckets").alias("bucket"),
                            F.col("node").alias("root"))
    links = None
    # Pairs of members; where they are many, most are of large classes around one text.
    pairs = company.agg(F.sum(F.col("company") * (F.col("company") - 1.0)) / 2).first()[0] or 0
    if pairs > PAIRS_PER_DOCUMENT * count:
        centres = pending.groupBy("bucket").agg(F.max(F.struct("crowd", "node", "size")).alias("c"))
        near = F.least("size", "c.size") >= similarity * F.greatest("size", "c.size") - 1
        spokes = (_by_bucket(pending, centres, crowded)
                  .where(near & (F.col("node") != F.col("c.node")))
                  .select(F.least("node", "c.node").alias("a"), F.greatest("node", "c.node").alias("b")))
        roots = components(_alike(spokes.distinct(), sets, similarity))
        links = stored(roots.select(F.col("node").alias("a"), F.col("root").alias("b")), "links")
        pending = shared.join(roots, "node", "left").select(
            "node", "size", F.coalesce("root", "node").alias("root"),
            F.explode("buckets").alias("bucket"))
        mixed_buckets = pending.groupBy("bucket").agg(
            F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
        pending = stored(_by_bucket(pending, mixed_buckets.select("bucket"), crowded), "members")
    found = _compared(pending.select("bucket", "node", "root", "size"), sets, crowded, similarity)
    return found if links is None else links.union(found)


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of every document: its near-duplicates, and theirs in turn.

    ``docs`` needs ``doc_id`` and ``text``. Documents are linked when their shingles
    of five words, each weighted by its count, have a Jaccard similarity of at least
    ``similarity``; case and punctuation don't count. Returns one row per row of
    ``docs`` with ``doc_id`` and ``class_id``, the smallest doc_id of the class.
    Texts without a word, null ones too, are duplicates of each other. A row without
    doc_id gets the class of the documents with its words, or null.
    """
    sketched = stored(sketches(docs), "sketches")
    links = _links(sketched, similarity)
    same = sketched.groupBy("content").agg(F.min("doc_id").alias("node"))
    same = same.join(components(links), "node", "left").select(
        "content", F.coalesce("root", "node").alias("class_id"))
    return sketched.select("doc_id", "content").join(same, "content").select("doc_id", "class_id")


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest id of its class; all others go."""
    kept = unused(docs, "kept_id")
    firsts = (duplicate_classes(docs, similarity).where("doc_id = class_id")
              .select(F.col("doc_id").alias(kept)).distinct())
    return docs.join(firsts, docs["doc_id"] == F.col(kept), "left_semi")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document of the corpus."""
    return duplicate_classes(corpus_table(spark, root, "documents"))

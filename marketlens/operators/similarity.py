"""Matching of texts that were typed by hand to a list of known ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def letters_and_digits(text: Column) -> Column:
    """Lower-case text without anything but letters and digits; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def grams(text: Column, size: int = 3) -> Column:
    """The distinct substrings of ``size`` characters; a shorter text is its own only one."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(text, i, F.lit(size))))


def most_similar(typed: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """The most similar text of ``known`` for each of ``typed``.

    Both have one column, ``text``, of distinct texts that aren't NULL. Similarity is the
    share of substrings in both among those in either. Returns ``text`` and ``match``; equally
    similar ones are decided by code points, and texts without a match of at least ``least``
    have no row.

    Two texts that similar share one of their rarest substrings: of n, all but
    ``least * n`` must be compared. So only pairs that meet in one of those are looked at,
    and substrings that many texts share bring no pairs together.
    """
    def with_grams(texts: DataFrame) -> DataFrame:
        return texts.select("text", F.explode(grams(F.col("text"))).alias("gram"))

    typed_grams, known_grams = with_grams(typed), with_grams(known)
    holders = typed_grams.unionByName(known_grams).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))

    def rarest(texts: DataFrame, name: str) -> DataFrame:
        ordered = (texts.join(holders, "gram").groupBy("text")
                   .agg(F.sort_array(F.collect_list(F.struct("n", "gram")))["gram"].alias("grams")))
        size = F.size("grams")
        compared = size - F.ceil(size * F.lit(least) - F.lit(1e-9)).cast("int") + 1
        return ordered.select(F.col("text").alias(name), F.col("grams").alias(f"{name}_grams"),
                              F.explode(F.slice("grams", F.lit(1), compared)).alias("gram"))

    pairs = rarest(typed_grams, "typed").join(rarest(known_grams, "known"), "gram").drop("gram").distinct()
    similarity = (F.size(F.array_intersect("typed_grams", "known_grams"))
                  / F.size(F.array_union("typed_grams", "known_grams")))
    return (pairs.withColumn("similarity", similarity).where(F.col("similarity") >= least)
            .groupBy(F.col("typed").alias("text"))
            .agg(F.min(F.struct(-F.col("similarity"), "known"))["known"].alias("match")))

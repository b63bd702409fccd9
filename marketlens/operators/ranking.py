"""Ranking operators that keep working when one group holds a large share of rows.

A ``row_number()`` window over a whole table, or over a key with a handful of
values, sends every row of a partition key to one task. The operators here
split that work:

* ``global_row_number`` numbers rows in a total order through ranges of about
  equal size (bounds are whole keys, so a dominant first column is spread over
  several), local numbering inside each range and a prefix sum over their counts.
* ``top_k_per_group`` ranks inside salted sub-groups first and keeps the best
  ``k`` of each, then ranks the few survivors per group. Exact, because every
  member of a group's top ``k`` is in the top ``k`` of its own sub-group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_RANGES = 256
KEYS_PER_RANGE = 40


def global_row_number(df: DataFrame, order: Sequence[str], name: str = "row_number",
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row by the columns ``order`` over the whole DataFrame.

    ``order`` must be a total order (unique keys) for the numbering to be
    deterministic. The bounds between ranges are drawn once and stand in the
    plan as literals, so every part of it deals the rows out alike.
    """
    n = num_partitions or min(MAX_RANGES, int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    key = F.struct(*order)
    # A fixed number of keys per range, spread over the table by their hash.
    keys = df.select(key.alias("k"), F.xxhash64(*order).alias("h"))
    drawn = sorted((r.k for r in keys.orderBy("h").limit(n * KEYS_PER_RANGE).select("k").collect()),
                   key=lambda k: [(v is not None, v) for v in k])
    bounds = [drawn[i * len(drawn) // n] for i in range(1, n)] if drawn else []
    types = [df.schema[c].dataType for c in order]
    literals = [F.struct(*(F.lit(v).cast(t).alias(c) for v, t, c in zip(k, types, order)))
                for k in dict.fromkeys(bounds)]
    below = F.size(F.filter(F.array(*literals), lambda b: b <= key)) if literals else F.lit(0)
    ranged = df.withColumn("_range", below)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    # One row per range, so the broadcast is bounded by their number.
    return (ranged.withColumn("_local", local).join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col("_off") + F.col("_local")).drop("_range", "_local", "_off"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank", salt_key: str | None = None,
                    salt_buckets: int = 32) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them from 1.

    With ``salt_key`` the rows are first ranked inside ``salt_buckets``
    hash sub-groups of that key, so a group with many rows is ranked by many
    tasks before the final, small per-group ranking.
    """
    keys = list(group)
    base = df
    if salt_key is not None:
        salted = base.withColumn("_salt", F.pmod(F.xxhash64(salt_key), F.lit(salt_buckets)))
        w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
        base = (salted.withColumn("_r1", F.row_number().over(w1))
                .where(F.col("_r1") <= k).drop("_salt", "_r1"))
    w = Window.partitionBy(*keys).orderBy(*order)
    return base.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)

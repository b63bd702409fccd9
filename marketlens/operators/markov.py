"""First-order Markov-chain attribution by removal effect.

Paths are sequences of channels per visitor. Transition counts between
states (``start``, each channel, ``conversion``, ``null``) are aggregated in
Spark; the absorbing-chain solve works on the channel-by-channel matrix,
whose size is bounded by the number of distinct channels, not by the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, CONVERSION, NULL = "start", "conversion", "null"
# Channels carry a prefix, so that none can be taken for one of the states above.
CHANNEL = "channel:"


def path_transitions(sessions: DataFrame, visitor: str = "visitor", order: list[str] = None,
                     channel: str = "channel", converted: str = "converted") -> DataFrame:
    """Transition counts ``(src, dst, n)`` over visitors' channel paths.

    ``sessions`` has one row per session with its visitor, ordering columns,
    channel and a 0/1 ``converted`` flag. Each path is cut after its first
    converting session; a cut path ends in ``conversion``, any other in
    ``null``.
    """
    order = order or ["ts"]
    sessions = sessions.withColumn(channel, F.concat(F.lit(CHANNEL), channel))
    w = Window.partitionBy(visitor).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    kept = (sessions.withColumn("_seen", F.max(converted).over(before))
            .where(F.col("_seen").isNull() | (F.col("_seen") == 0)))
    steps = kept.select(
        visitor, channel, converted,
        F.coalesce(F.lag(channel).over(w), F.lit(START)).alias("_src"),
        F.lead(channel).over(w).isNull().alias("_last"))
    inner = steps.select(F.col("_src").alias("src"), F.col(channel).alias("dst"))
    ends = steps.where("_last").select(
        F.col(channel).alias("src"),
        F.when(F.col(converted) == 1, F.lit(CONVERSION)).otherwise(F.lit(NULL)).alias("dst"))
    return inner.unionByName(ends).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def removal_effects(counts: dict[tuple[str, str], int]) -> dict[str, float]:
    """Share of conversions lost without a channel; empty when nothing converts.

    Without a channel, exactly the paths that would have converted after
    visiting it are lost: the chance of ever visiting it times the chance of
    converting from there, over the overall chance. One matrix gives both.
    """
    states = [START, *sorted({s for edge in counts for s in edge if s.startswith(CHANNEL)})]
    idx = {s: i for i, s in enumerate(states)}
    steps, ends = np.zeros((len(states), len(states))), np.zeros(len(states))
    for (src, dst), n in counts.items():
        if dst in idx:
            steps[idx[src], idx[dst]] += n
        elif dst == CONVERSION:
            ends[idx[src]] += n
    totals = np.zeros(len(states))
    for (src, _), n in counts.items():
        totals[idx[src]] += n
    totals = np.maximum(totals, 1)
    visits = np.linalg.inv(np.eye(len(states)) - steps / totals[:, None])
    converts = visits @ (ends / totals)
    if converts[0] <= 0:
        return {}
    return {s.removeprefix(CHANNEL): float(visits[0, i] / visits[i, i] * converts[i] / converts[0])
            for s, i in idx.items() if s != START}

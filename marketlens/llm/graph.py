"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node of the component of every node that has a link.

    ``links`` has ``a`` and ``b`` (long, not null). Returns ``node`` and ``root``.
    Alternates two steps until nothing changes: neighbours above a node are linked
    to the smallest of its neighbourhood, then so are those below it. The rounds
    needed grow with the logarithm of the graph's size, whatever its shape.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u <> v").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        up = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        up = up.distinct()
        low = up.groupBy("u").agg(F.min("v").alias("low"))
        down = up.join(low, "u").select(
            F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        edges = stored(down.select("e.u", "e.v").where("u <> v").distinct(), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .union(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()))

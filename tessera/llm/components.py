"""Connected components of a large graph, by stars that shrink towards each component's smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import dealt, stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of edges ``a, b``.

    Each round hangs every node's larger neighbours on its smallest one, then its smaller
    neighbours.  Rounds grow with the logarithm of the longest path, and edges never grow
    in number.  A node with an edge to itself alone is its own component.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    state = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), "components")
        links = both.filter("v > u").join(dealt(low), "u").select(F.col("v").alias("u"), F.col("low").alias("v")).unionAll(links.filter("u = v")).distinct()
        low = links.groupBy("u").agg(F.min("v").alias("low"))
        links = stored(links.join(dealt(low), "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                       .unionAll(low.select("u", F.col("low").alias("v"))).distinct(), "components")
        before, state = state, links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            return links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))

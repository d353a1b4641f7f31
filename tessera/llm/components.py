"""Connected groups of a link table, by alternating star contractions.

Each step links every vertex to the smallest vertex it can see, once among its larger and once
among its smaller neighbours, until each group is one star around its smallest vertex. A step
is two minimum aggregations and joins: neighbours are never gathered, however many one has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high"))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    return (
        both.join(least, "high").filter("low > high")
        .select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    inner = edges.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return inner.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """``links``: two id columns. Returns (id, component) for every id that has a smaller one in
    its group; the component is the group's smallest id. Nulls and links of an id to itself are
    ignored.
    """
    a, b = links.columns
    edges = stage(
        links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        "links",
    )
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low").cast("long"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
        seen, edges = state, stage(_small_star(_large_star(edges)), "links")

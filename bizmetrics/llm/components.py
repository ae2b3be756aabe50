"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizmetrics.llm.frames import spread_join, store


def _least(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the least node ``m`` among u and what u is linked to."""
    least = links.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    return spread_join(links, least, "u")


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")).first()
    return row["n"], row["x"]


def components(links: DataFrame) -> DataFrame:
    """The least node reachable from every node of ``links`` (u, v), as (node, root).

    Links are rewritten by turns, to hang larger and then smaller neighbours on the least
    neighbour, until nothing changes. The rounds grow with the logarithm of the longest
    chain; every round is written to the shared folder. A node with very many links is
    never gathered: only its least neighbour is, by a sum that starts before the shuffle.
    """
    now = store(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v").distinct(), "components")
    before, state = None, _state(now)
    while state != before and state[0]:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _least(large.distinct())
        hung = small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("l"))
        now = store(hung.select("l.*").filter("u > v").distinct(), "components")
        before, state = state, _state(now)
    return now.select(F.col("u").alias("node"), F.col("v").alias("root"))

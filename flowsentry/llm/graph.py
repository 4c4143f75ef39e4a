"""Connected components of a large link table, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); ``component`` is the smallest id
    that can be reached.

    Alternates two steps until nothing changes: every id hangs its larger neighbours on its
    smallest one, then every id hangs its smaller neighbours and itself there. Both only
    group and join, so an id with very many links is no burden for one task, and the number
    of rounds grows with the logarithm of the longest chain. The joins are merge joins: links
    take far less room in files than in memory, so they could pass for small and be broadcast."""
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct(), "links")
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = written(large, "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest.hint("merge"), "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = written(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
    hung = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return hung.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

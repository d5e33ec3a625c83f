"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.tables import discard, stored

TASK_LINKS = 100_000  # links in one task, about


def connected(edges: DataFrame) -> DataFrame:
    """Name every node of ``edges`` (a, b) by the smallest node that it is connected to: node and root.

    Two steps alternate until nothing changes: each node links its larger neighbours, then its
    smaller ones, to the smallest node it knows.  The number of rounds grows with the logarithm
    of a component's size, and no node's links are ever brought together in one row.  A round has
    as many tasks as its links need, and its table is deleted once the next one is written.
    """
    tasks = 1

    def linked(pairs: DataFrame) -> DataFrame:
        """Each pair (a, b) with the smallest of a and all b."""
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        return pairs.join(least, "a").coalesce(tasks)

    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    state = (edges.count(), None)
    while True:
        tasks = 1 + state[0] // TASK_LINKS
        before, edges = edges, edges.coalesce(tasks)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = linked(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = linked(large.filter("a <> b"))
        small = down.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(down.select("a", F.col("m").alias("b")))
        edges = stored(small.filter("a <> b").distinct().coalesce(tasks), "components")
        discard(before)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now

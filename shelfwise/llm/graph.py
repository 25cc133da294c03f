"""Connected components of a graph that no single task or the driver ever holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach; ``links`` has ids a and b, in any order and with repeats.

    Large and small stars take turns: every node first ties its larger neighbours, then its smaller ones and itself, to
    the smallest id it sees, until nothing changes. Each round is written to the shared folder. Returns id and component.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = edges.withColumnRenamed("b", "n").join(smallest.withColumnRenamed("a", "n"), "n")
        large = large.select("a", F.col("root").alias("b")).where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", "root"), F.struct(F.col("b").alias("a"), "root"))).alias("e"))
        edges = stored(small.select("e.a", F.col("e.root").alias("b")).where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now

"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgrid.llm.common import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the smallest node of its component.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its smallest one, then its smaller neighbours. The number of rounds grows with the
    logarithm of the longest path; each node only ever meets the one row of its minimum.
    """
    def state(e: DataFrame):
        return e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    def handed(e: DataFrame, larger: bool) -> DataFrame:
        if larger:
            e = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = e.groupBy("a").agg(F.min("b").alias("least"))
        met = e.join(least, "a")
        if larger:
            out = met.filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        else:
            out = met.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
            out = out.unionByName(least.select("a", F.col("least").alias("b")))
        return out.distinct()

    # From the larger to the smaller end.
    now = saved(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, seen = None, state(now)
    while seen != before:
        now = saved(handed(handed(now, larger=True), larger=False))
        before, seen = seen, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

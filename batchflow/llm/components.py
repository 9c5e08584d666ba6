"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchflow.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of ids),
    where ``component`` is the smallest node that it is connected to.

    Large-star and small-star steps alternate: each replaces a node's links by
    links to the smallest node around it, until every component is one star.
    The number of rounds grows with the logarithm of the longest path.  Links
    are only joined and aggregated by node; each round is stored.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    current = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where("node <> component")
    current = store(current.distinct(), "components")
    while True:
        both = current.union(current.select("component", "node")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))
        large = (
            both.join(smallest, "node").where("other > node").select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct()
        )
        smallest = large.groupBy("node").agg(F.min("other").alias("smallest"))
        small = large.join(smallest, "node").where("other <> smallest").select(F.col("other").alias("node"), "smallest")
        following = store(small.union(smallest).distinct().toDF("node", "component"), "components")
        changed = following.join(current, ["node", "component"], "left_anti").isEmpty()
        if changed and following.count() == current.count():
            return following.union(following.select("component", "component").distinct())
        current = following

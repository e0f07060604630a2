"""Connected components of a large graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that isn't itself the smallest of its component.

    Distributed union-find: in each pass every node ties its larger neighbours,
    then its smaller ones, to the smallest neighbour it knows.  The links turn
    into stars around each component's smallest node in a number of passes that
    grows with the logarithm of the longest path.  No pass holds more rows than
    twice the links, and each is written to the checkpoint folder, so a lost
    executor costs one pass.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u != v").distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("low", "u").alias("low"))
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        edges = (large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .where("u != v").unionByName(lowest.select("u", F.col("low").alias("v")))
                 .distinct().checkpoint())

"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import checkpointed


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    ``links`` holds every link once, larger node first. Only per-node minima
    are shuffled whole; the join back to the links may be split by Spark where
    one node has very many of them.
    """
    if larger_only:  # all neighbours of a node decide, those above it move
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:  # the neighbours below a node decide, they and the node move
        both = links
    least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    pairs = both.join(least, "a")
    if larger_only:
        moved = pairs.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = pairs.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; the component is its smallest node.

    ``links`` has two long columns a and b; self-links, repeated and reversed
    links are fine. Alternates two star steps until nothing changes, which
    takes a number of rounds that grows with the logarithm of the longest chain.
    """
    links = checkpointed(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    )
    state = None
    while True:
        links = checkpointed(_star(_star(links, larger_only=True), larger_only=False))
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b"), F.col("b")).distinct()
            )
        state = now

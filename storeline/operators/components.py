"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.session import ensure_checkpoints


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` links to their end by pointer jumping: each pass doubles the distance covered."""
    while True:
        above = parents.select(F.col("id").alias("parent"), F.col("parent").alias("grandparent"))
        jumped = (parents.join(above, "parent", "left")
                  .select("id", F.coalesce("grandparent", "parent").alias("parent"),
                          F.col("grandparent").isNotNull().alias("moved")).checkpoint())
        parents = jumped.select("id", "parent")
        if jumped.where("moved").isEmpty():
            return parents


def component_labels(edges: DataFrame) -> DataFrame:
    """Give each node that is linked to a smaller one the least node of its component.

    ``edges`` has ``src`` and ``dst`` of any orderable type; loops, repeated and
    null links are ignored.  Returns ``id`` and ``label`` for every node that is
    not itself the least of its component.

    Every round, each node hooks onto its least smaller neighbour, the chains
    that arise are shortened by pointer jumping, and each component found so
    far is merged into one node.  The links shrink with every round and the
    rounds grow with the logarithm of the longest path, not with its length.
    Minima are combined before the shuffle, so a node with very many links
    sends one row per task.
    """
    ensure_checkpoints(edges.sparkSession)
    ordered = lambda a, b: (F.greatest(a, b).alias("src"), F.least(a, b).alias("dst"))
    links = edges.select(*ordered(F.col("src"), F.col("dst"))).where("src != dst").distinct().checkpoint()
    labels = links.select(F.col("src").alias("id"), F.col("dst").alias("label")).limit(0)
    while not links.isEmpty():
        merged = _roots(links.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("parent")))
        step = merged.withColumnRenamed("id", "label")
        labels = (labels.join(step, "label", "left").select("id", F.coalesce("parent", "label").alias("label"))
                  .unionByName(merged.withColumnRenamed("parent", "label")).checkpoint())
        up = lambda end: merged.select(F.col("id").alias(end), F.col("parent").alias(f"{end}_root"))
        links = (links.join(up("src"), "src", "left").join(up("dst"), "dst", "left")
                 .select(*ordered(F.coalesce("src_root", "src"), F.coalesce("dst_root", "dst")))
                 .where("src != dst").distinct().checkpoint())
    return labels

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint, discard


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (a, b); ``component`` is the smallest id reachable.

    Every round, a node takes the smallest label among its neighbours' and its
    own, and then that label's own label, so that chains shorten to a fraction
    in each round. A node with very many links is reduced before the shuffle.
    Nothing is gathered on the driver but the number of changes.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = checkpoint(links.where("a <> b").select(F.explode(ways).alias("way")).select("way.*").distinct())
    labels = checkpoint(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near")))
        better = checkpoint(labels.join(near, labels["id"] == near["a"], "left").select(
            "id", F.least("component", F.coalesce("near", "component")).alias("component"),
            F.col("component").alias("old")))
        if better.where("component <> old").isEmpty():
            discard(both, better)
            return labels
        target = better.select(F.col("id").alias("t"), F.col("component").alias("further"))
        further = checkpoint(better.join(target, better["component"] == target["t"], "left")
                             .select("id", F.least("component", F.coalesce("further", "component")).alias("component")))
        discard(labels, better)
        labels = further

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every end of ``links`` (columns a, b).

    Each pass takes the smallest label among a node and its neighbours, then
    the label of that label, so long chains shrink quickly.  Labels are
    checkpointed to the shared folder after each pass.  Repeated links and
    links of a node to itself are harmless; no links give no rows.
    """
    both = links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy("id").agg(F.least(F.col("id"), F.min("other")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("component").alias("near"))
        hooked = labels.join(near, "id").select("id", F.least("component", "near").alias("via"), F.col("component").alias("was"))
        root = labels.select(F.col("id").alias("via"), F.col("component").alias("root"))
        moved = hooked.join(root, "via").select("id", F.least("via", "root").alias("component"), "was").checkpoint()
        if moved.where(F.col("component") != F.col("was")).isEmpty():
            return labels
        labels = moved.drop("was")

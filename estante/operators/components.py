"""Connected components of a link table that grows with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estante.sources.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) of every node in ``links`` (a, b).

    Each round gives every node the smallest label among itself and its
    neighbours, then follows that label to the label's own label, so chains
    shrink by half a round. Rounds are cut off by checkpoints; only one count
    returns to the driver. All tables here grow with the links, so none is gathered there for a broadcast, round after round.
    """
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b").hint("merge"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near.hint("merge"), "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jumped = lower.join(labels.select(F.col("node").alias("via"), F.col("component").alias("beyond")).hint("merge"), "via")
        following = checkpointed(jumped.select("node", "old", F.least("via", "beyond").alias("component")))
        changed = following.where("old <> component").limit(1).count()
        labels = following.drop("old")
        if not changed:
            return labels

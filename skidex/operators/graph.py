"""Connected groups of features that share external ids (likely duplicates).

The graph is bipartite: features on one side, external ids (source_type, source_id) on the
other.  Labels start as each feature's own id and are propagated by alternating minimum
aggregations (feature -> external id -> feature) until no label changes, so every group
ends labelled with its lowest feature id.  After each propagation a pointer-jumping step
replaces a label by the label of that label (labels only ever decrease within a group), so
long chains converge in a number of rounds logarithmic in their length.  The aggregations
are partial, so an external id shared by a huge number of features does not gather them in
one task.  Lineage is cut with a reliable checkpoint every few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skidex.session import checkpoint_root


def connected_groups(links: DataFrame, checkpoint_every: int = 3, max_rounds: int = 1000,
                     rounds: list | None = None) -> DataFrame:
    """(feature_id, label) with label = lowest feature id of its connected group.

    ``rounds``, when given, receives the number of rounds used.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.select("feature_id", F.struct("source_type", "source_id").alias("key"))
             .dropDuplicates(["feature_id", "key"])
             .checkpoint(eager=True))
    labels = edges.select("feature_id").distinct().withColumn("label", F.col("feature_id"))
    for rnd in range(1, max_rounds + 1):
        key_label = (edges.join(labels, "feature_id")
                     .groupBy("key").agg(F.min("label").alias("label")))
        proposed = (edges.join(key_label, "key")
                    .groupBy("feature_id").agg(F.min("label").alias("proposed")))
        propagated = (labels.join(proposed, "feature_id", "left")
                      .select("feature_id", F.col("label").alias("old"),
                              F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("label")))
        parents = propagated.select(F.col("feature_id").alias("label"), F.col("label").alias("grand"))
        updated = (propagated.join(parents, "label", "left")
                   .select("feature_id", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label")))
                           .alias("label"), "old")
                   .withColumn("changed", F.col("label") < F.col("old")).drop("old"))
        if rnd % checkpoint_every == 0:
            updated = updated.checkpoint(eager=True)
        else:
            updated = updated.cache()
        changed = updated.where(F.coalesce(F.col("changed"), F.lit(False))).limit(1).count()
        labels = updated.select("feature_id", "label")
        if changed == 0:
            if rounds is not None:
                rounds.append(rnd)
            return labels
    raise RuntimeError("label propagation did not converge")


def source_id_clusters(links: DataFrame) -> DataFrame:
    """Features in a group of two or more, with the group's lowest id and its size."""
    groups = connected_groups(links)
    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (groups.join(sizes, "label").where(F.col("cluster_size") >= 2)
            .select("feature_id", F.col("label").alias("cluster_id"), "cluster_size"))

"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skidex.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, label) of every node in ``links`` (x, y); label is its component's lowest node.

    In each round a node takes the lowest label among its neighbours and then the label of that
    label, so long chains shrink quickly.  Every round is written and read back, which keeps plans
    short and lets lost executors rejoin; groups are only ever aggregated, never gathered.
    """
    ends = stored(links.select(F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))).alias("e"))
                  .select("e.*").distinct(), "component-links")
    labels = stored(ends.groupBy("x").agg(F.min("y").alias("y")).select(F.col("x").alias("node"), F.least("x", "y").alias("label")), "component-labels")
    while True:
        low = ends.join(labels.toDF("y", "label"), "y").groupBy("x").agg(F.min("label").alias("low")).toDF("node", "low")
        near = labels.join(low, "node").select("node", F.col("label").alias("old"), F.least("label", "low").alias("label"))
        jump = labels.toDF("label", "further")
        labels = stored(near.join(jump, "label").select("node", F.least("label", "further").alias("label"),
                                                        (F.least("label", "further") < F.col("old")).alias("moved")), "component-labels")
        if labels.where("moved").isEmpty():
            return labels.select("node", "label")
        labels = labels.select("node", "label")

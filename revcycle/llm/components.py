"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``, comparable ids).

    The component is the smallest node that can be reached. Each round gives a node the
    smallest label among its neighbours and then that label's own label, so long chains
    settle in few rounds; rounds go on until no label changes. Nodes without links are not
    listed. Labels and links stay distributed; rounds are kept in the shared folder.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")))
    while True:
        heard = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("component").alias("heard"))
        lower = labels.join(heard, labels.node == heard.a).select(
            "node", F.least("component", "heard").alias("component"), (F.col("heard") < F.col("component")).alias("moved")
        )
        root = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        jumped = stored(
            lower.join(root, "component", "left").select(
                "node",
                F.least("component", F.coalesce("root", "component")).alias("component"),
                (F.col("moved") | (F.col("root") < F.col("component"))).alias("moved"),
            )
        )
        labels = jumped.select("node", "component")
        if jumped.where("moved").isEmpty():
            return labels

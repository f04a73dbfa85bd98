"""Connected components for graphs that are almost star-shaped, such as near-duplicate graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from tallyhouse.operators.keyed import lookup
from tallyhouse.session import attach_observation
from tallyhouse.sources.workspace import Workspace


def connected_components(workspace: Workspace, edges_df: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges ``(node, root)`` with ``node > root``.

    The minimum node itself has no output row. In each iteration, a node's edge to its smallest
    neighbour is shortcut by one hop, and its other edges are reattached to those neighbours (Liu
    and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). Stars
    converge in one iteration and chains of length n in about log(n). A node's edges are never
    collected in one place.
    """
    while True:
        parents_df = edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        joined_df = lookup(
            lookup(edges_df, parents_df, "node"),
            parents_df.toDF("root", "above"),
            "root",
        )
        dst = coalesce("above", "root")
        src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
        is_changed = (col("root") != col("parent")) | col("above").isNotNull()
        updated_df = joined_df.filter(src != dst).select(
            greatest(src, dst).alias("node"),
            least(src, dst).alias("root"),
            is_changed.alias("moved"),
        )
        deduplicated_df = updated_df.groupBy("node", "root").agg(
            F.max("moved").alias("moved")
        )
        observed_df, observation = attach_observation(
            deduplicated_df, moved=count_if("moved")
        )
        edges_df = workspace.store(observed_df.drop("moved"))
        if not observation.get["moved"]:
            return edges_df

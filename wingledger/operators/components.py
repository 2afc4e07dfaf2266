"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
a chain of n nodes takes about log n iterations, and no step collects a node's neighbours in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingledger.operators.skew import skew_join
from wingledger.sources.scratch import materialize


def component_roots(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is the minimum node in its component."""
    endpoints = (src_col, dst_col)
    edges = materialize(
        _distinct_edges(
            edges_df.select(
                F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
            )
        )
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("root")).distinct()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    joined = skew_join(
        edges,
        _min_root_per_node(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return _distinct_edges(
        joined.select("node", F.coalesce("lowest", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's edge to its minimum root, and connect its other roots to that minimum."""
    joined = skew_join(edges, _min_root_per_node(edges), ["node"])
    src_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _distinct_edges(
        joined.select(src_node.alias("node"), F.col("lowest").alias("root"))
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("has_root") == 1) & (F.col("links") > 1)).isEmpty()

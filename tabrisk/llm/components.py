"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges point from a ``child`` to a smaller ``parent``. They are rewired until each component is a star.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.frames import join_large_lookup
from tabrisk.workspace import checkpoint_dataframe


def _orient_edges(edges: DataFrame, src: str | Column, dst: str | Column) -> DataFrame:
    oriented = edges.select(
        F.greatest(src, dst).alias("child"), F.least(src, dst).alias("parent")
    )
    return oriented.filter(F.col("child") != F.col("parent"))


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and at least one other edge, each with its ``smallest`` neighbour."""
    adjacency = edges.toDF("node", "neighbour").union(edges.select("parent", "child"))
    nodes = adjacency.groupBy("node").agg(
        F.min("neighbour").alias("smallest"), F.count("*").alias("degree")
    )
    return nodes.filter(
        (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
    ).drop("degree")


def _large_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reattach each child to its parent's smallest neighbour."""
    joined = join_large_lookup(
        edges, unsettled.withColumnRenamed("node", "parent"), "parent"
    )
    return _orient_edges(joined, "child", F.coalesce("smallest", "parent"))


def _small_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Keep each child's smallest parent and attach the child's other parents to it."""
    joined = join_large_lookup(
        edges, unsettled.withColumnRenamed("node", "child"), "child"
    )
    dst = F.when(F.col("smallest") < F.col("parent"), F.col("smallest")).otherwise(
        F.col("child")
    )
    return _orient_edges(joined, "parent", dst)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (child, parent) rows mapping each non-root node to its root, the smallest node in its component.

    ``edge_list`` has two columns of the same orderable type. Self-loops, duplicate edges and edges with a null
    endpoint are ignored. Every step is checkpointed, and high-degree nodes are split across several tasks.
    """
    edges = checkpoint_dataframe(
        _orient_edges(edge_list.toDF("one", "other"), "one", "other")
    )
    steps = cycle((_small_star, _large_star))
    while not (
        unsettled := checkpoint_dataframe(_find_unconverged_nodes(edges))
    ).isEmpty():
        edges = checkpoint_dataframe(next(steps)(edges, unsettled).distinct())
    return edges

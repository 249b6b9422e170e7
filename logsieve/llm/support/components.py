"""Connected components of a graph given as an edge list of ``doc_id`` and ``other_id``."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, greatest, least

from logsieve.operators.skew import with_group_totals
from logsieve.scratch import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each connected ``doc_id`` to its ``component_id``, the smallest reachable id. That id itself gets no row.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al., "Connected components
    in MapReduce and beyond", 2014). The edge count never grows, and a path of n nodes takes about log n iterations.
    """
    directed_edges = edges.where("doc_id != other_id").select(
        greatest("doc_id", "other_id").alias("doc_id"),
        least("doc_id", "other_id").alias("other_id"),
    )
    directed_edges = workspace.save(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = workspace.save(_small_star(_large_star(directed_edges)))
    return directed_edges.withColumnRenamed("other_id", "component_id")


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to a forest with the same components and at most one outgoing edge per id."""
    ids, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = inverse.reshape(2, -1)
    roots = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    non_root = roots != np.arange(len(ids))
    return ids[non_root], ids[roots[non_root]]


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other_id", "doc_id"))


def _is_star_forest(edges: DataFrame) -> bool:
    has_smaller = bool_or(col("other_id") < col("doc_id"))
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("doc_id")
        .agg((has_smaller & (count("*") > 1)).alias("unsettled"))
    )
    return nodes.where("unsettled").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    with_min = with_group_totals(
        _symmetrise_edges(edges), ["doc_id"], ["other_id"], smallest=(F.min, "other_id")
    )
    larger = with_min.where("other_id > doc_id")
    return larger.select(
        col("other_id").alias("doc_id"), least("doc_id", "smallest").alias("other_id")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum. ``edges`` must point to the smaller id."""
    with_min = with_group_totals(
        edges, ["doc_id"], ["other_id"], smallest=(F.min, "other_id")
    )
    new_edges = with_min.select(
        explode(array("doc_id", "other_id")).alias("doc_id"),
        col("smallest").alias("other_id"),
    )
    return new_edges.where("doc_id != other_id").distinct()

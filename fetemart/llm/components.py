"""Connected components, computed locally within a task or distributed over an edge DataFrame."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from fetemart.llm.tables import join_skewed_totals, stored


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node reachable via the ``left``-``right`` edges."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(
        F.min("parent").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    joined = join_skewed_totals(edges, _min_parents(edges, "parent"), "parent", "left")
    return joined.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    joined = join_skewed_totals(edges, _min_parents(edges, "node"), "node")
    return joined.selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, children)"
    )
    violations = (
        endpoints.groupBy("node")
        .agg((F.sum("parents") + F.max("children")).alias("roles"))
        .filter("roles > 1")
    )
    return violations.count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` has two integer columns. Self-loops, duplicate edges and edges with a null endpoint are
    ignored. Uses the large-star and small-star steps from Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014): the edge count never grows, and a path graph converges in a
    logarithmic number of iterations.
    """
    directed = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("parent")
    )
    current_edges = stored(directed.filter("node != parent").distinct())
    while not _is_star_forest(current_edges):
        current_edges = stored(_small_star(_large_star(current_edges)).distinct())
    return current_edges.withColumnRenamed("parent", "component")


def with_components(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` by joining on ``node_col``. Unmatched nodes default to their own ID."""
    joined = df.join(components.toDF(node_col, "component_id"), node_col, "left")
    return joined.withColumn("component_id", coalesce("component_id", node_col))

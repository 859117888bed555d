"""Connected components for graphs of any size, using only joins and aggregations.

Implements randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each node merges into the node with the lowest hash in its neighbourhood, so the
graph shrinks by a constant factor per iteration regardless of its diameter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from hourcast.llm.frames import join_salted, compute_salt_counts, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``a``-``b`` with its ``component``, the id of one member.

    Edges are undirected; duplicates, self-loops and edges with a null endpoint are ignored. No
    adjacency lists are built: edges of high-degree nodes are aggregated before the shuffle and
    salted in joins. Each iteration is materialized, so losing an executor costs at most one.
    """
    history = []
    edges = materialize(_to_undirected_edges(edge_list))
    while not edges.isEmpty():
        # Use each hash order twice: a star's hub merges with its minimum leaf, then the rest do.
        mapping = materialize(_label_by_min_neighbour(edges, order=len(history) // 2))
        hot_keys = compute_salt_counts(mapping, "node", "degree")
        history.append((mapping.drop("degree"), hot_keys))
        # Relabelling one endpoint can create duplicates. The edge hash spreads them across salts.
        edges = edges.withColumn("link", F.hash("a", "b"))
        edges = materialize(
            _to_undirected_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", mapping, hot_keys),
                    "b",
                    mapping,
                    hot_keys,
                )
            )
        )
    if not history:
        return edges.select(col("a").alias("node"), col("b").alias("component"))
    labels, _ = history.pop()
    # Only neighbours merge into a node, so an iteration's large components are among its hot keys.
    for mapping, hot_keys in reversed(history):
        labels = materialize(_relabel_nodes(mapping, "component", labels, hot_keys))
    return labels


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _label_by_min_neighbour(edges: DataFrame, order: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return xxhash64(lit(order), node)

    min_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_node.alias("first")
    )
    component = min_by("first", hash_node("first")).alias("component")
    return candidates.groupBy("node").agg(component, count("*").alias("degree"))


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unlabelled nodes unchanged."""
    mapping = labels.select(
        col("node").alias(column), col("component").alias("new_name")
    )
    joined = join_salted(df, mapping, column, hot_keys, "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)

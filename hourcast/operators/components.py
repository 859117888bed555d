"""Connected components for graphs whose edges link nodes with nearby IDs.

Spatiotemporal graphs have this property when node IDs are assigned hour by hour. Label propagation
would need as many shuffles as a component's diameter. Instead, node IDs are partitioned into
blocks. Each block is solved in one task, and only cross-block edges move on to the next level,
which uses wider blocks. The number of levels is logarithmic in the time span.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from hourcast.operators.reuse import checkpointed


def label_components(
    nodes: DataFrame, edges: DataFrame, block_width: int, widening: int = 64
) -> DataFrame:
    """Add ``component``, the smallest node ID in the connected component of each ``node``.

    ``edges`` holds non-negative node IDs in ``source`` and ``target``. At the first level, a task
    holds the distinct edges within a range of ``block_width`` IDs. At later levels, it holds the
    distinct cross-block edges between ``widening`` blocks of the previous level.
    """
    labelled = nodes.selectExpr("*", "node AS component")
    while True:
        edges = checkpointed(edges.distinct())
        bounds = edges.selectExpr(
            "min(least(source, target))", "max(greatest(source, target))"
        )
        min_node, max_node = bounds.first()
        if min_node is None:
            return labelled
        block_sql = f"(source - {min_node}) DIV {block_width}"
        is_intra_block = f"{block_sql} = (target - {min_node}) DIV {block_width}"
        block_edges = edges.where(is_intra_block).selectExpr(
            "*", f"{block_sql} AS block"
        )
        roots = checkpointed(_label_block_components(block_edges))
        labelled = _relabel(labelled, "component", roots)
        if max_node - min_node < block_width:
            return labelled
        cross_block_edges = edges.where(f"NOT {is_intra_block}")
        edges = _relabel(_relabel(cross_block_edges, "source", roots), "target", roots)
        block_width *= widening


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots.withColumnRenamed("member", column), column, "left")
        .withColumn(column, coalesce("root", column))
        .drop("root")
    )


def _label_block_components(block_edges: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors don't need to import this package.
    def find_component_roots(edges: pd.DataFrame) -> pd.DataFrame:
        members, endpoints = np.unique(
            edges[["source", "target"]].to_numpy(), return_inverse=True
        )
        endpoints = endpoints.reshape(-1, 2)
        parent = np.arange(len(members))
        while len(endpoints):
            np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        is_merged = parent != np.arange(len(members))
        return pd.DataFrame(
            {"member": members[is_merged], "root": members[parent[is_merged]]}
        )

    return block_edges.groupBy("block").applyInPandas(
        find_component_roots, "member BIGINT, root BIGINT"
    )

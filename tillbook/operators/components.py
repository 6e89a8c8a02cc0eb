"""Connected components by iterative graph contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration maps every
node to a representative, the minimum of itself and its neighbours in a new pseudo-random order, and rewrites the edges
to connect representatives. The graph is expected to shrink by a constant factor each time, so even a long chain
takes a logarithmic number of iterations, and the total cost is a small multiple of the first iteration's.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import explode_rows
from tillbook.operators.skew import KeySpread
from tillbook.sources.scratch import Workspace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized table of ``node`` and ``component`` (a member's id) for nodes with an edge to another.

    ``edges`` has the columns ``node`` and ``other``; direction and duplicates are ignored. Each iteration's
    edges are freed as soon as those of the next are materialized.
    """
    with Workspace() as workspace:
        iterations = []
        edges = workspace.store(_symmetrize_edges(edges))
        while edge_count := edges.count():
            representatives = workspace.store(
                _select_representatives(edges, seed=len(iterations))
            )
            key_spread = KeySpread.of_counts(representatives, edge_count, "node")
            representatives, previous_edges = representatives.drop("rows"), edges
            # A node represents only itself and its neighbours, so only a hot node can be a hot representative.
            iterations.append((representatives, replace(key_spread, keys=("leader",))))
            for _ in ("node", "other"):
                edges = key_spread.join(edges, representatives).selectExpr(
                    "other AS node", "leader AS other"
                )
            edges = workspace.store(_symmetrize_edges(edges))
            workspace.free(previous_edges)

        components = (iterations.pop()[0] if iterations else edges).toDF(
            "node", "component"
        )
        for representatives, key_spread in reversed(iterations):
            merged = key_spread.join(
                representatives, components.withColumnRenamed("node", "leader"), "left"
            )
            components = merged.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        return materialize(components)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    src, dst = F.col("node"), F.col("other")
    bidirectional = explode_rows(
        {"node": src, "other": dst}, {"node": dst, "other": src}
    )
    return edges.filter(src != dst).select(bidirectional).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    src_key, dst_key = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("place"),
            F.col(endpoint).alias("id"),
        )
        for endpoint in ("node", "other")
    )
    return edges.groupBy("node").agg(
        F.min(F.least(src_key, dst_key))["id"].alias("leader"),
        F.count("*").alias("rows"),
    )

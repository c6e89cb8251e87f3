"""Connected components of linked rows: collapse exact duplicates, then follow edges transitively."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorline.llm.batches import map_groups
from tenorline.llm.joins import salted_join
from tenorline.session import Scratch

EDGES_PER_TASK = 500_000


def build_distinct_nodes(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate to one ``node`` per ``fingerprint``, with its minimum ``id`` and its number of ``copies``.

    Node ids are non-deterministic, so the result must be materialized before use.
    """
    deduped_df = df.groupBy("fingerprint", *extra_columns).agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    return deduped_df.withColumn("node", F.monotonically_increasing_id())


def with_representative(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum ``(id, fingerprint)`` in each node's component. Null ids sort last."""
    rooted_df = with_root(nodes_df, roots_df)
    sort_key = F.struct(F.isnull("id").alias("unnamed"), "id", "fingerprint")
    representatives_df = rooted_df.groupBy("root").agg(F.min(sort_key).alias("leader"))
    return salted_join(rooted_df, representatives_df, ["root"], "node").drop("root")


def with_root(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return df.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def connected_components(
    links: DataFrame, scratch: Scratch, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce edges ``(node, root)``, directed towards the smaller node, to one edge to the component's minimum.

    Two steps alternate until every component is a star: local contraction of blocks of about
    ``edges_per_task`` edges, and pointer jumping, which redirects each edge to the smallest node that
    its root points to. To avoid skew from a huge star, edges are partitioned by both endpoints in the
    first iteration, and by the larger endpoint afterwards, once the star's centre is its smallest node.
    """
    links = scratch.table(
        links.select("node", "root").filter("node != root").distinct()
    )
    partition_hash = F.xxhash64("node", "root")
    while not _has_converged(links):
        block = F.pmod(partition_hash, F.lit(math.ceil(links.count() / edges_per_task)))
        partition_hash = F.xxhash64("node")
        links = scratch.table(
            map_groups(links, [block], _contract_edges, ["node", "root"])
        )
        if _has_converged(links):
            break
        parents_df = links.groupBy("node").agg(F.min("root")).toDF("root", "onward")
        joined_df = salted_join(links, parents_df, ["root"], "node", "left")
        links = scratch.table(
            joined_df.select(
                "node", F.coalesce("onward", "root").alias("root")
            ).distinct()
        )
    return links


def _has_converged(links: DataFrame) -> bool:
    """Return whether no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints_df = links.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, leaves, arrives)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        (F.sum("leaves") + F.max("arrives")).alias("degree")
    )
    return degrees_df.filter("degree > 1").count() == 0


def _contract_edges(links: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    nodes, roots = find_local_roots(links["node"].to_numpy(), links["root"].to_numpy())
    return nodes[nodes != roots], roots[nodes != roots]


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parent]

"""Near-duplicate embedding detection using cross-polytope LSH and exact cosine similarity.

Identical vectors are collapsed into one node. Vectors are joined in only for nodes that share a bucket,
and buckets are compared tile by tile using matrix multiplication. Each tile returns link counts and a
spanning forest rather than all matching pairs, and a pair is counted only in its lowest shared bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorline.llm.batches import map_groups
from tenorline.llm.buckets import TILE_KEYS, drop_singleton_buckets, with_tiles
from tenorline.llm.components import (
    connected_components,
    build_distinct_nodes,
    find_local_roots,
    with_representative,
)
from tenorline.llm.cross_polytope import NUM_AXES, probe_buckets, normalize_rows
from tenorline.llm.expressions import fingerprint
from tenorline.llm.joins import salted_join
from tenorline.session import Scratch, materialize


@dataclass(frozen=True)
class CrossPolytopeSpec:
    """LSH parameters. More hashes produce smaller buckets; more tables and probes improve recall."""

    threshold: float = 0.98
    n_tables: int = 6
    n_hashes: int = 4
    n_probes: int = 4
    block_rows: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.n_tables * (2 * NUM_AXES) ** self.n_hashes >= 2**63
            or not 1 <= self.n_probes <= NUM_AXES
        ):
            raise ValueError(
                f"Bucket numbers must fit 63 bits, with 1 to {NUM_AXES} probes per table"
            )


def cluster_embedding_duplicates(
    vectors_df: DataFrame,
    spec: CrossPolytopeSpec = CrossPolytopeSpec(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Cluster near-duplicates, returning the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they share a bucket and their double-precision cosine similarity is at least
    the threshold. If ``within`` is set, that column must also be equal and non-null. Vectors of different
    dimensions are never linked, nor are vectors that are null, empty or zero, or that contain a null or
    non-finite element. Duplicate rows are linked to each other like any other identical vectors.
    ``component_id`` is the minimum id in the connected component, and is null only if all its ids are.
    """
    scope = F.col(within) if within else F.lit(0)
    is_finite = F.forall(
        vector_column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = scope.isNotNull() & is_finite & F.exists(vector_column, lambda x: x != 0)
    fingerprinted_df = vectors_df.select(
        F.col(id_column).alias("id"),
        scope.alias("scope"),
        F.col(vector_column).alias("vector"),
        F.when(is_valid, fingerprint(scope, vector_column)).alias("fingerprint"),
    )
    valid_df = fingerprinted_df.filter("fingerprint IS NOT NULL")
    invalid_df = fingerprinted_df.filter("fingerprint IS NULL")
    with Scratch() as scratch:
        nodes_df = build_distinct_nodes(valid_df, "scope", "vector")
        nodes_df = scratch.table(
            nodes_df.withColumn("codes", _lsh_bucket_codes(F.col("vector"), spec))
        )
        edges_df = scratch.table(_compare_within_buckets(nodes_df, spec))
        degrees_df = edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        clustered_df = with_representative(
            nodes_df.drop("scope", "vector", "codes"),
            connected_components(edges_df, scratch),
        )
        summary_df = clustered_df.join(degrees_df, "node", "left").select(
            "fingerprint",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.col("leader.id").alias("component_id"),
        )
        joined_df = salted_join(
            valid_df.select("id", "fingerprint"), summary_df, ["fingerprint"], "id"
        )
        result_df = joined_df.select("id", "n_links", "component_id").union(
            invalid_df.select("id", F.lit(0), "id")
        )
        result_df = result_df.withColumn(
            "kept", F.col("id").eqNullSafe(F.col("component_id"))
        )
        return materialize(result_df).withColumnRenamed("id", id_column)


def _lsh_bucket_codes(vector: Column, spec: CrossPolytopeSpec) -> Column:
    @F.arrow_udf("array<long>")
    def cross_polytope(vectors: pa.Array) -> pa.Array:
        codes = np.empty((len(vectors), spec.n_tables * spec.n_probes), np.int64)
        dims = vectors.value_lengths().to_numpy()
        for dim in np.unique(dims).tolist():
            indices = np.flatnonzero(dims == dim)
            for chunk in np.array_split(
                indices, min(len(indices), 1 + (len(indices) * dim >> 16))
            ):
                unit_vectors = normalize_rows(_to_matrix(vectors.take(chunk)))
                codes[chunk] = probe_buckets(
                    unit_vectors, spec.n_tables, spec.n_hashes, spec.n_probes, spec.seed
                )
        return pa.FixedSizeListArray.from_arrays(codes.ravel(), codes.shape[1]).cast(
            pa.list_(pa.int64())
        )

    return cross_polytope(vector)


def _compare_within_buckets(nodes_df: DataFrame, spec: CrossPolytopeSpec) -> DataFrame:
    """Return, per tile and linked node, the smallest reachable node and the number of linked rows in that tile."""

    def compare_tile(tile: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        node_ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        low, high = (
            np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
            for side in ("in_low", "in_high")
        )
        unit_vectors = normalize_rows(_to_matrix(tile["vector"]))
        adjacency = unit_vectors[low] @ unit_vectors[high].T >= spec.threshold
        if len(low) == len(tile):
            adjacency &= node_ids[low, None] < node_ids[high]
        if adjacency.any():
            lower_buckets = _bucket_membership_matrix(
                _to_matrix(tile["codes"]), below=tile["code"][0].as_py()
            )
            adjacency &= lower_buckets[low] @ lower_buckets[high].T == 0
        src, dst = np.nonzero(adjacency)
        if not len(src):
            return src, src, src
        n_links = np.zeros(len(tile), np.int64)
        n_links[low] += adjacency @ copies[high]
        n_links[high] += copies[low] @ adjacency
        linked = np.flatnonzero(n_links)
        return (
            *find_local_roots(node_ids[low[src]], node_ids[high[dst]]),
            n_links[linked[np.argsort(node_ids[linked])]],
        )

    probes_df = nodes_df.select(
        "node",
        "scope",
        F.size("vector").alias("length"),
        F.explode("codes").alias("code"),
    )
    members_df = drop_singleton_buckets(
        probes_df.select(
            F.xxhash64("scope", "length", "code").alias("bucket"), "code", "node"
        )
    )
    candidates_df = members_df.join(nodes_df.drop("id", "fingerprint"), "node")
    tiles_df = with_tiles(
        candidates_df, spec.block_rows, n_settled=F.lit(0), is_settled=F.lit(False)
    )
    keys = [*TILE_KEYS, "scope", "code", F.size("vector")]
    return map_groups(
        tiles_df.drop("size"), keys, compare_tile, ["node", "root", "n_links"]
    )


def _bucket_membership_matrix(codes: np.ndarray, below: int) -> np.ndarray:
    """Build a row-by-bucket indicator matrix for the codes less than ``below`` that at least two rows share."""
    rows, probes = np.nonzero(codes < below)
    _, bucket, sizes = np.unique(
        codes[rows, probes], return_inverse=True, return_counts=True
    )
    column = np.cumsum(sizes > 1) - 1
    is_shared = sizes[bucket] > 1
    matrix = np.zeros((len(codes), np.count_nonzero(sizes > 1)), np.float32)
    matrix[rows[is_shared], column[bucket[is_shared]]] = 1
    return matrix


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)

"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

1. Compute a signature for every text and collapse exact duplicates into one node.
2. Assign nodes whose signatures match on an entire band to the same bucket.
3. Verify each node against one candidate: the most frequent pivot across its buckets, where a
   bucket's pivot is its member with the most bucket collisions overall. This links most of a group of
   near-duplicates to its centre in linear time, regardless of the group's size.
4. Prune oversized buckets, which arise when many texts share a passage. A single shingle aggregation
   identifies the texts with too much unique content to match any other, and those are removed.
5. Exhaustively search the buckets that still span multiple clusters, in tiles that skip intra-cluster
   pairs. Signatures are compared first, so only texts with a candidate match are shuffled.

The result is the same as verifying every candidate pair, without materializing the list of pairs.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorline.llm.batches import (
    to_binary_array,
    from_binary_array,
    limit_batch_bytes,
    map_groups,
    iter_slices,
)
from tenorline.llm.buckets import TILE_KEYS, drop_singleton_buckets, with_tiles
from tenorline.llm.components import (
    connected_components,
    build_distinct_nodes,
    with_representative,
    with_root,
)
from tenorline.llm.expressions import fingerprint, null_to_empty
from tenorline.llm.joins import salted_join
from tenorline.llm.probminhash import (
    SLOT_DTYPE,
    Shingles,
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from tenorline.session import Scratch, materialize


@dataclass(frozen=True)
class MinHashSpec:
    """MinHash LSH parameters. The defaults miss 1 in 20,000 pairs at similarity 0.8, and 1 in 2 million at 0.85."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_slots: int = 5
    block_rows: int = 256

    @property
    def n_slots(self) -> int:
        return self.n_bands * self.band_slots

    @property
    def plausible_slots(self) -> float:
        """Minimum matching slots for a candidate pair: five standard deviations below the mean at the threshold."""
        mean = self.n_slots * self.threshold
        return mean - 5 * math.sqrt(mean * (1 - self.threshold))

    def are_similar(self, left: Shingles, right: Shingles) -> bool:
        return probability_jaccard(left, right) >= self.threshold - 1e-12


def cluster_near_duplicates(
    docs: DataFrame,
    spec: MinHashSpec = MinHashSpec(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's id, ``class_id`` (the smallest id in its cluster) and ``kept`` flag.

    Texts are linked if the probability Jaccard similarity of their count-weighted word shingles meets
    the threshold, ignoring differences in case and whitespace. Texts shorter than one shingle match
    only if all their words match; null and blank texts form one cluster. A row's cluster depends only
    on its text, so ids need not be unique. ``class_id`` is null only if all ids in the cluster are null.
    """
    clusters = _assign_duplicate_clusters(
        docs.select(F.col(id_column).alias("id"), null_to_empty(text).alias("text")),
        spec,
    )
    return clusters.select(F.col("id").alias(id_column), "class_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    spec: MinHashSpec = MinHashSpec(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by ``cluster_near_duplicates``."""
    clusters = _assign_duplicate_clusters(
        docs.select(F.col(id_column).alias("id"), null_to_empty(text).alias("text")),
        spec,
    )
    retained_keys = clusters.filter("kept").select(
        fingerprint("id", "fingerprint").alias("key")
    )
    keyed_docs = docs.select(
        fingerprint(id_column, fingerprint(null_to_empty(text))).alias("key"),
        F.struct("*").alias("row"),
    )
    return (
        _deduplicate_by_key(keyed_docs)
        .join(retained_keys, "key", "left_semi")
        .select("row.*")
    )


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per ``key``, dropping duplicates map-side before the shuffle. The row hash breaks ties."""
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.to_json("row")))
    )
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def _assign_duplicate_clusters(docs: DataFrame, spec: MinHashSpec) -> DataFrame:
    limit_batch_bytes(docs.sparkSession)
    docs = docs.withColumn("fingerprint", fingerprint("text"))
    with Scratch() as scratch:
        signatures = scratch.table(
            docs.select(
                "id",
                "fingerprint",
                _minhash_signature(F.col("text"), spec).alias("sketch"),
            )
        )
        nodes = scratch.table(build_distinct_nodes(signatures, "sketch"))
        members = scratch.table(drop_singleton_buckets(_lsh_band_buckets(nodes, spec)))
        texts = scratch.table(
            _fetch_node_texts(
                nodes.join(members.select("node").distinct(), "node"), docs
            )
        )
        initial_roots = connected_components(
            _verify_pairs(scratch.table(_select_pivot_pairs(members)), texts, spec),
            scratch,
        )
        unresolved = scratch.table(
            _unresolved_bucket_members(with_root(members, initial_roots))
        )
        tiles = scratch.table(
            _filter_candidate_members(
                _prune_large_buckets(unresolved, texts, spec, scratch), texts, spec
            )
        )
        roots = connected_components(
            initial_roots.union(_find_remaining_edges(tiles, texts, spec)), scratch
        )
        representatives = with_representative(
            nodes.select("node", "id", "fingerprint"), roots
        ).select("fingerprint", "leader")
        clustered = salted_join(
            signatures.drop("sketch"), representatives, ["fingerprint"], "id"
        )
        is_kept = F.col("id").eqNullSafe(F.col("leader.id")) & (
            F.col("fingerprint") == F.col("leader.fingerprint")
        )
        return materialize(
            clustered.select(
                "id",
                "fingerprint",
                F.col("leader.id").alias("class_id"),
                is_kept.alias("kept"),
            )
        )


def _minhash_signature(text: Column, spec: MinHashSpec) -> Column:
    @F.arrow_udf("binary")
    def probminhash(texts: pa.Array) -> pa.Array:
        signatures = np.empty((len(texts), spec.n_slots), SLOT_DTYPE)
        for row_slice in iter_slices(texts, 1 << 19):
            shingles = [
                weighted_shingles(text, spec.shingle_words)
                for text in texts[row_slice].to_pylist()
            ]
            signatures[row_slice] = compute_signatures(shingles, spec.n_slots)
        return to_binary_array(
            signatures.ravel(), np.arange(len(texts) + 1) * spec.n_slots
        )

    return probminhash(text)


def _lsh_band_buckets(nodes: DataFrame, spec: MinHashSpec) -> DataFrame:
    band_bytes = spec.band_slots * SLOT_DTYPE.itemsize
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(spec.n_bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("sketch", F.col("band") * band_bytes + 1, band_bytes)
    )
    return banded.select(bucket.alias("bucket"), "band", "node")


def _fetch_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up each node's text. The join key includes the id so that exact duplicates do not skew one task."""
    join_key = fingerprint("id", "fingerprint").alias("key")
    joined = docs.select(join_key, "text").join(
        nodes.select(join_key, "node", "sketch"), "key"
    )
    return joined.dropDuplicates(["key"]).drop("key")


def _select_pivot_pairs(members: DataFrame) -> DataFrame:
    collision_counts = members.withColumn(
        "n_mates", F.sum(F.col("size") - 1).over(Window.partitionBy("node"))
    )
    pivots = collision_counts.groupBy("bucket").agg(
        F.max(F.struct("n_mates", "node"))["node"].alias("pivot")
    )
    candidates = salted_join(members, pivots, ["bucket"], "node").filter(
        "node != pivot"
    )
    return candidates.groupBy("node").agg(
        F.mode("pivot", deterministic=True).alias("pivot")
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, spec: MinHashSpec) -> DataFrame:
    @F.arrow_udf("boolean")
    def are_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        get_shingles = functools.lru_cache(16)(
            lambda text: weighted_shingles(text, spec.shingle_words)
        )
        matches = [
            spec.are_similar(get_shingles(a.as_py()), get_shingles(b.as_py()))
            for a, b in zip(left_texts, right_texts)
        ]
        return pa.array(matches, pa.bool_())

    pivot_texts = texts.select(
        F.col("node").alias("pivot"), F.col("text").alias("partner")
    )
    text_pairs = salted_join(
        pairs.join(texts.drop("sketch"), "node"), pivot_texts, ["pivot"], "node"
    )
    verified = text_pairs.filter(are_similar("text", "partner"))
    return verified.select(
        F.greatest("node", "pivot").alias("node"),
        F.least("node", "pivot").alias("root"),
    )


def _unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple clusters, with the bucket's ``size`` and ``largest`` cluster."""
    cluster_sizes = members.groupBy("bucket", "root").count()
    largest = F.max(F.struct("count", "root")).alias("largest")
    buckets = (
        cluster_sizes.groupBy("bucket")
        .agg(F.sum("count").alias("size"), largest)
        .filter("size > largest.count")
    )
    return salted_join(
        members.select("bucket", "band", "node", "root"), buckets, ["bucket"], "node"
    )


def _prune_large_buckets(
    members: DataFrame, texts: DataFrame, spec: MinHashSpec, scratch: Scratch
) -> DataFrame:
    """Remove isolated clusters from buckets whose tile count would grow quadratically with their size."""
    is_oversized = F.col("size") - F.col("largest.count") > spec.block_rows
    oversized = members.filter(is_oversized)
    if oversized.isEmpty():
        return members
    isolated = scratch.table(
        find_isolated_clusters(
            oversized.select("node", "root").distinct().join(texts, "node"), spec
        )
    )
    remaining = salted_join(oversized, isolated, ["root"], "node", "left_anti")
    return members.filter(~is_oversized).unionByName(
        _unresolved_bucket_members(scratch.table(remaining))
    )


def find_isolated_clusters(
    texts: DataFrame, spec: MinHashSpec = MinHashSpec()
) -> DataFrame:
    """Return the roots of clusters that provably have no similar text in another cluster.

    Expects ``(root, text)`` rows without nulls. Similarity is at most the fraction of either text's
    weight that lies in shared shingles. The shingles that occur in every text of a cluster, and in no
    other cluster, therefore give an upper bound for the whole cluster.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], 1 << 19)
        ):
            hashes, weights = zip(
                *(
                    weighted_shingles(text, spec.shingle_words)
                    for text in rows["text"].to_pylist()
                )
            )
            columns = {
                "root": np.repeat(rows["root"].to_numpy(), list(map(len, hashes))),
                "shingle": np.concatenate(hashes).view(np.int64),
                "share": np.concatenate([counts / counts.sum() for counts in weights]),
            }
            yield pa.record_batch(columns)

    exclusive_shingles = (
        texts.select("root", "text")
        .mapInArrow(explode_shingles, "root long, shingle long, share double")
        .groupBy("shingle")
        .agg(F.min("root"), F.max("root"), F.count("*"), F.min("share"))
        .toDF("shingle", "root", "last_root", "count", "share")
        .filter("root = last_root")
    )
    upper_bounds = exclusive_shingles.groupBy("root", "count").agg(
        (1 - F.sum("share")).alias("bound")
    )
    cluster_sizes = texts.groupBy("root").count()
    return (
        upper_bounds.filter(F.col("bound") < spec.threshold - 1e-9)
        .join(cluster_sizes, ["root", "count"])
        .select("root")
    )


def _filter_candidate_members(
    members: DataFrame, texts: DataFrame, spec: MinHashSpec
) -> DataFrame:
    """Return, per tile, the nodes whose signature is close to that of a node in another cluster."""
    with_signatures = members.join(texts.drop("text"), "node")
    tiles = with_tiles(
        with_signatures,
        spec.block_rows,
        F.col("largest.count"),
        F.col("root") == F.col("largest.root"),
    )
    columns = [*TILE_KEYS, "band", "node", "root", "in_low", "in_high"]

    def select_candidates(tile: pa.RecordBatch) -> list[np.ndarray]:
        candidate_rows = np.unique(_candidate_pairs(tile, spec))
        return [tile[name].to_numpy()[candidate_rows] for name in columns]

    tiles = tiles.select(*(F.col(name).cast("long") for name in columns), "sketch")
    return map_groups(tiles, TILE_KEYS, select_candidates, columns)


def _find_remaining_edges(
    tiles: DataFrame, texts: DataFrame, spec: MinHashSpec
) -> DataFrame:
    def verify_tile(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        get_shingles = functools.cache(
            lambda row: weighted_shingles(tile["text"][row].as_py(), spec.shingle_words)
        )
        roots, edges = tile["root"].to_numpy().copy(), []
        for left, right in _candidate_pairs(tile, spec).tolist():
            if roots[left] != roots[right] and spec.are_similar(
                get_shingles(left), get_shingles(right)
            ):
                min_root, max_root = sorted((roots[left], roots[right]))
                roots[roots == max_root] = min_root
                edges.append((max_root, min_root))
        return tuple(np.array(edges, np.int64).reshape(-1, 2).T)

    return map_groups(
        salted_join(tiles, texts, ["node"], F.struct(*TILE_KEYS)),
        TILE_KEYS,
        verify_tile,
        ["node", "root"],
    )


def _candidate_pairs(tile: pa.RecordBatch, spec: MinHashSpec) -> np.ndarray:
    """Return cross-cluster row pairs, closest signatures first. A pair is emitted only for its first matching band."""
    signatures = from_binary_array(tile["sketch"], SLOT_DTYPE)[0].reshape(
        len(tile), spec.n_slots
    )
    roots, in_low, in_high = (
        tile[name].to_numpy() for name in ("root", "in_low", "in_high")
    )
    low_rows = np.flatnonzero(in_low)
    high_rows = np.flatnonzero(in_high)
    slot_matches = signatures[low_rows, None] == signatures[high_rows]
    n_matches = np.count_nonzero(slot_matches, axis=2)
    compare_roots = np.less if in_low.all() else np.not_equal
    left, right = np.nonzero(
        (n_matches >= spec.plausible_slots)
        & compare_roots(roots[low_rows, None], roots[high_rows])
    )
    band_matches = slot_matches[left, right].reshape(-1, spec.n_bands, spec.band_slots)
    is_first_band = ~band_matches[:, : tile["band"][0].as_py()].all(axis=2).any(axis=1)
    left = left[is_first_band]
    right = right[is_first_band]
    return np.column_stack([low_rows[left], high_rows[right]])[
        np.argsort(-n_matches[left, right], kind="stable")
    ]

import bisect
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tenorline.llm.batches import (
    SLICE_BYTES,
    limit_batch_bytes,
    map_groups,
    iter_slices,
)
from tenorline.llm.buckets import TILE_KEYS, with_tiles
from tenorline.llm.components import connected_components
from tenorline.llm.expressions import count_at_most
from tenorline.llm.joins import salted_join
from tenorline.session import Scratch
from tests.llm.support import smallest_reachable
from tests.support import session_settings


def test_binary_search_matches_bisect(spark):
    cases = [
        (list(range(0, 2 * size, 2)), value)
        for size in range(10)
        for value in range(-1, 20)
    ]
    df = spark.createDataFrame([*cases, (None, 1)], "sorted array<int>, value int")
    for row in df.withColumn(
        "n", count_at_most(F.col("sorted"), F.col("value"))
    ).collect():
        assert row.n == bisect.bisect_right(row.sorted or [], row.value)


def test_salted_join_spreads_hot_key_and_matches_plain_join(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 1000)
    )
    lookup_df = spark.range(-1, 500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined = (
            salted_join(skewed_df, lookup_df, ["key"], "id", "left")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert Counter(row[:3] for row in joined) == Counter(
        map(tuple, skewed_df.join(lookup_df, "key", "left").collect())
    )
    assert max(Counter(row.task for row in joined).values()) < 7_500


def test_slices_are_balanced_and_cover_all_rows():
    assert list(iter_slices(pa.array(["abcd"] * 11), 20)) == [slice(0, 6), slice(6, 11)]
    assert list(iter_slices(pa.array([None, "", "a" * 100, "b"]), 20)) == [
        slice(0, 3),
        slice(3, 4),
    ]
    assert list(iter_slices(pa.array([], pa.string()))) == []


def test_limit_batch_bytes_preserves_explicit_session_config(spark):
    session = spark.newSession()
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    limit_batch_bytes(session)
    assert session.conf.get(key) == str(SLICE_BYTES)
    session.conf.set(key, "1000")
    limit_batch_bytes(session)
    assert session.conf.get(key) == "1000"


def test_map_groups_does_not_split_groups_across_batches(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 7)

    def sum_ids(group):
        return np.array([group["key"][0].as_py()]), np.array(
            [group["id"].to_numpy().sum()]
        )

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        totals = map_groups(df, ["key"], sum_ids, ["key", "total"]).collect()
    assert sorted(totals) == [(key, sum(range(key, 1000, 7))) for key in range(7)]


@pytest.mark.parametrize("n_settled", [0, 25])
def test_each_candidate_pair_appears_in_exactly_one_tile(spark, n_settled):
    members_df = spark.range(40).select(
        F.lit(1).alias("bucket"), F.col("id").alias("node"), F.lit(40).alias("size")
    )
    tiles = defaultdict(list)
    for row in with_tiles(
        members_df, 6, F.lit(n_settled), F.col("node") < n_settled
    ).collect():
        tiles[tuple(row[name] for name in TILE_KEYS)].append(row)
    pair_counts = Counter(
        pair
        for rows in tiles.values()
        for pair in {
            frozenset((a.node, b.node))
            for a, b in itertools.permutations(rows, 2)
            if a.in_low and b.in_high
        }
    )
    assert pair_counts == {
        frozenset(pair): 1
        for pair in itertools.combinations(range(40), 2)
        if pair[1] >= n_settled
    }


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_on_chain_star_and_pairs(spark, links_per_task):
    nodes = random.Random(1).sample(range(10_000), 500)
    edges = [
        *itertools.pairwise(nodes[:60]),
        *((nodes[60], leaf) for leaf in nodes[61:400]),
    ]
    edges += zip(nodes[400::2], nodes[401::2])
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges * 2], "node long, root long"
    )
    with Scratch() as scratch:
        actual = sorted(
            connected_components(edges_df, scratch, links_per_task).collect()
        )
    assert actual == sorted(
        pair for pair in smallest_reachable(nodes, edges).items() if pair[0] != pair[1]
    )

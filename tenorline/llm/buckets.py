"""Split arbitrarily large hash buckets into tiles small enough for pairwise comparison in one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorline.llm.joins import salted_join

TILE_KEYS = ("bucket", "low_block", "high_block")


def drop_singleton_buckets(members_df: DataFrame) -> DataFrame:
    """Keep the ``(bucket, node)`` rows of buckets with more than one member, adding the bucket ``size``."""
    bucket_sizes_df = members_df.groupBy("bucket").agg(F.count("*").alias("size"))
    return salted_join(
        members_df, bucket_sizes_df.filter("size > 1"), ["bucket"], "node"
    )


def with_tiles(
    members_df: DataFrame, block_rows: int, n_settled: Column, is_settled: Column
) -> DataFrame:
    """Replicate each row from ``drop_singleton_buckets`` once per tile (``TILE_KEYS``) that it belongs to.

    Each bucket is hash-partitioned into blocks of about ``block_rows`` rows. A tile pairs two blocks,
    or a block with itself, and ``in_low`` and ``in_high`` flag which side a row is on. Every pair of
    members is compared in exactly one tile, unless both are among the bucket's ``n_settled`` members
    flagged by ``is_settled``, which need no comparison with each other.
    """
    n_unsettled_blocks = F.ceil((F.col("size") - n_settled) / block_rows)
    n_settled_blocks = F.ceil(n_settled / block_rows)
    node_hash = F.xxhash64("node")
    block = F.when(
        is_settled, n_unsettled_blocks + F.pmod(node_hash, n_settled_blocks)
    ).otherwise(F.pmod(node_hash, n_unsettled_blocks))
    n_partners = F.when(is_settled, n_unsettled_blocks).otherwise(
        n_unsettled_blocks + n_settled_blocks
    )
    paired_df = members_df.withColumns(
        {"block": block, "partner": F.explode(F.sequence(F.lit(0), n_partners - 1))}
    )
    tile_columns = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
        "in_low": F.col("block") <= F.col("partner"),
        "in_high": F.col("block") >= F.col("partner"),
    }
    return paired_df.withColumns(tile_columns).drop("block", "partner")

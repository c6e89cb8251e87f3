"""Salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorline.functions import ColumnOrName
from tenorline.session import get_shuffle_partitions

ROWS_PER_SALT = 128


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting hot keys by the hash of ``salt_by``."""
    hot_keys_df = _find_hot_keys(df, keys)
    left_df = _add_salt_column(
        df, hot_keys_df, keys, F.pmod(F.xxhash64(salt_by), _salt_count())
    )
    right_df = _add_salt_column(
        lookup_df, hot_keys_df, keys, F.explode(F.sequence(F.lit(0), _salt_count() - 1))
    )
    return left_df.join(right_df, [*keys, "_salt"], how).drop("_salt")


def with_salt(df: DataFrame, keys: Sequence[str], salt_by: ColumnOrName) -> DataFrame:
    """Add a ``_salt`` column, derived from the hash of ``salt_by`` for hot keys and 0 for all others."""
    return _add_salt_column(
        df, _find_hot_keys(df, keys), keys, F.pmod(F.xxhash64(salt_by), _salt_count())
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hashes and salt counts of the most frequent keys.

    The limit of four keys per shuffle partition keeps the result small enough to broadcast. Any other
    key holds less than a quarter of an average partition and needs no salting.
    """
    max_hot_keys = 4 * get_shuffle_partitions(df.sparkSession)
    return (
        df.groupBy(*keys)
        .count()
        .select(F.xxhash64(*keys).alias("_key"), "count")
        .orderBy(F.desc("count"), "_key")
        .limit(max_hot_keys)
        .select(
            "_key",
            F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(max_hot_keys)).alias(
                "_salts"
            ),
        )
    )


def _add_salt_column(
    df: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    joined_df = df.withColumn("_key", F.xxhash64(*keys)).join(
        F.broadcast(hot_keys_df), "_key", "left"
    )
    return joined_df.withColumn("_salt", salt).drop("_key", "_salts")


def _salt_count() -> Column:
    return F.coalesce("_salts", F.lit(1))

"""Ordered window operations for groups that are too large for a single task.

A regular window sends a whole group to one task. Here the caller also provides a ``block``: a
non-null value that is non-decreasing in the sort order, such as the hour of a timestamp. Blocks are
processed in parallel, and only one or two rows per block are shuffled to a shared partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tenorline.functions import ColumnOrName


def with_row_index(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
) -> DataFrame:
    """Add a zero-based row index within each group. The keys must not be null."""
    blocked_df = df.withColumn("_block", block)
    offset_window = Window.partitionBy(*keys).orderBy("_block")
    offsets = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.count("*").alias("_size"))
        .withColumn("_offset", F.sum("_size").over(offset_window) - F.col("_size"))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    return (
        blocked_df.join(offsets, [*keys, "_block"])
        .withColumn(
            name, (F.col("_offset") + F.row_number().over(block_window) - 1).cast("int")
        )
        .drop("_block", "_size", "_offset")
    )


def with_lag(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
) -> DataFrame:
    """Add the previous row's ``value`` within each group, or null for the group's first row."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(*order)
    lagged_df = df.withColumn("_block", block).withColumns(
        {
            name: F.lag(value).over(block_window),
            "_opens_block": F.row_number().over(block_window) == 1,
            "_lane": boundary_partition_key(block_window, F.col("_block")),
        }
    )
    previous_value = F.when(
        F.col("_opens_block"), F.lag(value).over(boundary_window)
    ).otherwise(F.col(name))
    return lagged_df.withColumn(name, previous_value).drop(
        "_block", "_opens_block", "_lane"
    )


def boundary_partition_key(block_window: WindowSpec, block: Column) -> Column:
    """Return a partition key that is null for each block's first and last rows, and ``block`` otherwise.

    This puts the boundary rows of all blocks, and no other rows, in the same window partition.
    """
    marker = F.lit(True)
    return F.when(
        F.lag(marker).over(block_window) & F.lead(marker).over(block_window), block
    )


def with_streak_id(
    df: DataFrame, name: str, window: WindowSpec, continues_streak: Column
) -> DataFrame:
    """Assign an ID to each streak of consecutive rows. A new one starts where ``continues_streak`` is not true."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged_df = df.withColumn(name, F.when(continues_streak, 0).otherwise(1))
    return flagged_df.withColumn(name, F.sum(name).over(cumulative_window))

"""Exact distinct line counts using bitmaps, without shuffling the lines.

A line is identified by its position in its snapshot, so 64 consecutive lines fit in the bits of one
integer. Bitmaps are merged with bitwise OR, so duplicate lines do not affect the result.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorline.keys import SNAPSHOT_KEYS

LINE_BLOCK = (*SNAPSHOT_KEYS, "line_block")


def build_line_bitmaps(
    lines: DataFrame, keys: Sequence[str], predicates: Mapping[str, str]
) -> DataFrame:
    """Build a bitmap of the lines matching each SQL predicate, per line block and ``keys``."""
    bitmap_aggs = [
        f"bit_or(IF({predicate}, line_bit, 0)) AS {name}"
        for name, predicate in predicates.items()
    ]
    stats_aggs = [
        "count(*) AS n_delivered",
        "min(row_pos) AS first_pos",
        "max(row_pos) AS last_pos",
    ]
    position_cols = {
        "line_block": F.shiftright("row_pos", 6),
        "line_bit": F.expr("shiftleft(1L, row_pos & 63)"),
    }
    return (
        lines.withColumns(position_cols)
        .groupBy(*LINE_BLOCK, *keys)
        .agg(*map(F.expr, stats_aggs + bitmap_aggs))
    )


def count_from_bitmaps(
    bitmaps: DataFrame, keys: Sequence[str], bitmap_columns: Iterable[str]
) -> DataFrame:
    """Merge the bitmaps of each block, which may come from multiple batches, and count the set bits."""
    count_aggs = [f"bit_count(bit_or({name})) AS {name}" for name in bitmap_columns]
    stats_aggs = [
        "sum(n_delivered) AS n_delivered",
        "min(first_pos) AS first_pos",
        "max(last_pos) AS last_pos",
    ]
    return bitmaps.groupBy(*LINE_BLOCK, *keys).agg(
        *map(F.expr, stats_aggs + count_aggs)
    )


def count_distinct_lines(
    lines: DataFrame, keys: Sequence[str], predicates: Mapping[str, str]
) -> DataFrame:
    """Count the distinct lines matching each SQL predicate, per line block and ``keys``."""
    return count_from_bitmaps(
        build_line_bitmaps(lines, keys, predicates), keys, predicates
    )

"""Test that operators that split large groups across tasks match the naive implementations."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tenorline.operators import faults, medians
from tenorline.operators.line_counts import count_distinct_lines
from tenorline.operators.ordering import with_row_index, with_lag
from tenorline.sources.tables import Tables
from tests.brute_force import group_rows
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    collect_dicts,
    run_plain_sql,
    collect_tuples,
)


@pytest.fixture
def events(spark):
    rng = random.Random(5)
    group_sizes = {1: 900, 2: 40, 3: 2, 4: 1}
    rows = [
        (key, time)
        for key, size in group_sizes.items()
        for time in rng.sample(range(1000), size)
    ]
    return make_df(spark, "key int, time int", rows)


@pytest.mark.parametrize("block_size", [1, 3, 50, 5000])
def test_blockwise_ordering_matches_window_functions(events, block_size):
    block = F.expr(f"time DIV {block_size}")
    window = Window.partitionBy("key").orderBy("time")
    assert_same_rows(
        with_row_index(events, "n", ["key"], ["time"], block),
        events.withColumn("n", F.row_number().over(window) - 1),
    )
    nullable_col = F.expr("nullif(time % 4, 0)")
    assert_same_rows(
        with_lag(events, "before", nullable_col, ["key"], ["time"], block),
        events.withColumn("before", F.lag(nullable_col).over(window)),
    )


def test_medians_are_exact(spark):
    rng = random.Random(9)
    rows = [
        (size, rng.gauss(0, 1))
        for size in (1, 2, 7, 10_001, 60_000)
        for _ in range(size)
    ]
    rows += [(-1, float(n % 2)) for n in range(30_000)] + [(-2, 4.5)] * 20_000
    df = make_df(spark, "key int, x double", rows).repartition(8)
    groups = group_rows(collect_dicts(df), "key").items()
    expected = sorted(
        (key, statistics.median(row["x"] for row in group)) for (key,), group in groups
    )
    assert (
        collect_tuples(medians.compute_group_medians(df, "m", ["key"], F.col("x")))
        == expected
    )


def test_finds_duplicate_cells_across_blocks(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(faults, "BLOCK_LINES", 2)
    expected = [
        row
        for row in run_plain_sql("quote_rejects", odd_dir)
        if row["reason"] == "repeated_cell"
    ]
    assert_same_rows(
        faults.find_duplicate_cells(Tables(spark, odd_dir).quote_rows), expected
    )


def test_line_counts_ignore_duplicates_at_any_position(spark):
    positions = [-65, -1, 0, 63, 64, 127, 2**31 - 1]
    quotes_df = make_df(
        spark, "quote_rows", [(1, day(1), 1, position) for position in positions * 3]
    )
    block_counts = count_distinct_lines(
        quotes_df.repartition(4), [], {"n_all": "true", "n_odd": "row_pos % 2 != 0"}
    )
    assert collect_tuples(
        block_counts.groupBy().sum("n_delivered", "n_all", "n_odd")
    ) == [(21, 7, 5)]

"""Test that sketch-based approximate reports match the exact results within their error bounds."""

import bisect
from collections import Counter

from pyspark.sql import functions as F

from tenorline.operators.faults import PARSE_ERROR_REASONS
from tenorline.quality.profiles import estimate_price_quantiles, profile_text_columns
from tenorline.queries import quality
from tests.brute_force import group_rows
from tests.support import day, read_table, collect_dicts, run_plain_sql, collect_tuples


def assert_percentiles_within_tolerance(row: dict, sorted_prices: list[float]) -> None:
    n = len(sorted_prices)
    assert row["n_prices"] == n
    for percentile in (1, 25, 50, 75, 99):
        estimate = row[f"p{percentile:02d}"]
        min_rank = bisect.bisect_left(sorted_prices, estimate) + 1
        max_rank = bisect.bisect_right(sorted_prices, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - (0.002 * n + 1)
            <= percentile / 100 * n
            <= max_rank + 0.002 * n + 1
        )


def test_price_quantiles(spark, data_dir):
    quotes = [
        {**row, "trade_month": int(f"{row['snapshot_date']:%Y%m}")}
        for row in run_plain_sql("clean_quotes", data_dir)
        if row["price"] is not None
    ]
    groups = group_rows(quotes, "metric_id", "trade_month")
    quantile_rows = collect_dicts(quality.approx_price_quantiles(spark, data_dir))
    assert len(quantile_rows) == len(groups)
    for row in quantile_rows:
        assert_percentiles_within_tolerance(
            row,
            sorted(q["price"] for q in groups[row["metric_id"], row["trade_month"]]),
        )


def test_estimates_stay_accurate_when_group_exceeds_sketch_size(spark):
    n = 300_000
    quotes_df = (
        spark.range(n, numPartitions=16)
        .selectExpr(
            "id AS feed_id",
            "1 AS version_no",
            "0 AS row_pos",
            "'WTI' AS metric_id",
            "string(id) AS prior_settle",
        )
        .withColumn("snapshot_date", F.lit(day(1)))
    )
    assert_percentiles_within_tolerance(
        collect_dicts(estimate_price_quantiles(quotes_df))[0], list(range(n))
    )
    for (estimate,) in collect_tuples(
        profile_text_columns(quotes_df).filter("col_name = 'prior_settle'"),
        "n_distinct",
    ):
        assert abs(estimate - n) <= 0.05 * n


def test_text_profile(spark, data_dir):
    quotes = read_table(data_dir, "quote_rows")
    profile = collect_dicts(quality.approx_quote_profile(spark, data_dir))
    assert len(profile) == 13 * (
        1 + len({f"{quote['snapshot_date']:%Y-%m}" for quote in quotes})
    )
    for row in profile:
        period_quotes = [
            quote
            for quote in quotes
            if row["period"] in ("all", f"{quote['snapshot_date']:%Y-%m}")
        ]
        values = [quote[row["col_name"]] for quote in period_quotes]
        distinct = set(values) - {None}
        expected = (
            len(values),
            values.count(None),
            values.count("-"),
            max(map(len, distinct), default=None),
        )
        assert (
            row["n_rows"],
            row["n_null"],
            row["n_dash"],
            row["max_length"],
        ) == expected
        assert abs(row["n_distinct"] - len(distinct)) <= max(2, 0.05 * len(distinct))


def test_frequent_parse_errors(spark, data_dir):
    counts = Counter(
        (row["reason"], row["raw_value"])
        for row in run_plain_sql("quote_rejects", data_dir)
        if row["reason"] in PARSE_ERROR_REASONS and row["raw_value"] is not None
    )
    totals = Counter(reason for reason, _ in counts.elements())
    expected = sorted(
        (reason, value, totals[reason], count)
        for (reason, value), count in counts.items()
        if count >= 0.015 * totals[reason]
    )
    assert collect_tuples(quality.approx_frequent_faults(spark, data_dir)) == expected

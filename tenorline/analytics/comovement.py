"""Correlations and hedge ratios between the products of a feed.

Price changes of two products are aligned on an *observation key*: the feed, contract month, snapshot
date and previous price date.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorline.analytics.series import rounded_price_change, with_price_changes
from tenorline.keys import FEED_PRODUCT_KEYS

_OBSERVATION_KEYS = ["feed_id", "month_rank", "snapshot_date", "prev_date"]
_PAIR_KEYS = ["feed_id", "product_a", "product_b"]
_MOMENTS_SCHEMA = """
    feed_id bigint, product_a string, product_b string, n bigint, n_same double, co_moment double,
    mean_a double, moment_a double, low_a double, high_a double,
    mean_b double, moment_b double, low_b double, high_b double"""


def product_correlations(
    settlements_df: DataFrame, min_observations: int = 10
) -> DataFrame:
    """Compute the Pearson correlation of percentage changes for each pair of products in a feed.

    To avoid a self-join, each feed and delivery year is pivoted into an observation-by-product
    matrix, and matrix multiplication yields the sums for all product pairs at once.
    """
    moments_df = (
        with_price_changes(settlements_df)
        .filter("pct_change IS NOT NULL")
        .selectExpr(
            *_OBSERVATION_KEYS, "metric_id", "pct_change", "month_rank DIV 100 AS year"
        )
        .groupBy("feed_id", "year")
        .applyInArrow(_compute_block_moments, _MOMENTS_SCHEMA)
    )
    pair_window = Window.partitionBy(*_PAIR_KEYS)
    mean_shifts = {
        f"shift_{side}": F.col(f"mean_{side}")
        - F.sum(F.expr(f"n * mean_{side}")).over(pair_window)
        / F.sum("n").over(pair_window)
        for side in "ab"
    }
    correlation_sql = """
        IF(min(low_a) < max(high_a) AND min(low_b) < max(high_b),
           try_divide(sum(co_moment + n * shift_a * shift_b),
                      sqrt(sum(moment_a + n * shift_a * shift_a))
                      * sqrt(sum(moment_b + n * shift_b * shift_b))),
           NULL) AS correlation"""
    return (
        moments_df.withColumns(mean_shifts)
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.expr("sum(n) AS n_obs"),
            F.expr(correlation_sql),
            F.expr("sum(n_same) / sum(n) AS same_direction"),
        )
        .filter(F.col("n_obs") >= min_observations)
    )


def _compute_block_moments(block: pa.Table) -> pa.Table:
    """Compute pairwise moments for one feed and delivery year.

    Entry ``[a, b]`` of each statistics matrix describes product a over the observations shared with b.
    """
    products, col_idx = np.unique(block["metric_id"].to_numpy(), return_inverse=True)
    observation_keys = np.column_stack(
        [block[key].to_numpy().astype(np.int64) for key in _OBSERVATION_KEYS]
    )
    row_idx = np.unique(observation_keys, axis=0, return_inverse=True)[1].ravel()
    changes = np.full((row_idx.max() + 1, len(products)), np.nan)
    changes[row_idx, col_idx] = block["pct_change"].to_numpy()

    valid_mask = ~np.isnan(changes)
    present, up, down = (
        mask.astype(float) for mask in (valid_mask, changes > 0, changes < 0)
    )
    # Centre on the median so the sums of squares don't lose precision when the mean is large.
    medians = np.nanmedian(changes, axis=0)
    centred = np.where(valid_mask, changes - medians, 0.0)
    n, sums = present.T @ present, centred.T @ present
    means = sums / np.maximum(n, 1)
    marginal_stats = {
        "mean": means + medians[:, None],
        "moment": np.maximum((centred**2).T @ present - sums * means, 0.0),
        "low": np.column_stack(
            [np.fmin.reduce(changes[row_mask]) for row_mask in valid_mask.T]
        ),
        "high": np.column_stack(
            [np.fmax.reduce(changes[row_mask]) for row_mask in valid_mask.T]
        ),
    }
    a, b = np.nonzero(np.triu(n, 1))
    return pa.table(
        {
            "feed_id": np.full(len(a), observation_keys[0, 0]),
            "product_a": pa.array(products[a], pa.string()),
            "product_b": pa.array(products[b], pa.string()),
            "n": n[a, b].astype(np.int64),
            "n_same": (up.T @ up + down.T @ down)[a, b],
            "co_moment": (centred.T @ centred - sums * means.T)[a, b],
            **{f"{name}_a": matrix[a, b] for name, matrix in marginal_stats.items()},
            **{f"{name}_b": matrix[b, a] for name, matrix in marginal_stats.items()},
        }
    )


def hedge_ratios(
    settlements_df: DataFrame,
    hedge_product: str = "WTI",
    max_pct_change: float = 25,
    min_observations: int = 10,
) -> DataFrame:
    """Regress each product's price changes on those of ``hedge_product``, per feed, by least squares."""
    is_hedge = F.col("metric_id") == hedge_product
    hedge_change = F.max(F.when(is_hedge, F.col("y"))).over(
        Window.partitionBy(*_OBSERVATION_KEYS)
    )
    # Detect constant series with min/max, since their computed variance may not be exactly zero.
    correlation_sql = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    r_squared_sql = (
        f"IF(min(x) < max(x) AND min(y) < max(y), pow({correlation_sql}, 2), NULL)"
    )
    return (
        with_price_changes(settlements_df)
        .filter(F.abs("pct_change") < max_pct_change)
        .withColumn("y", rounded_price_change())
        .withColumn("x", hedge_change)
        .filter(~is_hedge & F.isnotnull("x"))
        .groupBy(*FEED_PRODUCT_KEYS)
        .agg(
            F.expr("count(*) AS n_obs"),
            F.expr("IF(min(x) < max(x), regr_slope(y, x), NULL) AS hedge_ratio"),
            F.expr("IF(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept"),
            F.expr(f"{r_squared_sql} AS r_squared"),
        )
        .filter(F.col("n_obs") >= min_observations)
    )

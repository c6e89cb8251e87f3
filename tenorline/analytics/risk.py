"""Volatility and value at risk."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorline.analytics.series import (
    series_window,
    rounded_price_change,
    with_price_changes,
)
from tenorline.keys import FEED_PRODUCT_KEYS, SERIES_KEYS

TRADING_DAYS_PER_YEAR = 252


def log_returns(settlements_df: DataFrame) -> DataFrame:
    """Compute log returns between each contract's consecutive positive prices."""
    price_ratio = F.col("price") / F.lag("price").over(series_window())
    return (
        settlements_df.filter("price > 0")
        .select(*SERIES_KEYS, "snapshot_date", F.ln(price_ratio).alias("log_return"))
        .filter("log_return IS NOT NULL")
    )


def rolling_volatility(
    settlements_df: DataFrame, window_size: int = 20, min_returns: int = 5
) -> DataFrame:
    """Compute the annualised standard deviation of each contract's last ``window_size`` returns."""
    rolling_window = series_window().rowsBetween(1 - window_size, Window.currentRow)
    n_returns = F.least(F.row_number().over(series_window()), F.lit(window_size))
    annualised_stddev = F.stddev_samp("log_return").over(rolling_window) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    return log_returns(settlements_df).withColumns(
        {
            "n_returns": n_returns,
            "volatility": F.when(n_returns >= min_returns, annualised_stddev),
        }
    )


def ewma_volatility(
    settlements_df: DataFrame,
    decay: float = 0.94,
    initial_variance: float = 0.0004,
    max_stddevs: float = 4.0,
) -> DataFrame:
    """Compute exponentially weighted volatility, capping returns at ``max_stddevs`` standard deviations.

    The cap depends on the running variance, so this needs a fold over each series, not a window sum.
    """

    def squared_return_cap(variance: Column) -> Column:
        return max_stddevs * max_stddevs * variance

    def append_variance(variances: Column, squared_return: Column) -> Column:
        prev_variance = F.element_at(variances, -1)
        return F.array_append(
            variances,
            decay * prev_variance
            + (1 - decay) * F.least(squared_return, squared_return_cap(prev_variance)),
        )

    daily_squared_returns = F.expr(
        "sort_array(collect_list(struct(snapshot_date, log_return * log_return AS square)))"
    )
    explode_steps_sql = "inline(arrays_zip(days, slice(path, 1, size(days)), slice(path, 2, size(days))))"
    return (
        log_returns(settlements_df)
        .groupBy(*SERIES_KEYS)
        .agg(daily_squared_returns.alias("days"))
        .withColumn(
            "path",
            F.aggregate(
                "days.square", F.array(F.lit(initial_variance)), append_variance
            ),
        )
        .selectExpr(*SERIES_KEYS, f"{explode_steps_sql} AS (day, before, after)")
        .select(
            *SERIES_KEYS,
            "day.snapshot_date",
            (F.col("day.square") > squared_return_cap(F.col("before"))).alias(
                "is_capped"
            ),
            F.sqrt(TRADING_DAYS_PER_YEAR * F.col("after")).alias("volatility"),
        )
    )


def value_at_risk(
    settlements_df: DataFrame, return_period: int = 20, min_observations: int = 5
) -> DataFrame:
    """Compute historical value at risk and expected shortfall per feed, product and tenor.

    Value at risk is the daily loss per unit that is reached on one in ``return_period`` days.
    """
    tail_losses_sql = f"transform(slice(changes, 1, int(ceil(n_obs / {int(return_period)}))), change -> 0 - change)"
    return (
        with_price_changes(settlements_df)
        .filter("prev_price IS NOT NULL")
        .withColumn("change", rounded_price_change())
        .groupBy(*FEED_PRODUCT_KEYS, "nearby")
        .agg(F.expr("sort_array(collect_list(struct(change, snapshot_date))) AS days"))
        .withColumns(
            {"changes": F.col("days.change"), "n_obs": F.size("days").cast("bigint")}
        )
        .filter(F.col("n_obs") >= min_observations)
        .withColumn("losses", F.expr(tail_losses_sql))
        .selectExpr(
            *FEED_PRODUCT_KEYS,
            "nearby",
            "n_obs",
            "array_min(losses) AS value_at_risk",
            "aggregate(losses, 0D, (total, loss) -> total + loss) / size(losses) AS expected_shortfall",
            "losses[0] AS worst_loss",
            "days[0].snapshot_date AS worst_date",
        )
    )

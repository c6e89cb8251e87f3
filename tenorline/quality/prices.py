"""Detect suspect settlement prices: stale values, spikes and cross-field inconsistencies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorline.functions.numbers import sorted_median
from tenorline.functions.parsing import parse_price
from tenorline.keys import FEED_PRODUCT_KEYS, SERIES_KEYS
from tenorline.operators.columns import with_column_no_pushdown
from tenorline.operators.ordering import with_streak_id
from tenorline.operators.quotes import (
    build_price_maps,
    filter_priced,
    build_settlements,
)


def frozen_prices(settlements: DataFrame, min_dates: int = 3) -> DataFrame:
    """Return date ranges in which none of a product's prices changed, a symptom of a cached page."""
    date_window = Window.partitionBy(*FEED_PRODUCT_KEYS).orderBy("snapshot_date")
    curves = build_price_maps(filter_priced(settlements)).withColumn(
        "before", F.lag("prices").over(date_window)
    )
    # A month present in only one curve compares as null, which ``array_min`` ignores.
    is_unchanged = F.expr(
        "array_min(map_values(map_zip_with(prices, before, (month, a, b) -> a = b)))"
    )
    return (
        with_streak_id(curves, "stretch", date_window, is_unchanged)
        .groupBy(*FEED_PRODUCT_KEYS, "stretch")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("n_dates"),
        )
        .filter(F.col("n_dates") >= min_dates)
        .drop("stretch")
    )


def price_spikes(
    settlements: DataFrame,
    threshold: float = 0.25,
    half_window: int = 3,
    min_neighbours: int = 3,
) -> DataFrame:
    """Return prices whose relative deviation from the local median exceeds ``threshold``.

    The median covers ``half_window`` dates on each side and excludes the price itself.
    """
    date_window = Window.partitionBy(*SERIES_KEYS).orderBy("snapshot_date")
    offsets = [offset for offset in range(-half_window, half_window + 1) if offset]
    neighbour_prices = F.array(
        *(F.lead("price", offset).over(date_window) for offset in offsets)
    )
    priced = filter_priced(settlements).withColumn("around", neighbour_prices)
    price = F.col("price")
    median = F.col("local_median")
    return (
        with_column_no_pushdown(
            priced, "neighbours", F.sort_array(F.array_compact("around"))
        )
        .select(
            *SERIES_KEYS,
            "snapshot_date",
            price,
            sorted_median(F.col("neighbours")).alias("local_median"),
            F.size("neighbours").alias("n_neighbours"),
        )
        .filter(F.col("n_neighbours") >= min_neighbours)
        .filter(F.abs(price - median) > threshold * F.abs(median))
    )


def contradicted_prices(lines: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return settlements that differ from their line's implied price by over the relative ``tolerance``.

    The daily change is measured from the settlement and the price limits are symmetric around it, so
    each implies a settlement price. Unlike spike detection, this needs no later dates. ``evidence`` is
    ``last_trade``, ``limits`` or ``both``, and ``implied_price`` comes from the first check that fails.
    """
    limit_parts = F.split("hi_low_limit", "/")
    high, low = (parse_price(F.get(limit_parts, index)) for index in (0, 1))
    implied_prices = {
        "by_last_trade": parse_price("last_price") - parse_price("price_change"),
        "by_limits": F.when(F.size(limit_parts) == 2, (high + low) / 2),
    }
    trade_mismatch, limit_mismatch = (
        F.when(
            F.abs(F.col("price") - F.col(implied_col)) > tolerance * F.abs(implied_col),
            F.col(implied_col),
        )
        for implied_col in implied_prices
    )
    evidence = (
        F.when(limit_mismatch.isNull(), "last_trade")
        .when(trade_mismatch.isNull(), "limits")
        .otherwise("both")
    )
    return (
        build_settlements(lines, implied_prices)
        .withColumns(
            {
                "implied_price": F.coalesce(trade_mismatch, limit_mismatch),
                "evidence": evidence,
            }
        )
        .filter("implied_price IS NOT NULL")
        .select(*SERIES_KEYS, "snapshot_date", "price", "implied_price", "evidence")
    )

"""Consensus prices across feeds and each feed's bias relative to the consensus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorline.keys import CONTRACT_KEYS, FEED_PRODUCT_KEYS
from tenorline.operators.medians import compute_group_medians, with_weighted_median
from tenorline.operators.quotes import filter_priced
from tenorline.session import Scratch, materialize

_CONSENSUS_KEYS = ["snapshot_date", *CONTRACT_KEYS]


def feed_consensus(settlements_df: DataFrame) -> DataFrame:
    """Compute the cross-feed median price, range and median absolute deviation per date and contract.

    Prices move in ticks, so any number of feeds pre-aggregates to a few distinct prices and their
    counts before the shuffle. Both medians are computed exactly from those counts.
    """
    price_counts_df = (
        filter_priced(settlements_df)
        .groupBy(*_CONSENSUS_KEYS, "price")
        .agg(F.count("*").alias("n_feeds"))
    )
    consensus_df = with_weighted_median(
        price_counts_df, "consensus", _CONSENSUS_KEYS, "price", "n_feeds"
    )
    deviations_df = consensus_df.withColumn(
        "deviation", F.expr("abs(price - consensus)")
    )
    return (
        with_weighted_median(
            deviations_df, "median_deviation", _CONSENSUS_KEYS, "deviation", "n_feeds"
        )
        .groupBy(*_CONSENSUS_KEYS)
        .agg(
            F.sum("n_feeds").alias("n_feeds"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            F.max("consensus").alias("consensus"),
            F.max("median_deviation").alias("median_deviation"),
        )
    )


def feed_bias(settlements_df: DataFrame, sweeps: int = 5) -> DataFrame:
    """Estimate each feed's systematic log-price bias per product using median polish.

    Each sweep sets the level of every (date, contract) group to the median across its feeds, then
    each feed's bias to the median of its residuals. This keeps feeds comparable even when they cover
    different dates and months.

    A (date, contract) group grows with the number of feeds, so the candidates for its median are
    narrowed down first. A (feed, product) group has one row per date and month regardless of table
    size, so its medians use the built-in aggregate.
    """
    if sweeps < 1:
        raise ValueError("At least one sweep is needed")
    with Scratch() as scratch:
        log_prices_df = scratch.table(
            settlements_df.filter("price > 0").select(
                "feed_id", *_CONSENSUS_KEYS, F.ln("price").alias("y")
            )
        )
        multi_feed_df = scratch.table(
            log_prices_df.join(
                log_prices_df.groupBy(*_CONSENSUS_KEYS).count().filter("count >= 2"),
                _CONSENSUS_KEYS,
                "left_semi",
            )
        )
        with_bias_df = multi_feed_df.withColumn("bias", F.lit(0.0))
        for _ in range(sweeps):
            with_level_df = multi_feed_df.join(
                scratch.table(
                    compute_group_medians(
                        with_bias_df, "level", _CONSENSUS_KEYS, F.expr("y - bias")
                    )
                ),
                _CONSENSUS_KEYS,
            )
            biases_df = scratch.table(
                with_level_df.groupBy(*FEED_PRODUCT_KEYS).agg(
                    F.expr("median(y - level) AS bias")
                )
            )
            with_bias_df = multi_feed_df.join(biases_df, list(FEED_PRODUCT_KEYS))
        by_feed_product = with_level_df.join(
            biases_df, list(FEED_PRODUCT_KEYS)
        ).groupBy(*FEED_PRODUCT_KEYS, "bias")
        summary_df = by_feed_product.agg(
            F.count("*").alias("n_obs"),
            F.expr("median(abs(y - level - bias)) AS noise"),
        )
        return materialize(
            summary_df.select(*FEED_PRODUCT_KEYS, "n_obs", "bias", "noise")
        )

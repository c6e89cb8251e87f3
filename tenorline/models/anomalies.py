"""Detect snapshots that are outliers within their feed and should be reviewed before publishing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorline.analytics.series import series_window
from tenorline.keys import FEED_PRODUCT_KEYS, SERIES_KEYS, SNAPSHOT_KEYS
from tenorline.operators.catalog import listed_products
from tenorline.operators.line_counts import count_distinct_lines
from tenorline.operators.medians import compute_group_medians
from tenorline.operators.ordering import with_row_index
from tenorline.operators.quotes import parse_contract_lines, get_last_per_contract
from tenorline.session import materialize

# Minimum spread for each snapshot metric. Without this floor, any deviation in a metric that is
# usually constant for a feed would have an infinite z-score.
METRIC_MIN_SPREADS = {
    "log_lines": 0.05,
    "copy_share": 0.05,
    "lost_share": 0.02,
    "catalog_share": 0.04,
    "priced_share": 0.02,
    "mean_move": 0.005,
    "unchanged_share": 0.04,
    "jump_share": 0.005,
}
# Absolute log returns above this count as jumps and are capped at this value in the mean move.
_PRICE_JUMP_THRESHOLD = 0.25
# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def compute_snapshot_metrics(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute size, coverage and price move metrics for each snapshot."""
    line_counts = (
        count_distinct_lines(lines, [], {"n_lines": "true"})
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            *_sum_columns("n_lines", "n_delivered"), F.max("last_pos").alias("last_pos")
        )
    )
    listed = listed_products(catalog).withColumn("n_quoted", F.lit(1))
    price_stats = (
        _product_price_moves(lines)
        .join(listed, list(FEED_PRODUCT_KEYS), "left")
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            *_sum_columns(
                "n_quoted",
                "n_priced",
                "n_moves",
                "total_move",
                "n_unchanged",
                "n_jumps",
            )
        )
    )
    return (
        line_counts.join(price_stats, list(SNAPSHOT_KEYS), "left")
        .join(
            listed.groupBy("feed_id").agg(F.count("*").alias("n_listed")),
            "feed_id",
            "left",
        )
        .selectExpr(
            *SNAPSHOT_KEYS,
            "ln(n_lines) AS log_lines",
            "1 - n_lines / n_delivered AS copy_share",
            "1 - n_lines / greatest(last_pos + 1L, n_lines) AS lost_share",
            "coalesce(n_quoted, 0) / n_listed AS catalog_share",
            "coalesce(n_priced, 0) / n_lines AS priced_share",
            "round(try_divide(total_move, n_moves), 9) AS mean_move",
            "try_divide(n_unchanged, n_moves) AS unchanged_share",
            "try_divide(n_jumps, n_priced) AS jump_share",
        )
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _product_price_moves(lines: DataFrame) -> DataFrame:
    """Aggregate price moves per snapshot and product, relative to each series' previous priced date."""
    prices = materialize(
        get_last_per_contract(parse_contract_lines(lines), SNAPSHOT_KEYS, ["price"])
    )
    series_date_keys = [*SERIES_KEYS, "snapshot_date"]
    prev_prices = (
        prices.filter("price > 0")
        .groupBy(*series_date_keys)
        .agg(F.max_by("price", "version_no").alias("price"))
        .select(
            *series_date_keys, F.lag("price").over(series_window()).alias("prev_price")
        )
    )
    return (
        prices.join(prev_prices, series_date_keys, "left")
        .withColumn("move", F.expr("abs(ln(price / prev_price))"))
        .groupBy(*SNAPSHOT_KEYS, "metric_id")
        .agg(
            F.expr("count(price) AS n_priced"),
            F.expr("count(move) AS n_moves"),
            F.expr(
                f"sum(IF(move > {_PRICE_JUMP_THRESHOLD}, {_PRICE_JUMP_THRESHOLD}, move)) AS total_move"
            ),
            F.expr("count_if(move = 0) AS n_unchanged"),
            F.expr(
                f"count_if(move > {_PRICE_JUMP_THRESHOLD} OR price <= 0) AS n_jumps"
            ),
        )
    )


def _unpivot_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.unpivot(
        list(SNAPSHOT_KEYS), list(METRIC_MIN_SPREADS), "measure", "value"
    ).dropna()


def compute_feed_baselines(metrics: DataFrame) -> DataFrame:
    """Compute the median and a robust spread (scaled MAD) of each metric per feed."""
    keys = ["feed_id", "measure"]
    values = _unpivot_metrics(metrics)
    with_medians = values.join(
        materialize(compute_group_medians(values, "typical", keys, F.col("value"))),
        keys,
    )
    deviation = F.expr("abs(value - typical)")
    min_spreads = ", ".join(
        f"'{name}', {min_spread}D" for name, min_spread in METRIC_MIN_SPREADS.items()
    )
    spread = f"greatest({_MAD_SCALE_FACTOR} * deviation, map({min_spreads})[measure]) AS spread"
    return compute_group_medians(
        with_medians, "deviation", [*keys, "typical"], deviation
    ).selectExpr(*keys, "typical", spread)


def score_snapshots(
    metrics: DataFrame, baselines: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Score snapshots by the L2 norm of their robust z-scores and rank them per feed, 1 being most anomalous.

    ``main_cause`` is the metric with the largest z-score, reported with its value and the feed's median.
    """
    scores = (
        _unpivot_metrics(metrics)
        .join(baselines, ["feed_id", "measure"])
        .withColumn("z", F.expr("abs(value - typical) / spread"))
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.expr("round(sqrt(sum(z * z)), 6) AS score"),
            F.expr("max(struct(z, measure, value, typical)) AS worst"),
        )
    )
    score = F.col("score")
    order = [score.desc(), "snapshot_date", "version_no"]
    return with_row_index(
        scores, "position", ["feed_id"], order, F.floor(score * -20)
    ).select(
        *SNAPSHOT_KEYS,
        score,
        F.expr("position + 1 AS rank_in_feed"),
        (score > threshold).alias("is_unusual"),
        F.expr("worst.measure AS main_cause"),
        F.expr("worst.value AS cause_value"),
        F.expr("worst.typical AS typical_value"),
    )

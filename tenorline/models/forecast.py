"""Forecast the next day's published settlement from the current day's trades.

Each page lists yesterday's settlement alongside today's last trade, which approximates the settlement
on the next page. Most contract months do not trade, so they are estimated from the traded months on the
same curve and from trades in other feeds. The relationship weakens at longer tenors.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorline.analytics.series import series_window
from tenorline.functions.parsing import parse_price
from tenorline.keys import CONTRACT_KEYS, SERIES_KEYS
from tenorline.models.linear import Evaluation, fit_ridge_weights, weighted_sum
from tenorline.operators.quotes import SETTLEMENT_CURVE_KEYS, build_settlements
from tenorline.session import materialize

# Absolute daily log returns at or above this are treated as bad prices.
_MAX_MOVE = 0.2
_ERROR_CAP = 0.05
_TEST_SPLIT_DIVISOR = 5

_TENOR_DECAY_SQL = "exp(-greatest(months_out, 0) / 8)"
_FEATURES = {
    "own_trade": "own_move",
    "curve_if_traded": "IF(own_move IS NULL, 0, curve_move)",
    "curve_if_untraded": "IF(own_move IS NULL, curve_move, 0)",
    "near_curve_if_untraded": f"IF(own_move IS NULL, curve_move, 0) * {_TENOR_DECAY_SQL}",
    "market_over_own": "(market_move - own_move) * n_trades / (n_trades + 1)",
    "market_over_curve": "IF(own_move IS NULL, market_move - curve_move, 0) * n_trades / (n_trades + 1)",
    "market_alone": "IF(curve_move IS NULL, market_move, 0)",
}


def build_trading_features(lines: DataFrame) -> DataFrame:
    """Build features for every positive settlement, with no look-ahead to later dates."""
    curve_window = Window.partitionBy(*SETTLEMENT_CURVE_KEYS)
    # A price an order of magnitude away from the rest of its curve indicates a misplaced decimal point.
    decimal_shift = F.round(
        F.log10("price") - F.avg(F.log10("price")).over(curve_window)
    )
    log_return = "ln(last_trade / base)"
    moves = materialize(
        build_settlements(lines, {"last_trade": parse_price("last_price")})
        .filter("price > 0")
        .withColumn("base", F.col("price") / F.pow(10.0, decimal_shift))
        .withColumn(
            "own_move",
            F.expr(f"IF(abs({log_return}) < {_MAX_MOVE}, {log_return}, NULL)"),
        )
        .withColumn("curve_move", F.avg("own_move").over(curve_window))
        .select(
            *SERIES_KEYS,
            "snapshot_date",
            "months_out",
            "price",
            "base",
            "own_move",
            "curve_move",
        )
    )
    join_keys = ["snapshot_date", *CONTRACT_KEYS]
    market_moves = moves.groupBy(*join_keys).agg(
        F.round(F.avg("own_move"), 9).alias("market_move"),
        F.count("own_move").alias("n_trades"),
    )
    features = {name: F.expr(f"coalesce({sql}, 0)") for name, sql in _FEATURES.items()}
    return moves.join(market_moves, join_keys, "left").withColumns(features)


def with_forecast(features: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    return features.withColumn(
        "predicted", F.col("base") * F.exp(weighted_sum(weights))
    )


def evaluate_forecast(lines: DataFrame) -> Evaluation:
    """Train and evaluate the model, holding out the latest 20% of dates that have a next-day price."""
    next_settlement = F.lead(F.struct("snapshot_date", "price")).over(series_window())
    examples = materialize(
        build_trading_features(lines)
        .withColumn("next", next_settlement)
        .filter("next.snapshot_date = date_add(snapshot_date, 1)")
        .selectExpr(
            *SERIES_KEYS,
            "snapshot_date",
            "price",
            "next.price AS next_price",
            "base",
            *_FEATURES,
        )
    )
    dates = sorted(examples.agg(F.collect_set("snapshot_date")).first()[0])
    first_test_date = (
        dates[-math.ceil(len(dates) / _TEST_SPLIT_DIVISOR)] if dates else None
    )
    is_test = F.col("snapshot_date") >= first_test_date

    training = examples.filter(~is_test).withColumn(
        "move", F.expr("ln(next_price / base)")
    )
    # An unchanged price almost always indicates a stale page.
    training = training.filter(f"abs(move) < {_MAX_MOVE} AND next_price != price")
    weights = fit_ridge_weights(training, list(_FEATURES), "move")

    predictions = with_forecast(examples.filter(is_test), weights).drop(
        "base", *_FEATURES
    )
    errors = predictions.selectExpr(
        "count(*) AS n_rows",
        f"avg(least(abs(predicted - next_price) / next_price, {_ERROR_CAP})) AS model_error",
        f"avg(least(abs(price - next_price) / next_price, {_ERROR_CAP})) AS naive_error",
    )
    return Evaluation(weights, predictions, errors)

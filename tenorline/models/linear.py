"""Linear regression on a small feature set, fitted in one aggregation and applied as a column expression."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums vary slightly with partitioning, so round the weights to keep them reproducible.
_WEIGHT_DECIMALS = 6


class Evaluation(NamedTuple):
    """Trained weights, predictions for the held-out rows, and errors for the model and a naive baseline."""

    weights: dict[str, float]
    rows: DataFrame
    errors: DataFrame


def fit_ridge_weights(
    examples: DataFrame, features: Sequence[str], target: str, ridge: float = 1e-4
) -> dict[str, float]:
    """Fit a ridge regression without an intercept. Features that are always null or zero get weight 0.

    The ``ridge`` penalty is relative to each feature's sum of squares, so features need no scaling.
    """
    names = [*features, target]
    row_indices, col_indices = np.triu_indices(len(names))
    cross_products = ", ".join(
        f"sum({names[i]} * {names[j]})" for i, j in zip(row_indices, col_indices)
    )
    sums = examples.selectExpr(f"array({cross_products})").first()[0]
    moments = np.zeros((len(names), len(names)))
    moments[row_indices, col_indices] = moments[col_indices, row_indices] = [
        total or 0.0 for total in sums
    ]
    gram = moments[:-1, :-1]
    weights = np.linalg.lstsq(gram + ridge * np.diag(np.diag(gram)), moments[:-1, -1])[
        0
    ]
    return dict(zip(features, weights.round(_WEIGHT_DECIMALS).tolist()))


def weighted_sum(weights: Mapping[str, float]) -> Column:
    return sum(
        (F.col(feature) * weight for feature, weight in weights.items()), F.lit(0.0)
    )

"""Estimate each product curve's level, slope and curvature with a robust Nelson-Siegel fit of log prices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorline.keys import PRODUCT_CURVE_KEYS
from tenorline.operators.quotes import SETTLEMENT_CURVE_KEYS

_RESULT_COLUMNS = ["base_level", "slope", "curvature", "rmse"]


def fit_curves(
    settlements: DataFrame,
    decay_months: float = 6.0,
    refits: int = 5,
    tolerance: float = 0.02,
    min_months: int = 6,
) -> DataFrame:
    """Fit each curve's positive, unexpired prices using iteratively reweighted least squares.

    Each refit applies Huber weights, which downweight residuals larger than ``tolerance``.
    """

    @F.arrow_udf(", ".join(f"{name} double" for name in _RESULT_COLUMNS))
    def fit(months_out: pa.Array, prices: pa.Array) -> pa.Array:
        x = (months_out.flatten().to_numpy() + 1) / decay_months
        y = np.log(prices.flatten().to_numpy())
        lengths = prices.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        results = np.empty((len(lengths), len(_RESULT_COLUMNS)))
        for length in np.unique(lengths):
            curve_indices = np.flatnonzero(lengths == length)
            point_indices = offsets[curve_indices, None] + np.arange(length)
            results[curve_indices] = _fit_equal_length_curves(
                x[point_indices], y[point_indices], refits, tolerance
            )
        return pa.StructArray.from_arrays(list(results.T), _RESULT_COLUMNS)

    return (
        settlements.filter("price > 0 AND months_out >= 0")
        .groupBy(*SETTLEMENT_CURVE_KEYS)
        .agg(
            F.expr("count(*) AS n_months"),
            F.expr("sort_array(collect_list(struct(months_out, price))) AS points"),
        )
        .filter(F.col("n_months") >= max(min_months, 3))
        .withColumn("fit", fit("points.months_out", "points.price"))
        .select(*PRODUCT_CURVE_KEYS, "n_months", "fit.*")
    )


def _fit_equal_length_curves(
    x: np.ndarray, y: np.ndarray, refits: int, tolerance: float
) -> np.ndarray:
    """Fit a batch of curves. The pseudo-inverse handles ill-conditioned curves that have only far months."""
    decay = np.exp(-x)
    slope = (1 - decay) / x
    design = np.stack([np.ones_like(x), slope, slope - decay], axis=-1)
    target = y[..., None]
    sqrt_weights = np.ones_like(target)
    for _ in range(1 + refits):
        coefficients = np.linalg.pinv(design * sqrt_weights) @ (target * sqrt_weights)
        residuals = target - design @ coefficients
        sqrt_weights = np.sqrt(tolerance / np.maximum(tolerance, np.abs(residuals)))
    return np.hstack([coefficients[..., 0], np.sqrt(np.mean(residuals**2, axis=1))])

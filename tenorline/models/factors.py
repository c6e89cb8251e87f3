"""The main ways in which each product's curve varies: principal components of its log prices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorline.keys import PRODUCT_CURVE_KEYS
from tenorline.operators.quotes import SETTLEMENT_CURVE_KEYS

_COMPONENTS_SCHEMA = "array<struct<factor_variance: double, loadings: array<double>>>"


def front_prices(settles: DataFrame, length: int, max_ratio: float = 2.0) -> DataFrame:
    """The first ``length`` prices of each curve that has them all, positive and without a spike."""
    prices = ", ".join(
        f"max(IF(nearby = {n}, price, NULL))" for n in range(1, length + 1)
    )
    return (
        settles.filter(f"price > 0 AND nearby <= {int(length)}")
        .groupBy(*SETTLEMENT_CURVE_KEYS)
        .agg(F.expr(f"array({prices}) AS prices"), F.expr("count(*) AS n_prices"))
        .filter(F.col("n_prices") == length)
        .filter(F.array_max("prices") <= max_ratio * F.array_min("prices"))
        .select(*PRODUCT_CURVE_KEYS, "prices")
    )


def curve_factors(
    settles: DataFrame, length: int = 12, n_factors: int = 3, min_curves: int = 10
) -> DataFrame:
    """The leading components per product, each signed so that its largest entry is positive.

    Covariances are ordinary partial aggregates, so a product may have any number of curves. Only its
    ``length`` by ``length`` matrix goes to Python.
    """

    @F.arrow_udf(_COMPONENTS_SCHEMA)
    def components(matrices: pa.Array) -> pa.Array:
        return pa.array(
            [_leading_components(matrix, n_factors) for matrix in matrices.to_pylist()]
        )

    covariances = ", ".join(f"covar_samp(x, logs[{n}])" for n in range(length))
    matrices = (
        front_prices(settles, length)
        .selectExpr("metric_id", "transform(prices, price -> ln(price)) AS logs")
        .selectExpr("*", "posexplode(logs) AS (n, x)")
        .groupBy("metric_id", "n")
        .agg(
            F.expr("count(*) AS n_curves"),
            F.expr("IF(min(x) < max(x), var_samp(x), 0) AS variance"),
            F.expr(f"array({covariances}) AS covariances"),
        )
        .filter(F.col("n_curves") >= max(min_curves, 2))
        .groupBy("metric_id", "n_curves")
        .agg(
            F.expr("sum(variance) AS total_variance"),
            F.expr(
                "sort_array(collect_list(struct(n, covariances))).covariances AS matrix"
            ),
        )
    )
    return (
        matrices.select("*", F.posexplode(components("matrix")).alias("rank", "factor"))
        .selectExpr("*", "posexplode(factor.loadings) AS (n, loading)")
        .selectExpr(
            "metric_id",
            "rank + 1 AS factor_no",
            "n + 1 AS nearby",
            "n_curves",
            "factor.factor_variance",
            "try_divide(factor.factor_variance, total_variance) AS variance_share",
            "loading",
        )
    )


def _leading_components(covariances: list[list[float]], count: int) -> list[dict]:
    variances, vectors = np.linalg.eigh(covariances)
    return [
        {
            "factor_variance": max(float(variance), 0.0),
            "loadings": (vector * np.sign(vector[np.abs(vector).argmax()])).tolist(),
        }
        for variance, vector in zip(variances[::-1][:count], vectors.T[::-1])
    ]

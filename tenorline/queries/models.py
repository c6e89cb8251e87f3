"""Queries that fit statistical and machine learning models to the curves."""

from pyspark.sql import DataFrame, SparkSession

from tenorline.models import anomalies, clusters, curve_fit, factors, forecast, tail
from tenorline.models.linear import Evaluation
from tenorline.queries.wiring import open_store, read_settlements
from tenorline.session import materialize
from tenorline.sinks.store import Store
from tenorline.sources.tables import Tables


def fit_curve_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level, slope and curvature of every curve, using a fit that is robust to outliers."""
    return curve_fit.fit_curves(read_settlements(spark, data_dir))


def curve_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of each product's first twelve months."""
    return factors.curve_factors(read_settlements(spark, data_dir))


def curve_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Train and save ``k`` curve shape centroids and return every curve with its nearest cluster."""
    shapes = materialize(clusters.curve_shapes(read_settlements(spark, data_dir)))
    centroids = clusters.train_centroids(shapes, k, seed)
    open_store(spark, out_dir).save_model("curve_shapes", centroids)
    return clusters.assign_clusters(shapes, centroids)


def forecast_next_settle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a next-settlement forecast model and return its predictions for the latest dates."""
    evaluation = forecast.evaluate_forecast(Tables(spark, data_dir).quote_rows)
    return _save_evaluation("next_settle", evaluation, open_store(spark, out_dir))


def extend_curve_tail(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a regression of fuel oil on crude and predict held-out and unquoted months."""
    evaluation = tail.extend_tail(read_settlements(spark, data_dir))
    return _save_evaluation("fuel_tail", evaluation, open_store(spark, out_dir))


def snapshot_anomaly_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and save each feed's baselines and return its snapshots ranked by anomaly score."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, out_dir)
    metrics = materialize(
        anomalies.compute_snapshot_metrics(tables.quote_rows, tables.catalog_entries)
    )
    store.write_report("feed_norms", anomalies.compute_feed_baselines(metrics))
    return anomalies.score_snapshots(metrics, store.read_report("feed_norms"))


def _save_evaluation(name: str, evaluation: Evaluation, store: Store) -> DataFrame:
    store.save_model(name, evaluation.weights)
    store.write_report(f"{name}_errors", evaluation.errors)
    return evaluation.rows

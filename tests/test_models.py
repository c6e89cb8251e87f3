import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tenorline.analytics.consensus import feed_bias
from tenorline.models import anomalies, clusters
from tenorline.models.factors import curve_factors
from tenorline.models.forecast import (
    evaluate_forecast,
    build_trading_features,
    with_forecast,
)
from tenorline.models.tail import extend_tail
from tenorline.queries import analytics, models
from tenorline.queries.wiring import read_settlements
from tenorline.session import materialize
from tenorline.sources.tables import Tables
from tests.brute_force import group_rows
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_quote_rows,
    quote,
    collect_dicts,
    run_plain_sql,
    collect_tuples,
)

CURVE_KEYS = ["feed_id", "snapshot_date", "metric_id"]
SERIES_KEYS = ["feed_id", "metric_id", "month_rank"]


@pytest.fixture
def sample_dir(sample_root) -> str:
    """Return the path to a sample dataset with enough dates and feeds for model training."""
    return str(sample_root / "sf0.01")


def load_positive_settles(input_dir: str) -> pd.DataFrame:
    settles = pd.DataFrame(run_plain_sql("settle_history", input_dir))
    return settles[settles.price > 0].sort_values([*CURVE_KEYS, "month_rank"])


def load_front_month_log_prices(input_dir: str, n_months: int) -> pd.DataFrame:
    prices = load_positive_settles(input_dir).pivot(
        index=CURVE_KEYS, columns="nearby", values="price"
    )
    prices = prices[list(range(1, n_months + 1))].dropna()
    return np.log(prices[prices.max(axis=1) <= 2 * prices.min(axis=1)])


def expected_median_polish(input_dir: str, sweeps: int) -> list[dict]:
    cell_keys = ["snapshot_date", "metric_id", "month_rank"]
    feed_keys = ["feed_id", "metric_id"]
    settles = load_positive_settles(input_dir)
    settles = settles[settles.groupby(cell_keys).price.transform("size") > 1]
    y, bias = np.log(settles.price), 0.0
    for _ in range(sweeps):
        level = settles.assign(x=y - bias).groupby(cell_keys).x.transform("median")
        bias = settles.assign(x=y - level).groupby(feed_keys).x.transform("median")
    groups = settles.assign(bias=bias, noise=(y - level - bias).abs()).groupby(
        feed_keys, as_index=False
    )
    aggregations = {
        "n_obs": ("bias", "size"),
        "bias": ("bias", "max"),
        "noise": ("noise", "median"),
    }
    return groups.agg(**aggregations).to_dict("records")


def test_feed_bias(spark, data_dir):
    assert_same_rows(
        analytics.feed_bias(spark, data_dir), expected_median_polish(data_dir, sweeps=5)
    )


def test_feed_bias_with_fewer_sweeps(spark, odd_dir):
    assert_same_rows(
        feed_bias(read_settlements(spark, odd_dir), sweeps=2),
        expected_median_polish(odd_dir, 2),
    )


def test_curve_fits(spark, data_dir):
    expected = []
    for key, curve in (
        load_positive_settles(data_dir).query("months_out >= 0").groupby(CURVE_KEYS)
    ):
        if len(curve) >= 6:
            x = (curve.months_out.to_numpy() + 1) / 6
            y = np.log(curve.price.to_numpy())
            slope_loading = (1 - np.exp(-x)) / x
            design = np.column_stack(
                [np.ones(len(x)), slope_loading, slope_loading - np.exp(-x)]
            )
            sqrt_weights = np.ones(len(x))
            for _ in range(6):
                coefs = np.linalg.lstsq(
                    design * sqrt_weights[:, None], y * sqrt_weights
                )[0]
                sqrt_weights = np.sqrt(0.02 / np.maximum(0.02, abs(y - design @ coefs)))
            rmse = math.sqrt(np.mean((y - design @ coefs) ** 2))
            columns = [
                *CURVE_KEYS,
                "n_months",
                "base_level",
                "slope",
                "curvature",
                "rmse",
            ]
            expected.append(dict(zip(columns, [*key, len(x), *coefs, rmse])))
    assert_same_rows(models.fit_curve_model(spark, data_dir), expected, tolerance=1e-6)


def expected_principal_components(input_dir: str, n_months: int) -> list[dict]:
    rows = []
    for product, log_prices in load_front_month_log_prices(input_dir, n_months).groupby(
        "metric_id"
    ):
        if len(log_prices) >= 10:
            _, singular_values, vectors = np.linalg.svd(
                log_prices - log_prices.mean(), full_matrices=False
            )
            variances = singular_values**2 / (len(log_prices) - 1)
            for factor, (variance, vector) in enumerate(zip(variances[:3], vectors), 1):
                for nearby, loading in enumerate(
                    vector * np.sign(max(vector, key=abs)), 1
                ):
                    key = {"metric_id": product, "factor_no": factor, "nearby": nearby}
                    stats = {"n_curves": len(log_prices), "factor_variance": variance}
                    share = {"variance_share": variance / variances.sum()}
                    rows.append({**key, **stats, **share, "loading": loading})
    return rows


def test_curve_factors(spark, sample_dir, odd_dir):
    expected = expected_principal_components(sample_dir, 12)
    assert_same_rows(models.curve_factors(spark, sample_dir), expected, tolerance=1e-10)
    short_curve_factors = curve_factors(read_settlements(spark, odd_dir), length=4)
    assert_same_rows(
        short_curve_factors, expected_principal_components(odd_dir, 4), tolerance=1e-10
    )


def test_constant_curves_have_null_variance_share(spark):
    schema = "feed_id int, snapshot_date date, version_no int, metric_id string, nearby int, price double"
    rows = [
        (feed, day(1), 1, "WTI", n, 70.1 + n)
        for feed in range(23)
        for n in range(1, 13)
    ]
    factors = curve_factors(make_df(spark, schema, rows).repartition(7, "feed_id"))
    assert collect_tuples(factors, "variance_share") == [(None,)] * 36


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    def squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            weights = squared_distances(centroids).min(axis=1)
            centroids.append(rng.choice(points, p=weights / weights.sum()))
        for _ in range(100):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = [points[labels == n].mean(axis=0) for n in np.unique(labels)]
        costs.append(squared_distances(centroids).min(axis=1).sum())
    return min(costs)


def assert_valid_clusters(rows: list[dict], centroids: list) -> None:
    points = np.array([row["shape"] for row in rows])
    distances = np.linalg.norm(points[:, None] - np.array(centroids), axis=2)
    assert np.allclose([row["distance"] for row in rows], distances.min(axis=1))
    assert (distances.min(axis=1) ** 2).sum() <= 1.1 * best_kmeans_cost(points, 5)
    rows_by_cluster = group_rows(rows, "cluster_no")
    assert sorted(rows_by_cluster) == [(n,) for n in range(5)]
    for (n,), group in rows_by_cluster.items():
        assert all(row["centre"] == centroids[n] for row in group)
        assert (
            math.dist(np.mean([row["shape"] for row in group], axis=0), centroids[n])
            <= 0.002
        )


def test_shape_clusters(spark, data_dir, store):
    rows = collect_dicts(models.curve_shape_clusters(spark, data_dir, store.root))
    log_prices = load_front_month_log_prices(data_dir, 6)
    assert len(rows) == len(log_prices)
    for row in rows:
        first, *rest = log_prices.loc[tuple(row[key] for key in CURVE_KEYS)]
        assert np.allclose(row["shape"], np.array(rest) - first)
    assert_valid_clusters(rows, store.load_model("curve_shapes"))


def test_clusters_are_valid_and_independent_of_partitioning(spark, sample_dir):
    shapes = materialize(clusters.curve_shapes(read_settlements(spark, sample_dir)))
    centroids = clusters.train_centroids(shapes)
    assert_valid_clusters(
        collect_dicts(clusters.assign_clusters(shapes, centroids)), centroids
    )
    assert clusters.train_centroids(shapes.repartition(3)) == centroids


def test_cluster_count_is_capped_by_distinct_shapes(spark):
    rows = [(feed, day(1), "WTI", [feed % 3 / 10, -0.1]) for feed in range(30)]
    shapes = make_df(
        spark,
        "feed_id int, snapshot_date date, metric_id string, shape array<double>",
        rows,
    )
    assert clusters.train_centroids(shapes) == [[0.0, -0.1], [0.1, -0.1], [0.2, -0.1]]


def test_forecast_covers_latest_20_percent_of_dates(spark, data_dir):
    today = load_positive_settles(data_dir)[[*SERIES_KEYS, "snapshot_date", "price"]]
    tomorrow = today.assign(snapshot_date=today.snapshot_date - (day(1) - day(0)))
    examples = today.merge(tomorrow.rename(columns={"price": "next_price"}))
    dates = sorted(set(examples.snapshot_date))
    expected = examples[
        examples.snapshot_date.isin(dates[-math.ceil(len(dates) / 5) :])
    ]
    forecasts = models.forecast_next_settle(spark, data_dir)
    assert_same_rows(forecasts.drop("predicted"), expected.to_dict("records"))
    assert all(
        math.isfinite(predicted)
        for (predicted,) in collect_tuples(forecasts, "predicted")
    )


def test_forecast_beats_naive_baseline_and_can_be_reloaded(spark, sample_dir, store):
    forecasts = models.forecast_next_settle(spark, sample_dir, store.root)
    forecasts_pdf = pd.DataFrame(collect_dicts(forecasts))
    errors = (
        forecasts_pdf[["predicted", "price"]].div(forecasts_pdf.next_price, axis=0) - 1
    ).abs()
    model_error, naive_error = errors.clip(upper=0.05).mean()
    assert model_error < 0.4 * naive_error
    report = store.read_report("next_settle_errors").first()
    assert (report.model_error, report.naive_error) == pytest.approx(
        (model_error, naive_error)
    )

    features = build_trading_features(Tables(spark, sample_dir).quote_rows)
    keys = [*SERIES_KEYS, "snapshot_date"]
    rescored = with_forecast(features, store.load_model("next_settle")).join(
        forecasts, keys, "left_semi"
    )
    assert_same_rows(
        rescored.select(*keys, "predicted"), forecasts.select(*keys, "predicted")
    )


def test_forecast_has_no_lookahead_leakage(spark, sample_dir):
    quotes_df = Tables(spark, sample_dir).quote_rows
    original_df = evaluate_forecast(quotes_df).rows
    first_date = original_df.agg(F.min("snapshot_date")).first()[0]
    is_later = F.col("snapshot_date") > first_date
    perturbed_cols = {
        column: F.when(
            is_later, F.translate(column, "123456789", "234567891")
        ).otherwise(F.col(column))
        for column in ("prior_settle", "last_price")
    }
    perturbed_df = evaluate_forecast(quotes_df.withColumns(perturbed_cols)).rows
    assert_same_rows(
        *(df.where(~is_later).drop("next_price") for df in (perturbed_df, original_df))
    )


def build_holdout_months(input_dir: str) -> pd.DataFrame:
    prices = load_positive_settles(input_dir).pivot(
        index=["feed_id", "snapshot_date", "month_rank"],
        columns="metric_id",
        values="price",
    )
    months = (
        prices[["WTI", "USGC-HSFO"]]
        .set_axis(["wti", "actual"], axis=1)
        .dropna(subset="wti")
    )
    parts = []
    for _, curve in months.reset_index().groupby(["feed_id", "snapshot_date"]):
        if len(overlap := curve.dropna()) >= 6:
            tail = curve[curve.month_rank > overlap.month_rank.max()]
            splits = [
                overlap[-3:].assign(row_kind="test"),
                tail.assign(row_kind="tail"),
            ]
            parts += [
                split.assign(naive=overlap.actual.iloc[-4])
                for split in splits
                if len(split)
            ]
    return pd.concat(parts)


def test_tail_extension_returns_holdout_and_tail_rows(spark, data_dir):
    estimates = models.extend_curve_tail(spark, data_dir)
    expected = build_holdout_months(data_dir)[estimates.columns[:-1]].replace(
        {np.nan: None}
    )
    assert_same_rows(estimates.drop("estimate"), expected.to_dict("records"))
    assert all(
        0 < estimate < math.inf for (estimate,) in collect_tuples(estimates, "estimate")
    )


def test_tail_estimates_beat_naive_baseline_without_label_leakage(
    spark, sample_dir, store
):
    estimates = models.extend_curve_tail(spark, sample_dir, store.root)
    holdout = pd.DataFrame(collect_dicts(estimates.where("row_kind = 'test'"))).merge(
        build_holdout_months(sample_dir)
    )
    model_error, naive_error = (
        ((x - holdout.actual).abs() / holdout.actual).median()
        for x in (holdout.estimate, holdout.naive)
    )
    assert model_error < 0.5 * naive_error
    assert store.read_report("fuel_tail_errors").first().model_error == pytest.approx(
        model_error, rel=0.05
    )

    labels_df = estimates.where("row_kind = 'test'").withColumn(
        "metric_id", F.lit("USGC-HSFO")
    )
    perturbed_df = (
        read_settlements(spark, sample_dir)
        .join(labels_df, [*CURVE_KEYS, "month_rank"], "left")
        .withColumn("price", F.expr("coalesce(actual * 1.3, price)"))
    )
    retrained = extend_tail(perturbed_df)
    assert retrained.weights == store.load_model("fuel_tail")
    assert_same_rows(retrained.rows.drop("actual"), estimates.drop("actual"))


def test_every_snapshot_is_scored_and_ranked(spark, data_dir):
    rows = collect_dicts(
        models.snapshot_anomaly_scores(spark, data_dir).orderBy("rank_in_feed")
    )
    assert len(rows) == len(run_plain_sql("snapshot_quality", data_dir))
    for feed_rows in group_rows(rows, "feed_id").values():
        assert [row["rank_in_feed"] for row in feed_rows] == list(
            range(1, len(feed_rows) + 1)
        )
        scores = [row["score"] for row in feed_rows]
        assert scores == sorted(scores, reverse=True) and math.isfinite(scores[0])


def test_injected_anomalies_are_flagged_with_their_cause(spark):
    rng = random.Random(4)
    months = [f"{name}-24" for name in ("Mar", "Apr", "May", "Jun", "Jul", "Aug")]
    quotes_by_day = {
        n: [
            quote(p, month, round(rng.gauss(70, 0.3), 3))
            for p in ("WTI", "Brent")
            for month in months
        ]
        for n in range(1, 31)
    }
    quotes_by_day[10] = quotes_by_day[9]
    quotes_by_day[15] = quotes_by_day[15][::4]
    quotes_by_day[20] = quotes_by_day[20][:4] + [
        {**row, "prior_settle": "-"} for row in quotes_by_day[20][4:]
    ]
    quotes_by_day[30][0]["prior_settle"] = "700"
    catalog = make_df(spark, "catalog_entries", [(1, 0, "WTI"), (1, 1, "Brent")])
    metrics = materialize(
        anomalies.compute_snapshot_metrics(
            make_quote_rows(spark, quotes_by_day), catalog
        )
    )
    scores = anomalies.score_snapshots(
        metrics, anomalies.compute_feed_baselines(metrics)
    )
    assert collect_tuples(
        scores.where("is_unusual"), "snapshot_date", "main_cause"
    ) == [
        (day(10), "unchanged_share"),
        (day(15), "log_lines"),
        (day(20), "priced_share"),
        (day(30), "jump_share"),
    ]

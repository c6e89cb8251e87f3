"""Extrapolate fuel oil prices to the far months in which only crude is quoted.

The log price change from a curve's last known fuel price (the *anchor*) is regressed on the change in
crude, delivery month seasonality, and a damped extrapolation of the curve's slope up to the anchor.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorline.keys import FEED_DATE_KEYS, SNAPSHOT_KEYS
from tenorline.models.linear import Evaluation, fit_ridge_weights, weighted_sum
from tenorline.operators.columns import with_column_no_pushdown
from tenorline.session import materialize

_MIN_SHARED_MONTHS = 6
_TEST_MONTHS = 3
# Training horizons, measured in known months after the anchor.
_HORIZONS = (1, 2, 3, 6)
# Log price differences at or above this within one curve are treated as bad prices.
_MAX_LOG_DIFF = 0.7

_DECAY_SQL = "exp((first.months_out - {}.months_out) / 12)"
_EXTRAPOLATION_SQL = f"({_DECAY_SQL.format('anchor')} - {_DECAY_SQL.format('target')}) / (1.1 - {_DECAY_SQL.format('anchor')})"


def _diff_sql(field: str, start: str, end: str) -> str:
    diff = f"({end}.{field} - {start}.{field})"
    return (
        f"IF(abs{diff} < {_MAX_LOG_DIFF}, {diff}, 0)"
        if field.startswith("log_")
        else diff
    )


_FEATURES = {
    **{
        f"{f}_ahead": _diff_sql(f, "anchor", "target")
        for f in ("log_crude", "sine", "cosine")
    },
    **{
        f"{f}_so_far": f"{_diff_sql(f, 'first', 'anchor')} * {_EXTRAPOLATION_SQL}"
        for f in ("log_fuel", "log_crude", "sine", "cosine")
    },
}


def _collect_curves(settlements: DataFrame, crude: str, fuel: str) -> DataFrame:
    """Collect the training months (``known``) and the months to predict (``wanted``) per feed and date."""
    prices = [
        F.max(F.when(F.col("metric_id") == product, F.col("price"))).alias(name)
        for name, product in (("crude", crude), ("fuel", fuel))
    ]
    month_struct = """
        struct(month_rank, months_out, crude, fuel, ln(crude) AS log_crude, ln(fuel) AS log_fuel,
               sin(month_rank % 100 * pi() / 6) AS sine, cos(month_rank % 100 * pi() / 6) AS cosine)"""
    splits = {
        "known": f"slice(shared, 1, size(shared) - {_TEST_MONTHS})",
        "wanted": f"""
            slice(shared, -{_TEST_MONTHS}, {_TEST_MONTHS})
            || filter(months, month -> month.month_rank > element_at(shared, -1).month_rank)""",
    }
    curves = (
        settlements.filter(F.col("metric_id").isin(crude, fuel) & (F.col("price") > 0))
        .groupBy(*SNAPSHOT_KEYS, "month_rank", "months_out")
        .agg(*prices)
        .filter("crude IS NOT NULL")
        .groupBy(*SNAPSHOT_KEYS)
        .agg(F.expr(f"sort_array(collect_list({month_struct})) AS months"))
        .withColumn("shared", F.expr("filter(months, month -> month.fuel IS NOT NULL)"))
        .filter(F.size("shared") >= _MIN_SHARED_MONTHS)
        .withColumns({name: F.expr(sql) for name, sql in splits.items()})
    )
    median_log_fuel = F.expr("sort_array(known.log_fuel)[(size(known) - 1) DIV 2]")
    inliers = f"filter(known, month -> abs(month.log_fuel - typical) < {_MAX_LOG_DIFF}) AS known"
    return with_column_no_pushdown(curves, "typical", median_log_fuel).selectExpr(
        *FEED_DATE_KEYS, inliers, "wanted"
    )


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumns({name: F.expr(sql) for name, sql in _FEATURES.items()})


def extend_tail(
    settlements: DataFrame, crude: str = "WTI", fuel: str = "USGC-HSFO"
) -> Evaluation:
    """Estimate ``fuel`` for each curve's last three shared months (``test``) and all later months (``tail``).

    To avoid leakage, fuel prices from a curve's first test month onward are excluded from both training
    and model inputs.
    """
    curves = materialize(_collect_curves(settlements, crude, fuel))
    training = (
        curves.selectExpr("known", "posexplode(known) AS (n, anchor)")
        .selectExpr("*", f"explode(array{_HORIZONS}) AS horizon")
        .filter("n + horizon < size(known)")
        .selectExpr("known[0] AS first", "anchor", "known[n + horizon] AS target")
        .withColumn("move", F.expr("target.log_fuel - anchor.log_fuel"))
    )
    weights = fit_ridge_weights(_with_features(training), list(_FEATURES), "move")

    targets = curves.selectExpr(
        *FEED_DATE_KEYS,
        "known[0] AS first",
        "element_at(known, -1) AS anchor",
        "explode(wanted) AS target",
    )
    clipped_move = F.greatest(
        F.least(weighted_sum(weights), F.lit(_MAX_LOG_DIFF)), F.lit(-_MAX_LOG_DIFF)
    )
    predictions = (
        _with_features(targets)
        .withColumn("move", clipped_move)
        .selectExpr(
            *FEED_DATE_KEYS,
            "target.month_rank",
            "IF(target.fuel IS NULL, 'tail', 'test') AS row_kind",
            "target.crude AS wti",
            "target.fuel AS actual",
            "anchor.fuel * exp(move) AS estimate",
            "anchor.fuel AS last_known",
        )
    )
    errors = predictions.filter("row_kind = 'test'").selectExpr(
        "count(*) AS n_rows",
        "percentile_approx(abs(estimate - actual) / actual, 0.5) AS model_error",
        "percentile_approx(abs(last_known - actual) / actual, 0.5) AS naive_error",
    )
    return Evaluation(weights, predictions.drop("last_known"), errors)

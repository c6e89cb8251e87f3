"""Checks on published output: lookup key collisions, restated prices and column widths."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorline.functions.numbers import decimal_width
from tenorline.keys import FEED_DATE_KEYS
from tenorline.operators.history import HISTORY_KEYS, join_file_rows, stack_history
from tenorline.session import materialize
from tenorline.spec import DEFAULT_SPEC, CurveSpec

# String representation of a missing value.
_MISSING = "nan"


def lookup_key_collisions(
    files: DataFrame, rows: DataFrame, spec: CurveSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return duplicate lookup keys in each feed's history, flagging those with conflicting values."""
    values = F.struct("month_rank", *spec.price_columns)
    return (
        stack_history(files, rows, spec, keys=[*HISTORY_KEYS, "modified_at"])
        .filter("lookup_key IS NOT NULL")
        .groupBy("feed_id", "lookup_key")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("curve_file_id").alias("n_files"),
            F.size(F.collect_set("snapshot_date")).cast("bigint").alias("n_dates"),
            (F.min(values) != F.max(values)).alias("is_conflict"),
            F.expr(
                "max_by(curve_file_id, struct(modified_at, curve_file_id)) AS newest_file_id"
            ),
        )
        .filter("n_rows > 1")
    )


def find_restatements(
    files: DataFrame,
    rows: DataFrame,
    curves: DataFrame,
    spec: CurveSpec = DEFAULT_SPEC,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return the prices in ``files`` that publishing ``curves`` would add, remove or change.

    Both sides of the comparison depend on the curves, which are expensive to compute, so the curves
    for dates with a published file are materialized first.
    """
    file_keys = ["curve_file_id", *FEED_DATE_KEYS]
    price_cols = spec.quoted_columns
    files = materialize(files.select(*file_keys))
    matched_curves = curves.join(files, list(FEED_DATE_KEYS), "left_semi")
    curves = materialize(
        matched_curves.select("tenor", "month_rank", *FEED_DATE_KEYS, *price_cols)
    )
    affected_files = files.join(
        curves.filter("tenor = 0"), list(FEED_DATE_KEYS), "left_semi"
    )
    published = (
        join_file_rows(affected_files, rows.filter("month_rank IS NOT NULL"), spec)
        .groupBy(*file_keys, "month_rank")
        .agg(F.max_by(F.struct(*price_cols), "row_pos").alias("old"))
    )
    rebuilt = curves.join(files, list(FEED_DATE_KEYS)).select(
        *file_keys, "month_rank", F.struct(*price_cols).alias("new")
    )
    stack_args = ", ".join(
        f"'{col_name}', old.{col_name}, new.{col_name}" for col_name in price_cols
    )
    unpivot_expr = (
        f"stack({len(price_cols)}, {stack_args}) AS (price_column, published, rebuilt)"
    )
    return (
        published.join(rebuilt, [*file_keys, "month_rank"], "full")
        .selectExpr(*file_keys, "month_rank", unpivot_expr)
        .filter(
            (F.isnull("published") != F.isnull("rebuilt"))
            | (F.expr("abs(published - rebuilt)") > tolerance)
        )
    )


def compute_column_widths(
    history: DataFrame, titles: Mapping[str, str], spec: CurveSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the width per feed and column in ``titles``: the longest value or title length, plus one."""

    def get_display_width(col_name: str) -> Column:
        value = F.col(col_name)
        if col_name in spec.price_columns:
            return decimal_width(value)
        return F.length(value.cast("string"))

    max_widths = [
        F.max(F.coalesce(get_display_width(col_name), F.lit(len(_MISSING))))
        for col_name in titles
    ]
    return (
        history.groupBy("feed_id")
        .agg(F.array(*max_widths).alias("widths"))
        .select(
            "*", F.posexplode(F.lit(list(titles.values()))).alias("col_pos", "col_name")
        )
        .withColumn("width", F.expr("greatest(widths[col_pos], length(col_name)) + 1"))
        .drop("widths")
    )

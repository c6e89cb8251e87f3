"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SKETCH_ACCURACY = 10_000


def with_weighted_median(
    df: DataFrame, name: str, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add each group's median of ``value_col``, using ``weight_col`` as the frequency of each row."""
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    excess_weight = F.sum(weight_col).over(cumulative_window) * 2 - F.sum(
        weight_col
    ).over(group_window)
    lower_median = F.min(F.when(F.col("_excess") >= 0, F.col(value_col))).over(
        group_window
    )
    upper_median = F.min(F.when(F.col("_excess") > 0, F.col(value_col))).over(
        group_window
    )
    return (
        df.withColumn("_excess", excess_weight)
        .withColumn(name, (lower_median + upper_median) / 2)
        .drop("_excess")
    )


def compute_group_medians(
    df: DataFrame, name: str, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return one row per group with the exact median of ``value``. Keys and values must not be null.

    ``df`` is scanned twice. A mergeable quantile sketch first finds bounds around each median. Values
    are then clamped to those bounds, which preserves the median and lets all but a thousandth of a
    large group be pre-aggregated before the shuffle and sort.
    """
    values_df = df.select(*keys, value.alias("_value"))
    margin = 4 / _SKETCH_ACCURACY
    approx_bounds = F.percentile_approx(
        "_value", [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    )
    # In a small group the margin is less than one row, so use the min and max as the bounds.
    bounds = F.when(F.count("*") > _SKETCH_ACCURACY, approx_bounds).otherwise(
        F.array(F.min("_value"), F.max("_value"))
    )
    value_counts = (
        values_df.join(
            values_df.groupBy(*keys).agg(bounds.alias("_bracket")), list(keys)
        )
        .groupBy(
            *keys, F.expr("least(greatest(_value, _bracket[0]), _bracket[1]) AS _value")
        )
        .agg(F.count("*").alias("_weight"))
    )
    return (
        with_weighted_median(value_counts, name, keys, "_value", "_weight")
        .select(*keys, name)
        .distinct()
    )

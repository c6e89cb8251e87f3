"""Metrics derived from the published history: crack spreads and constant-tenor price changes."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tenorline.keys import FEED_DATE_KEYS
from tenorline.operators.history import HISTORY_KEYS, stack_history, compute_trim_points
from tenorline.operators.versions import get_top_file_per_date
from tenorline.spec import DEFAULT_SPEC, GALLONS_PER_BARREL, CurveSpec

LOOKBACK_DAYS = MappingProxyType({"week": 7, "month": 30})


def crack_spreads(history_df: DataFrame) -> DataFrame:
    """Compute per-barrel refining margins and price differentials for the standard products."""
    gasoline_crack_sql = f"({GALLONS_PER_BARREL} * gasoline_rbob - wti)"
    diesel_crack_sql = f"({GALLONS_PER_BARREL} * nyh_ulsd_heating_oil - wti)"
    return history_df.selectExpr(
        *HISTORY_KEYS,
        "month_rank",
        f"{gasoline_crack_sql} AS gasoline_crack",
        f"{diesel_crack_sql} AS diesel_crack",
        f"(2 * {gasoline_crack_sql} + {diesel_crack_sql}) / 3 AS crack_321",
        "usgc_hsfo_bbl - wti AS hsfo_crack",
        "brent - wti AS brent_wti",
        f"{GALLONS_PER_BARREL} * usgc_ulsd - usgc_hsfo_bbl AS ulsd_hsfo",
    )


def constant_tenor_changes(
    files_df: DataFrame,
    rows_df: DataFrame,
    spec: CurveSpec = DEFAULT_SPEC,
    lookbacks: Mapping[str, int] = LOOKBACK_DAYS,
) -> DataFrame:
    """Compare each price with the same tenor on the latest curve at least one lookback period older.

    Each date uses its latest file that has history rows. If the older curve lacks the price, the
    change is null, with no fallback to another curve. Prices that have a unit conversion are compared
    in the converted unit.
    """

    def lookback_window(days: int, *partition_keys: str) -> WindowSpec:
        date_window = Window.partitionBy(*partition_keys).orderBy(
            F.unix_date("snapshot_date")
        )
        return date_window.rangeBetween(Window.unboundedPreceding, -days)

    converted_columns = {
        conversion.source: conversion.column for conversion in spec.conversions
    }
    price_columns = [
        converted_columns.get(column, column) for column in spec.quoted_columns
    ]
    files_with_history_df = compute_trim_points(rows_df, spec).filter(
        "last_complete_pos IS NOT NULL"
    )
    lookback_dates = {
        f"{name}_date": F.max("snapshot_date").over(lookback_window(days, "feed_id"))
        for name, days in lookbacks.items()
    }
    latest_files_df = get_top_file_per_date(
        files_df.join(files_with_history_df, "curve_file_id", "left_semi"),
        ["modified_at", "curve_file_id"],
    ).withColumns(lookback_dates)

    lookback_rows = {
        name: F.last(F.struct("snapshot_date", "prices")).over(
            lookback_window(days, "feed_id", "row_pos")
        )
        for name, days in lookbacks.items()
    }
    comparison_exprs = []
    for name in lookbacks:
        change_sql = f"IF({name}.snapshot_date = {name}_date, prices[n] - {name}.prices[n], NULL)"
        comparison_exprs += [f"{name}_date", f"{change_sql} AS {name}_change"]
    return (
        stack_history(
            latest_files_df,
            rows_df,
            spec,
            keys=[*FEED_DATE_KEYS, "row_pos", *lookback_dates],
        )
        .withColumn("prices", F.array(*price_columns))
        .withColumns(lookback_rows)
        .select("*", F.posexplode(F.lit(price_columns)).alias("n", "price_column"))
        .selectExpr(
            *FEED_DATE_KEYS,
            "row_pos AS tenor",
            "price_column",
            "prices[n] AS price",
            *comparison_exprs,
        )
        .filter("price IS NOT NULL")
    )

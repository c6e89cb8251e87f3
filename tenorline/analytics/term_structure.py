"""Term structure analytics: gap interpolation, calendar spreads, strip averages and curve regimes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tenorline.functions.dates import month_from_index, month_index
from tenorline.keys import FEED_PRODUCT_KEYS, PRODUCT_CURVE_KEYS, SNAPSHOT_KEYS
from tenorline.operators.ordering import with_streak_id
from tenorline.operators.quotes import SETTLEMENT_CURVE_KEYS, filter_priced


def _priced_with_month_index(settlements_df: DataFrame) -> DataFrame:
    return filter_priced(settlements_df).withColumn(
        "month_no", month_index(F.col("month_rank"))
    )


def _curve_window() -> WindowSpec:
    return Window.partitionBy(*SETTLEMENT_CURVE_KEYS).orderBy("month_no")


def fill_curve_gaps(settlements_df: DataFrame) -> DataFrame:
    """Return every month from a curve's first price to its last, linearly interpolating missing months."""
    deltas_to_next = {
        "span": F.lead("month_no").over(_curve_window()) - F.col("month_no"),
        "rise": F.lead("price").over(_curve_window()) - F.col("price"),
    }
    return (
        _priced_with_month_index(settlements_df)
        .withColumns(deltas_to_next)
        .withColumn("step", F.expr("explode(sequence(0, coalesce(span, 1) - 1))"))
        .select(
            *PRODUCT_CURVE_KEYS,
            month_from_index(F.expr("month_no + step")).alias("month_rank"),
            F.expr("IF(step = 0, price, price + rise * step / span) AS price"),
            F.expr("step > 0 AS is_filled"),
        )
    )


def calendar_spreads(
    settlements_df: DataFrame, months_apart: Sequence[int] = (1, 3, 6, 12)
) -> DataFrame:
    """Compute near-minus-far spreads between contracts exactly ``months_apart`` months apart on a curve."""
    far_legs = [
        F.struct(
            F.lit(offset).alias("months_apart"),
            F.max("price")
            .over(_curve_window().rangeBetween(offset, offset))
            .alias("far_price"),
        )
        for offset in sorted(set(months_apart))
    ]
    return (
        _priced_with_month_index(settlements_df)
        .withColumn("legs", F.array(*far_legs))
        .selectExpr("*", "inline(legs)")
        .filter("far_price IS NOT NULL")
        .select(
            *PRODUCT_CURVE_KEYS,
            F.col("month_rank").alias("near_month"),
            month_from_index(F.expr("month_no + months_apart")).alias("far_month"),
            "months_apart",
            F.expr("price - far_price AS spread"),
        )
    )


def strip_averages(settlements_df: DataFrame) -> DataFrame:
    """Compute each curve's mean price per delivery quarter (``2024-Q1``) and year (``2024``).

    Rows are first repartitioned to co-locate each curve, and a year's five strips share one group.
    With months scattered across partitions, partial aggregation would hold nearly one group per row
    in memory.
    """
    quarter = F.expr("(month_rank % 100 + 2) DIV 3")
    prices_by_suffix = {
        "": F.col("price"),
        **{f"-Q{n}": F.when(quarter == n, F.col("price")) for n in range(1, 5)},
    }
    strip_aggs = [
        F.struct(
            F.lit(suffix).alias("suffix"),
            F.count(price).alias("n_months"),
            F.avg(price).alias("avg_price"),
        )
        for suffix, price in prices_by_suffix.items()
    ]
    return (
        filter_priced(settlements_df)
        .repartition(*SNAPSHOT_KEYS)
        .groupBy(*SETTLEMENT_CURVE_KEYS, F.expr("month_rank DIV 100 AS year"))
        .agg(F.array(*strip_aggs).alias("strips"))
        .selectExpr(*PRODUCT_CURVE_KEYS, "year", "inline(strips)")
        .filter("n_months > 0")
        .selectExpr(
            *PRODUCT_CURVE_KEYS,
            "concat_ws('', string(year), suffix) AS strip",
            "n_months",
            "avg_price",
            "n_months = IF(suffix = '', 12, 3) AS is_complete",
        )
    )


def curve_regimes(
    settlements_df: DataFrame, near_tenor: int = 1, far_tenor: int = 6
) -> DataFrame:
    """Find each product's contango, backwardation and flat periods from the slope between two tenors."""
    near_price, far_price = (
        F.max(F.when(F.col("nearby") == n, F.col("price")))
        for n in (near_tenor, far_tenor)
    )
    regime_sql = "CASE WHEN slope > 0 THEN 'contango' WHEN slope < 0 THEN 'backwardation' ELSE 'flat' END"
    slopes_df = (
        settlements_df.groupBy(*SETTLEMENT_CURVE_KEYS)
        .agg((far_price - near_price).alias("slope"))
        .filter("slope IS NOT NULL")
        .withColumn("regime", F.expr(regime_sql))
    )
    date_window = Window.partitionBy(*FEED_PRODUCT_KEYS).orderBy("snapshot_date")
    return (
        with_streak_id(
            slopes_df,
            "period",
            date_window,
            F.col("regime") == F.lag("regime").over(date_window),
        )
        .groupBy(*FEED_PRODUCT_KEYS, "period", "regime")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("n_dates"),
            F.max_by("slope", F.abs("slope")).alias("peak_slope"),
        )
        .select(
            *FEED_PRODUCT_KEYS,
            "first_date",
            "last_date",
            "regime",
            "n_dates",
            "peak_slope",
        )
    )

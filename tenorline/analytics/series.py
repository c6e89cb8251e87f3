"""Per-contract time series. A series never mixes contracts, so a roll never counts as a price move."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tenorline.functions.dates import to_month_rank
from tenorline.keys import FEED_PRODUCT_KEYS, SERIES_KEYS
from tenorline.operators.quotes import build_price_maps, filter_priced


def series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEYS).orderBy("snapshot_date")


def with_price_changes(settlements_df: DataFrame) -> DataFrame:
    """Return priced rows with the change from the contract's previous price, regardless of its age."""
    lag_columns = {
        "prev_date": F.lag("snapshot_date").over(series_window()),
        "prev_price": F.lag("price").over(series_window()),
    }
    change_columns = {
        "price_change": F.expr("price - prev_price"),
        "pct_change": F.expr(
            "IF(prev_price > 0, 100 * (price - prev_price) / prev_price, NULL)"
        ),
    }
    return (
        filter_priced(settlements_df)
        .withColumns(lag_columns)
        .withColumns(change_columns)
    )


def rounded_price_change() -> Column:
    """Round ``price_change`` so floating-point error doesn't break ties between equal changes."""
    return F.round("price_change", 8)


def find_large_price_moves(
    settlements_df: DataFrame, threshold: float = 0.0625
) -> DataFrame:
    """Return prices that differ from the contract's previous price by more than ``threshold`` (a fraction)."""
    direction_sql = "IF(price_change > 0, 'up', 'down') AS direction"
    return (
        with_price_changes(settlements_df)
        .filter(F.abs("price_change") > threshold * F.abs("prev_price"))
        .selectExpr(
            *SERIES_KEYS,
            "snapshot_date",
            "price",
            "prev_date",
            "prev_price",
            direction_sql,
        )
    )


def fill_calendar_days(settlements_df: DataFrame) -> DataFrame:
    """Forward-fill prices over weekends and outages, up to the contract's last priced date."""
    next_date = F.lead("snapshot_date").over(series_window())
    return (
        filter_priced(settlements_df)
        .withColumn(
            "n_days", F.coalesce(F.datediff(next_date, "snapshot_date"), F.lit(1))
        )
        .withColumn("age_days", F.expr("explode(sequence(0, n_days - 1))"))
        .selectExpr(
            *SERIES_KEYS,
            "date_add(snapshot_date, age_days) AS calendar_date",
            "snapshot_date AS source_date",
            "price",
            "age_days",
        )
    )


def monthly_bars(settlements_df: DataFrame) -> DataFrame:
    """Compute OHLC and mean settlement prices per contract and calendar month."""
    return (
        filter_priced(settlements_df)
        .groupBy(*SERIES_KEYS, to_month_rank("snapshot_date").alias("trade_month"))
        .agg(
            F.count("*").alias("n_days"),
            F.min_by("price", "snapshot_date").alias("first_settle"),
            F.max("price").alias("high_settle"),
            F.min("price").alias("low_settle"),
            F.max_by("price", "snapshot_date").alias("last_settle"),
            F.avg("price").alias("avg_settle"),
        )
    )


def continuous_front_month(settlements_df: DataFrame) -> DataFrame:
    """Build a continuous front-month series per product, back-adjusted for roll gaps.

    The front month never rolls backwards. The roll gap is the new month's price minus the old month's
    on the latest date before the roll that has both prices.
    """
    product_window = Window.partitionBy(*FEED_PRODUCT_KEYS)
    date_window = product_window.orderBy("snapshot_date")
    roll_struct = F.expr(
        "IF(is_roll, struct(snapshot_date, old_month, front_month), NULL)"
    )
    daily_df = (
        build_price_maps(settlements_df)
        .withColumn(
            "front_month", F.max(F.array_min(F.map_keys("prices"))).over(date_window)
        )
        .withColumn("old_month", F.lag("front_month").over(date_window))
        .withColumn("is_roll", F.expr("coalesce(front_month != old_month, false)"))
        .withColumn("rolls", F.collect_list(roll_struct).over(product_window))
    )
    # Each date emits its own row, plus a candidate gap for every later roll where it has both prices.
    explode_candidates_sql = """
        inline(array_append(
            filter(
                transform(rolls, roll -> struct(
                    roll.snapshot_date AS for_date,
                    prices[roll.front_month] - prices[roll.old_month] AS gap)),
                offer -> offer.for_date > snapshot_date AND offer.gap IS NOT NULL),
            struct(snapshot_date AS for_date, double(NULL) AS gap)))"""
    same_date_filter = "FILTER (WHERE snapshot_date = for_date)"
    candidate_filter = "FILTER (WHERE snapshot_date < for_date)"
    later_dates_window = product_window.orderBy(F.desc("snapshot_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        daily_df.selectExpr("*", "prices[front_month] AS price", explode_candidates_sql)
        .groupBy(*FEED_PRODUCT_KEYS, "for_date")
        .agg(
            F.expr(f"max(front_month) {same_date_filter} AS front_month"),
            F.expr(f"max(price) {same_date_filter} AS price"),
            F.expr(f"max(is_roll) {same_date_filter} AS is_roll"),
            F.expr(
                f"coalesce(max_by(gap, snapshot_date) {candidate_filter}, 0) AS roll_gap"
            ),
        )
        .withColumnRenamed("for_date", "snapshot_date")
        .withColumn(
            "adjusted_price",
            F.col("price") + F.zeroifnull(F.sum("roll_gap").over(later_dates_window)),
        )
    )

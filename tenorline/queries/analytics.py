"""Market analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from tenorline.analytics import (
    comovement,
    consensus,
    liquidity,
    published,
    risk,
    series,
    term_structure,
)
from tenorline.keys import SERIES_KEYS
from tenorline.queries.wiring import (
    build_published_history,
    read_settlements,
    read_valid_curve_files,
)
from tenorline.sources.tables import Tables


def daily_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each settlement's absolute and percentage change from the contract's previous price."""
    return series.with_price_changes(read_settlements(spark, data_dir)).select(
        *SERIES_KEYS,
        "snapshot_date",
        "price",
        "prev_date",
        "prev_price",
        "price_change",
        "pct_change"
    )


def fill_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each contract's price to every calendar day, with the age of each filled value."""
    return series.fill_calendar_days(read_settlements(spark, data_dir))


def monthly_settle_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open, high, low, close and mean settlement per contract and calendar month."""
    return series.monthly_bars(read_settlements(spark, data_dir))


def continuous_front_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous, roll-adjusted front-month series per product."""
    return series.continuous_front_month(read_settlements(spark, data_dir))


def fill_curve_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curves with unpriced interior months interpolated."""
    return term_structure.fill_curve_gaps(read_settlements(spark, data_dir))


def calendar_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's spread to the contracts one, three, six and twelve months further out."""
    return term_structure.calendar_spreads(read_settlements(spark, data_dir))


def strip_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean prices per delivery quarter and year, as used in fuel budgets and swaps."""
    return term_structure.strip_averages(read_settlements(spark, data_dir))


def curve_regimes(
    spark: SparkSession, data_dir: str, near: int = 1, far: int = 6
) -> DataFrame:
    """Return each product's periods of contango and backwardation."""
    return term_structure.curve_regimes(read_settlements(spark, data_dir), near, far)


def volume_by_tenor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly traded volume by tenor."""
    return liquidity.volume_by_tenor(Tables(spark, data_dir).quote_rows)


def crack_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refining margins and differentials per barrel for every row of the published history."""
    return published.crack_spreads(build_published_history(Tables(spark, data_dir)))


def constant_tenor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published price with the same tenor one week and one month earlier."""
    tables = Tables(spark, data_dir)
    return published.constant_tenor_changes(
        read_valid_curve_files(tables), tables.curve_rows
    )


def rolling_volatility(
    spark: SparkSession, data_dir: str, length: int = 20
) -> DataFrame:
    """Return annualised volatility over a rolling window of each contract's returns."""
    return risk.rolling_volatility(read_settlements(spark, data_dir), length)


def ewma_volatility(
    spark: SparkSession, data_dir: str, decay: float = 0.94
) -> DataFrame:
    """Return exponentially weighted volatility that is robust to a single outlier price."""
    return risk.ewma_volatility(read_settlements(spark, data_dir), decay)


def historical_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-day 95% VaR and expected shortfall of a one-unit long position at each tenor."""
    return risk.value_at_risk(read_settlements(spark, data_dir))


def product_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of daily changes between the products of each feed."""
    return comovement.product_correlations(read_settlements(spark, data_dir))


def hedge_ratios(spark: SparkSession, data_dir: str, hedge: str = "WTI") -> DataFrame:
    """Return each other product's hedge ratio, in barrels of crude per unit, and hedge effectiveness."""
    return comovement.hedge_ratios(read_settlements(spark, data_dir), hedge)


def feed_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median curve across all feeds and the dispersion between them."""
    return consensus.feed_consensus(read_settlements(spark, data_dir))


def feed_bias(spark: SparkSession, data_dir: str, sweeps: int = 5) -> DataFrame:
    """Return each feed's systematic bias against the market and its residual noise, per product."""
    return consensus.feed_bias(read_settlements(spark, data_dir), sweeps)

"""Streaming jobs for the latest-price board and for alerts on large price moves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenorline.analytics.series import find_large_price_moves
from tenorline.keys import FEED_DATE_KEYS, LINE_KEYS, SERIES_KEYS
from tenorline.operators.quotes import (
    IS_CONTRACT,
    parse_contract_lines,
    get_latest_versions,
    filter_priced,
)
from tenorline.session import persisted
from tenorline.sinks.store import Store
from tenorline.streaming.batches import merge_cells, start_job


def build_price_board(lines: DataFrame) -> DataFrame:
    """Return each contract's latest settlement and price range across all versions. ``lines`` may be a stream.

    Only min and max aggregates are used, so duplicates and arrival order do not affect the result.
    """
    return (
        filter_priced(parse_contract_lines(lines))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max(F.struct("snapshot_date", "version_no", "row_pos", "price")).alias(
                "latest"
            ),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            F.min("snapshot_date").alias("first_date"),
        )
        .select(*SERIES_KEYS, "latest.*", "low_price", "high_price", "first_date")
        .drop("row_pos")
    )


def start_price_board(
    lines: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``price_board`` table. The streaming state is one small row per contract."""
    board_table = store.table("price_board")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Repartition first: Spark 4.1 cannot cache a batch that retains its aggregation's sort order.
        with persisted(batch_df.repartition(*SERIES_KEYS)) as updates:
            board_table.replace(updates, updates.select(*SERIES_KEYS))

    return start_job(
        build_price_board(lines),
        store,
        "price_board",
        process_batch,
        interval,
        "update",
    )


def start_price_alerts(
    lines: DataFrame,
    store: Store,
    threshold: float = 0.0625,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``price_alerts`` table with the price moves that exceed ``threshold`` after corrections.

    An update can affect a contract's next priced date, however much later that is, so each feed's
    alerts are recomputed from its earliest affected date onward (usually just today). The previous
    price can also be arbitrarily old. It is looked up in that date's month and in ``closing_prices``,
    which stores each contract's last price per calendar month.
    """
    cell_table, closing_table, alert_table = (
        store.table(name) for name in ("price_cells", "closing_prices", "price_alerts")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with persisted(get_latest_versions(batch_df)) as batch_versions:
            affected_dates = batch_versions.select(*FEED_DATE_KEYS)
            cell_table.replace(
                merge_cells(batch_df, batch_versions, cell_table, ["price"]),
                affected_dates,
            )
            start_dates = affected_dates.groupBy("feed_id").agg(
                F.min("snapshot_date").alias("since")
            )
            affected_months = affected_dates.select(
                "feed_id", _month_start()
            ).distinct()
            stored_cells = cell_table.read_onwards(
                affected_months.toDF(*FEED_DATE_KEYS)
            )
            prices = filter_priced(stored_cells.filter(IS_CONTRACT)).select(
                *SERIES_KEYS, "snapshot_date", "price"
            )
            new_closes = _get_last_prices(prices, _month_start()).join(
                affected_months, affected_months.columns, "left_semi"
            )
            closing_table.replace(
                new_closes.select(*prices.columns, "month_start"), affected_months
            )
            stored_closes = closing_table.read_buckets(affected_months)
            with persisted(
                _get_recent_prices(
                    prices.union(stored_closes.drop("month_start")).join(
                        start_dates, "feed_id"
                    )
                )
            ) as recent_prices:
                recompute_dates = (
                    recent_prices.filter("is_open")
                    .select(*FEED_DATE_KEYS)
                    .union(affected_dates)
                    .distinct()
                )
                alert_table.replace(
                    find_large_price_moves(recent_prices, threshold), recompute_dates
                )

    price_lines = lines.select(*LINE_KEYS, "metric_id", "month_label", "prior_settle")
    return start_job(price_lines, store, "price_alerts", process_batch, interval)


def _month_start() -> Column:
    return F.trunc("snapshot_date", "month").alias("month_start")


def _get_last_prices(prices: DataFrame, period: Column) -> DataFrame:
    agg_exprs = (
        F.max("snapshot_date").alias("snapshot_date"),
        F.max_by("price", "snapshot_date").alias("price"),
    )
    return prices.groupBy(*SERIES_KEYS, period).agg(*agg_exprs)


def _get_recent_prices(prices: DataFrame) -> DataFrame:
    """Return the prices on or after ``since``, plus each contract's last price before that date."""
    open_date = F.expr("IF(snapshot_date >= since, snapshot_date, NULL) AS open_date")
    return _get_last_prices(prices, open_date).withColumn(
        "is_open", F.isnotnull("open_date")
    )

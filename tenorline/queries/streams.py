"""Streaming jobs. Each runs until it has processed all available files in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tenorline.operators.columns import from_display_names
from tenorline.queries.wiring import open_store
from tenorline.sources.tables import Tables
from tenorline.streaming.arrivals import start_arrival_monitor
from tenorline.streaming.curves import start_daily_curves, start_delivered_history
from tenorline.streaming.pages import start_page_quotes
from tenorline.streaming.prices import start_price_alerts, start_price_board


def stream_daily_curves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each date's curve to its highest version as quote lines arrive, and return the stored curves."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, out_dir)
    quote_stream = tables.stream("quote_rows")
    start_daily_curves(
        quote_stream, tables.template, tables.catalog_entries, store
    ).awaitTermination()
    return from_display_names(store.table("daily_curves").read())


def stream_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the trimmed history as files are delivered, and return the stored history."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, out_dir)
    file_stream = tables.stream("inbox_files")
    start_delivered_history(
        file_stream, tables.template, tables.catalog_entries, store
    ).awaitTermination()
    return from_display_names(store.table("delivered_history").read())


def stream_page_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the typed quotes from each new page, deduplicating redelivered pages, and return the table."""
    store = open_store(spark, out_dir)
    start_page_quotes(
        Tables(spark, data_dir).stream("page_captures"), store
    ).awaitTermination()
    return store.table("page_quotes").read().drop("capture_date")


def stream_latest_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain and return a table of each contract's latest price and price range."""
    store = open_store(spark, out_dir)
    start_price_board(
        Tables(spark, data_dir).stream("quote_rows"), store
    ).awaitTermination()
    return store.table("price_board").read()


def stream_arrival_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain and return hourly counts of ingested, duplicate, late and unpriced quote lines."""
    store = open_store(spark, out_dir)
    start_arrival_monitor(
        Tables(spark, data_dir).stream("quote_rows"), store
    ).awaitTermination()
    return store.table("hourly_arrivals").read().drop("landed_date")


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: float = 0.0625,
) -> DataFrame:
    """Alert on large price moves, retract alerts invalidated by corrections, and return the active alerts."""
    store = open_store(spark, out_dir)
    start_price_alerts(
        Tables(spark, data_dir).stream("quote_rows"), store, limit
    ).awaitTermination()
    return store.table("price_alerts").read()

"""Rebuild the daily curves from archived pages alone, which carry no run ID."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorline.keys import FEED_DATE_KEYS, PRODUCT_CURVE_KEYS
from tenorline.operators.curves import build_curves
from tenorline.operators.pages import extract_page_quotes, parse_page_tables
from tenorline.operators.runs import RunRules, with_snapshot_date
from tenorline.session import Scratch, materialize, run_concurrently
from tenorline.sinks.publisher import Publisher
from tenorline.sinks.store import Store

_PAGE_COLUMNS = ("capture_id", "feed_id", "metric_id", "collected_at")


def replay_pages(
    captures: DataFrame,
    publisher: Publisher,
    store: Store,
    rules: RunRules = RunRules(),
) -> DataFrame:
    """Publish and return one curve per feed and date, using each product's latest page with quotes.

    Runs that end on the same date are merged, so a retry completes a curve instead of replacing it.
    Pages without quotes are written to the ``pages_without_quotes`` report.
    """
    with Scratch() as scratch:
        page_tables = parse_page_tables(
            captures.filter("html IS NOT NULL").select(*_PAGE_COLUMNS, "html")
        )
        page_tables = scratch.table(
            page_tables.withColumn("has_quotes", F.size("body") > 0)
        )
        pages = scratch.table(
            with_snapshot_date(
                page_tables.select(*_PAGE_COLUMNS, "has_table", "has_quotes"), rules
            )
        )
        latest_id = F.max(F.struct("collected_at", "capture_id"))["capture_id"].alias(
            "capture_id"
        )
        latest_pages = (
            pages.filter("has_quotes")
            .groupBy(*PRODUCT_CURVE_KEYS)
            .agg(latest_id)
            .select("capture_id", "snapshot_date")
        )
        quotes = extract_page_quotes(
            page_tables.join(latest_pages, "capture_id"), PRODUCT_CURVE_KEYS
        )
        lines = quotes.withColumn(
            "collected_date", F.col("collected_date").cast("string")
        )
        curves, _ = run_concurrently(
            store.spark,
            partial(materialize, build_curves(lines, FEED_DATE_KEYS, publisher.spec)),
            partial(
                store.write_report,
                "pages_without_quotes",
                pages.filter("NOT has_quotes").drop("has_quotes"),
            ),
        )
        publisher.publish_daily(curves, replacing=pages)
    return curves

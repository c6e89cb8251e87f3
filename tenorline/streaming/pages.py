"""Streaming job that parses captured pages into typed quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenorline.operators.pages import (
    parse_page_tables,
    parse_page_quotes,
    find_captures_without_table,
)
from tenorline.session import persisted, repartition_for_parsing
from tenorline.sinks.store import Store
from tenorline.streaming.batches import start_job

_PAGE_KEYS = ["feed_id", "metric_id", "collected_at", "page_md5"]


def start_page_quotes(
    captures: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append new rows to the ``page_quotes`` and ``pages_without_table`` tables.

    Duplicates of a page have the same capture time, so deduplication only scans the partition for that
    feed and date, no matter how late a duplicate arrives.
    """
    quote_table = store.table("page_quotes")
    quarantine_table = store.table("pages_without_table")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        pages = repartition_for_parsing(batch_df, "capture_id").withColumn(
            "page_md5", F.md5("html")
        )
        with persisted(parse_page_tables(pages)) as parsed_pages:
            quotes = parse_page_quotes(parsed_pages, _PAGE_KEYS).distinct()
            dated_quotes = quotes.withColumn("capture_date", F.to_date("collected_at"))
            quote_table.add_missing(dated_quotes, [*_PAGE_KEYS, "row_pos"])
            quarantine_table.add_missing(
                find_captures_without_table(parsed_pages).distinct(), ["capture_id"]
            )

    return start_job(captures, store, "page_quotes", process_batch, interval)

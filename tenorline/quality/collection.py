"""Collection health checks: failed page captures and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorline.functions.dates import start_of_hour
from tenorline.keys import FEED_PRODUCT_KEYS, RUN_KEYS
from tenorline.operators.catalog import listed_products
from tenorline.operators.columns import with_column_no_pushdown
from tenorline.operators.ordering import with_lag
from tenorline.operators.pages import PAGE_HEADERS, parse_page_tables
from tenorline.operators.snapshot_files import parse_file_header


def summarize_run_health(captures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each run's start and end times and its counts of failed, recovered and skipped products."""
    catalog_products = listed_products(catalog).withColumn("is_listed", F.lit(True))
    product_stats = (
        parse_page_tables(captures)
        .withColumn("has_quotes", F.size("body") > 0)
        .groupBy(*RUN_KEYS, "metric_id")
        .agg(
            F.expr("min(collected_at) AS first_at"),
            F.expr("max(collected_at) AS last_at"),
            F.expr("count(*) AS n_tries"),
            F.expr(
                "max_by(has_quotes, struct(collected_at, capture_id)) AS last_worked"
            ),
            F.expr("bool_and(has_quotes) AS all_worked"),
        )
    )
    run_stats = (
        product_stats.join(catalog_products, list(FEED_PRODUCT_KEYS), "left")
        .groupBy(*RUN_KEYS)
        .agg(
            F.expr("min(first_at) AS started_at"),
            F.expr("max(last_at) AS ended_at"),
            F.expr(
                "to_date(min(first_at)) != to_date(max(last_at)) AS crosses_midnight"
            ),
            F.expr("sum(n_tries) AS n_captures"),
            F.expr("count(*) AS n_products"),
            F.expr("count_if(NOT last_worked) AS n_failed"),
            F.expr("count_if(last_worked AND NOT all_worked) AS n_recovered"),
            F.expr("count(is_listed) AS n_visited"),
        )
    )
    catalog_counts = catalog_products.groupBy("feed_id").agg(
        F.count("*").alias("n_listed")
    )
    return (
        run_stats.join(catalog_counts, "feed_id", "left")
        .withColumn("n_skipped", F.expr("coalesce(n_listed, 0) - n_visited"))
        .drop("n_listed", "n_visited")
    )


def header_drift(deliveries: DataFrame) -> DataFrame:
    """Return delivered files whose header differs from that of the feed's previous file."""
    headers = (
        with_column_no_pushdown(deliveries, "header", parse_file_header())
        .filter("header IS NOT NULL")
        .select("file_id", "feed_id", "modified_at", "header")
    )
    header_pairs = with_lag(
        headers,
        "before",
        F.struct("file_id", "header"),
        keys=["feed_id"],
        order=["modified_at", "file_id"],
        block=start_of_hour("modified_at"),
    )
    return header_pairs.filter("header != before.header").selectExpr(
        "file_id",
        "feed_id",
        "before.file_id AS prev_file_id",
        "sort_array(array_except(header, before.header)) AS added",
        "sort_array(array_except(before.header, header)) AS removed",
        "array_intersect(header, before.header) != array_intersect(before.header, header)"
        " AS is_reordered",
    )


def page_layouts(captures: DataFrame) -> DataFrame:
    """Return each feed's distinct table headers, when they were seen and which quote fields are missing.

    A column renamed by the source site fails silently: its prices become null.
    """
    missing_headers = F.filter(
        F.lit(list(PAGE_HEADERS.values())),
        lambda expected: ~F.exists(
            "header", lambda name: F.lower(name) == F.lower(expected)
        ),
    )
    return (
        parse_page_tables(captures)
        .filter("header IS NOT NULL")
        .groupBy("feed_id", "header")
        .agg(
            F.count("*").alias("n_pages"),
            F.min("collected_at").alias("first_seen"),
            F.max("collected_at").alias("last_seen"),
            F.max("capture_id").alias("example_capture_id"),
        )
        .withColumn("missing_headers", missing_headers)
    )

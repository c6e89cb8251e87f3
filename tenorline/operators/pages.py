"""Parse the stored pages of collection runs into quote rows and unioned per-run tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorline.functions.dates import time_of_day
from tenorline.functions.parsing import parse_contract_month, parse_price
from tenorline.keys import RUN_KEYS
from tenorline.operators.html_tables import parse_first_table
from tenorline.operators.quotes import split_update_timestamp

# Maps each quote field to its column header on the page.
PAGE_HEADERS = {
    "month_label": "Month",
    "last_price": "Last",
    "price_change": "Change",
    "prior_settle": "Prior Settle",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "volume": "Volume",
    "hi_low_limit": "Hi / Low Limit",
    "updated": "Updated",
}


def parse_page_tables(captures: DataFrame) -> DataFrame:
    """Replace ``html`` with ``has_table``, the table's flat ``header`` and its ``body``.

    The header is the first header row, with blank cells named after their position. The body is all
    non-header rows except the last, where the sites put a footnote instead of a quote.
    """
    header_expr = """
        transform(get(filter(table_rows, line -> line.is_header), 0).cells,
                  (name, n) -> coalesce(name, concat('Unnamed: ', n, '_level_0')))"""
    table_cols = {
        "has_table": F.isnotnull("table_rows"),
        "header": F.expr(header_expr),
        "body": F.expr(
            "coalesce(filter(table_rows, line -> NOT line.is_header).cells, array())"
        ),
    }
    return (
        parse_first_table(captures)
        .withColumns(table_cols)
        .withColumn("body", F.expr("slice(body, 1, greatest(size(body) - 1, 0))"))
        .drop("table_rows")
    )


def get_latest_captures(captures: DataFrame) -> DataFrame:
    """Return the timestamp and ID of the latest capture (the last retry) for each run and product."""
    latest = F.max(F.struct("collected_at", "capture_id")).alias("latest")
    return (
        captures.groupBy(*RUN_KEYS, "metric_id")
        .agg(latest)
        .select(*RUN_KEYS, "metric_id", "latest.*")
    )


def drop_superseded_pages(pages: DataFrame) -> DataFrame:
    """Keep only the page from the latest capture of each run and product."""
    return pages.join(
        get_latest_captures(pages).select("capture_id"), "capture_id", "left_semi"
    )


def summarize_runs(captures: DataFrame) -> DataFrame:
    """Return each run's end time, snapshot date and a ``page_set`` hash that changes when a page is added."""
    return (
        get_latest_captures(captures)
        .groupBy(*RUN_KEYS)
        .agg(
            F.expr("bit_xor(xxhash64(capture_id)) AS page_set"),
            F.expr("max(collected_at) AS ended_at"),
        )
        .withColumn("snapshot_date", F.to_date("ended_at"))
    )


def extract_page_quotes(tables: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode table bodies into rows of ``keys``, raw quote fields matched by header, and capture time."""
    position_exprs = [
        f"int(array_position(lowered, '{header.lower()}')) - 1 AS {field}_at"
        for field, header in PAGE_HEADERS.items()
    ]
    capture_time_cols = {
        "collected_timestamp": time_of_day("collected_at"),
        "collected_date": F.to_date("collected_at"),
    }
    field_exprs = [f"get(cells, {field}_at) AS {field}" for field in PAGE_HEADERS]
    return (
        tables.withColumn("lowered", F.expr("transform(header, name -> lower(name))"))
        .withColumns(capture_time_cols)
        .selectExpr(*keys, "body", *position_exprs, *capture_time_cols)
        .selectExpr("*", "posexplode(body) AS (row_pos, cells)")
        .selectExpr(*keys, "row_pos", *field_exprs, *capture_time_cols)
    )


def parse_page_quotes(tables: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extract quotes and parse their month, price and update time. Unparseable values become null."""
    return split_update_timestamp(extract_page_quotes(tables, keys)).select(
        *keys,
        "row_pos",
        parse_contract_month("month_label").alias("month_rank"),
        parse_price("prior_settle").alias("price"),
        "updated_date",
        "updated_time",
    )


def get_run_columns(tables: DataFrame) -> DataFrame:
    """Return ``col_names`` per run: the distinct column names of its tables, in order of first appearance."""
    col_names_expr = "array_distinct(flatten(sort_array(collect_list(struct(first_seen, header))).header))"
    return (
        tables.filter("header IS NOT NULL")
        .groupBy(*RUN_KEYS, "header")
        .agg(F.min(F.struct("collected_at", "capture_id")).alias("first_seen"))
        .groupBy(*RUN_KEYS)
        .agg(F.expr(col_names_expr).alias("col_names"))
    )


def align_tables(tables: DataFrame, run_columns: DataFrame) -> DataFrame:
    """Reorder the cells of each ``body`` to match its run's ``col_names``, with null for missing columns."""
    positions_expr = (
        "transform(col_names, name -> int(array_position(header, name)) - 1)"
    )
    # The outer single-element array evaluates the positions once per page instead of once per row.
    aligned_body_expr = f"""
        transform(array({positions_expr}),
                  at -> transform(body, cells -> transform(at, n -> get(cells, n))))[0]"""
    return (
        tables.join(run_columns, list(RUN_KEYS))
        .withColumn("body", F.expr(aligned_body_expr))
        .drop("header")
    )


def union_run_tables(tables: DataFrame) -> DataFrame:
    """Union the body rows of each run's tables, aligned to the run's merged header."""
    return (
        align_tables(tables, get_run_columns(tables))
        .selectExpr("*", "posexplode(body) AS (row_pos, cells)")
        .select(*RUN_KEYS, "metric_id", "row_pos", "col_names", "cells", "collected_at")
    )


def find_captures_without_table(tables: DataFrame) -> DataFrame:
    """Return the captures whose HTML is null or contains no table."""
    return tables.filter("NOT has_table").selectExpr(
        "capture_id",
        *RUN_KEYS,
        "metric_id",
        "collected_at",
        "to_date(collected_at) AS capture_date",
    )

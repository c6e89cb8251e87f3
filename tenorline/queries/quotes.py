"""Queries for typed quotes, settlements and column reshaping."""

from pyspark.sql import DataFrame, SparkSession

from tenorline.operators import catalog, columns, quotes
from tenorline.plans import loading
from tenorline.queries.wiring import open_store
from tenorline.sources.tables import Tables

# Maps each product family to a regex matching its interchangeable price columns.
PRICE_FAMILIES = {"crude": "brent|wti", "diesel": "ulsd", "gulf_gallon": "usgc_.*[do]$"}


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate quote lines and parse their month, price, capture date and update timestamp."""
    return quotes.clean_quotes(Tables(spark, data_dir).quote_rows)


def settle_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the current settlement for each feed, date, product and month, and return the table."""
    store = open_store(spark, out_dir)
    return loading.store_settlements(Tables(spark, data_dir).quote_rows, store).read()


def split_limits(text: str) -> list[str | None] | None:
    """``90.50 / 80.50`` or ``No Limit / 0.01`` as its two sides."""
    parts = [part.strip(" ") or None for part in text.split("/")]
    return parts if len(parts) == 2 else None


def split_column_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each quote line's price limits into high and low columns using a Python function."""
    lines_df = quotes.filter_product_lines(Tables(spark, data_dir).quote_rows)
    limits_df = quotes.deduplicate_lines(lines_df, "metric_id", "hi_low_limit")
    output_cols = ["high_limit", "low_limit"]
    return columns.split_column_by_value(
        limits_df, "hi_low_limit", output_cols, split_limits
    )


def coalesce_column_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null price in each product family for every published row."""
    coalesced_df = columns.coalesce_columns(
        Tables(spark, data_dir).curve_rows, PRICE_FAMILIES
    )
    return coalesced_df.select("curve_file_id", "row_pos", *PRICE_FAMILIES)


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quoted product's published column name and whether that name is usable."""
    tables = Tables(spark, data_dir)
    return catalog.published_names(tables.quote_rows, tables.template)

"""Parse raw snapshot lines into typed quotes and a long-format table of settlement prices.

Input lines may be delivered more than once. Every step here deduplicates with a partial aggregation
before the shuffle, so a heavily duplicated line or file does not cause data skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorline.functions.dates import month_index, to_month_rank
from tenorline.functions.parsing import (
    parse_contract_month,
    parse_date,
    parse_price,
    parse_timestamp_date,
    parse_stamp_time,
)
from tenorline.keys import (
    CONTRACT_KEYS,
    FEED_DATE_KEYS,
    LINE_KEYS,
    PRODUCT_CURVE_KEYS,
    SNAPSHOT_KEYS,
)
from tenorline.operators.columns import split_column, with_column_no_pushdown

# The line fields required to build a curve.
QUOTE_FIELDS = ("metric_id", "month_label", "prior_settle", "updated", "collected_date")
IS_CONTRACT = "metric_id IS NOT NULL AND month_rank IS NOT NULL"
# Key of one product's curve in the ``build_settlements`` output. Each date has a single version there,
# but including it lets downstream windows and aggregations reuse the snapshot partitioning without a shuffle.
SETTLEMENT_CURVE_KEYS = (*SNAPSHOT_KEYS, "metric_id")


def filter_product_lines(lines: DataFrame) -> DataFrame:
    """Drop lines without a product, such as the second header line of a snapshot file."""
    return lines.filter("metric_id IS NOT NULL")


def deduplicate_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Select the line key and ``fields``, and drop duplicate rows."""
    return lines.select(*LINE_KEYS, *fields).distinct()


def split_update_timestamp(df: DataFrame) -> DataFrame:
    """Split ``updated`` into date, time and time zone columns, all null if any part is invalid."""
    with_date = df.withColumn("updated_date", parse_timestamp_date("updated"))
    validated = with_date.withColumn(
        "updated", F.expr("IF(updated_date IS NULL, NULL, updated)")
    )
    time_columns = ["updated_time_24", "updated_time", "updated_time_zone"]
    return split_column(validated, "updated", time_columns, parse_stamp_time)


def parse_quotes(lines: DataFrame) -> DataFrame:
    """Parse the month, price, capture date and update timestamp strings into typed columns."""
    passthrough_columns = [
        column for column in lines.columns if column not in QUOTE_FIELDS
    ]
    parsed = lines.select(
        *passthrough_columns,
        "metric_id",
        parse_contract_month("month_label").alias("month_rank"),
        parse_price("prior_settle").alias("price"),
        parse_date("collected_date").alias("collected_date"),
        "updated",
    )
    return split_update_timestamp(parsed)


def clean_quotes(lines: DataFrame) -> DataFrame:
    """Deduplicate the product lines and parse them into typed quotes."""
    return parse_quotes(deduplicate_lines(filter_product_lines(lines), *QUOTE_FIELDS))


def with_month_and_price(lines: DataFrame) -> DataFrame:
    with_month = with_column_no_pushdown(
        lines, "month_rank", parse_contract_month("month_label")
    )
    return with_month.withColumn("price", parse_price("prior_settle"))


def parse_contract_lines(lines: DataFrame) -> DataFrame:
    """Add ``month_rank`` and ``price``, keeping only lines with a product and a parseable month."""
    return with_month_and_price(lines).filter(IS_CONTRACT)


def get_last_per_contract(
    quotes: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return the last line's ``value_columns``, including nulls, per ``keys``, product and month."""
    aggregations = [
        F.expr(f"max_by({column}, row_pos) AS {column}") for column in value_columns
    ]
    return quotes.groupBy(*keys, *CONTRACT_KEYS).agg(*aggregations)


def get_latest_versions(lines: DataFrame) -> DataFrame:
    """Return the highest version present in ``lines`` for each feed and date."""
    return lines.groupBy(*FEED_DATE_KEYS).agg(F.max("version_no").alias("version_no"))


def filter_by_snapshots(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Keep the rows that belong to one of ``snapshots``.

    Apply this after aggregating. Catalyst pushes the semi join below the aggregation when ``snapshots``
    is small enough to broadcast; when it is not, raw lines must not be shuffled by snapshot.
    """
    return df.join(snapshots.select(*SNAPSHOT_KEYS), list(SNAPSHOT_KEYS), "left_semi")


def filter_by_snapshot_dates(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Keep the rows on any date in ``snapshots``. Dates are collected to the driver for predicate pushdown."""
    dates = [date for (date,) in snapshots.select("snapshot_date").distinct().collect()]
    return df.filter(F.col("snapshot_date").isin(dates))


def build_settlements(
    lines: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row per feed, date, product and month, using each date's latest version.

    ``nearby`` is the month's 1-based position on its product's curve, and ``months_out`` is its offset
    from the snapshot date. ``extra_columns`` adds named expressions evaluated on the same source line.
    """
    derived_columns = {
        "collected_date": parse_date("collected_date"),
        "updated_date": parse_timestamp_date("updated"),
        **(extra_columns or {}),
    }
    quotes = parse_contract_lines(lines).withColumns(derived_columns)
    last_quotes = get_last_per_contract(
        quotes, SNAPSHOT_KEYS, ["price", *derived_columns]
    )
    curve_window = Window.partitionBy(*SETTLEMENT_CURVE_KEYS).orderBy("month_rank")
    months_out = month_index(F.col("month_rank")) - month_index(
        to_month_rank("snapshot_date")
    )
    return filter_by_snapshots(last_quotes, get_latest_versions(lines)).select(
        *FEED_DATE_KEYS,
        *CONTRACT_KEYS,
        "version_no",
        F.row_number().over(curve_window).alias("nearby"),
        months_out.alias("months_out"),
        "price",
        *derived_columns,
    )


def filter_priced(settlements: DataFrame) -> DataFrame:
    return settlements.filter("price IS NOT NULL")


def build_price_maps(settlements: DataFrame) -> DataFrame:
    """Return one row per feed, date and product, with a ``prices`` map from month to price."""
    prices = F.expr(
        "map_from_entries(collect_list(struct(month_rank, price))) AS prices"
    )
    return settlements.groupBy(*PRODUCT_CURVE_KEYS).agg(prices)

"""Parse snapshot CSV files into quote lines, resolving columns from each file's own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorline.functions import csv_text
from tenorline.functions.names import normalize_name, parse_file_name
from tenorline.operators.columns import with_column_no_pushdown
from tenorline.operators.quotes import filter_product_lines

# Required snapshot fields, mapped from output column name to normalized header name.
REQUIRED_FIELDS = {
    "metric_id": "metric_id",
    "month_label": "month",
    "prior_settle": "prior_settle",
    "updated": "updated",
    "collected_date": "collected_date",
}


def parse_file_header(text_column: str = "csv_text") -> Column:
    """Return the normalized column names from a file's first record, or null if it has no records."""
    raw_names = csv_text.split_raw_fields(csv_text.first_record(text_column))
    return F.transform(raw_names, lambda name: normalize_name(csv_text.unquote(name)))


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add each file's snapshot date, version, ``header`` and rejection ``reason`` (null if accepted)."""
    metadata = F.struct(
        parse_file_name("file_name").alias("name"), parse_file_header().alias("header")
    )
    reason = """
        CASE WHEN snapshot_date IS NULL THEN 'bad_name'
             WHEN csv_text IS NULL THEN 'null_file'
             WHEN header IS NULL THEN 'empty_file'
             WHEN size(missing_columns) > 0 THEN 'missing_column' END"""
    required_columns = F.lit(list(REQUIRED_FIELDS.values()))
    return (
        with_column_no_pushdown(deliveries, "found", metadata)
        .select(
            *deliveries.columns,
            "found.name.snapshot_date",
            "found.name.version_no",
            "found.header",
        )
        .withColumn("missing_columns", F.array_except(required_columns, "header"))
        .withColumn("reason", F.expr(reason))
    )


def filter_accepted_files(validated_files: DataFrame) -> DataFrame:
    return validated_files.filter("reason IS NULL")


def refused_files(validated_files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their full contents, for quarantine."""
    return validated_files.filter("reason IS NOT NULL").selectExpr(
        "file_id",
        "feed_id",
        "to_date(modified_at) AS delivery_date",
        "file_name",
        "reason",
        "missing_columns",
        "csv_text",
    )


def parse_snapshot_lines(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse ``csv_text`` using ``header`` into product lines with ``keys``, row position and required fields."""
    field_positions = [
        f"int(array_position(header, '{header_name}')) - 1 AS {field}_at"
        for field, header_name in REQUIRED_FIELDS.items()
    ]
    records = (
        files.selectExpr(*keys, "csv_text", *field_positions)
        .select(
            "*",
            F.posexplode(csv_text.split_records("csv_text")).alias(
                "record_no", "record"
            ),
        )
        .filter("record_no > 0")
    )
    field_values = [
        F.nullif(csv_text.unquote(F.get("fields", f"{field}_at")), F.lit("")).alias(
            field
        )
        for field in REQUIRED_FIELDS
    ]
    with_fields = with_column_no_pushdown(
        records, "fields", csv_text.split_raw_fields("record")
    )
    return filter_product_lines(
        with_fields.select(*keys, F.expr("record_no - 1 AS row_pos"), *field_values)
    )

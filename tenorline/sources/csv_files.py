"""CSV readers for product catalogs, the column template and published curves."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorline.functions import ColumnOrName, csv_text
from tenorline.functions.parsing import parse_date
from tenorline.operators.columns import with_column_no_pushdown
from tenorline.session import materialize
from tenorline.sinks.publisher import DAILY_DATA, DAILY_FOLDER
from tenorline.sources.folders import read_files
from tenorline.sources.tables import get_template_names
from tenorline.spec import DEFAULT_SPEC, CurveSpec

_CATALOG_COLUMNS = {"metric_id": "Name", "href": "Href"}


def _parse_fields(record: ColumnOrName) -> Column:
    return F.transform(csv_text.split_raw_fields(record), csv_text.unquote)


def _header(text_col: str) -> Column:
    return _parse_fields(csv_text.first_record(text_col))


def _parse_records(
    files: DataFrame, key_col: str, text_col: str, column_headers: dict[str, str]
) -> DataFrame:
    """Parse CSV text into ``key_col``, ``row_pos`` and one string column per ``column_headers`` entry."""
    positions = {
        f"{c}_at": F.array_position("header", name) - 1
        for c, name in column_headers.items()
    }
    records = (
        with_column_no_pushdown(files, "header", _header(text_col))
        .withColumns(positions)
        .select(
            key_col,
            *positions,
            F.posexplode(csv_text.split_records(text_col)).alias("record_no", "record"),
        )
        .filter("record_no > 0")
    )
    return with_column_no_pushdown(
        records, "fields", _parse_fields("record")
    ).selectExpr(
        key_col,
        "record_no - 1 AS row_pos",
        *(
            f"nullif(get(fields, int({column}_at)), '') AS {column}"
            for column in column_headers
        ),
    )


def read_catalog(spark: SparkSession, path: str, feed_id: int) -> DataFrame:
    """Read one feed's product catalog (header ``Name,Href``) into the ``catalog_entries`` schema."""
    raw_df = spark.read.text(path, wholetext=True).withColumn(
        "feed_id", F.lit(feed_id).cast("bigint")
    )
    return _parse_records(raw_df, "feed_id", "value", _CATALOG_COLUMNS)


def read_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """``read_catalog`` for every ``<root>/feed_id=<n>/catalog/products.csv``."""
    files = read_files(spark, root, "catalog", r"products\.csv")
    return _parse_records(files, "feed_id", "csv_text", _CATALOG_COLUMNS)


def read_template(spark: SparkSession, path: str) -> list[str]:
    """Read the template column names from the header of a CSV file."""
    header = F.posexplode(_header("value")).alias("col_pos", "col_name")
    return get_template_names(spark.read.text(path, wholetext=True).select(header))


def read_published_curves(
    spark: SparkSession, destination: str, spec: CurveSpec = DEFAULT_SPEC
) -> tuple[DataFrame, DataFrame]:
    """Read the daily curves published to ``destination`` as ``(curve_files, curve_rows)``.

    The snapshot date is the last date in the file name; files without one are skipped unopened.
    An added ``extension`` column identifies these files as daily curves, so any spec accepts them.
    """
    snapshot_date = parse_date(F.regexp_extract("file_name", r".*(\d{4}-\d\d-\d\d)", 1))
    files = materialize(
        read_files(
            spark,
            f"{destination}/{DAILY_FOLDER}",
            DAILY_DATA,
            r"(?!\.).*\d{4}-\d\d-\d\d.*",
        )
        .withColumnRenamed("file_id", "curve_file_id")
        .withColumns({"snapshot_date": snapshot_date, "col_names": _header("csv_text")})
        .filter("snapshot_date IS NOT NULL")
    )
    typed_cols = {
        "month_rank": F.col("month_rank").try_cast("int"),
        **{
            price_col: F.col(price_col).try_cast("double")
            for price_col in spec.price_columns
        },
        **{
            date_col: parse_date(date_col)
            for date_col in ("collected_date", "updated_date")
        },
    }
    metadata_cols = [
        "curve_file_id",
        "feed_id",
        "snapshot_date",
        "file_name",
        "modified_at",
        "col_names",
    ]
    curve_rows = _parse_records(
        files, "curve_file_id", "csv_text", spec.display_names
    ).withColumns(typed_cols)
    return files.select(*metadata_cols, F.lit(".csv").alias("extension")), curve_rows

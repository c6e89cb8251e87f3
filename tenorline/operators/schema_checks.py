"""Validate the names and headers of published files before loading them into the history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorline.functions.names import schema_fingerprint
from tenorline.spec import DEFAULT_SPEC, CurveSpec

_HEADER = "transform(col_names, name -> coalesce(name, ''))"


def _is_daily_file(files: DataFrame, spec: CurveSpec) -> Column:
    """Match daily curve files. Earlier history outputs share their folders and must never be read as input."""
    file_name = F.col("file_name")
    extension = (
        F.col("extension") if "extension" in files.columns else spec.published_extension
    )
    return file_name.contains(extension) & ~file_name.rlike("(?i)combined")


def _template_array(template: Sequence[str]) -> Column:
    return F.lit(list(template)).cast("array<string>")


def check_schemas(
    files: DataFrame, template: Sequence[str], spec: CurveSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add each file's ``status`` (skipped, unreadable, valid or rejected) and its missing and extra columns."""
    header = F.expr(_HEADER)
    expected = _template_array(template)
    status = (
        F.when(~_is_daily_file(files, spec), "skipped")
        .when(F.isnull("col_names"), "unreadable")
        .when(header == expected, "valid")
        .otherwise("rejected")
    )
    return files.withColumns(
        {
            "fingerprint": schema_fingerprint("col_names"),
            "status": status,
            "missing_names": F.sort_array(F.array_except(expected, header)),
            "extra_names": F.sort_array(F.array_except(header, expected)),
        }
    )


def filter_valid_files(checked_files: DataFrame) -> DataFrame:
    return checked_files.filter("status = 'valid'")


def filter_failed_files(checked_files: DataFrame) -> DataFrame:
    """Return the rejected and unreadable daily files, which must be excluded from the history."""
    return checked_files.filter("status IN ('rejected', 'unreadable')")


def assess_recovery(checked_files: DataFrame, template: Sequence[str]) -> DataFrame:
    """Return the failed files, flagged as recoverable if they contain every template column exactly once."""
    header = F.expr(_HEADER)

    def is_duplicated(expected_name: Column) -> Column:
        return F.size(F.filter(header, lambda name: name == expected_name)) > 1

    is_recoverable = (
        "status = 'rejected' AND size(missing_names) + size(repeated_names) = 0"
    )
    return (
        filter_failed_files(checked_files)
        .withColumn(
            "repeated_names",
            F.sort_array(F.filter(_template_array(template), is_duplicated)),
        )
        .withColumn("is_recoverable", F.expr(is_recoverable))
    )


def check_against_majority(
    files: DataFrame, spec: CurveSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compare each readable daily file with its feed's most common header. No template is required."""
    headers = files.filter(
        _is_daily_file(files, spec) & F.isnotnull("col_names")
    ).select(
        "curve_file_id", "feed_id", schema_fingerprint("col_names").alias("fingerprint")
    )
    schema_counts = headers.groupBy("feed_id", "fingerprint").agg(
        F.count("*").alias("n_alike")
    )
    majority_schemas = schema_counts.groupBy("feed_id").agg(
        F.expr(
            "min_by(fingerprint, struct(-n_alike, fingerprint)) AS majority_fingerprint"
        )
    )
    return headers.join(
        schema_counts.join(majority_schemas, "feed_id"), ["feed_id", "fingerprint"]
    ).selectExpr(
        *headers.columns,
        "n_alike",
        "majority_fingerprint",
        "fingerprint = majority_fingerprint AS is_majority",
    )

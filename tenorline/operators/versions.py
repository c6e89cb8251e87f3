"""Assign version numbers to files and select one file per feed and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorline.keys import FEED_DATE_KEYS
from tenorline.operators.ordering import with_row_index


def assign_versions(
    df: DataFrame,
    existing_versions: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tiebreaker: str,
) -> DataFrame:
    """Add a consecutive ``version_no`` per ``keys``, ordered by ``time_column``, after ``existing_versions``.

    ``keys`` must include the date of ``time_column``. Numbering continues from the highest existing
    version rather than the file count, so deleting a file never causes another to be overwritten.
    """
    max_versions = existing_versions.groupBy(*keys).agg(
        F.max("version_no").alias("_highest")
    )
    minute_of_day = F.hour(time_column) * 60 + F.minute(time_column)
    return (
        with_row_index(df, "_position", keys, [time_column, tiebreaker], minute_of_day)
        .join(max_versions, list(keys), "left")
        .withColumn("version_no", F.expr("coalesce(_highest, 0) + _position + 1"))
        .drop("_position", "_highest")
    )


def get_top_file_per_date(
    files: DataFrame, ranking_columns: Sequence[str]
) -> DataFrame:
    """Return the ``ranking_columns`` of the file that ranks highest by them for each feed and date."""
    top_files = files.groupBy(*FEED_DATE_KEYS).agg(
        F.max(F.struct(*ranking_columns)).alias("best")
    )
    return top_files.select(*FEED_DATE_KEYS, "best.*")

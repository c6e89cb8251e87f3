"""File manifest of the feed folders: snapshot dates, latest files and next available versions."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorline.functions.names import (
    folder_extension,
    parse_file_name,
    unversioned_name,
    versioned_name,
)
from tenorline.keys import FEED_DATE_KEYS, SNAPSHOT_KEYS
from tenorline.operators.columns import with_column_no_pushdown
from tenorline.operators.quotes import (
    QUOTE_FIELDS,
    deduplicate_lines,
    get_latest_versions,
    filter_by_snapshots,
)

# A feed's snapshot folder, the label in its snapshot file names, and its page folder.
SNAPSHOT_FOLDER = "outputs_csv"
SNAPSHOT_LABEL = "Combined Output"
PAGE_FOLDER = "outputs_txt"


def parse_listing(listing: DataFrame) -> DataFrame:
    """Build the manifest from a folder listing: one row per file, with its name parsed if valid."""
    files = with_column_no_pushdown(
        listing.filter("NOT is_dir"), "parts", parse_file_name("file_name")
    )
    listing_cols = ["entry_id", "feed_id", "folder", "file_name", "modified_at"]
    return files.selectExpr(
        *listing_cols, "parts.snapshot_date IS NOT NULL AS is_valid", "parts.*"
    )


def filter_snapshot_files(manifest: DataFrame) -> DataFrame:
    return manifest.filter(
        f"folder = '{SNAPSHOT_FOLDER}' AND label = '{SNAPSHOT_LABEL}' AND ext = 'csv'"
    )


def snapshot_dates(manifest: DataFrame) -> DataFrame:
    """Return each feed's snapshot dates, numbered oldest first, with the numerically highest version of each."""
    date_window = Window.partitionBy("feed_id").orderBy("snapshot_date")
    return (
        filter_snapshot_files(manifest)
        .groupBy(*FEED_DATE_KEYS)
        .agg(
            F.count("*").alias("n_files"),
            F.max(F.struct("version_no", "entry_id", "file_name", "modified_at")).alias(
                "file"
            ),
        )
        .withColumn("date_pos", F.row_number().over(date_window) - 1)
        .select(*FEED_DATE_KEYS, "date_pos", "n_files", "file.*")
        .drop("entry_id")
    )


def get_listed_snapshots(listing: DataFrame) -> DataFrame:
    """Return the highest snapshot version in the folder listing for each feed and date."""
    return get_latest_versions(filter_snapshot_files(parse_listing(listing)))


def get_next_versions(manifest: DataFrame) -> DataFrame:
    """Return the next available version and file name per feed, folder, date and label.

    ``count_collides`` flags groups where a version based on the file count would overwrite a file.
    """
    group_keys = ["feed_id", "folder", "snapshot_date", "label"]
    # Collect versions in blocks to bound the array size: a feed that runs all day can have any number.
    version_blocks = (
        manifest.filter("is_valid")
        .groupBy(*group_keys, F.shiftright("version_no", 12))
        .agg(
            F.count("*").alias("n_in_block"),
            F.collect_set("version_no").alias("versions"),
        )
    )
    ext = folder_extension("folder")
    name_cols = {
        "next_name": versioned_name("snapshot_date", "label", "next_version", ext),
        "plain_name": unversioned_name("snapshot_date", "label", ext),
    }
    return (
        version_blocks.withColumn(
            "n_files", F.sum("n_in_block").over(Window.partitionBy(*group_keys))
        )
        .groupBy(*group_keys, "n_files")
        .agg(
            F.expr("max(array_max(versions)) + 1 AS next_version"),
            F.expr("bool_or(array_contains(versions, n_files + 1)) AS count_collides"),
        )
        .withColumns(name_cols)
    )


def get_latest_files(
    manifest: DataFrame, on_date: datetime.date | None = None
) -> DataFrame:
    """Return each feed's most recently modified snapshot file, optionally restricted to ``on_date``."""
    files = filter_snapshot_files(manifest)
    if on_date:
        files = files.filter(F.col("snapshot_date") == on_date)
    latest_file = F.max(
        F.struct("modified_at", "file_name", "snapshot_date", "version_no")
    )
    return (
        files.groupBy("feed_id")
        .agg(latest_file.alias("file"))
        .select("feed_id", "file.*")
    )


def get_latest_snapshot_lines(
    lines: DataFrame, manifest: DataFrame, on_date: datetime.date | None = None
) -> DataFrame:
    """Return the deduplicated lines of the files selected by ``get_latest_files``.

    Line 0 is skipped as a second header row, regardless of its content.
    """
    files = get_latest_files(manifest, on_date)
    file_cols = ["feed_id", "file_name", "modified_at", "snapshot_date", "version_no"]
    return (
        filter_by_snapshots(
            deduplicate_lines(lines.filter("row_pos > 0"), *QUOTE_FIELDS), files
        )
        .join(files, list(SNAPSHOT_KEYS))
        .select(*file_cols, "row_pos", *QUOTE_FIELDS)
    )

"""Write the output of collection runs to the page archive and versioned snapshot files."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorline.functions.dates import time_of_day
from tenorline.functions.names import iso_date, normalize_name, versioned_name
from tenorline.keys import FEED_DATE_KEYS, RUN_KEYS, SNAPSHOT_KEYS
from tenorline.operators import manifest, pages
from tenorline.operators.columns import with_column_no_pushdown
from tenorline.operators.quotes import get_latest_versions
from tenorline.operators.snapshot_files import (
    REQUIRED_FIELDS,
    parse_file_header,
    parse_snapshot_lines,
)
from tenorline.operators.versions import assign_versions
from tenorline.session import materialize, run_concurrently
from tenorline.sinks.parquet_table import ParquetTable
from tenorline.sinks.run_files import write_run_files
from tenorline.sinks.store import Store
from tenorline.sources.folders import with_file_text

# The store subdirectory that holds the feeds' snapshot files.
SNAPSHOTS = "snapshots"

_RUN_STATE_KEYS = [*RUN_KEYS, "page_set"]


class Snapshots(NamedTuple):
    """Written snapshots: ``runs`` holds each run's snapshot date and version, ``quotes`` their files' rows."""

    runs: DataFrame
    quotes: DataFrame


def archive_pages(
    captures: DataFrame, listing: DataFrame, store: Store
) -> ParquetTable:
    """Append each raw page to the archive under the next version for its feed, date and product.

    A capture that is already archived keeps its version and is not written again.
    """
    archive = store.table("page_archive")
    keys = ["feed_id", "capture_date", "metric_id"]
    new_captures = captures.filter("html IS NOT NULL").withColumn(
        "capture_date", F.to_date("collected_at")
    )
    existing_versions = (
        manifest.parse_listing(listing)
        .filter(f"is_valid AND folder = '{manifest.PAGE_FOLDER}'")
        .selectExpr(
            "feed_id",
            "snapshot_date AS capture_date",
            "label AS metric_id",
            "version_no",
        )
    )
    if archive.exists():
        archived = archive.read_around(new_captures)
        new_captures = new_captures.join(archived, "capture_id", "left_anti")
        existing_versions = existing_versions.unionByName(
            archived.select(*existing_versions.columns)
        )

    # Assign versions without the HTML so that it is shuffled only once, in the join before the write.
    versioned = assign_versions(
        new_captures.drop("html"), existing_versions, keys, "collected_at", "capture_id"
    )
    name = versioned_name("capture_date", "metric_id", "version_no", F.lit("txt"))
    rows = versioned.join(captures.select("capture_id", "html"), "capture_id").select(
        "capture_id",
        *keys,
        "version_no",
        name.alias("file_name"),
        "run_id",
        "collected_at",
        "html",
    )
    archive.append(rows)
    return archive


def write_snapshots(captures: DataFrame, listing: DataFrame, store: Store) -> Snapshots:
    """Archive the pages, write each run as a versioned CSV file and report pages without a table."""
    _, snapshots = run_concurrently(
        store.spark,
        partial(archive_pages, captures, listing, store),
        partial(_write_snapshot_files, captures, listing, store),
    )
    return snapshots


def _write_snapshot_files(
    captures: DataFrame, listing: DataFrame, store: Store
) -> Snapshots:
    runs, parsed_pages = run_concurrently(
        store.spark,
        partial(_register_runs, captures, listing, store),
        lambda: materialize(pages.parse_page_tables(captures)),
    )
    tables = pages.drop_superseded_pages(parsed_pages)
    timestamp_columns = {
        "Collected Timestamp": time_of_day("collected_at"),
        "Collected Date": iso_date("collected_at"),
    }
    normalized = tables.withColumn(
        "header", F.transform("header", _normalize_column_name)
    )
    files = runs.withColumn("path", _snapshot_path())
    run_concurrently(
        store.spark,
        partial(
            write_run_files,
            normalized,
            files,
            timestamp_columns,
            store.path(SNAPSHOTS),
            replace=False,
        ),
        partial(
            store.write_report,
            "pages_without_table",
            pages.find_captures_without_table(parsed_pages),
        ),
    )
    run_columns = [*RUN_KEYS, "snapshot_date", "version_no"]
    quotes = pages.extract_page_quotes(
        tables.join(runs, list(RUN_KEYS)), [*run_columns, "metric_id"]
    )
    return Snapshots(runs.select(*run_columns), quotes)


def _register_runs(captures: DataFrame, listing: DataFrame, store: Store) -> DataFrame:
    """Record each run's version before its file is written, so that a restart reuses that version.

    Snapshot files are immutable, so a run that has gained a page since registration gets a new version.
    """
    registry = store.table("run_versions")
    runs = new_runs = materialize(pages.summarize_runs(captures))
    partitions = registry.partitions_of(runs)
    existing_versions = manifest.filter_snapshot_files(
        manifest.parse_listing(listing)
    ).select(*SNAPSHOT_KEYS)
    if registry.exists():
        registered_runs = registry.read(partitions)
        new_runs = runs.join(registered_runs, _RUN_STATE_KEYS, "left_anti")
        existing_versions = existing_versions.unionByName(
            registered_runs.select(*SNAPSHOT_KEYS)
        )
    versioned = assign_versions(
        new_runs, existing_versions, FEED_DATE_KEYS, "ended_at", "run_id"
    )
    registry.add_missing(
        versioned.select(*_RUN_STATE_KEYS, "snapshot_date", "version_no"),
        _RUN_STATE_KEYS,
    )
    return registry.read(partitions).join(runs, _RUN_STATE_KEYS, "left_semi")


def _snapshot_path() -> Column:
    label = F.lit(manifest.SNAPSHOT_LABEL)
    name = versioned_name("snapshot_date", label, "version_no", F.lit("csv"))
    return F.format_string(f"feed_id=%s/{manifest.SNAPSHOT_FOLDER}/%s", "feed_id", name)


def _normalize_column_name(name: Column) -> Column:
    """Map known headers to their canonical names, and suffix others that collide with a reserved field."""
    map_entries = ", ".join(
        f"'{header.lower()}', '{header}'" for header in pages.PAGE_HEADERS.values()
    )
    is_reserved = normalize_name(name).isin(
        *REQUIRED_FIELDS.values(), "collected_timestamp"
    )
    return F.coalesce(
        F.try_element_at(F.expr(f"map({map_entries})"), F.lower(name)),
        F.when(is_reserved, F.concat(name, F.lit(" (page)"))),
        name,
    )


def get_latest_snapshots(feed_dates: DataFrame, store: Store) -> DataFrame:
    """Return the highest version registered in the store for each feed and date in ``feed_dates``."""
    registry = store.table("run_versions")
    latest_versions = get_latest_versions(registry.read_around(feed_dates))
    return latest_versions.join(feed_dates, list(FEED_DATE_KEYS), "left_semi")


def read_snapshots(snapshots: DataFrame, store: Store) -> DataFrame:
    """Read the product lines from the stored files for ``snapshots``."""
    snapshot_paths = snapshots.withColumn("path", _snapshot_path())
    files = with_file_text(snapshot_paths, store.path(SNAPSHOTS), "csv_text")
    return parse_snapshot_lines(
        with_column_no_pushdown(files, "header", parse_file_header()), SNAPSHOT_KEYS
    )


def write_run_totals(captures: DataFrame, destination: str) -> DataFrame:
    """Write the legacy unversioned output: one file per run with all columns, overwritten on rerun.

    Tables without a header row are excluded.
    """
    parsed_pages = materialize(pages.parse_page_tables(captures))
    tables = pages.drop_superseded_pages(parsed_pages).filter("header IS NOT NULL")
    path = F.format_string("feed_id=%s/run_totals/Run %s.csv", *RUN_KEYS)
    timestamp = F.concat_ws(" ", iso_date("collected_at"), time_of_day("collected_at"))
    runs = parsed_pages.select(*RUN_KEYS, path.alias("path")).distinct()
    write_run_files(
        tables, runs, {"Collected Timestamp": timestamp}, destination, replace=True
    )
    return pages.union_run_tables(tables)

"""Ingestion queries that turn product catalogs, captured pages and delivered files into raw snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tenorline.operators import catalog, html_tables, manifest
from tenorline.plans import collection, loading
from tenorline.queries.wiring import open_store
from tenorline.sources.tables import Tables


def resolve_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one URL per feed and product, keeping the last entry for duplicate names."""
    return catalog.resolve_catalog(Tables(spark, data_dir).catalog_entries)


def shuffle_catalog(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return a seeded random crawl order for each feed's products."""
    return catalog.shuffle_catalog(Tables(spark, data_dir).catalog_entries, seed)


def extract_page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cell text from the first HTML table of every captured page."""
    return html_tables.extract_table_rows(Tables(spark, data_dir).page_captures)


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive every page under an unused version number and return each stored page's size and checksum."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, out_dir)
    archive = collection.archive_pages(
        tables.page_captures, tables.folder_listing, store
    )
    return archive.read().selectExpr(
        "capture_id",
        "feed_id",
        "capture_date",
        "metric_id",
        "version_no",
        "file_name",
        "bigint(octet_length(html)) AS n_bytes",
        "md5(html) AS page_md5",
    )


def pages_to_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run's pages as a versioned snapshot file and return the quotes written."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, out_dir)
    return collection.write_snapshots(
        tables.page_captures, tables.folder_listing, store
    ).quotes


def legacy_run_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the legacy one-file-per-run output with all page columns and return its rows."""
    store = open_store(spark, out_dir)
    return collection.write_run_totals(
        Tables(spark, data_dir).page_captures, store.path("totals")
    )


def ingest_snapshot_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered CSV files using each file's header, quarantine invalid files and return the table."""
    store = open_store(spark, out_dir)
    return loading.load_deliveries(Tables(spark, data_dir).inbox_files, store).read()


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed file with the date, label, version and extension parsed from its name."""
    return manifest.parse_listing(Tables(spark, data_dir).folder_listing)


def snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's snapshot dates, oldest first, with the highest-version file for each date."""
    return manifest.snapshot_dates(snapshot_manifest(spark, data_dir))


def next_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next version number and file name for each feed, folder, date and label."""
    return manifest.get_next_versions(snapshot_manifest(spark, data_dir))


def newest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of each feed's most recently modified snapshot file, excluding the first line."""
    lines = Tables(spark, data_dir).quote_rows
    return manifest.get_latest_snapshot_lines(lines, snapshot_manifest(spark, data_dir))

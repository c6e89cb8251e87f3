"""Data quality reports and the audit trail."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tenorline.plans import loading
from tenorline.quality import (
    collection,
    prices,
    profiles,
    published,
    revisions,
    snapshots,
)
from tenorline.queries.wiring import (
    build_listed_curves,
    open_store,
    build_published_history,
    read_settlements,
    read_valid_curve_files,
)
from tenorline.sources.tables import Tables
from tenorline.spec import DEFAULT_SPEC


def quote_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every quote line validation error with its reason, and return the quarantine table."""
    store = open_store(spark, out_dir)
    return loading.quarantine_faults(Tables(spark, data_dir).quote_rows, store).read()


def snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-snapshot counts that reveal missing lines, duplicates, missing prices and stale timestamps."""
    return snapshots.snapshot_quality(Tables(spark, data_dir).quote_rows)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's products against the feed's catalog as unlisted, absent, unpriced or valid."""
    tables = Tables(spark, data_dir)
    return snapshots.catalog_coverage(tables.quote_rows, tables.catalog_entries)


def missing_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's outages, defined as consecutive weekdays without a snapshot."""
    return snapshots.find_outages(Tables(spark, data_dir).quote_rows)


def listing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the snapshot versions in the folder listing with the loaded versions for each date."""
    tables = Tables(spark, data_dir)
    return snapshots.listing_reconciliation(tables.quote_rows, tables.folder_listing)


def correction_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per feed, how many days it takes for a date's data to become final."""
    return snapshots.correction_lags(Tables(spark, data_dir).quote_rows)


def page_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the table headers on each feed's pages and the quote fields missing from them."""
    return collection.page_layouts(Tables(spark, data_dir).page_captures)


def capture_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each collection run's time span and its failed, retried and skipped pages."""
    tables = Tables(spark, data_dir)
    return collection.summarize_run_health(tables.page_captures, tables.catalog_entries)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: deliveries in which a feed's CSV columns were added, removed or reordered."""
    return collection.header_drift(Tables(spark, data_dir).read("inbox_files"))


def frozen_prices(spark: SparkSession, data_dir: str, min_dates: int = 3) -> DataFrame:
    """Find date ranges over which a product's entire curve was unchanged."""
    return prices.frozen_prices(read_settlements(spark, data_dir), min_dates)


def price_spikes(spark: SparkSession, data_dir: str, limit: float = 0.25) -> DataFrame:
    """Find settlements that deviate sharply from the same contract's prices on neighboring dates."""
    return prices.price_spikes(read_settlements(spark, data_dir), limit)


def contradicted_prices(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Find settlements inconsistent with the last trade or price limits on the same quote line."""
    return prices.contradicted_prices(Tables(spark, data_dir).quote_rows, tolerance)


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes added, removed or repriced by each rerun of a date."""
    return revisions.snapshot_revisions(Tables(spark, data_dir).quote_rows)


def settle_validity_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the range of snapshots over which each contract price was valid, and return the table."""
    store = open_store(spark, out_dir)
    return loading.store_price_intervals(
        Tables(spark, data_dir).quote_rows, store
    ).read()


def curves_as_known(
    spark: SparkSession, data_dir: str, cutoff_hour: float = 6.0
) -> DataFrame:
    """Return point-in-time prices as of ``cutoff_hour`` on the day after each date, ignoring later corrections."""
    cutoff = datetime.timedelta(days=1, hours=cutoff_hour)
    return revisions.get_prices_as_of(Tables(spark, data_dir).quote_rows, cutoff)


def lookup_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spreadsheet lookup keys that match more than one history row."""
    tables = Tables(spark, data_dir)
    return published.lookup_key_collisions(
        read_valid_curve_files(tables), tables.curve_rows
    )


def published_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the backfill and return the published prices it would change."""
    tables = Tables(spark, data_dir)
    return published.find_restatements(
        read_valid_curve_files(tables), tables.curve_rows, build_listed_curves(tables)
    )


def column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the display width needed to fit all values in each column of a feed's history."""
    tables = Tables(spark, data_dir)
    display_names = dict(zip(DEFAULT_SPEC.columns, tables.template))
    return published.compute_column_widths(
        build_published_history(tables), display_names
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per product and month, for plausibility checks on new quotes."""
    return profiles.estimate_price_quantiles(Tables(spark, data_dir).quote_rows)


def approx_quote_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw text column by month to help detect format changes."""
    return profiles.profile_text_columns(Tables(spark, data_dir).quote_rows)


def approx_frequent_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent unparseable values, to help prioritize which formats to support next."""
    return profiles.find_frequent_faults(Tables(spark, data_dir).quote_rows)

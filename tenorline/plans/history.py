"""Rebuild the history from all published curves, or update it incrementally."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorline.functions.names import iso_date
from tenorline.keys import FEED_DATE_KEYS, SNAPSHOT_KEYS
from tenorline.operators.columns import conform_to_template
from tenorline.operators.context import get_date_ranges, build_context_from_ranges
from tenorline.operators.history import (
    HISTORY_KEYS,
    curves_to_history,
    join_file_rows,
    stack_history,
)
from tenorline.operators.schema_checks import (
    assess_recovery,
    check_schemas,
    filter_failed_files,
    filter_valid_files,
)
from tenorline.session import materialize, persisted, run_concurrently
from tenorline.sinks.parquet_table import ParquetTable, SchemaMismatchError
from tenorline.sinks.publisher import Publisher
from tenorline.sinks.store import Store
from tenorline.sinks.text_files import to_csv_lines, write_text_files
from tenorline.sources.csv_files import read_published_curves
from tenorline.spec import DEFAULT_SPEC, CurveSpec


def gate_files(
    files: DataFrame,
    template: Sequence[str],
    store: Store,
    spec: CurveSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Validate the published files against the template, and report those that fail."""
    checked_files = check_schemas(files, template, spec)
    store.write_report("failed_curve_files", filter_failed_files(checked_files))
    return checked_files


def run_history(
    files: DataFrame,
    rows: DataFrame,
    publisher: Publisher,
    store: Store,
    legacy_cut: bool = False,
) -> DataFrame:
    """Overwrite the history at every destination. Files that fail validation are reported and skipped."""
    valid_files = filter_valid_files(
        gate_files(files, publisher.template, store, publisher.spec)
    )
    history = materialize(stack_history(valid_files, rows, publisher.spec, legacy_cut))
    publisher.publish_history(history, HISTORY_KEYS)
    return history


def run_history_on_folder(source: str, publisher: Publisher, store: Store) -> DataFrame:
    """Call ``run_history`` on the daily files published to ``source``."""
    return run_history(
        *read_published_curves(store.spark, source, publisher.spec), publisher, store
    )


def recover_curves(
    files: DataFrame,
    rows: DataFrame,
    template: Sequence[str],
    store: Store,
    spec: CurveSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write a template-conforming copy of each file that failed only due to reordered or extra columns.

    The other failed files are reported with their missing or duplicate column names.
    """
    failed_files = assess_recovery(check_schemas(files, template, spec), template)
    recovered = join_file_rows(failed_files.filter("is_recoverable"), rows, spec)
    recovered = materialize(recovered.select(*HISTORY_KEYS, *spec.columns))
    path = F.format_string(
        "feed_id=%s/%s/file %s.csv",
        "feed_id",
        iso_date("snapshot_date"),
        "curve_file_id",
    )
    conformed = conform_to_template(
        recovered.withColumn("path", path), template, ["path", "row_pos"], spec
    )
    run_concurrently(
        store.spark,
        partial(
            write_text_files,
            to_csv_lines(conformed, "row_pos", template),
            [store.path("recovered")],
        ),
        partial(
            store.write_report,
            "unrecoverable_files",
            failed_files.filter("NOT is_recoverable"),
        ),
    )
    return recovered


def merge_curves(
    curves: DataFrame, catalog: DataFrame, store: Store, spec: CurveSpec = DEFAULT_SPEC
) -> ParquetTable:
    """Upsert trimmed ``curves`` into the stored history by feed and date, and refresh its context.

    A date whose curve is empty after trimming is cleared. Merges are idempotent and can be split into
    batches applied in any order.
    """
    if mismatched_columns := set(curves.columns) ^ {
        *SNAPSHOT_KEYS,
        "tenor",
        *spec.columns,
    }:
        raise SchemaMismatchError(
            f"The batch differs from a curve in {sorted(mismatched_columns)}"
        )
    history = store.table("history")
    with persisted(curves):
        rows = curves_to_history(curves, spec)
        dates = curves.select(*FEED_DATE_KEYS).distinct()
        run_concurrently(
            store.spark,
            partial(history.replace, rows, dates),
            partial(refresh_context, rows, dates, catalog, store, spec),
        )
    return history


def initialize_history(
    rows: DataFrame, catalog: DataFrame, store: Store, spec: CurveSpec = DEFAULT_SPEC
) -> None:
    """Seed the history with ``rows`` from ``stack_history_with_origin``, unless it is already initialized."""
    history = store.table("history")
    started_marker = history.path / "_STARTED"
    if started_marker.exists():
        return
    with persisted(rows):
        run_concurrently(
            store.spark,
            partial(history.overwrite, rows),
            partial(
                refresh_context,
                rows,
                rows.select(*FEED_DATE_KEYS).distinct(),
                catalog,
                store,
                spec,
            ),
        )
    started_marker.create()


def refresh_context(
    rows: DataFrame, dates: DataFrame, catalog: DataFrame, store: Store, spec: CurveSpec
) -> None:
    """Update the stored context for history ``rows`` that replace the feed and date pairs in ``dates``.

    The history table is not scanned, because ``history_dates`` holds the range of collected dates for
    each feed and date. The context of a feed with no history is deleted.
    """
    summary = store.table("history_dates")
    feeds = dates.select("feed_id").distinct()
    summary.replace(get_date_ranges(rows, FEED_DATE_KEYS), dates)
    date_bounds = (
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    date_ranges = (
        summary.read_around(feeds)
        .groupBy("feed_id")
        .agg(*date_bounds)
        .join(feeds, "feed_id", "left_semi")
    )
    store.table("history_context").replace(
        build_context_from_ranges(date_ranges, catalog, spec), feeds
    )

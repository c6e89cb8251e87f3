"""Queries that publish daily curves and the curve history, with their context and schema checks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tenorline.keys import SNAPSHOT_KEYS
from tenorline.operators import context, curves, history, schema_checks
from tenorline.operators.columns import resolve_template_sources
from tenorline.operators.runs import RunRules
from tenorline.plans.backfill import resume_backfill, run_backfill
from tenorline.plans.daily import run_daily
from tenorline.plans.history import (
    gate_files,
    merge_curves,
    recover_curves,
    run_history,
    initialize_history,
)
from tenorline.plans.nightly import run_nightly
from tenorline.plans.replay import replay_pages
from tenorline.queries.wiring import (
    get_destinations,
    build_listed_curves,
    open_store,
    build_published_history,
    build_publisher,
    read_valid_curve_files,
)
from tenorline.sinks.publisher import Publisher
from tenorline.sources.csv_files import read_template
from tenorline.sources.tables import Tables
from tenorline.spec import DEFAULT_SPEC, CurveSpec

DROPPED_NAMES = ("Gasoline-RBOB",)
ADDED_NAMES = ("BUTANE, LAKESIDE", "GASÓLEO COSTA NORTE")


def nightly_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build snapshots, daily curves and the history from captured pages, and return the history."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, out_dir)
    return run_nightly(
        tables.page_captures,
        tables.folder_listing,
        tables.curve_files,
        tables.curve_rows,
        build_publisher(tables, store),
        store,
    )


def daily_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return the forward curve from the latest delivered file for each date."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, out_dir)
    return run_daily(tables.inbox_files, build_publisher(tables, store), store)


def backfill_curves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Republish every date from its highest listed version and return the curves."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, out_dir)
    return run_backfill(
        tables.quote_rows, tables.folder_listing, build_publisher(tables, store), store
    )


def backfill_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted backfill, publishing only missing and stale dates, and return each date's status."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, out_dir)
    publisher = build_publisher(tables, store)
    return resume_backfill(
        tables.quote_rows, tables.folder_listing, tables.curve_files, publisher, store
    )


def template_driven_curves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    template_file: str | None = None,
) -> DataFrame:
    """Republish every date with the products listed in a custom template and return the curves.

    Without ``template_file``, use the input tables' template with ``DROPPED_NAMES`` removed and ``ADDED_NAMES`` added.
    """
    tables = Tables(spark, data_dir)
    store = open_store(spark, out_dir)
    if template_file:
        template = read_template(spark, template_file)
    else:
        template = [
            name
            for name in tables.template
            if name not in (*DROPPED_NAMES, *ADDED_NAMES)
        ] + [*ADDED_NAMES]
    spec = DEFAULT_SPEC.for_template(template)
    publisher = Publisher(
        get_destinations(store), template, tables.catalog_entries, spec
    )
    curves_df = run_backfill(tables.quote_rows, tables.folder_listing, publisher, store)
    return curves_df.select(
        *SNAPSHOT_KEYS,
        "tenor",
        *resolve_template_sources(template, curves_df.columns, spec)
    )


def replay_page_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_minutes: int = 15,
    longest_run_hours: int = 4,
) -> DataFrame:
    """Republish and return all curves using only archived pages, sessionized into runs by capture time."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, out_dir)
    rules = RunRules(timedelta(minutes=gap_minutes), timedelta(hours=longest_run_hours))
    return replay_pages(
        tables.page_captures, build_publisher(tables, store), store, rules
    )


def curves_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curve for every snapshot version, to compare reruns of the same date."""
    return curves.build_all_version_curves(Tables(spark, data_dir).quote_rows)


def curve_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    legacy_cut: bool = False,
) -> DataFrame:
    """Validate, trim and union the published curves, then publish and return the history."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, out_dir)
    publisher = build_publisher(tables, store)
    return run_history(
        tables.curve_files, tables.curve_rows, publisher, store, legacy_cut
    )


def curve_history_compat(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the history job with the legacy trim rule, which drops one extra row, to validate a migration."""
    return curve_history(spark, data_dir, out_dir, legacy_cut=True)


def history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert rebuilt curves into a history table initialized from the published files, and return the table."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, out_dir)
    published_df = history.stack_history_with_origin(
        read_valid_curve_files(tables), tables.curve_rows
    )
    initialize_history(published_df, tables.catalog_entries, store)
    return merge_curves(
        build_listed_curves(tables), tables.catalog_entries, store
    ).read()


def conform_rejected_curves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite files rejected only for reordered or extra columns, and return the recovered rows."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, out_dir)
    return recover_curves(tables.curve_files, tables.curve_rows, tables.template, store)


def schema_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each published file's header against the template and report the failures."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, out_dir)
    results_df = gate_files(tables.curve_files, tables.template, store)
    return results_df.drop("snapshot_date", "modified_at", "col_names")


def majority_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each published file's header against the most common header in its feed."""
    return schema_checks.check_against_majority(Tables(spark, data_dir).curve_files)


def curve_trim_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each valid file's incomplete rows and the rows retained in the history."""
    tables = Tables(spark, data_dir)
    return history.build_trim_report(read_valid_curve_files(tables), tables.curve_rows)


def daily_context(
    spark: SparkSession, data_dir: str, source_label: str = DEFAULT_SPEC.source_label
) -> DataFrame:
    """Return the context metadata (source, date and product list) for each rebuilt curve."""
    tables = Tables(spark, data_dir)
    spec = CurveSpec(source_label=source_label)
    return context.daily_context(
        build_listed_curves(tables), tables.catalog_entries, spec
    )


def history_context(
    spark: SparkSession, data_dir: str, source_label: str = DEFAULT_SPEC.source_label
) -> DataFrame:
    """Return the context metadata (source, date range and product list) for each feed's history."""
    tables = Tables(spark, data_dir)
    spec = CurveSpec(source_label=source_label)
    return context.history_context(
        build_published_history(tables), tables.catalog_entries, spec
    )

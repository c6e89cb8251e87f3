"""Nightly job that builds snapshots, daily curves and each feed's history from stored pages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorline.keys import FEED_DATE_KEYS
from tenorline.operators.history import MERGED_KEYS, refresh_history
from tenorline.operators.manifest import SNAPSHOT_FOLDER
from tenorline.operators.runs import RunRules, with_snapshot_date
from tenorline.operators.schema_checks import filter_valid_files
from tenorline.plans.collection import (
    SNAPSHOTS,
    get_latest_snapshots,
    read_snapshots,
    write_snapshots,
)
from tenorline.plans.daily import publish_curves
from tenorline.plans.history import gate_files
from tenorline.session import Scratch, materialize, run_concurrently
from tenorline.sinks.publisher import Publisher
from tenorline.sinks.store import Store
from tenorline.sources.csv_files import read_published_curves
from tenorline.sources.folders import list_folders, list_saved_pages, with_file_text

_PAGE_SET_KEYS = [*FEED_DATE_KEYS, "page_set"]


def run_nightly(
    captures: DataFrame,
    listing: DataFrame,
    curve_files: DataFrame,
    curve_rows: DataFrame,
    publisher: Publisher,
    store: Store,
) -> DataFrame:
    """Run all stages and return the published history.

    Curves are built from the written snapshot files, so published output can always be reproduced
    from them. Each stage either skips or overwrites existing output, so the job can be rerun after an
    interruption at any point without allocating additional versions.
    """
    written_snapshots, checked_files = run_concurrently(
        store.spark,
        partial(write_snapshots, captures, listing, store),
        partial(gate_files, curve_files, publisher.template, store, publisher.spec),
    )
    with Scratch() as scratch:
        snapshots = scratch.table(get_latest_snapshots(written_snapshots.runs, store))
        lines = read_snapshots(snapshots, store)
        curves = publish_curves(
            lines, snapshots, publisher, store, clear_empty=False, keep=scratch.table
        )
        history = materialize(
            refresh_history(
                filter_valid_files(checked_files), curve_rows, curves, publisher.spec
            )
        )
    publisher.publish_history(history, MERGED_KEYS)
    return history


def run_nightly_on_folders(
    captures: DataFrame, publisher: Publisher, store: Store
) -> DataFrame:
    """Call ``run_nightly`` for a deployment whose only state is the output of previous nightly runs.

    Version numbers continue from the store's snapshot folders, and the history is built from the daily
    files at the first destination.
    """
    with Scratch() as scratch:
        listing = scratch.table(
            list_folders(store.spark, store.path(SNAPSHOTS), SNAPSHOT_FOLDER)
        )
        curve_files, curve_rows = read_published_curves(
            store.spark, publisher.destinations[0], publisher.spec
        )
        return run_nightly(captures, listing, curve_files, curve_rows, publisher, store)


def run_nightly_on_saved_pages(
    root: str, publisher: Publisher, store: Store, rules: RunRules = RunRules()
) -> DataFrame:
    """Call ``run_nightly_on_folders`` on the page files under ``root``, which have no run IDs.

    Runs are inferred from capture times. All runs ending on the same date form one snapshot with each
    product's latest page, so a retry or a full run after a crash completes the date. Files are not
    read again for a date that was already processed with the same set of pages.
    """
    checkpoints = store.table("finished_dates")
    with Scratch() as scratch:
        listed_pages = scratch.table(
            _correct_capture_time(list_saved_pages(store.spark, root), rules)
        )
        pages = with_snapshot_date(listed_pages, rules)
        pending_dates = pages.groupBy(*FEED_DATE_KEYS).agg(
            F.bit_xor("capture_id").alias("page_set")
        )
        if checkpoints.exists():
            checkpoints.recover()
            pending_dates = pending_dates.join(
                checkpoints.read_around(listed_pages), _PAGE_SET_KEYS, "left_anti"
            )
        pending_dates = scratch.table(pending_dates)
        pending_pages = pages.join(
            pending_dates, list(FEED_DATE_KEYS), "left_semi"
        ).selectExpr(
            "capture_id",
            "feed_id",
            "bigint(unix_date(snapshot_date)) AS run_id",
            "metric_id",
            "collected_at",
            "path",
        )
        captures = scratch.table(
            with_file_text(pending_pages, root, "html").drop("path")
        )
        history = run_nightly_on_folders(captures, publisher, store)
        checkpoints.replace(pending_dates, pending_dates.select(*FEED_DATE_KEYS))
    return history


def _correct_capture_time(pages: DataFrame, rules: RunRules) -> DataFrame:
    """Reset capture times far from the file name's date (e.g. after a copy or touch) to the start of that day."""
    day_start = F.col("named_date").cast("timestamp_ntz")
    timestamp = F.col("collected_at")
    is_plausible = timestamp.between(
        day_start - rules.longest, day_start + F.expr("INTERVAL 1 DAY") + rules.longest
    )
    return pages.withColumn(
        "collected_at", F.when(is_plausible, timestamp).otherwise(day_start)
    )

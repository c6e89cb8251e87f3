"""Backfill published curves from loaded snapshots, either in full or for missing and stale dates only."""

import datetime
import logging
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorline.keys import FEED_DATE_KEYS, SNAPSHOT_KEYS
from tenorline.operators import manifest
from tenorline.operators.schema_checks import check_schemas, filter_valid_files
from tenorline.operators.snapshot_files import validate_deliveries
from tenorline.operators.versions import get_top_file_per_date
from tenorline.paths import SharedPath
from tenorline.plans.daily import publish_curves, publish_files
from tenorline.plans.history import run_history_on_folder
from tenorline.session import Scratch, materialize
from tenorline.sinks.publisher import Publisher
from tenorline.sinks.store import Store
from tenorline.sources.folders import list_folders, read_listed_files

_log = logging.getLogger(__name__)

_DONE_MARKER = "_DONE"
_FINISHED_SCHEMA = (
    "feed_id bigint, snapshot_date date, version_no int, rows_built bigint"
)


def run_backfill(
    lines: DataFrame, listing: DataFrame, publisher: Publisher, store: Store
) -> DataFrame:
    """Publish the curve for the highest listed version of each feed and date."""
    with Scratch() as scratch:
        return publish_curves(
            lines,
            scratch.table(manifest.get_listed_snapshots(listing)),
            publisher,
            store,
        )


def run_backfill_on_folders(root: str, publisher: Publisher, store: Store) -> DataFrame:
    """Backfill from the snapshot files under ``root``, reading only each date's highest version.

    If that file fails validation, it is quarantined and its date is left without a curve.
    """
    listed = manifest.filter_snapshot_files(
        manifest.parse_listing(
            list_folders(store.spark, root, manifest.SNAPSHOT_FOLDER)
        )
    )
    latest_files = get_top_file_per_date(
        listed, ["version_no", "file_name", "folder", "modified_at", "entry_id"]
    )
    with Scratch() as scratch:
        files = scratch.table(
            validate_deliveries(read_listed_files(latest_files, root))
        )
        return publish_files(
            files, files.select("file_id", *SNAPSHOT_KEYS), publisher, store
        )


def rebuild_folders(root: str, publisher: Publisher, store: Store) -> DataFrame:
    """Publish all daily curves, then rebuild the history from them. ``in_history`` flags the retained rows."""
    curves = run_backfill_on_folders(root, publisher, store)
    history = run_history_on_folder(publisher.destinations[0], publisher, store)
    cutoffs = history.groupBy(*FEED_DATE_KEYS).agg(F.max("row_pos").alias("last_kept"))
    in_history = F.coalesce(F.col("tenor") <= F.col("last_kept"), F.lit(False))
    return (
        curves.join(cutoffs, list(FEED_DATE_KEYS), "left")
        .withColumn("in_history", in_history)
        .drop("last_kept")
    )


def get_publication_status(listing: DataFrame, publish_times: DataFrame) -> DataFrame:
    """Classify each listed date's curve as missing, stale or current based on ``published_at``."""
    status = """
        CASE WHEN published_at IS NULL THEN 'missing'
             WHEN published_at < modified_at THEN 'stale'
             ELSE 'current' END AS status"""
    return (
        manifest.snapshot_dates(manifest.parse_listing(listing))
        .join(publish_times, list(FEED_DATE_KEYS), "left")
        .selectExpr(*SNAPSHOT_KEYS, "published_at", status)
    )


def resume_backfill(
    lines: DataFrame,
    listing: DataFrame,
    curve_files: DataFrame,
    publisher: Publisher,
    store: Store,
    curves_per_step: int = 1_000_000,
) -> DataFrame:
    """Publish the missing and stale dates, and return each date's status and number of rows built.

    A run first checkpoints each date's publish time, so that files left by an interrupted call cannot
    make a date look current. Dates are then published in batches, and a batch's snapshots are
    checkpointed once all its files are written. A call resumes the store's last run if it is incomplete,
    and starts a new one otherwise. Either way, it picks up all dates and versions listed at call time.
    """
    spark = store.spark
    run_dir = _resolve_run_folder(SharedPath(store.spark, store.path("backfills")))
    valid_files = filter_valid_files(
        check_schemas(curve_files, publisher.template, publisher.spec)
    )
    publish_times = valid_files.groupBy(*FEED_DATE_KEYS).agg(
        F.max("modified_at").alias("published_at")
    )
    if not (run_dir / "published" / _DONE_MARKER).exists():
        _write_checkpoint(publish_times, run_dir / "published")
    publish_times = spark.read.schema(publish_times.schema).parquet(
        str(run_dir / "published")
    )
    status = materialize(get_publication_status(listing, publish_times))

    def read_completed_snapshots() -> DataFrame:
        step_dirs = [
            run_dir / "steps" / name for name in (run_dir / "steps").children()
        ]
        completed_dirs = [
            str(step_dir)
            for step_dir in step_dirs
            if (step_dir / _DONE_MARKER).exists()
        ]
        return spark.read.schema(_FINISHED_SCHEMA).parquet(*completed_dirs)

    pending = status.filter("status != 'current'").join(
        read_completed_snapshots(), list(SNAPSHOT_KEYS), "left_anti"
    )
    for dates in _batch_due_dates(pending, curves_per_step):
        with Scratch() as scratch:
            snapshots = pending.filter(
                F.col("snapshot_date").between(dates[0], dates[-1])
            ).select(*SNAPSHOT_KEYS)
            curves = publish_curves(
                lines, snapshots, publisher, store, keep=scratch.table
            )
            counts = curves.groupBy(*SNAPSHOT_KEYS).agg(
                F.count("*").alias("rows_built")
            )
            _write_checkpoint(
                snapshots.join(counts, list(SNAPSHOT_KEYS), "left"),
                run_dir / "steps" / uuid.uuid4().hex,
            )
        _log.info("The backfill has published %s to %s", dates[0], dates[-1])
    (run_dir / _DONE_MARKER).create()
    return status.join(read_completed_snapshots(), list(SNAPSHOT_KEYS), "left").fillna(
        {"rows_built": 0}
    )


def _resolve_run_folder(runs_dir: SharedPath) -> SharedPath:
    last_run = max(
        (int(name) for name in runs_dir.children() if name.isdigit()), default=1
    )
    return runs_dir / str(
        last_run + 1 if (runs_dir / str(last_run) / _DONE_MARKER).exists() else last_run
    )


def _batch_due_dates(
    pending: DataFrame, curves_per_step: int
) -> Iterator[list[datetime.date]]:
    """Yield the pending dates, oldest first, in batches of roughly ``curves_per_step`` curves."""
    batch, batch_curves = [], 0
    for date, n_curves in sorted(pending.groupBy("snapshot_date").count().collect()):
        batch.append(date)
        batch_curves += n_curves
        if batch_curves >= curves_per_step:
            yield batch
            batch, batch_curves = [], 0
    if batch:
        yield batch


def _write_checkpoint(df: DataFrame, checkpoint_dir: SharedPath) -> None:
    df.write.parquet(str(checkpoint_dir), mode="overwrite")
    (checkpoint_dir / _DONE_MARKER).create()

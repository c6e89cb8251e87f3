"""Build and publish daily curves."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tenorline.keys import FEED_DATE_KEYS, SNAPSHOT_KEYS
from tenorline.operators.curves import CELL_FIELDS, build_curves_from_blocks
from tenorline.operators.faults import aggregate_cell_blocks, lines_left_out
from tenorline.operators.quotes import filter_by_snapshots, filter_by_snapshot_dates
from tenorline.operators.snapshot_files import (
    filter_accepted_files,
    validate_deliveries,
    parse_snapshot_lines,
)
from tenorline.operators.versions import get_top_file_per_date
from tenorline.plans.loading import quarantine_files
from tenorline.quality.templates import unsupplied_names
from tenorline.session import Scratch, materialize, run_concurrently
from tenorline.sinks.publisher import Publisher
from tenorline.sinks.store import Store


def publish_curves(
    lines: DataFrame,
    snapshots: DataFrame,
    publisher: Publisher,
    store: Store,
    clear_empty: bool = True,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Publish curves for ``snapshots`` (one version per feed and date), materializing them with ``keep``.

    A snapshot that yields no curve clears its date's published output, unless ``clear_empty`` is false.
    Lines excluded from the curves overwrite the quarantined lines for the same feed and date. Both
    outputs are computed from a single scan of ``lines``.
    """
    spec = publisher.spec
    feed_dates = snapshots.select(*FEED_DATE_KEYS)
    with Scratch() as scratch:
        blocks = scratch.table(
            filter_by_snapshots(
                aggregate_cell_blocks(
                    filter_by_snapshot_dates(lines, snapshots), CELL_FIELDS
                ),
                snapshots,
            )
        )

        def build_and_publish() -> DataFrame:
            curves = keep(build_curves_from_blocks(blocks, spec))
            publisher.publish_daily(
                curves, replacing=feed_dates if clear_empty else None
            )
            return curves

        def write_reports() -> None:
            store.table("lines_left_out").replace(lines_left_out(blocks), feed_dates)
            if spec.matches_display_names:
                store.write_report(
                    "unsupplied_names",
                    unsupplied_names(blocks, publisher.template, spec),
                )

        return run_concurrently(store.spark, build_and_publish, write_reports)[0]


def publish_files(
    files: DataFrame, snapshots: DataFrame, publisher: Publisher, store: Store
) -> DataFrame:
    """Publish curves from the accepted files whose ``file_id`` appears in ``snapshots``.

    ``files`` is the output of ``validate_deliveries``. All rejected files are quarantined.
    """
    selected_files = filter_accepted_files(files).join(
        snapshots, "file_id", "left_semi"
    )
    return run_concurrently(
        store.spark,
        partial(
            publish_curves,
            parse_snapshot_lines(selected_files, SNAPSHOT_KEYS),
            snapshots,
            publisher,
            store,
        ),
        partial(quarantine_files, files, store),
    )[0]


def run_daily(deliveries: DataFrame, publisher: Publisher, store: Store) -> DataFrame:
    """Publish the curve from the most recently modified accepted file for each feed and date."""
    validated = validate_deliveries(deliveries)
    with Scratch() as scratch:
        latest = scratch.table(
            get_top_file_per_date(
                filter_accepted_files(validated),
                ["modified_at", "file_id", "version_no"],
            )
        )
        return publish_files(validated, latest, publisher, store)

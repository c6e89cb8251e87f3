"""Streaming jobs that update the daily curves and curve history as snapshots arrive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenorline.keys import FEED_DATE_KEYS, LINE_KEYS, SNAPSHOT_KEYS
from tenorline.operators.columns import conform_to_template
from tenorline.operators.context import daily_context
from tenorline.operators.curves import (
    CELL_FIELDS,
    build_curves,
    pivot_cells,
    trim_curves,
)
from tenorline.operators.quotes import IS_CONTRACT, QUOTE_FIELDS, get_latest_versions
from tenorline.operators.snapshot_files import (
    filter_accepted_files,
    validate_deliveries,
    parse_snapshot_lines,
)
from tenorline.operators.versions import get_top_file_per_date
from tenorline.plans.history import refresh_context
from tenorline.plans.loading import quarantine_files
from tenorline.session import persisted, run_concurrently, repartition_for_parsing
from tenorline.sinks.store import Store
from tenorline.spec import DEFAULT_SPEC, CurveSpec
from tenorline.streaming.batches import merge_cells, start_job

_FILE_RANKING = ("version_no", "modified_at", "file_id")


def start_daily_curves(
    lines: DataFrame,
    template: Sequence[str],
    catalog: DataFrame,
    store: Store,
    spec: CurveSpec = DEFAULT_SPEC,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``daily_curves`` and ``daily_context`` tables from each date's highest version."""
    curve_table = store.table("daily_curves")
    context_table = store.table("daily_context")
    cell_table = store.table("curve_cells")

    def write_curves(cells: DataFrame, affected_dates: DataFrame) -> None:
        with persisted(
            pivot_cells(cells.filter(IS_CONTRACT), SNAPSHOT_KEYS, spec)
        ) as curves:
            curve_rows = conform_to_template(
                curves, template, [*SNAPSHOT_KEYS, "tenor"], spec
            )
            run_concurrently(
                store.spark,
                partial(curve_table.replace, curve_rows, affected_dates),
                partial(
                    context_table.replace,
                    daily_context(curves, catalog, spec),
                    affected_dates,
                ),
            )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with (
            persisted(get_latest_versions(batch_df)) as batch_versions,
            persisted(
                merge_cells(batch_df, batch_versions, cell_table, CELL_FIELDS)
            ) as cells,
        ):
            write_curves(cells, batch_versions.select(*FEED_DATE_KEYS))
            cell_table.replace(cells, batch_versions.select(*FEED_DATE_KEYS))

    return start_job(
        lines.select(*LINE_KEYS, *QUOTE_FIELDS),
        store,
        "daily_curves",
        process_batch,
        interval,
    )


def start_delivered_history(
    deliveries: DataFrame,
    template: Sequence[str],
    catalog: DataFrame,
    store: Store,
    spec: CurveSpec = DEFAULT_SPEC,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``delivered_history`` table with the trimmed curve from each date's top-ranked file.

    Only the ranking columns of each date's selected file are kept as state. Lower-ranked files are not parsed.
    """
    history_table = store.table("delivered_history")
    chosen_files_table = store.table("chosen_files")
    chosen_files_table.recover()
    keys = [*SNAPSHOT_KEYS, "file_id"]

    def filter_top_files(accepted_files: DataFrame) -> DataFrame:
        candidates = accepted_files.select(*FEED_DATE_KEYS, *_FILE_RANKING)
        if chosen_files_table.exists():
            candidates = candidates.unionByName(
                chosen_files_table.read_around(accepted_files)
            )
        return accepted_files.join(
            get_top_file_per_date(candidates, _FILE_RANKING), "file_id", "left_semi"
        )

    def ingest_files(accepted_files: DataFrame) -> None:
        with persisted(filter_top_files(accepted_files)) as top_files:
            affected_dates = top_files.select(*FEED_DATE_KEYS)
            curves = trim_curves(
                build_curves(parse_snapshot_lines(top_files, keys), keys, spec),
                keys,
                spec,
            )
            with persisted(curves):
                run_concurrently(
                    store.spark,
                    partial(
                        history_table.replace,
                        conform_to_template(curves, template, [*keys, "tenor"], spec),
                        affected_dates,
                    ),
                    partial(
                        refresh_context, curves, affected_dates, catalog, store, spec
                    ),
                )
            chosen_files_table.replace(
                get_top_file_per_date(top_files, _FILE_RANKING), affected_dates
            )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with persisted(
            validate_deliveries(repartition_for_parsing(batch_df, "file_id"))
        ) as files:
            run_concurrently(
                store.spark,
                partial(ingest_files, filter_accepted_files(files)),
                partial(quarantine_files, files, store),
            )

    return start_job(deliveries, store, "delivered_history", process_batch, interval)

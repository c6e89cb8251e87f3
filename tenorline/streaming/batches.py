"""Shared micro-batch helpers for the streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenorline.keys import CONTRACT_KEYS, FEED_DATE_KEYS, SNAPSHOT_KEYS
from tenorline.operators.quotes import (
    get_last_per_contract,
    get_latest_versions,
    filter_by_snapshots,
    with_month_and_price,
)
from tenorline.sinks.parquet_table import ParquetTable
from tenorline.sinks.store import Store


def start_job(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that triggers every ``interval``, e.g. ``"5 minutes"``.

    Without an interval, the query processes all available input and stops. Spark does not prune
    columns across ``foreachBatch``, so ``stream_df`` should select only the required columns.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", store.path(f"checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )


def merge_cells(
    batch_df: DataFrame,
    batch_versions: DataFrame,
    table: ParquetTable,
    fields: Sequence[str],
) -> DataFrame:
    """Merge a batch of lines with the rows in ``table`` and return the new state of the affected dates.

    ``batch_versions`` is the result of ``get_latest_versions`` for the batch. Only the last line per
    product and month of the highest version so far is kept, since all others are permanently
    superseded. A line with no product or month is also kept, because it still records its version.
    """
    value_cols = ["row_pos", *fields]
    cells = with_month_and_price(batch_df).select(
        *SNAPSHOT_KEYS, *CONTRACT_KEYS, *value_cols
    )
    versions = batch_versions
    if table.exists():
        table.recover()
        stored_cells = table.read_around(batch_versions).join(
            batch_versions, list(FEED_DATE_KEYS), "left_semi"
        )
        cells = cells.unionByName(stored_cells)
        versions = versions.union(stored_cells.select(*SNAPSHOT_KEYS))
    return filter_by_snapshots(
        get_last_per_contract(cells, SNAPSHOT_KEYS, value_cols),
        get_latest_versions(versions),
    )

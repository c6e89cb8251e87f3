"""Jobs that populate a store's quote tables."""

from functools import partial

from pyspark.sql import DataFrame

from tenorline.keys import LINE_KEYS, SNAPSHOT_KEYS
from tenorline.operators.faults import find_all_faults
from tenorline.operators.quotes import build_settlements
from tenorline.operators.snapshot_files import (
    filter_accepted_files,
    validate_deliveries,
    refused_files,
    parse_snapshot_lines,
)
from tenorline.quality.revisions import build_validity_intervals
from tenorline.session import run_concurrently
from tenorline.sinks.parquet_table import ParquetTable
from tenorline.sinks.store import Store


def load_deliveries(deliveries: DataFrame, store: Store) -> ParquetTable:
    """Idempotently load accepted snapshot files, and quarantine the others with their rejection reason."""
    inspected = validate_deliveries(deliveries)
    lines = parse_snapshot_lines(
        filter_accepted_files(inspected), ["file_id", *SNAPSHOT_KEYS]
    )
    quotes_table = store.table("loaded_quotes")
    run_concurrently(
        store.spark,
        partial(quotes_table.add_missing, lines, ["file_id", "row_pos"]),
        partial(quarantine_files, inspected, store),
    )
    return quotes_table


def quarantine_files(inspected: DataFrame, store: Store) -> None:
    """Insert rejected files and their reasons into the quarantine table, skipping those already present."""
    store.table("refused_files").add_missing(refused_files(inspected), ["file_id"])


def quarantine_faults(lines: DataFrame, store: Store) -> ParquetTable:
    """Insert the data quality faults found in ``lines``, skipping those already recorded."""
    table = store.table("quote_faults")
    table.add_missing(find_all_faults(lines), [*LINE_KEYS, "reason"])
    return table


def store_settlements(lines: DataFrame, store: Store) -> ParquetTable:
    """Rebuild the long-format table of settlement prices used by downstream analyses."""
    table = store.table("settlements")
    table.overwrite(build_settlements(lines))
    return table


def store_price_intervals(lines: DataFrame, store: Store) -> ParquetTable:
    """Rebuild the change history of every contract's price."""
    table = store.table("price_intervals")
    table.overwrite(build_validity_intervals(lines))
    return table

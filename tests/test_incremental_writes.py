"""Test that a batch for one feed neither reads nor rewrites data in other feed buckets."""

from pathlib import Path

import pytest

from tenorline.operators.curves import build_curves
from tenorline.plans.history import merge_curves
from tenorline.queries.registry import get_all_queries
from tests.support import (
    add_file,
    datetime_at,
    complete_month_quotes,
    day,
    make_df,
    listing_entry,
    page,
    snapshot,
    write_tables,
)

NEAR, FAR = 1, 1000
STREAMING_QUERIES = [name for name in get_all_queries() if name.startswith("stream_")]


def make_input_rows(feed_id: int, version: int) -> dict[str, list]:
    """Build two days of one feed's rows for each input table, with a price jump between the days."""
    tables = {
        "quote_rows": [],
        "inbox_files": [],
        "page_captures": [],
        "folder_listing": [],
    }
    for day_no, price in ((2, 50), (3, 70 + version)):
        record_id, quotes = (
            100 * feed_id + 10 * day_no + version,
            complete_month_quotes("May-24", price),
        )
        csv_body = "".join(
            f"{row['metric_id']},May-24,{price},-,{day(day_no)}\n" for row in quotes
        )
        entry = listing_entry(feed_id, day_no, version)
        tables["quote_rows"] += snapshot(feed_id, day_no, version, quotes)
        tables["folder_listing"].append(entry)
        header = "Metric ID,Month,Prior Settle,Updated,Collected Date\n"
        tables["inbox_files"].append(
            (record_id, feed_id, entry[3], datetime_at(day_no), header + csv_body)
        )
        html = page("Month|Prior Settle", f"May-24|{price}")
        tables["page_captures"].append(
            (record_id, feed_id, record_id, "WTI", datetime_at(day_no, version), html)
        )
    return tables


def read_bucket_files(root: str, bucket: int) -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for path in Path(root).glob(f"*/feed_bucket={bucket}/**/*.parquet")
    }


@pytest.mark.parametrize("name", [*STREAMING_QUERIES, "history_upsert"])
def test_other_buckets_are_not_read_or_rewritten(spark, tmp_path, store, name):
    initial_rows = {
        table: rows + make_input_rows(FAR, 1)[table]
        for table, rows in make_input_rows(NEAR, 1).items()
    }
    input_dir = write_tables(tmp_path / "in", **initial_rows)
    job = get_all_queries()[name]
    job(spark, input_dir, store.root)
    # Corrupt the other bucket's files so that any attempt to read them fails.
    for path in read_bucket_files(store.root, 15):
        path.write_bytes(b"not Parquet")
    target_files = read_bucket_files(store.root, 0)
    other_files = read_bucket_files(store.root, 15)

    batch = make_input_rows(NEAR, 2)
    if name in STREAMING_QUERIES:
        for table, rows in batch.items():
            add_file(input_dir, table, rows)
        job(spark, input_dir, store.root)
    else:
        curves = build_curves(make_df(spark, "quote_rows", batch["quote_rows"]))
        merge_curves(curves, make_df(spark, "catalog_entries", []), store)
    assert other_files and read_bucket_files(store.root, 15) == other_files
    assert target_files and read_bucket_files(store.root, 0) != target_files

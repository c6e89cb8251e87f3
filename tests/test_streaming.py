"""Test each stream with out-of-order, incremental input, a mid-batch failure and a restart."""

import hashlib
import random
from operator import itemgetter
from pathlib import Path

import pytest

from tenorline.operators.context import daily_context, history_context
from tenorline.queries import streams
from tenorline.sinks.parquet_table import ParquetTable
from tenorline.sources.folders import stream_files
from tenorline.sources.tables import Tables
from tenorline.streaming.curves import start_delivered_history
from tests import brute_force
from tests.support import (
    TEMPLATE,
    add_file,
    assert_same_rows,
    datetime_at,
    complete_month_quotes,
    day,
    make_df,
    put,
    quote,
    read_table,
    run_plain_sql,
    snapshot,
    stopping_at,
    collect_tuples,
    write_tables,
)

DELIVERY_HEADER = "Metric ID,Month,Prior Settle,Updated,Collected Date"


@pytest.fixture
def run_in_pieces(spark, odd_dir, tmp_path, store):
    def run(query, table_name: str):
        input_dir = write_tables(
            tmp_path / "in", catalog_entries=read_table(odd_dir, "catalog_entries")
        )
        rows = read_table(odd_dir, table_name)
        random.Random(2).shuffle(rows)
        add_file(input_dir, table_name, rows[0::3])
        query(spark, input_dir, store.root)
        add_file(input_dir, table_name, rows[1::3])
        with stopping_at(
            ParquetTable,
            "_write",
            call=1 if query is streams.stream_latest_prices else 2,
        ):
            query(spark, input_dir, store.root)
        add_file(input_dir, table_name, rows[2::3])
        return query(spark, input_dir, store.root)

    return run


@pytest.mark.parametrize(
    "name", ["stream_latest_prices", "stream_arrival_monitor", "stream_price_alerts"]
)
def test_quote_streams_match_batch_result(run_in_pieces, odd_dir, name):
    assert_same_rows(
        run_in_pieces(getattr(streams, name), "quote_rows"),
        run_plain_sql(name, odd_dir),
    )


def test_daily_curves_stream_writes_curves_and_context(
    spark, run_in_pieces, odd_dir, store
):
    curves_df = run_in_pieces(streams.stream_daily_curves, "quote_rows")
    assert_same_rows(curves_df, run_plain_sql("stream_daily_curves", odd_dir))
    catalog_df = Tables(spark, odd_dir).catalog_entries
    assert_same_rows(
        store.table("daily_context").read(), daily_context(curves_df, catalog_df)
    )


def test_history_stream_writes_history_context_and_quarantine(
    spark, run_in_pieces, odd_dir, store
):
    accepted_deliveries = brute_force.read_accepted_deliveries(odd_dir).values()
    expected = []
    for files in accepted_deliveries:
        latest_file = max(files, key=itemgetter("version_no", "modified_at", "file_id"))
        key = {
            name: latest_file[name]
            for name in ("feed_id", "snapshot_date", "version_no", "file_id")
        }
        expected += [
            {**key, **row}
            for row in brute_force.trim_curve(
                brute_force.build_curve(latest_file["lines"])
            )
        ]
    history_df = run_in_pieces(streams.stream_history, "inbox_files")
    assert_same_rows(history_df, expected)

    context_df = history_context(history_df, Tables(spark, odd_dir).catalog_entries)
    assert_same_rows(store.table("history_context").read(), context_df)
    n_rejected = len(read_table(odd_dir, "inbox_files")) - sum(
        map(len, accepted_deliveries)
    )
    assert store.table("refused_files").read().count() == n_rejected


def test_page_quotes_stream_deduplicates_pages(run_in_pieces, odd_dir, store):
    captures = read_table(odd_dir, "page_captures")
    expected = set()
    for page in captures:
        for row in brute_force.parse_page_fields(page["html"]):
            checksum = hashlib.md5(page["html"].encode()).hexdigest()
            dedup_key = (
                page["feed_id"],
                page["metric_id"],
                page["collected_at"],
                checksum,
            )
            parsed_values = (
                brute_force.month_rank(row["month_label"]),
                brute_force.price(row["prior_settle"]),
            )
            date, time, _ = brute_force.parse_update_timestamp(row["updated"]).values()
            expected.add((*dedup_key, row["row_pos"], *parsed_values, date, time))
    assert collect_tuples(
        run_in_pieces(streams.stream_page_quotes, "page_captures")
    ) == sorted(expected)
    n_without_table = sum(
        brute_force.first_table(page["html"]) is None for page in captures
    )
    assert store.table("pages_without_table").read().count() == n_without_table


def test_only_higher_version_replaces_or_clears_date(spark, tmp_path, store):
    input_dir = write_tables(tmp_path / "in")

    def ingest_and_get_curves(version: int, quotes: list[dict]) -> list[tuple]:
        add_file(input_dir, "quote_rows", snapshot(1, 2, version, quotes))
        return collect_tuples(
            streams.stream_daily_curves(spark, input_dir, store.root),
            "month_rank",
            "wti",
        )

    assert ingest_and_get_curves(10, complete_month_quotes("May-24", 70)) == [
        (202405, 70.0)
    ]
    assert ingest_and_get_curves(2, complete_month_quotes("Apr-24", 60)) == [
        (202405, 70.0)
    ]
    assert ingest_and_get_curves(11, [quote("WTI", "no month", 1)]) == []
    assert store.table("daily_context").read().count() == 0


def test_correction_with_empty_trimmed_curve_clears_history(spark, tmp_path, store):
    input_dir = write_tables(tmp_path / "in")

    def ingest_and_count_history(version: int, *products: str) -> int:
        lines = "".join(f"{product},May-24,1,-,1/2/2024\n" for product in products)
        text = f"{DELIVERY_HEADER}\n{lines}"
        add_file(
            input_dir,
            "inbox_files",
            [(version, 1, f"{day(2)} ~ A ~ v{version}.csv", datetime_at(2), text)],
        )
        return streams.stream_history(spark, input_dir, store.root).count()

    assert ingest_and_count_history(1, "WTI", "USGC-ULSD", "USGC-HSFO") == 1
    assert ingest_and_count_history(3, "WTI") == 0
    assert ingest_and_count_history(2, "WTI", "USGC-ULSD", "USGC-HSFO") == 0
    assert store.table("history_context").read().count() == 0


def test_correction_retracts_alerts_for_same_and_next_snapshot_date(
    spark, tmp_path, store
):
    input_dir = write_tables(tmp_path / "in")

    def ingest_and_get_alerts(*prices: tuple[int, int, float]) -> list[tuple]:
        quote_rows = [
            snapshot(1, n, version, [quote("WTI", "May-24", p)])[0]
            for n, version, p in prices
        ]
        add_file(input_dir, "quote_rows", quote_rows)
        return collect_tuples(
            streams.stream_price_alerts(spark, input_dir, store.root),
            "snapshot_date",
            "direction",
        )

    initial_prices = [(1, 1, 50), (2, 1, 70), (3, 1, 700), (20, 1, 71)]
    assert ingest_and_get_alerts(*initial_prices) == [
        (day(2), "up"),
        (day(3), "up"),
        (day(20), "down"),
    ]
    assert ingest_and_get_alerts((3, 2, 70.5)) == [(day(2), "up")]


def test_previous_price_lookup_handles_long_gaps_and_corrections(
    spark, tmp_path, store
):
    input_dir = write_tables(tmp_path / "in")

    def ingest_and_get_alerts(*prices: tuple[int, int, object]) -> list[tuple]:
        quote_rows = [
            snapshot(1, n, version, [quote("WTI", "Dec-24", p)])[0]
            for n, version, p in prices
        ]
        add_file(input_dir, "quote_rows", quote_rows)
        return collect_tuples(
            streams.stream_price_alerts(spark, input_dir, store.root),
            "snapshot_date",
            "prev_date",
        )

    assert ingest_and_get_alerts((10, 1, 50), (20, 1, 51)) == []
    assert ingest_and_get_alerts((20, 2, "-")) == []
    assert ingest_and_get_alerts((100, 1, 70)) == [(day(100), day(10))]


def test_running_stream_picks_up_new_inbox_files(spark, tmp_path, store):
    def deliver_file(version: int, price: int) -> None:
        lines = [
            f"{p},May-24,{price},-,1/2/2024" for p in ("WTI", "USGC-ULSD", "USGC-HSFO")
        ]
        temp_file = put(tmp_path / "draft", "\n".join([DELIVERY_HEADER, *lines]))
        Path(temp_file).rename(inbox / f"{day(2)} ~ Combined Output ~ v{version}.csv")

    inbox = tmp_path / "feeds/feed_id=7/inbox"
    inbox.mkdir(parents=True)
    files_df = stream_files(spark, str(tmp_path / "feeds"), "inbox")
    catalog_df = make_df(spark, "catalog_entries", [])
    query = start_delivered_history(
        files_df, TEMPLATE, catalog_df, store, interval="1 second"
    )
    try:
        for version, price in [(2, 70), (10, 71)]:
            deliver_file(version, price)
            query.processAllAvailable()
            assert collect_tuples(
                store.table("delivered_history").read(), "feed_id", "WTI"
            ) == [(7, price)]
    finally:
        query.stop()

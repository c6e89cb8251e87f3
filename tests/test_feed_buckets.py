"""Test that a table's partition count scales with its row count, not its number of feeds."""

from pathlib import Path

from tenorline.queries.streams import stream_daily_curves
from tenorline.sinks.parquet_table import ParquetTable
from tests.support import day, make_df, quote, snapshot, collect_tuples, write_tables

FEEDS = range(0, 40 * 64, 64)


def test_small_feeds_share_partitions(spark, tmp_path, store):
    rows = [
        row
        for feed in FEEDS
        for row in snapshot(feed, 2, 1, [quote("WTI", "May-24", feed)])
    ]
    curves = stream_daily_curves(
        spark, write_tables(tmp_path / "in", quote_rows=rows), store.root
    )
    assert collect_tuples(curves, "feed_id", "wti") == [
        (feed, float(feed)) for feed in FEEDS
    ]
    for name in ("daily_curves", "daily_context", "curve_cells"):
        assert (
            len(list(Path(store.path(name)).glob("feed_bucket=*/snapshot_date=*")))
            == 16
        )


def test_bucket_count_is_sized_for_date_with_most_rows(spark, tmp_path):
    rows = [(day(1), feed) for feed in FEEDS] + [(day(2), 0), (day(2), 1)]
    table = ParquetTable(spark, str(tmp_path), "day", rows_per_file=2)
    table.overwrite(make_df(spark, "day date, feed_id bigint", rows))
    assert len(list(tmp_path.glob("feed_bucket=*"))) == 20
    assert collect_tuples(ParquetTable(spark, str(tmp_path), "day").read()) == rows

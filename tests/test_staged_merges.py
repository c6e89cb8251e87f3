from tenorline.operators.curves import build_curves
from tenorline.plans.history import merge_curves
from tenorline.session import persisted
from tenorline.sinks import parquet_table
from tests.support import complete_month_quotes, make_df, snapshot, collect_tuples


def test_staged_rows_are_committed_without_being_cached(spark, store, monkeypatch):
    cached_files = []

    def persisted_spy(df):
        cached_files.extend(df.inputFiles())
        return persisted(df)

    monkeypatch.setattr(parquet_table, "persisted", persisted_spy)
    for feed, price in ((1, 70), (2, 71), (1, 72)):
        curves_df = build_curves(
            make_df(
                spark,
                "quote_rows",
                snapshot(feed, 2, 1, complete_month_quotes("May-24", price)),
            )
        )
        history_table = merge_curves(
            curves_df, make_df(spark, "catalog_entries", []), store
        )
    assert collect_tuples(history_table.read(), "feed_id", "wti") == [
        (1, 72.0),
        (2, 71.0),
    ]
    assert not [file for file in cached_files if "/_pending/" in file]

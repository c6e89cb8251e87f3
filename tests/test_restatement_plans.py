"""Check that a backfill dry run builds its curves once, from a materialized snapshot list of known size."""

from tenorline.operators.curves import build_curves
from tenorline.quality.published import find_restatements
from tenorline.queries.wiring import build_listed_curves
from tenorline.sources.tables import Tables
from tests.support import (
    TEMPLATE,
    datetime_at,
    day,
    listing_entry,
    quote,
    snapshot,
    collect_tuples,
    write_tables,
)

SNAPSHOT_LINES = [
    line
    for day_no in (2, 3)
    for line in snapshot(1, day_no, 1, [quote("WTI", "May-24", 70)])
]


def test_find_restatements_does_not_recompute_curves_per_join_side(spark, tmp_path):
    files = [(7, 1, day(2), "a.xlsx", datetime_at(2), TEMPLATE)]
    tables = Tables(
        spark, write_tables(tmp_path, quote_rows=SNAPSHOT_LINES, curve_files=files)
    )
    restatements_df = find_restatements(
        tables.curve_files, tables.curve_rows, build_curves(tables.quote_rows)
    )
    assert not set(restatements_df.inputFiles()) & set(tables.quote_rows.inputFiles())
    assert collect_tuples(restatements_df) == [
        (7, 1, day(2), 202405, "wti", None, 70.0)
    ]


def test_snapshot_list_is_materialized_before_join_planning(spark, tmp_path):
    tables = Tables(
        spark,
        write_tables(
            tmp_path, quote_rows=SNAPSHOT_LINES, folder_listing=[listing_entry(1, 3, 1)]
        ),
    )
    curves_df = build_listed_curves(tables)
    assert not set(curves_df.inputFiles()) & set(tables.folder_listing.inputFiles())
    assert collect_tuples(curves_df, "snapshot_date", "wti") == [(day(3), 70.0)]

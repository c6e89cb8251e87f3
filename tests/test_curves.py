"""Curve building and trimming tests with hand-computed expected values."""

import datetime

import pytest

from tenorline import Conversion, CurveSpec, Product
from tenorline.operators.curves import build_curves, trim_curves
from tenorline.operators.history import stack_history
from tenorline.operators.manifest import (
    get_latest_files,
    get_next_versions,
    parse_listing,
    snapshot_dates,
)
from tenorline.operators.quotes import build_settlements
from tests.support import datetime_at, day, make_df, quote, snapshot, collect_tuples


def build_test_curves(spark, quotes, **options):
    return build_curves(
        make_df(spark, "quote_rows", snapshot(1, 6, 1, quotes)), **options
    )


def test_builds_and_trims_curves_from_small_snapshot(spark):
    raw_rows = [
        ("WTI", "JUL 2020", "32.00", "16:40:00 CT 06 Apr 2020"),
        ("WTI", "MAY 2020", "28.00", "16:38:47 CT 06 Apr 2020"),
        ("WTI", "JUN 2020", "30.50", "16:39:00 CT 06 Apr 2020"),
        ("USGC-ULSD", "May-20", "1.00", "15:00:00 CT 06 Apr 2020"),
        ("USGC-ULSD", "JUN 2020", "1.05", "15:01:00 CT 06 Apr 2020"),
        ("USGC-ULSD", "JUL 2020", "-", "15:02:00 CT 06 Apr 2020"),
        ("USGC-HSFO", "MAY 2020", "21.00", "09:05:00 CT 05 Apr 2020"),
        ("USGC-HSFO", "JUN 2020", "31.50", "-"),
    ]
    quotes = [
        quote(*row[:3], updated=row[3], collected_date="4/6/2020") for row in raw_rows
    ]
    curves = build_test_curves(spark, quotes)
    assert collect_tuples(
        curves, "lookup_key", "month_label", "brent", "wti", "usgc_ulsd", "usgc_hsfo"
    ) == [
        ("2020-04-06 - 0", "MAY 2020", None, 28.0, 1.0, 0.5),
        ("2020-04-06 - 1", "JUN 2020", None, 30.5, 1.05, 0.75),
        ("2020-04-06 - 2", "JUL 2020", None, 32.0, None, None),
    ]
    assert collect_tuples(curves, "tenor", "updated_date", "updated_time") == [
        (0, datetime.date(2020, 4, 5), "09:05 AM"),
        (1, datetime.date(2020, 4, 6), "03:01 PM"),
        (2, datetime.date(2020, 4, 6), "03:02 PM"),
    ]
    assert collect_tuples(trim_curves(curves), "month_rank") == [(202005,), (202006,)]


def test_deduplication_keeps_last_row_even_with_null_price(spark):
    quotes = [
        quote("WTI", "24-May", 70),
        quote("WTI", "May-24", "-"),
        quote("Jet", "Jun-24", 3),
    ]
    assert collect_tuples(
        build_test_curves(spark, quotes), "tenor", "month_label", "wti"
    ) == [
        (0, "May-24", None),
        (1, "Jun-24", None),
    ]


def test_builds_curves_with_custom_product_spec(spark):
    spec = CurveSpec(
        products=(Product("Miller's Wheat", "wheat_cents", "Wheat (cents)"),),
        conversions=(Conversion("wheat_cents", 100, "wheat", "Wheat"),),
        required_prices=("wheat",),
    )
    quotes = [quote("Miller's Wheat", "Mar-24", 650), quote("Corn", "May-24", 470)]
    trimmed_df = trim_curves(build_test_curves(spark, quotes, spec=spec), spec=spec)
    assert collect_tuples(trimmed_df, "month_rank", "wheat_cents", "wheat") == [
        (202403, 650.0, 6.5)
    ]


def test_latest_version_replaces_all_rows_for_date(spark):
    rows = snapshot(1, 2, 2, [quote("WTI", "Feb-24", 70)])
    rows += snapshot(
        1, 2, 10, [quote("WTI", "Mar-24", "-"), quote("WTI", "Dec-23", 71)]
    )
    rows += snapshot(2, 2, 1, [quote("WTI", "Feb-24", 70)]) + snapshot(2, 2, 2, [{}])
    settlements = build_settlements(make_df(spark, "quote_rows", rows * 2))
    assert collect_tuples(settlements, "feed_id", "nearby", "months_out", "price") == [
        (1, 1, -1, 71.0),
        (1, 2, 2, None),
    ]


# Maps a row pattern (C = complete, I = incomplete) to the row counts after (default, legacy) trimming.
TRIM_CASES = {
    "CCC": (3, 3),
    "CIC": (3, 3),
    "CCCII": (3, 2),
    "CICI": (3, 2),
    "CII": (1, 0),
    "III": (0, 2),
    "I": (0, 0),
    "": (0, 0),
}


@pytest.mark.parametrize("legacy_cut", [False, True])
def test_history_trimming(spark, legacy_cut):
    files = make_df(
        spark, "curve_files", [(n, 1, day(n)) for n in range(len(TRIM_CASES))]
    )
    wti_by_flag = {"C": 70.0, "I": float("nan")}
    rows = [
        {
            "curve_file_id": n,
            "row_pos": pos,
            "wti": wti_by_flag[flag],
            "usgc_ulsd": 0.0,
            "usgc_hsfo": -1.0,
        }
        for n, flags in enumerate(TRIM_CASES)
        for pos, flag in enumerate(flags)
    ]
    history = stack_history(
        files, make_df(spark, "curve_rows", rows), legacy_cut=legacy_cut
    )
    expected = [
        (n, pos)
        for n, counts in enumerate(TRIM_CASES.values())
        for pos in range(counts[legacy_cut])
    ]
    assert collect_tuples(history, "curve_file_id", "row_pos") == expected


def test_versions_are_compared_numerically(spark):
    files = [
        (1, 1, datetime_at(1)),
        (1, 10, datetime_at(2)),
        (1, 4, datetime_at(9)),
        (2, 1, datetime_at(3)),
    ]
    entries = [
        (
            n,
            1,
            "outputs_csv",
            f"{day(day_no)} ~ Combined Output ~ v{version}.csv",
            False,
            modified,
        )
        for n, (day_no, version, modified) in enumerate(files)
    ]
    manifest = parse_listing(make_df(spark, "folder_listing", entries))
    assert collect_tuples(snapshot_dates(manifest), "date_pos", "version_no") == [
        (0, 10),
        (1, 1),
    ]
    assert collect_tuples(
        get_next_versions(manifest), "next_name", "count_collides"
    ) == [
        ("2024-01-01 ~ Combined Output ~ v11.csv", True),
        ("2024-01-02 ~ Combined Output ~ v2.csv", False),
    ]
    assert collect_tuples(
        get_latest_files(manifest), "snapshot_date", "version_no"
    ) == [(day(1), 4)]
    assert collect_tuples(
        get_latest_files(manifest, day(2)), "snapshot_date", "version_no"
    ) == [(day(2), 1)]

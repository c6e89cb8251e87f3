"""Check report queries against hand-computed results on small datasets. Day 1 is 1 January 2024."""

import hashlib
import math

import pytest

from tenorline.queries.registry import get_all_queries
from tests.support import (
    TEMPLATE,
    datetime_at,
    day,
    sort_rows,
    listing_entry,
    quote,
    snapshot,
    collect_tuples,
    write_tables,
)

NAN = float("nan")
MAY_SERIES_KEY = (1, "WTI", 202405)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list
    ) -> None:
        actual = collect_tuples(
            get_all_queries()[query_name](spark, write_tables(tmp_path, **tables))
        )
        assert actual == [
            tuple(
                pytest.approx(value, abs=1e-6) if isinstance(value, float) else value
                for value in row
            )
            for row in sort_rows(expected)
        ]

    return assert_query_result


def make_curve_lines(
    curves_by_day: dict[int, dict[str, object]], feed: int = 1, version: int = 1
) -> list[dict]:
    """Build WTI quote rows from a mapping of day number to prices by contract month."""
    quotes = {
        n: [quote("WTI", month, price) for month, price in curve.items()]
        for n, curve in curves_by_day.items()
    }
    return [
        line for n in curves_by_day for line in snapshot(feed, n, version, quotes[n])
    ]


def make_series_lines(
    prices_by_day: dict[int, object], feed: int = 1, version: int = 1
) -> list[dict]:
    return make_curve_lines(
        {n: {"May-24": price} for n, price in prices_by_day.items()}, feed, version
    )


def make_curve_file(
    file_id: int,
    day_no: int,
    header: list | None = TEMPLATE,
    name: str = "a.xlsx",
    hour: int = 1,
) -> tuple:
    return file_id, 1, day(day_no), name, datetime_at(day_no, hour), header


def make_curve_row(file_id: int, position: int, **overrides: object) -> dict:
    defaults = {"wti": 70.0, "usgc_ulsd": 2.0, "usgc_hsfo": 1.5}
    return {
        "curve_file_id": file_id,
        "row_pos": position,
        "month_rank": 202405 + position,
        **defaults,
        **overrides,
    }


def test_calendar_spreads_cross_year_boundary_and_skip_unpriced_months(check):
    lines = make_curve_lines(
        {1: {"Dec-24": 0, "Jan-25": -2, "Feb-25": "-", "Mar-25": 5, "Dec-25": 1}}
    )
    spreads = [
        (202412, 202501, 1, 2.0),
        (202412, 202503, 3, -5.0),
        (202412, 202512, 12, -1.0),
    ]
    check(
        "calendar_spreads",
        [(1, day(1), "WTI", *spread) for spread in spreads],
        quote_rows=lines,
    )


def test_strip_averages_weight_by_month_not_quarter(check):
    lines = make_curve_lines(
        {
            1: {
                "Sep-24": 10,
                "Oct-24": 0,
                "Nov-24": -3,
                "Dec-24": 9,
                "Jan-25": 7,
                "Feb-25": "-",
            }
        }
    )
    strips = [
        ("2024-Q3", 1, 10.0, False),
        ("2024-Q4", 3, 2.0, True),
        ("2024", 4, 4.0, False),
        ("2025-Q1", 1, 7.0, False),
        ("2025", 1, 7.0, False),
    ]
    check(
        "strip_averages",
        [(1, day(1), "WTI", *strip) for strip in strips],
        quote_rows=lines,
    )


def test_curve_regimes_skip_dates_without_a_slope(check):
    unpriced_months = dict.fromkeys(["Mar-24", "Apr-24", "May-24", "Jun-24"], "-")
    sixth_month_prices = {1: 12, 2: "-", 9: 15, 10: 10, 11: 3, 12: 9}
    lines = make_curve_lines(
        {
            n: {"Feb-24": 10, **unpriced_months, "Jul-24": price}
            for n, price in sixth_month_prices.items()
        }
    )
    expected = [
        (1, "WTI", day(1), day(9), "contango", 2, 5.0),
        (1, "WTI", day(10), day(10), "flat", 1, 0.0),
        (1, "WTI", day(11), day(12), "backwardation", 2, -7.0),
    ]
    check("curve_regimes", expected, quote_rows=lines)


def test_volume_by_tenor_ignores_malformed_volumes(check):
    volumes = {0: ("0", "-"), 1: ("1,500", " 500 "), 2: ("0", "15,00")}
    lines = [
        line
        for n, (near, far) in volumes.items()
        for line in snapshot(
            1,
            n,
            1,
            [
                quote("WTI", "Jun-24", "-", volume=far),
                quote("WTI", "May-24", 1, volume=near),
            ],
        )
    ]
    expected = [
        (202312, 1, 1, 0, 0, None),
        (202401, 1, 2, 1, 1500, 0.75),
        (202401, 2, 1, 1, 500, 0.25),
    ]
    check("volume_by_tenor", [(1, "WTI", *row) for row in expected], quote_rows=lines)


def test_daily_price_changes_have_null_percentage_after_non_positive_price(check):
    expected = [
        (*MAY_SERIES_KEY, day(0), 4.0, None, None, None, None),
        (*MAY_SERIES_KEY, day(2), 0.0, day(0), 4.0, -4.0, -100.0),
        (*MAY_SERIES_KEY, day(3), -1.0, day(2), 0.0, -1.0, None),
        (*MAY_SERIES_KEY, day(40), 2.0, day(3), -1.0, 3.0, None),
    ]
    check(
        "daily_price_changes",
        expected,
        quote_rows=make_series_lines({0: 4, 1: "-", 2: 0, 3: -1, 40: 2}),
    )


def test_fill_calendar_days_forward_fills_across_year_boundary(check):
    expected = [
        (*MAY_SERIES_KEY, day(-1), day(-1), -3.0, 0),
        (*MAY_SERIES_KEY, day(0), day(-1), -3.0, 1),
        (*MAY_SERIES_KEY, day(1), day(-1), -3.0, 2),
        (*MAY_SERIES_KEY, day(2), day(2), 5.0, 0),
    ]
    check(
        "fill_calendar_days",
        expected,
        quote_rows=make_series_lines({-2: "-", -1: -3, 1: "UNCH", 2: 5, 3: None}),
    )


def test_monthly_settle_bars_use_highest_version_per_date(check):
    lines = make_series_lines(
        {0: 9, 1: 2, 6: -4, 20: 8, 31: 99, 32: "-"}
    ) + make_series_lines({31: 0}, version=10)
    expected = [
        (*MAY_SERIES_KEY, 202312, 1, 9.0, 9.0, 9.0, 9.0, 9.0),
        (*MAY_SERIES_KEY, 202401, 4, 2.0, 8.0, -4.0, 0.0, 1.5),
    ]
    check("monthly_settle_bars", expected, quote_rows=lines)


def test_rolling_volatility_requires_five_returns_between_positive_prices(check):
    log_return = math.log(2)
    warmup_returns = [
        (day(2), log_return, 1),
        (day(5), -log_return, 2),
        (day(6), log_return, 3),
        (day(7), -log_return, 4),
    ]
    expected = [(*MAY_SERIES_KEY, *row, None) for row in warmup_returns]
    # Three positive and two negative returns of equal magnitude have a sample variance of 1.2 * log_return**2.
    expected.append(
        (*MAY_SERIES_KEY, day(8), log_return, 5, log_return * math.sqrt(1.2 * 252))
    )
    check(
        "rolling_volatility",
        expected,
        quote_rows=make_series_lines({1: 1, 2: 2, 3: 0, 4: -5, 5: 1, 6: 2, 7: 1, 8: 2}),
    )


def test_ewma_volatility_caps_outlier_returns(check):
    # When the price doubles, the squared return is capped at 16 times the variance: 0.94 * 0.0004 + 0.06 * 0.0064.
    expected = [
        (*MAY_SERIES_KEY, day(3), True, math.sqrt(252 * 0.00076)),
        (*MAY_SERIES_KEY, day(4), False, math.sqrt(252 * 0.0007144)),
    ]
    check(
        "ewma_volatility",
        expected,
        quote_rows=make_series_lines({1: 50, 2: 0, 3: 100, 4: 100}),
    )


def test_feed_consensus_counts_each_feed_once(check):
    lines = [
        line
        for feed, price in enumerate([-2, 0, 3, 3])
        for line in make_series_lines({1: price}, feed, version=2)
    ]
    lines += make_series_lines({1: 99, 2: 7}) * 3
    expected = [
        (day(1), "WTI", 202405, 4, -2.0, 3.0, 1.5, 1.5),
        (day(2), "WTI", 202405, 1, 7.0, 7.0, 7.0, 0.0),
    ]
    check("feed_consensus", expected, quote_rows=lines)


def test_find_stale_prices_requires_a_common_contract_month(check):
    curves_by_day = {
        1: {"May-24": "7"},
        2: {"May-24": "7.00", "Jun-24": 0},
        3: {"May-24": "-"},
        9: {"Jun-24": 0},
    }
    curves_by_day |= {10: {"Jul-24": 0}, 11: {"Jul-24": 0}, 12: {"Jul-24": 1}}
    check(
        "frozen_prices",
        [(1, "WTI", day(1), day(9), 3)],
        quote_rows=make_curve_lines(curves_by_day),
    )


def test_find_price_spikes_uses_exclusive_threshold(check):
    lines = make_series_lines({1: 8, 2: 80, 3: 8, 4: 8, 5: 10}) + make_series_lines(
        {1: 1, 2: 100, 3: 1}, feed=2
    )
    lines += make_series_lines({1: -8, 2: -8, 3: -8, 4: 0}, feed=3)
    expected = [
        (*MAY_SERIES_KEY, day(2), 80.0, 8.0, 4),
        (3, "WTI", 202405, day(4), 0.0, -8.0, 3),
    ]
    check("price_spikes", expected, quote_rows=lines)


def test_find_inconsistent_prices_checks_last_trade_and_limits(check):
    fields_by_month = {
        "Jan-25": (70, "71", "+1", "80 / 60"),
        "Feb-25": (70, "71", "+1", "90 / 70"),
        "Mar-25": (70, "61", "-1", "80 / 60"),
        "Apr-25": (700, "71", "+1", "82 / 60"),
        "May-25": (-5, "-", "-", "10 / 0"),
        "Jun-25": (5, "-", "-", "No Limit / 0.01"),
        "Jul-25": ("-", "71", "+1", "80 / 60"),
    }
    quotes = [
        quote(
            "WTI",
            month,
            price,
            last_price=last_price,
            price_change=change,
            hi_low_limit=limits,
        )
        for month, (price, last_price, change, limits) in fields_by_month.items()
    ]
    expected = [
        (1, "WTI", 202502, day(1), 70.0, 80.0, "limits"),
        (1, "WTI", 202503, day(1), 70.0, 62.0, "last_trade"),
        (1, "WTI", 202504, day(1), 700.0, 70.0, "both"),
        (1, "WTI", 202505, day(1), -5.0, 5.0, "limits"),
    ]
    check("contradicted_prices", expected, quote_rows=snapshot(1, 1, 1, quotes))


def test_check_catalog_coverage_matches_product_names_exactly(check):
    quotes = [quote("WTI", "Dec-24", 0), quote("WTI", "Jan-25", "-")]
    quotes += [quote("wti", "May-24", 1), quote("Jet", "May-24", "-")]
    catalog = [
        (1, position, name)
        for position, name in enumerate(["WTI", "Jet", None, "Brent", "WTI"])
    ]
    products = [
        ("WTI", 2, 1, 202412, "ok"),
        ("wti", 1, 1, 202405, "unlisted"),
        ("Jet", 1, 0, None, "unpriced"),
        ("Brent", 0, 0, None, "absent"),
    ]
    expected = [(1, day(1), *product) for product in products]
    check(
        "catalog_coverage",
        expected,
        quote_rows=snapshot(1, 1, 1, quotes),
        catalog_entries=catalog,
    )


def test_summarize_snapshot_quality_reports_duplicate_and_missing_lines(check):
    quotes = [
        quote(None, "Month", None),
        quote("WTI", "May-24", 1, updated="16:00:00 CT 29 Dec 2023"),
        quote("WTI", "Q3", 1, collected_date="12/31/2023"),
        quote(
            "Jet", "May-24", "-", collected_date=None, updated="16:00:00 CT 29 Dec 2023"
        ),
    ]
    lines = snapshot(1, 1, 1, quotes) * 2 + snapshot(1, 1, 2, quotes)[3:]
    expected = [
        (1, day(1), 1, 8, 4, True, True, 3, 2, 1, 1, 1),
        (1, day(1), 2, 1, 1, False, False, 1, 1, 0, 0, 0),
    ]
    check("snapshot_quality", expected, quote_rows=lines)


def test_find_snapshot_revisions_compares_parsed_prices_with_previous_version(check):
    lines = make_curve_lines(
        {1: {"May-24": "28", "Jun-24": "-", "Jul-24": 0, "Aug-24": 1}}, version=2
    )
    lines += make_curve_lines(
        {1: {"MAY 2024": "28.00", "Jun-24": None, "Jul-24": "-", "Sep-24": "-"}},
        version=10,
    )
    changes = [
        (202407, 2, "changed", 0.0, None),
        (202408, 2, "removed", 1.0, None),
        (202409, 2, "added", None, None),
    ]
    check(
        "snapshot_revisions",
        [(1, day(1), 10, "WTI", *change) for change in changes],
        quote_rows=lines,
    )


def test_compute_correction_lags_uses_highest_version(check):
    def make_landed_line(day_no: int, version: int, landed_day: int) -> dict:
        return {
            **make_series_lines({day_no: 1}, version=version)[0],
            "landed_at": datetime_at(landed_day),
        }

    lines = [
        make_landed_line(0, 2, landed_day=9),
        make_landed_line(0, 10, landed_day=3),
        make_landed_line(1, 1, landed_day=1),
        make_landed_line(2, 1, landed_day=2),
        make_landed_line(3, 1, landed_day=3),
    ]
    check("correction_lags", [(1, 0, 3, 0, 0.75), (1, 3, 1, 1, 1.0)], quote_rows=lines)


def test_reconcile_listing_classifies_each_mismatch_type(check):
    listing = [
        listing_entry(1, 1, 2),
        listing_entry(1, 1, 10),
        listing_entry(1, 2, 2),
        listing_entry(1, 3, 2),
    ]
    lines = (
        make_series_lines({1: 1, 3: 1}, version=10)
        + make_series_lines({2: 1, 4: 1})
        + make_series_lines({3: 1}, version=2)
    )
    expected = [
        (1, day(1), 10, 10, 1, 0, "in_step"),
        (1, day(2), 2, 1, 1, 1, "not_loaded"),
        (1, day(3), 2, 10, 0, 1, "newer_loaded"),
        (1, day(4), None, 1, 0, 1, "not_listed"),
    ]
    check("listing_reconciliation", expected, quote_rows=lines, folder_listing=listing)


def test_detect_header_drift_ignores_case_and_files_without_a_header(check):
    file_contents = [
        "A,B\n",
        "\N{BYTE ORDER MARK}a,b\r\n",
        None,
        "",
        "B,A,New One",
        "B,B,New One",
    ]
    files = [
        (file_id, 1, "any name", datetime_at(1), content)
        for file_id, content in enumerate(file_contents)
    ]
    check(
        "header_drift",
        [(4, 1, 1, ["new_one"], [], True), (5, 1, 4, [], ["a"], False)],
        inbox_files=files,
    )


def test_crack_spreads_are_null_when_an_input_is_missing(check):
    rows = [
        make_curve_row(1, 0, wti=NAN, usgc_hsfo_bbl=0.0),
        make_curve_row(
            1,
            1,
            wti=-6.0,
            gasoline_rbob=2.0,
            nyh_ulsd_heating_oil=3.0,
            usgc_hsfo_bbl=63.0,
        ),
    ]
    expected = [
        (1, day(1), 1, 0, 202405, None, None, None, None, None, 84.0),
        (1, day(1), 1, 1, 202406, 90.0, 132.0, 104.0, 69.0, None, 21.0),
    ]
    check(
        "crack_spreads", expected, curve_files=[make_curve_file(1, 1)], curve_rows=rows
    )


def test_constant_tenor_changes_use_latest_file_per_date(check):
    files = [
        make_curve_file(1, -20),
        make_curve_file(2, 3, hour=5),
        make_curve_file(3, 3),
        make_curve_file(4, 10),
    ]
    rows = [make_curve_row(1, 0, wti=60.0, brent=1.0), make_curve_row(2, 0, wti=65.0)]
    rows += [make_curve_row(3, 0), make_curve_row(4, 0, brent=3.0)]
    changes_by_day = {
        -20: (None, None, None, None),
        3: (day(-20), 0.0, None, None),
        10: (day(3), 0.0, day(-20), 0.0),
    }
    unchanged_prices = [("usgc_ulsd", 2.0), ("usgc_hsfo", 1.5)]
    expected = [
        *(
            (1, day(n), 0, *price, *changes)
            for n, changes in changes_by_day.items()
            for price in unchanged_prices
        ),
        (1, day(-20), 0, "wti", 60.0, None, None, None, None),
        (1, day(-20), 0, "brent", 1.0, None, None, None, None),
        (1, day(3), 0, "wti", 65.0, day(-20), 5.0, None, None),
        (1, day(10), 0, "wti", 70.0, day(3), 5.0, day(-20), 10.0),
        (1, day(10), 0, "brent", 3.0, day(3), None, day(-20), 2.0),
    ]
    check("constant_tenor_changes", expected, curve_files=files, curve_rows=rows)


def test_curve_trim_report_distinguishes_gaps_from_trailing_incomplete_rows(check):
    files = [
        make_curve_file(1, 1),
        make_curve_file(2, 2),
        make_curve_file(3, 3),
        make_curve_file(4, 4, header=TEMPLATE[::-1]),
    ]
    rows = [
        make_curve_row(1, 0, wti=NAN),
        make_curve_row(1, 1, wti=0.0),
        make_curve_row(1, 2, usgc_ulsd=None),
    ]
    rows += [make_curve_row(2, 0, usgc_hsfo=None), make_curve_row(4, 0)]
    expected = [
        (1, 1, day(1), 3, 2, 2, 1, 202406),
        (2, 1, day(2), 1, 1, 0, 0, None),
        (3, 1, day(3), 0, 0, 0, 0, None),
    ]
    check("curve_trim_report", expected, curve_files=files, curve_rows=rows)


def test_find_lookup_key_collisions_treats_nan_and_null_prices_as_equal(check):
    files = [make_curve_file(1, 2), make_curve_file(2, 2), make_curve_file(3, 1)]
    rows = [
        make_curve_row(1, 0, lookup_key="same", brent=NAN),
        make_curve_row(2, 0, lookup_key="same"),
    ]
    rows += [
        make_curve_row(1, 1, lookup_key="other", brent=0.0),
        make_curve_row(3, 1, lookup_key="other"),
    ]
    rows += [
        make_curve_row(2, 1),
        make_curve_row(3, 0),
        make_curve_row(3, 2, lookup_key="once"),
    ]
    expected = [(1, "same", 2, 2, 1, False, 2), (1, "other", 2, 2, 2, True, 1)]
    check("lookup_key_collisions", expected, curve_files=files, curve_rows=rows)


def test_majority_schema_check_breaks_ties_by_fingerprint(check):
    files = [make_curve_file(1, 1, ["a", None]), make_curve_file(2, 1, ["a", ""])]
    files += [make_curve_file(3, 1, ["A"]), make_curve_file(4, 1, ["A"])]
    files += [
        make_curve_file(5, 1, None),
        make_curve_file(6, 1, ["A"], "COMBINED.xlsx"),
        make_curve_file(7, 1, ["A"], "a.XLSX"),
    ]
    fingerprints = [
        hashlib.md5(header).hexdigest() for header in (b"a~", b"a~", b"A", b"A")
    ]
    expected = [
        (
            file_id,
            1,
            fingerprint,
            2,
            min(fingerprints),
            fingerprint == min(fingerprints),
        )
        for file_id, fingerprint in enumerate(fingerprints, 1)
    ]
    check("majority_schema_check", expected, curve_files=files)


def test_published_restatements_ignore_differences_within_tolerance(check):
    def make_published_row(position: int, month: int | None, wti: float) -> dict:
        return {
            "curve_file_id": 1,
            "row_pos": position,
            "month_rank": month,
            "wti": wti,
        }

    rows = [
        make_published_row(0, 202405, 1.0),
        make_published_row(1, 202405, 70.0000005),
        make_published_row(2, 202406, NAN),
        make_published_row(3, 202407, -1.0),
    ]
    rows += [make_published_row(4, 202408, 5.0), make_published_row(5, None, 9.0)]
    changes = [
        (202406, "wti", None, 0.0),
        (202407, "wti", -1.0, 1.0),
        (202408, "wti", 5.0, None),
    ]
    check(
        "published_restatements",
        [(1, 1, day(1), *change) for change in changes],
        curve_files=[make_curve_file(1, 1)],
        curve_rows=rows,
        quote_rows=make_curve_lines(
            {1: {"May-24": 70, "Jun-24": 0, "Jul-24": 1, "Sep-24": "-"}}
        ),
        folder_listing=[listing_entry(1, 1, 1)],
    )

"""Hand-computed tests for edge cases that randomly generated tables rarely cover."""

import pytest

from tenorline.analytics import comovement, risk, series, term_structure
from tenorline.operators.quotes import build_settlements
from tenorline.quality import revisions, snapshots
from tests.support import (
    datetime_at,
    day,
    make_df,
    make_quote_rows,
    quote,
    snapshot,
    collect_tuples,
)


def wti_quotes(**prices) -> list[dict]:
    return [quote("WTI", f"{month}-24", price) for month, price in prices.items()]


def test_front_month_is_monotonic_and_roll_gap_uses_last_overlapping_date(spark):
    quotes_by_day = {
        1: wti_quotes(feb=70, mar=72),
        2: wti_quotes(feb=71, mar="-"),
        3: wti_quotes(mar=75),
        4: wti_quotes(feb=1, mar=76),
        5: wti_quotes(apr=80),
    }
    continuous_df = series.continuous_front_month(
        build_settlements(make_quote_rows(spark, quotes_by_day))
    )
    assert collect_tuples(
        continuous_df, "snapshot_date", "front_month", "roll_gap", "adjusted_price"
    ) == [
        (day(1), 202402, 0.0, 72.0),
        (day(2), 202402, 0.0, 73.0),
        (day(3), 202403, 2.0, 75.0),
        (day(4), 202403, 0.0, 76.0),
        (day(5), 202404, 0.0, 80.0),
    ]


def test_interpolates_gaps_across_year_boundary_without_extrapolating(spark):
    quotes = [quote("WTI", "Nov-23", -3), *wti_quotes(jan="-", feb=3, mar="-")]
    filled_df = term_structure.fill_curve_gaps(
        build_settlements(make_quote_rows(spark, {1: quotes}))
    )
    assert collect_tuples(filled_df, "month_rank", "price", "is_filled") == [
        (202311, -3.0, False),
        (202312, -1.0, True),
        (202401, 1.0, True),
        (202402, 3.0, False),
    ]


def test_constant_series_has_null_correlation_and_zero_or_null_hedge_ratio(spark):
    quotes_by_day = {
        n: [
            quote(product, month, price)
            for month in ("Dec-24", "Jan-25")
            for product, price in {
                "WTI": 70 + n * n % 7,
                "Twin": 140 + n * n % 7 * 2,
                "Flat": 5,
            }.items()
        ]
        for n in range(1, 9)
    }
    settlements_df = build_settlements(make_quote_rows(spark, quotes_by_day))
    assert collect_tuples(
        comovement.product_correlations(settlements_df),
        "product_a",
        "product_b",
        "correlation",
    ) == [
        ("Flat", "Twin", None),
        ("Flat", "WTI", None),
        ("Twin", "WTI", pytest.approx(1)),
    ]
    assert collect_tuples(
        comovement.hedge_ratios(settlements_df), "metric_id", "hedge_ratio", "r_squared"
    ) == [
        ("Flat", 0.0, None),
        ("Twin", pytest.approx(2), pytest.approx(1)),
    ]
    assert collect_tuples(
        comovement.hedge_ratios(settlements_df, "Flat"), "hedge_ratio"
    ) == [(None,), (None,)]


def test_worst_loss_ties_resolve_to_earliest_date(spark):
    prices = ["70.1", "69.8", "70.4", "70.1", "70.6", "70.3"]
    quotes_by_day = {n: wti_quotes(may=price) for n, price in enumerate(prices, 1)}
    risk_df = risk.value_at_risk(
        build_settlements(make_quote_rows(spark, quotes_by_day))
    )
    assert collect_tuples(risk_df, "n_obs", "value_at_risk", "worst_date") == [
        (5, 0.3, day(2))
    ]


def test_weekend_snapshot_does_not_end_outage(spark):
    quotes_by_day = {n: wti_quotes(may=70) for n in (4, 6, 9, 14)}
    assert collect_tuples(
        snapshots.find_outages(make_quote_rows(spark, quotes_by_day))
    ) == [
        (1, day(5), day(8), 2, False),
        (1, day(10), day(12), 3, True),
    ]


def test_price_reverted_on_same_day_starts_new_validity_interval(spark):
    prices = {
        (1, 1): 70,
        (2, 1): 70,
        (2, 2): 71,
        (2, 3): 70,
        (3, 1): "-",
        (4, 1): "70.00",
    }
    rows = [
        row
        for key, price in prices.items()
        for row in snapshot(1, *key, wti_quotes(may=price))
    ]
    intervals_df = revisions.build_validity_intervals(
        make_df(spark, "quote_rows", rows)
    )
    assert collect_tuples(
        intervals_df, "from_date", "from_version", "to_version", "n_snapshots"
    ) == [
        (day(1), 1, 2, 2),
        (day(2), 2, 3, 1),
        (day(2), 3, None, 2),
    ]


def test_as_of_prices_exclude_row_landing_exactly_at_cutoff(spark):
    quotes_by_day = {
        1: wti_quotes(may=70),
        2: [quote("WTI", "May-24", 71, landed_at=datetime_at(3, 6))],
    }
    as_of_df = revisions.get_prices_as_of(make_quote_rows(spark, quotes_by_day))
    assert collect_tuples(as_of_df, "as_of_date", "snapshot_date") == [
        (day(1), day(1)),
        (day(2), day(1)),
    ]

from tenorline.quality.revisions import build_validity_intervals
from tests.support import day, make_df, quote, snapshot, collect_tuples


def test_multi_day_intervals_use_two_sorts_and_no_extra_aggregation(spark, capsys):
    prices_by_day = {
        1: [5, 5, 6, 7, 7],
        2: [7],
        3: [7, "-", 7, 5, 7],
        4: [8],
        5: [8, 8],
    }
    quote_rows = [
        row
        for day_no, prices in prices_by_day.items()
        for version, price in enumerate(prices, 1)
        for row in snapshot(1, day_no, version, [quote("WTI", "May-24", price)])
    ]
    intervals_df = build_validity_intervals(
        make_df(spark, "quote_rows", quote_rows * 2)
    )
    intervals_df.explain()
    plan = capsys.readouterr().out
    assert collect_tuples(intervals_df.drop("feed_id", "metric_id", "month_rank")) == [
        (day(1), 1, day(1), 3, 5.0, 2, False),
        (day(1), 3, day(1), 4, 6.0, 1, False),
        (day(1), 4, day(3), 4, 7.0, 5, False),
        (day(3), 4, day(3), 5, 5.0, 1, False),
        (day(3), 5, day(4), 1, 7.0, 1, False),
        (day(4), 1, None, None, 8.0, 3, True),
    ]
    # The two Aggregate nodes are the partial and final phases of selecting each contract's last row.
    assert (plan.count("Aggregate("), plan.count("Sort [")) == (2, 2)

import re

from tenorline.analytics.term_structure import strip_averages
from tests.support import day, make_df, collect_tuples

SETTLES_SCHEMA = "feed_id bigint, snapshot_date date, version_no int, metric_id string, month_rank int, price double"


def test_strip_averages_shuffles_before_aggregating_and_explodes_last(spark, capsys):
    prices = {
        202401: 1.0,
        202402: 0.0,
        202403: -4.0,
        202407: None,
        202412: 11.0,
        202501: 9.0,
    }
    strips_df = strip_averages(
        make_df(
            spark,
            SETTLES_SCHEMA,
            [(1, day(1), 1, "WTI", *month_price) for month_price in prices.items()],
        )
    )
    strips_df.explain()
    plan_nodes = re.findall("Generate|Aggregate|Exchange", capsys.readouterr().out)
    assert collect_tuples(
        strips_df, "strip", "n_months", "avg_price", "is_complete"
    ) == [
        ("2024", 4, 2.0, False),
        ("2024-Q1", 3, -1.0, True),
        ("2024-Q4", 1, 11.0, False),
        ("2025", 1, 9.0, False),
        ("2025-Q1", 1, 9.0, False),
    ]
    assert plan_nodes == ["Generate", "Aggregate", "Aggregate", "Exchange"]

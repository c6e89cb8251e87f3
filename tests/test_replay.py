from datetime import timedelta
from operator import itemgetter

import pytest

from tenorline.operators.runs import with_snapshot_date
from tenorline.queries.publishing import replay_page_archive
from tests import brute_force
from tests.support import (
    assert_same_rows,
    datetime_at,
    day,
    make_df,
    read_table,
    collect_tuples,
)


def assign_snapshot_dates(pages: list[dict]) -> list[dict]:
    runs = []
    for page in sorted(pages, key=itemgetter("feed_id", "collected_at", "capture_id")):
        prev_page = runs[-1][-1] if runs else {}
        max_gap = timedelta(minutes=15)
        if (
            prev_page.get("feed_id") != page["feed_id"]
            or page["collected_at"] - prev_page["collected_at"] > max_gap
        ):
            runs.append([])
        runs[-1].append(page)
    return [
        {
            **page,
            "snapshot_date": (page if is_long_run else run[-1])["collected_at"].date(),
        }
        for run in runs
        for is_long_run in [
            run[-1]["collected_at"] - run[0]["collected_at"] > timedelta(hours=4)
        ]
        for page in run
    ]


@pytest.mark.parametrize(
    ("minutes", "days"),
    [
        ([-8, 2], [2, 2]),
        ([-15, 0], [2, 2]),
        ([-15.01, 0], [1, 2]),
        ([-40, -20, -5, 10, 30], [1, 2, 2, 2, 2]),
        (range(-225, 16, 15), [2] * 17),
        ([*range(-225, 16, 15), 15.01], [1] * 15 + [2] * 3),
    ],
)
def test_snapshot_date_for_runs_around_midnight(spark, as_on_a_cluster, minutes, days):
    times = [datetime_at(2, 0) + timedelta(minutes=minute) for minute in minutes]
    rows = [*((1, time) for time in times), (2, datetime_at(1, 23, 55))]
    pages_df = make_df(spark, "feed_id int, collected_at timestamp_ntz", rows)
    assert collect_tuples(with_snapshot_date(pages_df).filter("feed_id = 1")) == [
        (1, time, day(n)) for time, n in zip(times, days)
    ]


def test_replayed_curves_match_brute_force(spark, data_dir, store):
    pages = assign_snapshot_dates(
        [
            page
            for page in read_table(data_dir, "page_captures")
            if page["html"] is not None
        ]
    )
    expected = []
    for (feed, date), snapshot_pages in brute_force.group_rows(
        pages, "feed_id", "snapshot_date"
    ).items():
        quotes_by_metric = {}
        for page in snapshot_pages:
            metadata = {
                "metric_id": page["metric_id"],
                "collected_date": page["collected_at"].date(),
            }
            if rows := brute_force.parse_page_fields(page["html"]):
                quotes_by_metric[page["metric_id"]] = [
                    {**metadata, **row} for row in rows
                ]
        curve = brute_force.build_curve(sum(quotes_by_metric.values(), []))
        expected += [{"feed_id": feed, "snapshot_date": date, **row} for row in curve]
    assert_same_rows(replay_page_archive(spark, data_dir, store.root), expected)
    ids_without_quotes = sorted(
        (page["capture_id"],)
        for page in pages
        if not brute_force.parse_page_fields(page["html"])
    )
    assert (
        collect_tuples(store.read_report("pages_without_quotes"), "capture_id")
        == ids_without_quotes
    )

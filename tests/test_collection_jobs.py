from pathlib import Path

from tenorline.plans.collection import archive_pages, write_snapshots
from tenorline.queries.collection import legacy_run_totals, pages_to_snapshot
from tenorline.sources.folders import list_folders
from tests import brute_force
from tests.support import (
    assert_same_rows,
    datetime_at,
    read_file_contents,
    make_df,
    page,
    read_csv,
    read_table,
    run_plain_sql,
    collect_tuples,
)


def test_snapshot_rows_and_reports(spark, data_dir, store):
    captures = read_table(data_dir, "page_captures")
    runs = brute_force.assign_run_versions(
        captures, run_plain_sql("snapshot_dates", data_dir)
    )
    quotes_df = pages_to_snapshot(spark, data_dir, store.root)
    assert_same_rows(quotes_df, [row for _, rows in runs for row in rows])

    for run, rows in runs:
        file_name = (
            f"{run['snapshot_date']} ~ Combined Output ~ v{run['version_no']}.csv"
        )
        _, *csv_rows = read_csv(
            Path(
                store.path(
                    f"snapshots/feed_id={run['feed_id']}/outputs_csv/{file_name}"
                )
            )
        )
        assert [csv_row[0] for csv_row in csv_rows] == [
            row["metric_id"] for row in rows
        ]
    expected_archive = sorted(
        (c["capture_id"], c["html"]) for c in captures if c["html"] is not None
    )
    assert (
        collect_tuples(store.table("page_archive").read(), "capture_id", "html")
        == expected_archive
    )
    ids_without_table = sorted(
        (c["capture_id"],)
        for c in captures
        if brute_force.first_table(c["html"]) is None
    )
    assert (
        collect_tuples(store.read_report("pages_without_table"), "capture_id")
        == ids_without_table
    )


def test_snapshot_versions_are_stable_across_reruns(spark, store):
    captures = [
        (
            1,
            7,
            1,
            "WTI",
            datetime_at(9, 20),
            page("Month|Prior Settle|", "May-24|70|x"),
        ),
        (
            2,
            7,
            1,
            "Jet, A",
            datetime_at(9, 21),
            page("Note|PRIOR SETTLE|Month", 'a "b"|3|Jun-24'),
        ),
    ]

    def run_job() -> dict[str, bytes]:
        listing_df = list_folders(spark, store.path("snapshots"))
        write_snapshots(make_df(spark, "page_captures", captures), listing_df, store)
        return read_file_contents(store.path("snapshots/feed_id=7/outputs_csv"))

    expected_files = {
        "2024-01-09 ~ Combined Output ~ v1.csv": (
            b"Metric ID,Month,Prior Settle,Unnamed: 2_level_0,Note,Collected Timestamp,Collected Date\n"
            b"WTI,May-24,70,x,,20:00:00.000000,2024-01-09\n"
            b'"Jet, A",Jun-24,3,,"a ""b""",21:00:00.000000,2024-01-09\n'
        )
    }
    assert run_job() == expected_files
    assert run_job() == expected_files

    captures.append(
        (3, 7, 1, "Brent", datetime_at(9, 22), page("Month|Prior Settle", "May-24|75"))
    )
    files_after_late_page = run_job()
    assert (
        files_after_late_page.pop("2024-01-09 ~ Combined Output ~ v2.csv").count(b"\n")
        == 4
    )
    assert files_after_late_page == expected_files


def test_archived_pages_keep_their_versions(spark, store):
    existing_entry = (
        1,
        7,
        "outputs_txt",
        "2024-01-09 ~ WTI ~ v4.txt",
        False,
        datetime_at(9),
    )
    listing_df = make_df(spark, "folder_listing", [existing_entry])
    captures = [(1, 7, 1, "WTI", datetime_at(9, 21), "later")]
    archive_pages(make_df(spark, "page_captures", captures), listing_df, store)
    captures.append((2, 7, 1, "WTI", datetime_at(9, 20), "earlier"))
    for _ in range(2):
        archive = archive_pages(
            make_df(spark, "page_captures", captures), listing_df, store
        )
    assert collect_tuples(archive.read(), "version_no", "html") == [
        (5, "later"),
        (6, "earlier"),
    ]


def test_run_totals(spark, data_dir, store):
    expected_rows, expected_files = [], {}
    runs = brute_force.group_rows(
        read_table(data_dir, "page_captures"), "feed_id", "run_id"
    )
    for (feed_id, run_id), captures in runs.items():
        tables = []
        for capture in brute_force.get_latest_captures(captures):
            header, body = brute_force.parse_header_and_body(capture["html"])
            if header:
                names = [
                    name or f"Unnamed: {n}_level_0" for n, name in enumerate(header)
                ]
                tables.append((capture, names, body))
        col_names = list(
            dict.fromkeys(name for _, names, _ in tables for name in names)
        )
        csv_rows = [["Metric ID", *col_names, "Collected Timestamp"]]
        for capture, names, body in tables:
            product = capture["metric_id"]
            collected_at = capture["collected_at"]
            for position, row in enumerate(body):
                cells_by_name = dict(reversed(list(zip(names, row))))
                cells = [cells_by_name.get(name) for name in col_names]
                expected_rows.append(
                    (feed_id, run_id, product, position, col_names, cells, collected_at)
                )
                csv_rows.append(
                    [
                        product,
                        *(cell or "" for cell in cells),
                        f"{collected_at:%F %T.%f}",
                    ]
                )
        expected_files[f"totals/feed_id={feed_id}/run_totals/Run {run_id}.csv"] = (
            csv_rows
        )

    legacy_run_totals(spark, data_dir, store.root)
    Path(store.path(next(iter(expected_files)))).write_text("left by an earlier run")
    assert collect_tuples(legacy_run_totals(spark, data_dir, store.root)) == sorted(
        expected_rows
    )
    assert {
        path: read_csv(Path(store.path(path))) for path in expected_files
    } == expected_files

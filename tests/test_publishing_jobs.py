from operator import itemgetter
from pathlib import Path

import pytest

from tenorline.operators.columns import TemplateError
from tenorline.operators.curves import build_curves
from tenorline.plans import collection, history, loading
from tenorline.plans.backfill import resume_backfill
from tenorline.plans.daily import publish_curves
from tenorline.queries import publishing
from tenorline.queries.wiring import DESTINATIONS, build_publisher
from tenorline.sinks import part_files
from tenorline.sinks.parquet_table import ParquetTable, SchemaMismatchError
from tenorline.sinks.publisher import Publisher
from tenorline.sources.tables import Tables
from tests import brute_force
from tests.support import (
    TEMPLATE,
    add_file,
    assert_same_rows,
    datetime_at,
    complete_month_quotes,
    day,
    read_file_contents,
    make_df,
    listing_entry,
    page,
    quote,
    read_csv,
    read_table,
    collect_dicts,
    run_plain_sql,
    session_settings,
    snapshot,
    stopping_at,
    collect_tuples,
    write_tables,
)


def format_row_as_strings(row: dict, columns: list[str]) -> list[str]:
    return ["" if row[column] is None else str(row[column]) for column in columns]


def expected_nightly_history(folder: str) -> list[dict]:
    captures = read_table(folder, "page_captures")
    runs = brute_force.assign_run_versions(
        captures, run_plain_sql("snapshot_dates", folder)
    )
    curves = {
        (run["feed_id"], run["snapshot_date"]): brute_force.build_curve(rows)
        for run, rows in runs
    }
    file_names = {
        file["curve_file_id"]: file["file_name"]
        for file in read_table(folder, "curve_files")
    }
    rows = []
    for row in run_plain_sql("curve_history", folder):
        key = {"feed_id": row["feed_id"], "snapshot_date": row["snapshot_date"]}
        if not curves.get(tuple(key.values())):
            rows.append({**key, "origin": file_names[row.pop("curve_file_id")], **row})
    for (feed, date), curve in curves.items():
        key = {"feed_id": feed, "snapshot_date": date, "origin": "new"}
        rows += [
            {**key, "row_pos": row.pop("tenor"), **row}
            for row in brute_force.trim_curve(curve)
        ]
    return rows


def test_nightly_history(spark, data_dir):
    assert_same_rows(
        publishing.nightly_run(spark, data_dir), expected_nightly_history(data_dir)
    )


def test_nightly_run_recovers_from_failure_at_each_stage(spark, odd_dir, store):
    stages = [
        (collection, "write_run_files"),
        (Publisher, "publish_daily"),
        (Publisher, "publish_history"),
    ]
    for stage in stages:
        with stopping_at(*stage):
            publishing.nightly_run(spark, odd_dir, store.root)
    history_df = publishing.nightly_run(spark, odd_dir, store.root)
    assert_same_rows(history_df, expected_nightly_history(odd_dir))

    captures = read_table(odd_dir, "page_captures")
    runs = brute_force.group_rows(captures, "feed_id", "run_id")
    assert len(read_file_contents(store.path("snapshots"))) == len(runs)
    assert store.table("page_archive").read().count() == sum(
        c["html"] is not None for c in captures
    )
    primary_files, mirror_files = (
        read_file_contents(store.path(f"{name}/daily")) for name in DESTINATIONS
    )
    assert primary_files and primary_files == mirror_files
    for name in DESTINATIONS:
        published_df = spark.read.csv(
            store.path(f"{name}/history/Combined_Vertical"), header=True
        )
        assert published_df.count() == history_df.count()


def test_daily_curves_use_latest_file(spark, data_dir):
    expected = []
    for files in brute_force.read_accepted_deliveries(data_dir).values():
        latest_file = max(files, key=itemgetter("modified_at", "file_id"))
        key = {
            name: latest_file[name]
            for name in ("feed_id", "snapshot_date", "version_no")
        }
        expected += [
            {**key, **row} for row in brute_force.build_curve(latest_file["lines"])
        ]
    assert_same_rows(publishing.daily_curve(spark, data_dir), expected)


def test_daily_files_contain_curves_and_context(spark, odd_dir, store):
    curves_df = publishing.backfill_curves(spark, odd_dir, store.root)
    outputs = {
        "Data_Vertical": (
            collect_dicts(curves_df.orderBy("tenor")),
            curves_df.columns[4:],
            [TEMPLATE],
        ),
        "Context": (
            sorted(run_plain_sql("daily_context", odd_dir), key=itemgetter("pos")),
            ["entry_name", "href"],
            [],
        ),
    }
    expected = {
        f"feed_id={feed}/{subdir}/Forward Settles {date}.csv": header
        + [format_row_as_strings(r, columns) for r in group]
        for subdir, (rows, columns, header) in outputs.items()
        for (feed, date), group in brute_force.group_rows(
            rows, "feed_id", "snapshot_date"
        ).items()
    }
    for name in DESTINATIONS:
        folder = Path(store.path(f"{name}/daily"))
        assert {
            path: read_csv(folder / path) for path in read_file_contents(folder)
        } == expected


def test_republish_overwrites_only_matching_feed_dates(spark, store):
    publisher = Publisher(
        [store.path("out")], ["WTI", "Month"], make_df(spark, "catalog_entries", [])
    )

    def publish(rows: list[dict]) -> None:
        quotes_df = make_df(spark, "quote_rows", rows)
        publish_curves(quotes_df, quotes_df, publisher, store)

    dirty_quotes = [
        quote("WTI", "May-24", 1),
        quote("WTI", "Q3", 2),
        quote("WTI", "MAY 24", 3),
    ]
    publish(snapshot(1, 2, 1, dirty_quotes) + snapshot(2, 2, 1, dirty_quotes))
    publish(snapshot(1, 2, 2, [quote("WTI", "Jun-24", 4)]))
    files = read_file_contents(store.path("out/daily"))
    assert (
        files["feed_id=1/Data_Vertical/Forward Settles 2024-01-02.csv"]
        == b"WTI,Month\n4.0,Jun-24\n"
    )
    assert (
        files["feed_id=2/Data_Vertical/Forward Settles 2024-01-02.csv"]
        == b"WTI,Month\n3.0,MAY 24\n"
    )
    assert collect_tuples(
        store.table("lines_left_out").read(), "feed_id", "reason", "raw_value"
    ) == [
        (2, "bad_month", "Q3"),
        (2, "repeated_cell", "May-24"),
    ]


def test_newer_version_with_empty_curve_clears_stale_prices(spark, tmp_path, store):
    quote_rows = snapshot(1, 2, 1, complete_month_quotes("May-24", 70)) + snapshot(
        1, 2, 2, [quote("WTI", "no month", 1)]
    )
    input_dir = write_tables(
        tmp_path / "in",
        quote_rows=quote_rows,
        folder_listing=[listing_entry(1, 2, 1), listing_entry(1, 3, 1)],
    )
    assert publishing.backfill_curves(spark, input_dir, store.root).count() == 1
    add_file(input_dir, "folder_listing", [listing_entry(1, 2, 2)])
    assert publishing.backfill_curves(spark, input_dir, store.root).count() == 0
    for name in DESTINATIONS:
        assert read_file_contents(store.path(f"{name}/daily/feed_id=1")) == {
            "Data_Vertical/Forward Settles 2024-01-02.csv": f"{','.join(TEMPLATE)}\n".encode(),
            "Context/Forward Settles 2024-01-02.csv": b"",
        }


def test_empty_nightly_run_leaves_published_curves_unchanged(spark, tmp_path, store):
    input_dir = write_tables(
        tmp_path / "in",
        page_captures=[(1, 7, 1, "WTI", datetime_at(9, 20), page("Month", "May-24"))],
    )
    add_file(
        input_dir,
        "page_captures",
        [
            (
                2,
                7,
                1,
                "Brent",
                datetime_at(9, 20),
                page("Month|Prior Settle|Updated", "May-24|7|-"),
            )
        ],
    )
    publishing.nightly_run(spark, input_dir, store.root)
    published_files = read_file_contents(store.path("published/daily"))
    add_file(
        input_dir,
        "page_captures",
        [(3, 7, 2, "WTI", datetime_at(9, 22), "closed for maintenance")],
    )
    publishing.nightly_run(spark, input_dir, store.root)
    assert published_files and published_files == read_file_contents(
        store.path("published/daily")
    )


def test_completed_backfill_picks_up_new_dates_and_versions(spark, tmp_path, store):
    quote_rows = [
        snapshot(1, n, v, [quote("WTI", "May-24", v)])[0]
        for n, v in [(2, 1), (2, 10), (3, 1)]
    ]
    input_dir = write_tables(
        tmp_path / "in", quote_rows=quote_rows, folder_listing=[listing_entry(1, 2, 1)]
    )
    assert collect_tuples(publishing.backfill_resume(spark, input_dir, store.root)) == [
        (1, day(2), 1, None, "missing", 1)
    ]
    add_file(
        input_dir, "folder_listing", [listing_entry(1, 2, 10), listing_entry(1, 3, 1)]
    )
    assert collect_tuples(publishing.backfill_resume(spark, input_dir, store.root)) == [
        (1, day(2), 10, None, "missing", 1),
        (1, day(3), 1, None, "missing", 1),
    ]
    files = sorted(Path(store.path("mirror/daily/feed_id=1/Data_Vertical")).iterdir())
    assert [read_csv(file)[1][TEMPLATE.index("WTI")] for file in files] == [
        "10.0",
        "1.0",
    ]


def test_publisher_rejects_invalid_config_on_init(spark):
    catalog_df = make_df(spark, "catalog_entries", [])
    with pytest.raises(TemplateError, match="Jet"):
        Publisher(["unused"], [*TEMPLATE, "Jet"], catalog_df)
    with pytest.raises(ValueError, match="list"):
        Publisher("unused", TEMPLATE, catalog_df)


def test_resumed_backfill_skips_completed_dates(spark, odd_dir, store):
    tables = Tables(spark, odd_dir)
    inputs = (tables.quote_rows, tables.folder_listing)
    outputs = (build_publisher(tables, store), store)
    expected = run_plain_sql("backfill_resume", odd_dir)

    with stopping_at(Publisher, "publish_daily", call=2):
        resume_backfill(*inputs, tables.curve_files, *outputs, curves_per_step=10)
    daily_dir = Path(store.path("published/daily"))
    completed_inodes = {path: path.stat().st_ino for path in daily_dir.rglob("*.csv")}

    # Simulate a restart where curve_files lists every date as already published.
    files = [
        {
            **row,
            "file_name": "a.xlsx",
            "modified_at": datetime_at(99),
            "col_names": TEMPLATE,
        }
        for row in expected
    ]
    status_df = resume_backfill(
        *inputs, make_df(spark, "curve_files", files), *outputs, curves_per_step=20
    )
    assert_same_rows(status_df, expected)
    assert completed_inodes and completed_inodes == {
        path: path.stat().st_ino for path in completed_inodes
    }
    assert len(list(daily_dir.rglob("*.csv"))) == 2 * sum(
        row["rows_built"] > 0 for row in expected
    )


def test_history_is_overwritten_at_every_destination(spark, odd_dir, store):
    publishing.curve_history_compat(spark, odd_dir, store.root)
    history_df = publishing.curve_history(spark, odd_dir, store.root)
    sorted_rows = collect_dicts(history_df.orderBy(history_df.columns[:4]))
    context_rows = sorted(
        run_plain_sql("history_context", odd_dir), key=itemgetter("feed_id", "pos")
    )
    for name in DESTINATIONS:
        folder = Path(store.path(f"{name}/history"))
        parts = [
            read_csv(path) for path in sorted(folder.glob("Combined_Vertical/*.csv"))
        ]
        assert all(part[0] == [*TEMPLATE, "feed_id"] for part in parts)
        lines = [line for part in parts for line in part[1:]]
        assert lines == [
            format_row_as_strings(row, [*history_df.columns[4:], "feed_id"])
            for row in sorted_rows
        ]
        lines = read_csv(*sorted(folder.glob("Context/*.csv")))
        assert lines == [
            format_row_as_strings(row, ["entry_name", "href", "feed_id"])
            for row in context_rows
        ]
    failed_files = [
        r
        for r in run_plain_sql("schema_check", odd_dir)
        if r["status"] in ("rejected", "unreadable")
    ]
    assert_same_rows(
        store.read_report("failed_curve_files").select(*failed_files[0]), failed_files
    )


def test_old_history_is_kept_until_all_destinations_are_staged(
    spark, odd_dir, store, monkeypatch
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        publishing.curve_history_compat(spark, odd_dir, store.root)
    files_before = [read_file_contents(store.path(name)) for name in DESTINATIONS]
    original_drafted = part_files.drafted

    def fail_on_mirror(target, path):
        if "mirror" in target.base_path:
            raise OSError("no space left")
        return original_drafted(target, path)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="no space left"
    ):
        patch.setattr(part_files, "drafted", fail_on_mirror)
        publishing.curve_history(spark, odd_dir, store.root)
    for name, files in zip(DESTINATIONS, files_before):
        assert {
            path: data
            for path, data in read_file_contents(store.path(name)).items()
            if "/." not in path
        } == files

    # The new history has fewer part files than the old one, so stale parts must be removed.
    n_rows = publishing.curve_history(spark, odd_dir, store.root).count()
    for name in DESTINATIONS:
        parts = [
            read_csv(path)
            for path in Path(store.path(f"{name}/history/Combined_Vertical")).glob(
                "part-*"
            )
        ]
        assert len(parts) > 1 and all(
            part[0] == [*TEMPLATE, "feed_id"] for part in parts
        )
        assert sum(len(part) - 1 for part in parts) == n_rows


def test_per_feed_history_has_exactly_the_template_columns(spark, odd_dir, store):
    tables = Tables(spark, odd_dir)
    publisher = Publisher(
        [store.root], TEMPLATE, tables.catalog_entries, history_per_feed=True
    )
    history_df = history.run_history(
        tables.curve_files, tables.curve_rows, publisher, store
    )
    folder = Path(store.path("history/Combined_Vertical/feed_id=2"))
    parts = [read_csv(path) for path in sorted(folder.glob("*.csv"))]
    assert all(part[0] == TEMPLATE for part in parts)
    expected = collect_dicts(
        history_df.filter("feed_id = 2").orderBy(history_df.columns[:4])
    )
    assert [line for part in parts for line in part[1:]] == [
        format_row_as_strings(row, history_df.columns[4:]) for row in expected
    ]


def test_recovered_files_match_template_and_unrecoverable_files_are_reported(
    spark, odd_dir, store
):
    recovered_df = publishing.conform_rejected_curves(spark, odd_dir, store.root)
    files = [read_csv(path) for path in Path(store.path("recovered")).rglob("*.csv")]
    assert all(file[0] == TEMPLATE for file in files)
    assert sum(len(file) - 1 for file in files) == recovered_df.count() > 0
    errors_df = store.read_report("unrecoverable_files").select(
        "missing_names", "repeated_names"
    )
    assert {str(error) for error in collect_tuples(errors_df)} == {
        str(error)
        for error in [
            (None, []),
            (sorted(TEMPLATE), []),
            (["Lookup-Key"], []),
            ([], ["WTI"]),
        ]
    }


def test_merge_inserts_updates_and_deletes_dates(spark, store):
    catalog_df = make_df(spark, "catalog_entries", [])

    def make_curves(*snapshots: list[dict]):
        return build_curves(make_df(spark, "quote_rows", sum(snapshots, [])))

    may_quotes = complete_month_quotes("May-24", 1)
    initial_df = make_curves(
        snapshot(1, 2, 1, may_quotes),
        snapshot(1, 3, 1, may_quotes),
        snapshot(2, 2, 1, may_quotes),
    )
    history.merge_curves(initial_df, catalog_df, store)
    batch_df = make_curves(
        snapshot(1, 3, 2, complete_month_quotes("Jun-24", 2)),
        snapshot(1, 4, 1, may_quotes),
        snapshot(2, 2, 2, [quote("WTI", "May-24", 5)]),
    )
    with stopping_at(ParquetTable, "_install"):
        history.merge_curves(batch_df, catalog_df, store)
    for _ in range(2):
        merged_df = history.merge_curves(batch_df, catalog_df, store).read()
    assert collect_tuples(merged_df, "feed_id", "snapshot_date", "wti") == [
        (1, day(2), 1.0),
        (1, day(3), 2.0),
        (1, day(4), 1.0),
    ]
    assert collect_tuples(
        store.table("history_context").read().filter("pos > 0"), "feed_id", "href"
    ) == [
        (1, "2024-01-02"),
        (1, "2024-01-04"),
    ]
    with pytest.raises(SchemaMismatchError, match="brent"):
        history.merge_curves(batch_df.drop("brent"), catalog_df, store)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (loading.quarantine_faults, "quote_rejects"),
        (loading.store_settlements, "settle_history"),
        (loading.store_price_intervals, "settle_validity_intervals"),
    ],
)
def test_rerun_with_additional_rows_creates_no_duplicates(
    spark, odd_dir, store, job, name
):
    quotes_df = Tables(spark, odd_dir).quote_rows
    job(quotes_df.filter("version_no < 10"), store)
    assert_same_rows(job(quotes_df, store).read(), run_plain_sql(name, odd_dir))

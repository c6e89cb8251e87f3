import pytest

from tenorline.operators.curves import trim_curves
from tenorline.operators.manifest import parse_listing
from tenorline.plans.history import run_history
from tenorline.plans.loading import load_deliveries
from tenorline.queries.publishing import backfill_curves
from tenorline.sinks.publisher import Publisher
from tenorline.sources.csv_files import (
    read_catalog,
    read_catalogs,
    read_published_curves,
    read_template,
)
from tenorline.sources.folders import list_folders, read_files
from tenorline.sources.tables import Tables
from tests.support import TEMPLATE, assert_same_rows, make_df, put, collect_tuples


def test_catalog_readers_preserve_line_order(spark, tmp_path):
    text = 'Name,Href\r\nWTI,a\r\n"B, C",\r\nWTI,c\r\n'
    catalog_path = put(tmp_path / "feed_id=1/catalog/products.csv", text)
    put(tmp_path / "feed_id=1/catalog/products (old).csv", text)
    put(
        tmp_path / "feed_id=2/catalog/products.csv",
        "\N{BYTE ORDER MARK}Href,Name\nd,Jet",
    )
    expected_rows = [(0, "WTI", "a"), (1, "B, C", None), (2, "WTI", "c")]
    catalog_df = read_catalogs(spark, str(tmp_path))
    assert catalog_df.dtypes == make_df(spark, "catalog_entries", []).dtypes
    assert collect_tuples(catalog_df) == [(1, *row) for row in expected_rows] + [
        (2, 0, "Jet", "d")
    ]
    assert collect_tuples(read_catalog(spark, catalog_path, feed_id=9)) == [
        (9, *row) for row in expected_rows
    ]


def test_read_catalogs_does_not_list_other_folders(spark, tmp_path):
    put(tmp_path / "feed_id=1/catalog/products.csv", "Name,Href\nWTI,a\n")
    # A symlink whose target exceeds the file name length limit makes any listing of the page folder fail.
    (tmp_path / "feed_id=1/outputs_txt").mkdir()
    (tmp_path / "feed_id=1/outputs_txt" / "link").symlink_to("x" * 300)
    assert collect_tuples(read_catalogs(spark, str(tmp_path))) == [(1, 0, "WTI", "a")]
    with pytest.raises(Exception, match="too long"):
        list_folders(spark, str(tmp_path)).count()


def test_read_template_returns_csv_header(spark, tmp_path):
    assert (
        read_template(spark, put(tmp_path / "t.csv", ",".join(TEMPLATE) + "\n1,2"))
        == TEMPLATE
    )


def test_builds_manifest_from_filesystem_listing(spark, tmp_path):
    assert list_folders(spark, str(tmp_path / "not made yet")).count() == 0
    put(tmp_path / "feed_id=1/outputs_csv/2024-01-09 ~ Combined Output ~ v10.csv")
    put(
        tmp_path
        / "feed_id=1/outputs_csv/2024-01-09 ~ Combined Output ~ v11.csv/inside.txt"
    )
    put(tmp_path / "feed_id=2/outputs_txt/2024-01-09 ~ Gasóleo 0.5% ~ v2.txt", "page")
    put(tmp_path / "feed_id=2/outputs_txt/_notes.txt")
    put(tmp_path / "feed_id=2/loose.txt")
    put(tmp_path / "elsewhere/outputs_txt/ignored.txt")
    listing_df = list_folders(spark, str(tmp_path))
    assert listing_df.dtypes == make_df(spark, "folder_listing", []).dtypes
    assert collect_tuples(
        parse_listing(listing_df), "feed_id", "folder", "label", "version_no"
    ) == [
        (1, "outputs_csv", "Combined Output", 10),
        (2, "outputs_txt", None, None),
        (2, "outputs_txt", "Gasóleo 0.5%", 2),
    ]


def test_load_deliveries_is_idempotent_and_maps_columns_by_header(
    spark, tmp_path, store
):
    inbox = tmp_path / "feeds/feed_id=7/inbox"
    header = "Metric ID,Month,Prior Settle,Updated,Collected Date"
    put(
        inbox / "2024-01-09 ~ A ~ v1.csv",
        f"{header}\n,Month,,,\nWTI,May-24,070.10,-,1/9/2024",
    )
    put(
        inbox / "2024-01-09 ~ A ~ v2.csv",
        "UPDATED,PRIOR SETTLE,Month,Collected Date,Metric ID\n,5,,,Jet",
    )
    put(inbox / "2024-01-09 ~ A ~ v3.csv")
    put(inbox / "2024-01-09 ~ A ~ v4.csv", "Metric ID,Month,Prior Settle\nWTI,May-24,1")
    put(inbox / "copy.csv", header)
    for _ in range(2):
        quotes_df = load_deliveries(
            read_files(spark, str(tmp_path / "feeds"), "inbox"), store
        ).read()
    assert collect_tuples(
        quotes_df, "feed_id", "version_no", "row_pos", "metric_id", "prior_settle"
    ) == [
        (7, 1, 1, "WTI", "070.10"),
        (7, 2, 0, "Jet", "5"),
    ]
    assert collect_tuples(
        store.table("refused_files").read(), "reason", "missing_columns"
    ) == [
        ("bad_name", []),
        ("empty_file", None),
        ("missing_column", ["updated", "collected_date"]),
    ]


def test_published_curves_round_trip_into_history(spark, odd_dir, store):
    curves_df = backfill_curves(spark, odd_dir, store.root)
    destination = store.path("published")
    publisher = Publisher(
        [destination], TEMPLATE, Tables(spark, odd_dir).catalog_entries
    )
    for _ in range(2):
        history_df = run_history(
            *read_published_curves(spark, destination), publisher, store
        )
    expected_df = (
        trim_curves(curves_df).drop("version_no").withColumnRenamed("tenor", "row_pos")
    )
    assert_same_rows(history_df.drop("curve_file_id"), expected_df, tolerance=0)

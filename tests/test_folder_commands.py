"""Tests for the CLI commands that operate on directories. All pages and prices are synthetic."""

import datetime
import os
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest

from tenorline import DEFAULT_SPEC, cli
from tenorline.operators.columns import TemplateError
from tests.support import (
    TEMPLATE,
    datetime_at,
    day,
    read_file_contents,
    page,
    put,
    read_csv,
    collect_tuples,
)

PRODUCTS = ("WTI", "USGC-ULSD", "USGC-HSFO")


class Installation:
    def __init__(self, root: Path, timezone: str):
        self.root = root
        self.feeds = root / "feeds"
        self.copies = [root / "desk", root / "share"]
        self._zone = ZoneInfo(timezone)
        put(
            self.feeds / "feed_id=7/catalog/products.csv",
            "Name,Href\nWTI,https://quotes.example/wti\n",
        )

    def run(self, *args: object) -> None:
        common_args = [
            "--catalogs",
            self.feeds,
            "--store",
            self.root / "store",
            "--to",
            *self.copies,
        ]
        cli.main(list(map(str, [*args, *common_args])))
        assert read_file_contents(self.copies[0]) == read_file_contents(self.copies[1])

    def save_page(
        self, product: str, captured_at: datetime.datetime, version: int, price: int
    ) -> str:
        html = page("Month|Prior Settle|Updated", f"MAY 2024|{price}|-")
        path = put(
            self.feeds
            / f"feed_id=7/outputs_txt/{captured_at.date()} ~ {product} ~ v{version}.txt",
            html,
        )
        os.utime(path, (captured_at.replace(tzinfo=self._zone).timestamp(),) * 2)
        return path

    def save_snapshot(
        self, day_no: int, version: int, price: int, products: tuple = PRODUCTS
    ) -> str:
        lines = [f'"{product}",May-24,{price},-,{day(day_no)}' for product in products]
        text = "\n".join(
            ["Metric ID,Month,Prior Settle,Updated,Collected Date", *lines]
        )
        return put(
            self.feeds
            / f"feed_id=7/outputs_csv/{day(day_no)} ~ Combined Output ~ v{version}.csv",
            text,
        )

    def history(self, *columns: str, name: str = "history") -> list[tuple]:
        parts = [
            read_csv(path)
            for path in sorted(
                (self.copies[1] / name / "Combined_Vertical").glob("*.csv")
            )
        ]
        return [
            tuple(row[header.index(column)] for column in columns)
            for header, *rows in parts
            for row in rows
        ]


@pytest.fixture
def site(spark, tmp_path) -> Installation:
    return Installation(tmp_path, spark.conf.get("spark.sql.session.timeZone"))


def save_edge_case_nights(site: Installation) -> list[tuple]:
    """Save pages for three edge cases and return the expected history.

    The cases are a retried product, a run spanning midnight, and a crashed run followed by a complete one.
    """
    for minute, product in enumerate(PRODUCTS):
        site.save_page(product, datetime_at(1, 20, minute), 1, 10)
        site.save_page(
            product,
            datetime_at(3, 23, 52) + datetime.timedelta(minutes=5 * minute),
            1,
            20,
        )
        site.save_page(
            product, datetime_at(6, 22, minute), 2 if product == "WTI" else 1, 30
        )
    site.save_page("WTI", datetime_at(1, 23), 2, 11)
    site.save_page("WTI", datetime_at(6, 18), 1, 99)
    return [("11.0", "10.0"), ("20.0", "20.0"), ("30.0", "30.0")]


def test_nightly_handles_retried_midnight_and_crashed_runs(site, store):
    expected = save_edge_case_nights(site)
    site.run("nightly", "--page-folders", site.feeds)
    assert site.history("WTI", "USGC-ULSD") == expected

    # Files for a completed date are not re-read, so a change that preserves their mtime is not detected.
    site.save_page("WTI", datetime_at(1, 23), 2, 500)
    site.save_page("USGC-ULSD", datetime_at(6, 23), 2, 31)
    site.run("nightly", "--page-folders", site.feeds)
    assert site.history("WTI", "USGC-ULSD") == [*expected[:2], ("30.0", "31.0")]
    assert len(read_file_contents(store.path("snapshots"))) == 4


def test_replay_requires_only_archived_pages(site):
    expected = save_edge_case_nights(site)
    archive = read_file_contents(site.feeds)
    site.run("replay", site.feeds)
    site.run("history", site.copies[0])
    assert site.history("WTI", "USGC-ULSD") == expected
    assert read_file_contents(site.feeds) == archive


def test_rebuild_uses_highest_version_without_fallback(site, store):
    site.save_snapshot(2, 10, 71)
    site.save_snapshot(2, 2, 70)
    site.save_snapshot(3, 1, 72)
    options = ["--history-name", "All (COMBINED)", "--source-label", "Fuel Desk"]
    site.run("rebuild", site.feeds, *options)
    assert site.history("WTI", name="All (COMBINED)") == [("71.0",), ("72.0",)]
    assert {read_csv(path)[0][1] for path in site.copies[0].rglob("Context/*.csv")} == {
        "Fuel Desk"
    }

    Path(site.save_snapshot(3, 2, 73)).write_text("Metric ID,Month\n")
    site.run("rebuild", site.feeds, *options)
    assert site.history("WTI", name="All (COMBINED)") == [("71.0",)]
    assert collect_tuples(store.table("refused_files").read(), "reason") == [
        ("missing_column",)
    ]


def test_daily_file_overwrites_only_its_date(site):
    site.save_snapshot(2, 1, 70)
    site.run("backfill", site.feeds)
    site.run("daily", site.save_snapshot(3, 1, 72), "--feed-id", 7)
    site.run("history", site.copies[0])
    assert site.history("Lookup-Key", "WTI") == [
        ("2024-01-02 - 0", "70.0"),
        ("2024-01-03 - 0", "72.0"),
    ]


def test_template_column_adds_product(site, store):
    site.save_snapshot(2, 1, 70, (*PRODUCTS, "Jet, Harbor"))
    template = put(
        site.root / "template.csv", ",".join([*TEMPLATE, '"JET, HARBOR"', "MISSPELT"])
    )
    site.run("backfill", site.feeds, "--template", template)
    site.run("history", site.copies[0], "--template", template)
    assert site.history("WTI", "JET, HARBOR", "MISSPELT") == [("70.0", "70.0", "")]
    assert ("MISSPELT",) in (
        unmatched := collect_tuples(store.read_report("unsupplied_names"))
    ) and len(unmatched) == 4
    with pytest.raises(TemplateError, match="MISSPELT"):
        site.run("backfill", site.feeds, "--template", template, "--standard-products")


def test_added_products_get_unique_column_names():
    spec = DEFAULT_SPEC.for_template(
        ["WTI", "GASÓLEO 1", "GASOLEO, 1", "TENOR", "0.5%", "軽油"]
    )
    assert spec.quoted_columns[6:] == [
        "gasoleo_1",
        "gasoleo_1_",
        "tenor_",
        "product_0_5",
        "product_",
    ]
    assert spec.required_prices == ("wti",)

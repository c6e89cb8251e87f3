import pytest

from tenorline import cli
from tenorline.queries import publishing, quality
from tenorline.queries.registry import get_all_queries
from tests.support import assert_same_rows, page, put, read_csv


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(get_all_queries())


def test_run_passes_options_and_writes_result(spark, odd_dir, tmp_path):
    result_path = str(tmp_path / "result")
    cli.main(["run", "price_spikes", odd_dir, "limit=0.05", "--result", result_path])
    assert_same_rows(
        spark.read.parquet(result_path),
        quality.price_spikes(spark, odd_dir, limit=0.05),
    )


def test_options_are_cast_to_type_of_default():
    options = cli.parse_options(
        publishing.curve_history, ["legacy_cut=false", "out_dir=/a=b"]
    )
    assert options == {"legacy_cut": False, "out_dir": "/a=b"}


@pytest.mark.parametrize("option", ["limt=1", "legacy_cut=maybe"])
def test_invalid_option_exits_before_running_query(option):
    with pytest.raises(SystemExit):
        cli.main(["run", "curve_history", "unused", option])


def test_consecutive_nightly_runs_end_to_end(spark, tmp_path):
    feeds_dir = tmp_path / "feeds"
    put(
        feeds_dir / "feed_id=7/catalog/products.csv",
        "Name,Href\nWTI,https://quotes.example/wti\n",
    )
    template_path = put(
        tmp_path / "template.csv", "Lookup-Key,Collected Date,WTI,USGC-ULSD,USGC-HSFO\n"
    )
    output_dirs = [tmp_path / "desk", tmp_path / "share"]

    def run_nightly(date: str, price: int) -> None:
        pages_dir = tmp_path / date
        for product in ("WTI", "USGC-ULSD", "USGC-HSFO"):
            html = page(
                "Month|Prior Settle|Updated", f"MAY 2024|{price}|-", "JUN 2024|-|-"
            )
            put(pages_dir / f"feed_id=7/outputs_txt/{date} ~ {product} ~ v1.txt", html)
        input_args = [
            "--page-folders",
            pages_dir,
            "--catalogs",
            feeds_dir,
            "--template",
            template_path,
        ]
        cli.main(
            [
                "nightly",
                *map(
                    str,
                    [*input_args, "--store", tmp_path / "store", "--to", *output_dirs],
                ),
            ]
        )

    run_nightly("2024-01-08", 42)
    run_nightly("2024-01-09", 84)
    for output_dir in output_dirs:
        rows = read_csv(*sorted(output_dir.glob("history/Combined_Vertical/*.csv")))
        assert [row for row in rows if row[0] != "Lookup-Key"] == [
            ["2024-01-08 - 0", "2024-01-08", "42.0", "42.0", "1.0", "7"],
            ["2024-01-09 - 0", "2024-01-09", "84.0", "84.0", "2.0", "7"],
        ]
        context_rows = read_csv(*sorted(output_dir.glob("history/Context/*.csv")))
        assert [row[1] for row in context_rows[1:]] == [
            "2024-01-08",
            "2024-01-09",
            "https://quotes.example/wti",
        ]

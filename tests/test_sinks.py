from pathlib import Path

import pytest

from tenorline.sinks.parquet_table import FeedBuckets, ParquetTable, SchemaMismatchError
from tenorline.sinks.text_files import to_csv_lines, write_text_files
from tests.support import day, read_file_contents, make_df, stopping_at, collect_tuples


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    table = ParquetTable(spark, str(tmp_path / "table"), "day")
    table.overwrite(rows(spark, (1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (3, 1, "d")))
    return table


def rows(spark, *values: tuple):
    return make_df(
        spark,
        "day date, feed_id bigint, text string",
        [(day(n), *v) for n, *v in values],
    )


def keys(spark, *values: tuple):
    return rows(spark, *values).drop("text")


def read_concatenated_text(table: ParquetTable) -> str:
    return "".join(text for *_, text in collect_tuples(table.read()))


def test_replace_changes_only_matching_keys_and_partitions(spark, table):
    untouched_files = read_file_contents(f"{table.path}/feed_bucket=0/day={day(3)}")
    table.replace(
        rows(spark, (1, 1, "x"), (4, 1, "y")), keys(spark, (1, 1), (2, 1), (4, 1))
    )
    assert read_concatenated_text(table) == "xbdy"
    assert (
        read_file_contents(f"{table.path}/feed_bucket=0/day={day(3)}")
        == untouched_files
    )
    assert read_file_contents(f"{table.path}/_pending") == {}


def test_overwrite_clears_stale_partitions(spark, table):
    table.overwrite(rows(spark, (2, 5, "x")))
    assert read_concatenated_text(table) == "x"
    table.overwrite(rows(spark))
    assert read_concatenated_text(table) == ""


def test_cleared_partition_is_empty_for_plain_parquet_reader(spark, table):
    table.replace(rows(spark), keys(spark, (2, 1), (3, 1)))
    assert collect_tuples(spark.read.parquet(str(table.path)), "day", "text") == [
        (day(1), "a"),
        (day(1), "b"),
    ]


def test_reopened_table_keeps_original_bucket_config(spark, tmp_path):
    original_table = ParquetTable(
        spark, str(tmp_path), "day", buckets=FeedBuckets(width=2, most=3)
    )
    original_table.overwrite(rows(spark, *((1, feed, str(feed)) for feed in range(8))))
    table = ParquetTable(spark, str(tmp_path), "day")
    table.replace(rows(spark, (1, 3, "x"), (2, 3, "y")), keys(spark, (1, 3), (2, 3)))
    assert read_concatenated_text(table) == "012x4567y"
    assert collect_tuples(table.read_around(keys(spark, (1, 7))), "feed_id") == [
        (0,),
        (1,),
        (6,),
        (7,),
    ]
    assert collect_tuples(table.read_onwards(keys(spark, (2, 2))), "text") == [("y",)]
    assert collect_tuples(table.read_buckets(keys(spark, (2, 2))), "text") == [
        ("2",),
        ("x",),
        ("y",),
    ]


def test_add_missing_never_updates_or_duplicates_rows(spark, table):
    for _ in range(2):
        table.add_missing(
            rows(spark, (1, 1, "x"), (1, 3, "y"), (9, 1, "z")), ["day", "feed_id"]
        )
    assert read_concatenated_text(table) == "abycdz"


def test_partial_commit_preserves_rows_of_other_feeds(spark, table):
    with stopping_at(ParquetTable, "_install"):
        table.replace(rows(spark, (1, 1, "x")), keys(spark, (1, 1)))
    # A commit clears the partition and then moves the new files in. Simulate a crash between the two steps.
    for file in Path(f"{table.path}/feed_bucket=0/day={day(1)}").iterdir():
        file.unlink()
    table.replace(rows(spark, (1, 1, "y")), keys(spark, (1, 1)))
    table.recover()
    assert read_concatenated_text(table) == "ybcd"


def test_replace_rejects_schema_mismatch(spark, table):
    with pytest.raises(SchemaMismatchError):
        table.replace(
            rows(spark, (1, 1, "x")).withColumnRenamed("text", "note"),
            keys(spark, (1, 1)),
        )
    assert read_concatenated_text(table) == "abcd"


def test_overwrite_rejects_directory_with_unmanaged_data(spark, tmp_path):
    rows(spark, (1, 1, "theirs")).write.partitionBy("day").parquet(
        str(tmp_path / "foreign")
    )
    with pytest.raises(FileExistsError):
        ParquetTable(spark, str(tmp_path / "foreign"), "day").overwrite(
            rows(spark, (1, 1, "ours"))
        )


def test_skewed_partition_is_split_into_multiple_files(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path), "day", ["feed_id", "text"], rows_per_file=100
    )
    table.overwrite(rows(spark, *((1, 1, str(n)) for n in range(500))))
    assert len(list(tmp_path.glob("feed_bucket=0/day=*/*.parquet"))) == 5


def test_load_model_returns_latest_saved_version(store):
    with pytest.raises(FileNotFoundError):
        store.load_model("weights")
    for weight in range(11):
        store.save_model("weights", {"a": weight})
    assert store.load_model("weights") == {"a": 10}


def test_text_files_are_written_to_every_folder_in_line_order(spark, tmp_path):
    values = [
        ("a/ü 5%.csv", 10, 'say "hi"'),
        ("a/ü 5%.csv", 2, None),
        ("b.gz", 0, "x,y"),
    ]
    lines_df = to_csv_lines(
        make_df(spark, "path string, n int, `v.1` string", values), "n", ["n", "v.1"]
    )
    folders = [tmp_path / "first copy", tmp_path / "zweite-ü%41"]
    write_text_files(lines_df, list(map(str, folders)))
    expected = {
        "a/ü 5%.csv": b'n,v.1\n2,\n10,"say ""hi"""\n',
        "b.gz": b'n,v.1\n0,"x,y"\n',
    }
    assert [read_file_contents(folder) for folder in folders] == [expected] * 2


def test_existing_file_is_overwritten_only_when_replace_is_set(spark, tmp_path):
    def write(text: str, replace: bool) -> None:
        lines_df = make_df(
            spark, "path string, position int, text string", [("f/v1.csv", 0, text)]
        )
        write_text_files(lines_df, [str(tmp_path)], replace)

    write("first", replace=False)
    write("first", replace=False)
    with pytest.raises(Exception, match="already exists with other content"):
        write("first and more", replace=False)
    assert read_file_contents(tmp_path) == {"f/v1.csv": b"first"}
    write("second", replace=True)
    assert read_file_contents(tmp_path) == {"f/v1.csv": b"second"}

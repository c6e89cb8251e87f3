import pytest

from tenorline.functions.parsing import parse_stamp_time
from tenorline.operators import columns
from tests.support import make_df, collect_dicts, collect_tuples


def test_split_column_drops_source_column_by_default(spark):
    df = make_df(spark, "id int, `up.dated` string", [(1, "16:38:47 CT 03 Jan 2024")])
    output_columns = ["clock", "time", "zone"]
    split_df = columns.split_column(df, "up.dated", output_columns, parse_stamp_time)
    assert split_df.columns == ["id", *output_columns]
    assert collect_tuples(split_df) == [(1, "16:38:47", "04:38 PM", "CT")]
    assert (
        "up.dated"
        in columns.split_column(
            df, "up.dated", output_columns, parse_stamp_time, True
        ).columns
    )
    with pytest.raises(ValueError, match="3 fields for 2"):
        columns.split_column(df, "up.dated", output_columns[:2], parse_stamp_time)


def test_split_column_by_value_preserves_all_rows(spark):
    df = make_df(
        spark, "id int, pair string", enumerate(["a:b", None, "junk", "a:b"])
    ).coalesce(1)

    def parse_pair(text):
        return text.split(":") if ":" in text else None

    split_df = columns.split_column_by_value(df, "pair", ["pair", "other"], parse_pair)
    assert collect_tuples(split_df) == [
        (0, "a", "b"),
        (1, None, None),
        (2, None, None),
        (3, "a", "b"),
    ]


def test_coalesce_columns_resolves_groups_against_input_columns(spark):
    df = make_df(
        spark,
        "a1 double, a2 double, b1 double, c string",
        [(float("nan"), 0.0, 5.0, "x")],
    )
    groups = {"a1": "^a", "ones": "1$", "listed": ["b1", "a2"]}
    coalesced_df = columns.coalesce_columns(df, groups)
    assert collect_dicts(coalesced_df) == [
        {"a1": 0.0, "c": "x", "ones": 5.0, "listed": 5.0}
    ]
    assert "b1" in columns.coalesce_columns(df, groups, keep_sources=True).columns
    with pytest.raises(ValueError, match="nothing"):
        columns.coalesce_columns(df, {"nothing": "z"})


def test_conform_to_template_reorders_renames_and_drops_columns(spark):
    df = make_df(
        spark,
        "id int, wti double, usgc_hsfo_bbl double, note string",
        [(1, 2.0, 3.0, "x")],
    )
    conformed_df = columns.conform_to_template(df, ["USGC-HSFO (/bbl)", "WTI"], ["id"])
    assert collect_dicts(conformed_df) == [
        {"id": 1, "USGC-HSFO (/bbl)": 3.0, "WTI": 2.0}
    ]
    assert columns.from_display_names(conformed_df).columns == [
        "id",
        "usgc_hsfo_bbl",
        "wti",
    ]
    with pytest.raises(columns.TemplateError, match="Brent"):
        columns.conform_to_template(df, ["WTI", "Brent"])

"""HTML table parser tests. All pages in this module, including the malformed ones, are synthetic."""

import random
import time

import pytest

from tenorline.operators.html_tables import parse_first_table
from tenorline.queries.collection import extract_page_tables
from tests import brute_force
from tests.support import assert_same_rows, make_df, read_table, collect_dicts


def parse_table_rows(spark, pages: list[str | None]) -> list:
    pages_df = make_df(spark, "n int, html string", enumerate(pages)).repartition(4)
    tables = sorted(
        collect_dicts(parse_first_table(pages_df)), key=lambda row: row["n"]
    )
    return [
        row["table_rows"]
        and [
            (table_row["is_header"], table_row["cells"])
            for table_row in row["table_rows"]
        ]
        for row in tables
    ]


def make_body_rows(*rows: list) -> list:
    return [(False, cells) for cells in rows]


PARSER_CASES = {
    "null page": (None, None),
    "no table": ("<p>closed</table><tr><td>x", None),
    "empty table": ("<table><tr></tr></table>", []),
    "omitted end tags": (
        "<TABLE><TD>a<td>b<Tr><td>c",
        make_body_rows(["a", "b"], ["c"]),
    ),
    "decoys": (
        "<title><table><td>t</title><script>'<!--<table><td>s'</script><!-- <script><table> -->"
        "<style><table></style><a title='<table><td>a'></a><table><td>real</table><table><td>next",
        make_body_rows(["real"]),
    ),
    "similar tag names": (
        "<tables><table><td>a<track>b<td-x>c</table>",
        make_body_rows(["abc"]),
    ),
    "angle brackets": (
        "<table><td title=\"a > b colspan=3\" x='</td>'>1 < 2 > 0</table>",
        make_body_rows(["1 < 2 > 0"]),
    ),
    "text outside cells": (
        "<table>x<caption>y</caption><tr>z<td>a</td>w<td>b</td></tr>v</table>",
        make_body_rows(["a", "b"]),
    ),
    "nested twice": (
        "<table><td>a<table><thead><tr><th>b <table><td> c</table></table>d<td>e</table>",
        make_body_rows(["ab cd", "e"]),
    ),
    "unclosed table before another": (
        "<table><tr><td>a</td></tr><table><td>b",
        make_body_rows(["a"]),
    ),
    "white space": (
        "<table><td> a<br>\t<b>b</b>&nbsp;\n\xa0c <td>&nbsp;<td><img src=x></table>",
        make_body_rows(["a b c", None, None]),
    ),
    "entities": (
        "<table><td>&amp;lt;td&gt;<td>&#45;1&#x2B;&#0000065<td>&eacute;&apos;&copy2024"
        "<td>&#150;&#x1F6E2;<td>R&D &bogus; &# &#x; &</table>",
        make_body_rows(
            ["&lt;td>", "-1+A", "é'©2024", "\N{EN DASH}🛢", "R&D &bogus; &# &#x; &"]
        ),
    ),
    "impossible characters": (
        "<table><td>a\0td,,>b<td>&#0;&#xD800;&#99999999999;</table>",
        make_body_rows(["atd,,>b", "\N{REPLACEMENT CHARACTER}" * 3]),
    ),
    "leading th rows": (
        "<table><tr><th>a<tr><th>b<tr><th>c<td>d<tr><th>e</table>",
        [(True, ["a"]), (True, ["b"]), (False, ["c", "d"]), (False, ["e"])],
    ),
    "thead decides": (
        "<table><tr><th>a<thead><tr><td>b</thead><tr><th>c</table>",
        [(False, ["a"]), (True, ["b"]), (False, ["c"])],
    ),
    "spans": (
        "<table><tr><td ROWSPAN = '2' colspan=2>a<td>b<td rowspan=3>c<tr><td>d<tr><td>e</table>",
        make_body_rows(
            ["a", "a", "b", "c"], ["a", "a", "d", "c"], ["e", None, None, "c"]
        ),
    ),
    "spans stay in their section": (
        "<table><tr><td rowspan=0>a<td rowspan=9>b<tr><td>c<tfoot><tr><td>d</table>",
        make_body_rows(["a", "b"], ["a", "b", "c"], ["d"]),
    ),
    "empty row uses up a span": (
        "<table><tr><td rowspan=2>a<tr><tr><td>b",
        make_body_rows(["a"], ["b"]),
    ),
    "unreadable spans": (
        "<table><td colspan=x>a<td colspan=0>b<td data-colspan=4>c<td colspan=2px>d</table>",
        make_body_rows(["a", "b", "c", "d", "d"]),
    ),
    "end tag of the other kind of cell": (
        "<table><tr><td>78</th>.05</td>x<td>a </th></th> b",
        make_body_rows(["78.05", "a b"]),
    ),
    "end tag of a section that is not open": (
        "<table><tr><td>a</thead><td>b</tfoot></caption>c",
        make_body_rows(["a", "bc"]),
    ),
    "end tag of the implied body": (
        "<table><tr><td>a</tbody><td>b",
        make_body_rows(["a"], ["b"]),
    ),
    "end tag of a body inside the head": (
        "<table><thead><td>a</tbody><td>b",
        [(True, ["a", "b"])],
    ),
    "stray end tag after a closed cell": (
        "<table><td>a</td></th>x<td>b",
        make_body_rows(["a", "b"]),
    ),
    "nested table after a stray end tag": (
        "<table><td>a</th><table><td>b</table><td>c",
        make_body_rows(["ab", "c"]),
    ),
    "templates": (
        "</template><template><template></template><table><td>no</table></template>"
        "<table><td>a<template><td>no</template>b",
        make_body_rows(["ab"]),
    ),
    "cut off in a tag": ('<table><td>a<td class="x', make_body_rows(["a", None])),
}


@pytest.fixture(scope="module")
def parsed_cases(spark) -> dict:
    return dict(
        zip(
            PARSER_CASES,
            parse_table_rows(spark, [html for html, _ in PARSER_CASES.values()]),
        )
    )


@pytest.mark.parametrize("case", PARSER_CASES)
def test_parses_markup(parsed_cases, case):
    assert parsed_cases[case] == PARSER_CASES[case][1]


UNMATCHED_TAGS = ("td", "TH", "tr", "thead", "tbody", "tfoot", "caption", "template")


def generate_random_page(rng: random.Random) -> str:
    def randomize_end_tag(end_tag: str) -> str:
        return rng.choice([end_tag, end_tag.upper(), ""])

    def generate_cell(depth: int) -> str:
        tag = rng.choice(["td", "th", "th"])
        attributes = "".join(
            f' {name}="{rng.randint(0, 3)}"'
            for name in rng.sample(["colspan", "rowspan", "id", "a", "b", "c"], 2)
        )
        fragments = [
            "x",
            " 7 ",
            "&nbsp;",
            "<br/>",
            "<i>y</i>",
            "<!-- <td> -->",
            "&lt;tr&gt;",
            "\n",
        ]
        nested = generate_table(depth + 1) if depth < 2 and rng.random() < 0.05 else ""
        unmatched_tag = (
            f"</{rng.choice(UNMATCHED_TAGS)}> z"
            if depth == 0 and rng.random() < 0.1
            else ""
        )
        return f"<{tag}{attributes}>{''.join(rng.choices(fragments, k=3))}{nested}{unmatched_tag}{randomize_end_tag(f'</{tag}>')}"

    def generate_table(depth: int) -> str:
        html = ""
        for section in rng.sample(["thead", "tbody", "tfoot"], rng.randint(1, 3)):
            rows = "".join(
                f"<tr>{''.join(generate_cell(depth) for _ in range(rng.randint(0, 4)))}{randomize_end_tag('</tr>')}"
                for _ in range(rng.randint(0, 4))
            )
            html += rng.choice(
                [rows, f"<{section}>{rows}{randomize_end_tag(f'</{section}>')}"]
            )
        return f"<table>{html}</table>"

    return generate_table(0) + generate_table(0)


def test_random_pages_match_reference_parser(spark):
    rng = random.Random(7)
    pages = [generate_random_page(rng) for _ in range(1500)]
    for page, table in zip(pages, parse_table_rows(spark, pages)):
        assert table == brute_force.first_table(page), page


def test_parses_large_page_without_truncation(spark):
    padding = "x" * 500_000
    rows = "".join(f"<tr><td>{n}<td>&amp;" for n in range(20_000))
    page = f"<script>{padding}</script><!--{padding}--><table title='{padding}'>{rows}</table>"
    assert parse_table_rows(spark, [page]) == [
        make_body_rows(*([str(n), "&"] for n in range(20_000)))
    ]


def test_colspan_only_table_parses_in_linear_time(spark):
    page = "<table><tr><td colspan=2 rowspan=1>top" + "<tr><td>a<td>b" * 40_000
    start_time = time.perf_counter()
    assert parse_table_rows(spark, [page]) == [
        make_body_rows(["top", "top"], *[["a", "b"]] * 40_000)
    ]
    # Accumulating this many rows into a single grid would take minutes.
    assert time.perf_counter() - start_time < 45


def test_parses_tag_with_many_attributes(spark):
    assert parse_table_rows(
        spark, [f"<table><td {'word a=1 ' * 50_000} colspan=2>x"]
    ) == [make_body_rows(["x", "x"])]


def test_extracted_rows_match_reference_parser(spark, sample_root):
    input_dir = sample_root / "sf0.01"
    expected = [
        {
            "capture_id": page["capture_id"],
            "table_row": n,
            "is_header": is_header,
            "cells": cells,
        }
        for page in read_table(input_dir, "page_captures")
        for n, (is_header, cells) in enumerate(
            brute_force.first_table(page["html"]) or []
        )
    ]
    assert_same_rows(extract_page_tables(spark, str(input_dir)), expected)

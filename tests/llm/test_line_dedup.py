from collections import Counter

import pytest

from tenorline.llm import line_dedup, queries
from tenorline.llm.line_dedup import drop_boilerplate_lines, extract_host
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    with_clashing_columns,
)


def brute_force_line_dedup(pages: list, max_ratio: float, min_pages: int) -> Counter:
    def get_stripped_lines(page) -> list[str]:
        return [line.strip(" \t\r") for line in (page.text or "").split("\n")]

    pages_per_source = Counter(page.source for page in pages)
    pages_per_line = Counter(
        (page.source, line)
        for page in pages
        for line in set(get_stripped_lines(page))
        if line
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if n >= min_pages and n / pages_per_source[key[0]] > max_ratio
    }
    result = Counter()
    for page in pages:
        lines = (page.text or "").split("\n")
        retained_lines = [
            line
            for line, stripped in zip(lines, get_stripped_lines(page))
            if (page.source, stripped) not in boilerplate
        ]
        result[
            page.doc_id,
            page.text and "\n".join(retained_lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


def collect_results(cleaned_df) -> Counter:
    return Counter(
        map(tuple, cleaned_df.select("doc_id", "text", "n_dropped_lines").collect())
    )


def test_detects_boilerplate_per_host(spark):
    small_host_rows = [
        (1, "menu\na\nhalf"),
        (2, " menu\r\n\nb\nhalf"),
        (3, "menu\nmenu"),
        (4, "own\nown\nown"),
    ]
    large_host_rows = [
        (5, "menu"),
        (6, "menu"),
        (7, "menu"),
        (8, "x"),
        (9, "y"),
        (10, "z"),
        (11, None),
    ]
    docs_df = documents(
        spark,
        [(*row, "en", None) for row in small_host_rows]
        + [(*row, "en", "large") for row in large_host_rows],
    )
    expected = [
        (1, "a\nhalf", 1),
        (2, "\nb\nhalf", 1),
        (3, "", 2),
        (4, "own\nown\nown", 0),
    ]
    cleaned_df = drop_boilerplate_lines(docs_df, max_ratio=0.5, min_pages=2)
    assert collect_results(cleaned_df) == Counter(
        expected + [(*row, 0) for row in large_host_rows]
    )


@pytest.mark.parametrize(
    "most", [line_dedup.MAX_BROADCAST_LINES, 0], ids=["broadcast", "salted"]
)
def test_handles_edge_case_rows_and_host_skew(
    spark, as_on_a_cluster, monkeypatch, most
):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_LINES", most)
    long_text = "\n".join(map(str, range(40_000)))
    rows = [(n, f"head\nbody {n}\nfoot {n % 40}", "en", "hot") for n in range(900)]
    rows += [
        *((None, text, None, None) for text in EDGE_CASE_TEXTS * 3),
        *[(7, long_text, "en", "long")] * 3,
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "boilerplate", "n_dropped_lines"
    )
    cleaned_df = drop_boilerplate_lines(docs_df, max_ratio=0.025, min_pages=3)
    assert cleaned_df.columns == docs_df.columns
    assert collect_results(cleaned_df) == brute_force_line_dedup(
        docs_df.collect(), 0.025, 3
    )


def test_handles_empty_input(spark):
    assert drop_boilerplate_lines(documents(spark, [])).count() == 0


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "HTTPS://WWW.Site.example:8080/a?b": "site.example",
        "http://user@blog.site.example#top": "blog.site.example",
        "//site.example/a b@c": "site.example",
        "no address": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_hosts], "url string")
    assert dict(urls_df.select("url", extract_host("url")).collect()) == expected_hosts


def test_sample_matches_brute_force(spark, sample_dir):
    cleaned_df = queries.documents_without_boilerplate(spark, sample_dir)
    assert collect_results(cleaned_df) == brute_force_line_dedup(
        queries.read_table(spark, sample_dir, "documents").collect(), 0.02, 5
    )
    assert (
        cleaned_df.filter("n_dropped_lines > 0").count()
        > 0
        == cleaned_df.filter("n_chars != length(text)").count()
    )
    assert not uses_python_udf(cleaned_df)

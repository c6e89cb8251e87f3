"""Remove boilerplate lines, which appear on a large fraction of a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorline.functions import ColumnOrName
from tenorline.llm.expressions import count_at_most, let
from tenorline.llm.joins import salted_join
from tenorline.session import materialize

MAX_BROADCAST_LINES = 1_000_000


def extract_host(url: ColumnOrName) -> Column:
    """Extract the lowercase host from a URL, without user info, port or ``www.``; null if there is no host."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]+)"
    )
    return F.nullif(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))


def drop_boilerplate_lines(
    pages: DataFrame,
    host: ColumnOrName = "source",
    max_ratio: float = 0.02,
    min_pages: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop lines that appear on more than ``max_ratio`` of a host's pages and on at least ``min_pages`` of them.

    All rows and columns are preserved, with ``text`` rewritten and ``n_dropped_lines`` added or replaced.
    Lines are split on ``\\n`` and trimmed for comparison. Blank lines are always kept, null text stays
    null, and a page containing only boilerplate becomes empty. Every row counts as a page, including
    duplicates, but a line is counted once per page. Rows with a null host are grouped as one site.

    A host has at most ``mean lines per page / max_ratio`` boilerplate lines, regardless of page count.
    They are joined to its pages as one sorted array of hashes. Up to ``MAX_BROADCAST_LINES`` in total are
    broadcast to avoid shuffling text; above that, pages are shuffled, with large hosts salted by ``id_column``.
    """
    site_pages_df = pages.select(
        F.xxhash64(host).alias("site"), F.struct("*").alias("page")
    )
    page_text = F.col("page")[text]
    boilerplate_df = materialize(
        _find_boilerplate_lines(
            site_pages_df.select("site", page_text.alias("text")), max_ratio, min_pages
        )
    )
    boilerplate_hashes = F.col("boilerplate")

    def should_keep(line: Column) -> Column:
        is_boilerplate = let(
            _line_hash(line),
            lambda key: F.get(
                boilerplate_hashes, count_at_most(boilerplate_hashes, key) - 1
            )
            == key,
        )
        return ~F.coalesce(is_boilerplate, F.lit(False))

    def clean_page(lines: Column) -> Column:
        return let(
            F.filter(lines, should_keep),
            lambda kept_lines: F.col("page")
            .withField(f"`{text}`", F.array_join(kept_lines, "\n"))
            .withField(
                "n_dropped_lines",
                F.coalesce(F.array_size(lines) - F.array_size(kept_lines), F.lit(0)),
            ),
        )

    if (
        boilerplate_df.select(F.explode(boilerplate_hashes)).count()
        <= MAX_BROADCAST_LINES
    ):
        joined_df = site_pages_df.join(F.broadcast(boilerplate_df), "site", "left")
    else:
        joined_df = salted_join(
            site_pages_df, boilerplate_df, ["site"], F.col("page")[id_column], "left"
        )
    return joined_df.select(
        F.inline(F.array(let(F.split(page_text, "\n"), clean_page)))
    )


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    line_hashes = F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))
    lines_df = pages.select("site", F.explode_outer(line_hashes).alias("line")).filter(
        "line IS NOT NULL"
    )
    repeated_df = (
        lines_df.groupBy("site", "line").count().filter(F.col("count") >= min_pages)
    )
    page_counts_df = pages.groupBy("site").agg(F.count("*").alias("n_pages"))
    frequent_df = salted_join(repeated_df, page_counts_df, ["site"], "line").filter(
        F.col("count") / F.col("n_pages") > max_ratio
    )
    return frequent_df.groupBy("site").agg(
        F.sort_array(F.collect_list("line")).alias("boilerplate")
    )


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))

"""Text quality metrics, computed per row to avoid a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorline.llm.expressions import let, null_to_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)

# DuckDB reference query for the base metrics of ``documents``, used for cross-checking.
BASE_METRICS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER five AS phrase FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (
        SELECT doc_id, unnest(range(place, place + 5)) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    )
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '{WORD_PATTERN}')
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '{SYMBOL_PATTERN}')) AS n_symbols,
    coalesce(lines.n, 0) AS n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
"""


def compute_text_metrics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace the ``METRIC_COLUMNS`` and ``base_failed``. Null text is treated as empty and fails.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a five-word window that occurs
    more than once. A text fails the base rule if it has fewer than ten words or over 20% are in such windows.
    """
    text = null_to_empty(text_column)

    def build_metrics(words: Column, lines: Column) -> Column:
        values = (
            F.array_size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.array_size(lines) - F.array_size(F.array_distinct(lines)),
            _count_repeated_words(words),
            F.array_size(lines),
            F.regexp_count(text, F.lit(r"\p{Lu}")),
            F.regexp_count(text, F.lit("[0-9]")),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values, strict=True)
            )
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(" \t\v\f\r")) != ""
    )
    metrics = let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )
    # A generator expression stops the optimizer from duplicating the computation at each downstream use of a metric.
    with_metrics = docs.drop(*METRIC_COLUMNS).select("*", F.inline(F.array(metrics)))
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return with_metrics.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def _count_repeated_words(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.array_size(words) - (WINDOW_WORDS - 1))

    def count_from_hashes(hashes: Column) -> Column:
        has_repeats = F.array_size(F.array_distinct(hashes)) < F.array_size(hashes)
        by_hash = F.sort_array(
            F.transform(
                hashes, lambda key, i: F.struct(key.alias("key"), i.alias("at"))
            )
        )
        return F.when(
            has_repeats,
            let(let(by_hash, _repeated_window_positions), _count_covered_words),
        ).otherwise(0)

    window_hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, WINDOW_WORDS))
    )
    return F.when(
        F.array_size(words) > WINDOW_WORDS, let(window_hashes, count_from_hashes)
    ).otherwise(0)


def _repeated_window_positions(by_hash: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return window["key"].isin(
            F.get(by_hash, i - 1)["key"], F.get(by_hash, i + 1)["key"]
        )

    return F.sort_array(F.filter(by_hash, is_duplicate)["at"])


def _count_covered_words(places: Column) -> Column:
    """Count the words covered by windows at the sorted start positions ``places``, counting overlaps once."""
    increments = F.transform(
        places,
        lambda start, i: F.least(start - F.get(places, i - 1), F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(increments, F.lit(0), lambda total, n: total + n)

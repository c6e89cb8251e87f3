"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally for intermediate results.
INTERNAL_COLUMN_NAMES = (
    "id",
    "key",
    "row",
    "node",
    "root",
    "page",
    "site",
    "block",
    "count",
    "number",
    "_salt",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "  Two  blanks,\ttabs\r\nand\vother\fwhite space  here. \n\n",
    "It's 12,345.6 o'clock: don't!? (really...) <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "ÉCOLE e\u0301cole J\u030c ΟΔΟΣ İstanbul straße \ufb01n 日本語。\u00a0🙂 \u0301 \x00 ▁mark \ufffd",
    "a" * 3000,
    "again " * 4000,
]


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "wu", "an", "er")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "site")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(n_partitions)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)
        )
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))


def smallest_reachable(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels

import math
import random
import re
from collections import Counter
from fractions import Fraction

import duckdb
import pytest
from pyspark.sql import functions as F

from tenorline.llm import quality_rules, queries
from tenorline.llm.quality_rules import apply_cutoffs, binomial_cdf, calibrate
from tenorline.llm.text_measures import BASE_METRICS_SQL, compute_text_metrics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    uses_python_udf,
    with_clashing_columns,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int"


def reference_base_metrics(text: str) -> tuple:
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def text_with_symbols(seed: int, percent: int) -> str:
    return random_text(seed, 100) + "#" * percent


def test_base_metrics_match_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e f g h i j",
        f"a b c d e {random_text(1, 40)} a b c d e",
        random_text(2, 60_000) * 2,
    ]
    texts += [
        "".join(
            rng.choices(["a ", "b ", "a\n", "\n", "\r", "é#"], k=rng.randint(0, 40))
        )
        for _ in range(400)
    ]
    docs_df = with_clashing_columns(
        documents(spark, [(None, text) for text in texts]), "n_words", "base_failed"
    )
    assert compute_text_metrics(docs_df).select(*BASE_METRIC_COLUMNS).collect() == [
        reference_base_metrics(text or "") for text in texts
    ]


@pytest.mark.parametrize(("k", "n"), [(0, 59), (1, 10), (7, 300), (950, 20_000)])
def test_binomial_cdf_matches_exact_value(spark, k, n):
    expected = Fraction(
        sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
    )
    assert spark.range(1).select(binomial_cdf(F.lit(k), F.lit(n), 0.05)).first()[
        0
    ] == pytest.approx(float(expected))


def test_selects_strictest_cutoff_within_risk_limit_per_stratum(spark, monkeypatch):
    def generate_corpus(first_id: int) -> list[tuple]:
        rng, rows = random.Random(first_id), []
        # Stratum, document count, quality label, and min/max symbols per 100 words.
        for lang, n_docs, label, low, high in [
            (None, 600, 1, 0, 4),
            (None, 900, 0, 20, 90),
            ("code", 600, 1, 0, 50),
            # So many low-quality documents overlap the high-quality range that only the risk limit bounds the cutoff.
            ("code", 3000, 0, 20, 100),
            ("rare", 30, 1, 0, 4),
            ("rare", 30, 0, 80, 100),
        ]:
            rows += [(lang, label, rng.randint(low, high)) for _ in range(n_docs)]
        return [
            (n, text_with_symbols(n, n_symbols), lang, str(label))
            for n, (lang, label, n_symbols) in enumerate(rows, first_id)
        ]

    labelled_df = documents(spark, generate_corpus(0))
    calibration = calibrate(
        compute_text_metrics(labelled_df),
        labelled_df.select("doc_id", F.col("source").alias("quality")),
    )
    certificates = {row.stratum: row for row in calibration.certificates.collect()}
    assert set(certificates) == {None, "code"}
    assert (
        certificates[None].cutoffs["symbols"] < 0.25
        and 0.47 < certificates["code"].cutoffs["symbols"] < 0.6
    )
    assert all(row.p_value <= 0.05 / 3 for row in certificates.values())

    holdout_df = compute_text_metrics(documents(spark, generate_corpus(10_000)))
    for broadcast_limit in (100, 0):
        monkeypatch.setattr(quality_rules, "MAX_BROADCAST_STRATA", broadcast_limit)
        decisions_df = apply_cutoffs(holdout_df, calibration)
        rate_rows = (
            decisions_df.groupBy("lang", "source")
            .agg(F.avg(F.col("kept").cast("int")))
            .collect()
        )
        pass_rates = {(lang, label): rate for lang, label, rate in rate_rows}
        assert min(pass_rates[lang, "1"] for lang in (None, "code", "rare")) >= 0.95
        assert (
            pass_rates[None, "0"] == 0
            and pass_rates["code", "0"] < 0.5
            and pass_rates["rare", "0"] == 1
        )


@pytest.mark.parametrize(
    "marks", [[], [(1, 1), (1, 0), (None, 1), (2, None), (3, 0), (99, 1)]]
)
def test_falls_back_to_base_rule_with_insufficient_labels(spark, marks):
    rows = [
        (1, random_text(1, 50)),
        (1, random_text(1, 50)),
        (2, None),
        (3, text_with_symbols(3, 90)),
        (None, random_text(4, 9)),
    ]
    metrics_df = compute_text_metrics(
        with_clashing_columns(documents(spark, rows), "kept", "level", "quality")
    )
    labels_df = spark.createDataFrame(marks, LABELS_SCHEMA)
    decisions_df = apply_cutoffs(metrics_df, calibrate(metrics_df, labels_df))
    assert decisions_df.columns == metrics_df.columns
    assert [row.kept for row in decisions_df.collect()] == [
        True,
        True,
        False,
        True,
        False,
    ]
    assert (
        apply_cutoffs(
            metrics_df.limit(0), calibrate(metrics_df.limit(0), labels_df)
        ).count()
        == 0
    )
    assert not uses_python_udf(decisions_df)


def test_sample_metrics_match_duckdb(spark, sample_dir):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    actual = (
        queries.quality_decisions(spark, sample_dir)
        .select("doc_id", *BASE_METRIC_COLUMNS)
        .collect()
    )
    assert sorted(actual) == sorted(conn.execute(BASE_METRICS_SQL).fetchall())


def test_cutoffs_reject_low_quality_documents_that_pass_base_rule(spark, sample_root):
    input_dir = str(sample_root / "sf0.1")
    decisions_df = queries.quality_decisions(spark, input_dir).join(
        queries.read_table(spark, input_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        decisions_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.2

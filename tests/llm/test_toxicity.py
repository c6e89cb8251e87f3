import random
import zlib

import pytest
from pyspark.sql import functions as F

from tenorline.llm import queries
from tenorline.llm.toxicity import ToxicitySpec, score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)

# Synthetic stand-ins for toxic words.
TOXIC_WORDS = ("grxbog", "zzyfpox", "qwompj")
LABELS_SCHEMA = "doc_id long, toxic int"


def example(doc_id: int) -> tuple[int, str]:
    words = random_text(doc_id, 60).split()
    if doc_id % 4 == 0:
        words.insert(doc_id % 60, random.Random(doc_id).choice(TOXIC_WORDS))
    return doc_id, " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [*map(example, range(400)), example(0), (None, "no id"), (900, None)]
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    labels += [(0, 0), (None, 1), (1, None), (900, 0), (901, 1)]
    spec = ToxicitySpec(max_train_rows=160)
    return train_toxicity(
        with_clashing_columns(docs, "label", "toxic"),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        spec,
    )


def test_classifies_unseen_texts(spark, model):
    scored = score_toxicity(
        documents(spark, list(map(example, range(1000, 1200)))), model
    ).collect()
    assert all(
        row.predicted == (row.doc_id % 4 == 0) == (row.score >= 0.5) for row in scored
    )


def test_detects_toxic_word_at_end_of_long_text(spark, model):
    text = f"{random_text(5000, 60)} " * 3000
    docs = documents(spark, [(0, text), (1, text + TOXIC_WORDS[0].upper())])
    assert dict(
        score_toxicity(docs, model).select("doc_id", "predicted").collect()
    ) == {0: 0, 1: 1}


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    docs = with_clashing_columns(
        documents(spark, [(None, text, None, None) for text in EDGE_CASE_TEXTS * 2]),
        "score",
    )
    scored = score_toxicity(docs, model)
    rows = scored.collect()
    assert scored.columns == [*docs.columns, "predicted"]
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score < 0.5 for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("marks", "predicted"),
    [([], 0), ([(1, 0)], 0), ([(1, 1)], 1), ([(2, 1), (3, 0)], 0)],
)
def test_insufficient_training_data_gives_constant_score(spark, marks, predicted):
    docs = documents(spark, [(1, "some words"), (2, ""), (3, None)])
    scored = score_toxicity(
        docs, train_toxicity(docs, spark.createDataFrame(marks, LABELS_SCHEMA))
    )
    assert [
        row.predicted
        for row in scored.select("score", "predicted").distinct().collect()
    ] == [predicted]


def test_held_out_accuracy_on_sample_data(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label, min_recall in ((1, 0.85), (0, 0.98)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.toxic == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_held_out_labels_are_excluded_from_training(spark):
    docs = documents(spark, list(map(example, range(100))))
    labels = docs.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).cast("int").alias("toxic"),
    )
    assert queries.fit_toxicity_model(docs, labels).grams == ()

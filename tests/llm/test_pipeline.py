import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    random_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CLEAN = range(400)
TOXIC = range(400, 460)
JUNK = range(460, 520)


def write_tables(spark, output_dir, docs_df, labels: list[tuple]) -> str:
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rows = [
        (n, random_text(n, 120) + "\nSign up for our letter" * (n % 4 == 0))
        for n in CLEAN
    ]
    # "grxbog" is a synthetic stand-in for a toxic word.
    rows += [(n, f"{random_text(n, 120)} grxbog") for n in TOXIC]
    rows += [(n, random_text(n, 120).replace(" ", " | ")) for n in JUNK]
    rows += [
        rows[1],
        (600, rows[2][1]),
        (601, f"{rows[3][1]} more"),
        (602, None),
        (603, ""),
    ]
    rows += [(604, random_text(604, 20_000), None, None), (None, random_text(605, 50))]
    docs_df = with_clashing_columns(
        documents(spark, rows),
        "kept",
        "score",
        "n_words",
        "n_dropped_lines",
        "doc",
        "rest",
    )
    labels = [(n, int(n not in JUNK), int(n in TOXIC)) for n in range(520)]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), docs_df, labels)


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, corpus_dir, tmp_path
):
    docs_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_ids = {row.doc_id for row in docs_df.collect()}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, [*JUNK, 602, 603], [], [600, 601]]
    ):
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        expected_ids -= set(dropped_ids)
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} == expected_ids
    rows = docs_df.collect()
    assert len(rows) == len(expected_ids)
    assert all(
        "Sign up" not in row.text and row.n_chars == len(row.text) for row in rows
    )
    assert all(set(row[5:]) == {"extra"} for row in rows)


def test_pipeline_end_to_end(spark, corpus_dir):
    chunks = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == {*CLEAN, 604, None}
    assert all(
        chunk.offset + chunk.length <= 2048 and len(chunk.token_ids) == 4 * chunk.length
        for chunk in chunks
    )


def test_handles_empty_input(spark, tmp_path):
    input_dir = write_tables(
        spark, tmp_path, spark.createDataFrame([], DOCUMENTS_SCHEMA), []
    )
    assert corpus_pipeline.run(spark, input_dir).count() == 0

"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. See each stage's operator for how it handles null or empty text,
null or duplicate ids, empty tables and extra columns; extra columns pass through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorline.llm import queries
from tenorline.llm.near_duplicates import drop_near_duplicates
from tenorline.llm.packing import pack_chunks
from tenorline.llm.quality_rules import apply_cutoffs, calibrate
from tenorline.llm.text_measures import compute_text_metrics
from tenorline.llm.toxicity import toxicity_score
from tenorline.session import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and keep documents scoring below 0.5.

    Nothing is dropped if there are no toxic training examples.
    """
    model = queries.fit_toxicity_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return docs.filter(toxicity_score(F.col("text"), model) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rule and per-language cutoffs. Null or empty text is dropped."""
    labels_df = queries.read_table(spark, sf_dir, "labels")
    calibration = calibrate(
        compute_text_metrics(
            docs.join(labels_df.select("doc_id").distinct(), "doc_id")
        ),
        labels_df,
    )
    flagged_df = apply_cutoffs(
        compute_text_metrics(docs.select("text", "lang", F.struct("*").alias("doc"))),
        calibration,
    )
    return flagged_df.filter("kept").select("doc.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. Documents are kept even if empty."""
    passthrough_struct = F.struct("*").withField("text", F.lit("")).alias("rest")
    cleaned_df = queries.remove_boilerplate(
        docs.select("doc_id", "source", "text", passthrough_struct)
    )
    doc_struct = (
        F.col("rest")
        .withField("text", F.col("text"))
        .withField("n_chars", F.col("n_chars"))
    )
    return cleaned_df.select(doc_struct.alias("doc")).select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2,048-token sequence."""
    packed_df = pack_chunks(
        queries.build_document_chunks(docs), queries.SEQUENCE_LENGTH
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_boilerplate),
    ("minhash_near_dedup", drop_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, writing intermediate results as Parquet to the shared scratch directory."""
    *filter_stages, (_, pack_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    with Scratch() as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        # Packing materializes its chunks eagerly, so the result stays valid after scratch cleanup.
        return pack_stage(spark, docs, sf_dir)

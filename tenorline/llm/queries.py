"""Corpus operators configured with their production settings, exposed as functions of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorline.llm import chat
from tenorline.llm.embedding_duplicates import cluster_embedding_duplicates
from tenorline.llm.expressions import null_to_empty
from tenorline.llm.line_dedup import drop_boilerplate_lines
from tenorline.llm.near_duplicates import cluster_near_duplicates
from tenorline.llm.packing import chunk_documents, pack_chunks
from tenorline.llm.quality_rules import apply_cutoffs, calibrate
from tenorline.llm.sentence_pieces import encode_and_verify
from tenorline.llm.text_measures import compute_text_metrics
from tenorline.llm.token_files import read_token_files, write_token_files
from tenorline.llm.tokens import resolve_tokenizer_path
from tenorline.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tenorline.llm.warc import read_warc, write_warc
from tenorline.session import materialize, new_shared_folder

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained without the labels of the 20% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster of each document."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's location, length and checksum."""
    output_path = out_dir or new_shared_folder(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_path, tokenizer_path, end_id=1
    )
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .drop("token_ids")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read back each record's size, digest and type."""
    output_path = out_dir or new_shared_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_path)
    return read_warc(spark, output_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with per-source boilerplate lines removed."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with cosine similarity of at least 0.98, keeping one per connected component."""
    return cluster_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_and_verify(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
    )
    return encoded.select(
        "doc_id", "ids", F.array_size("ids").alias("n_tokens"), "round_trip"
    )


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the base rule and its language's cutoffs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    metrics = materialize(compute_text_metrics(docs).drop("text"))
    decisions = apply_cutoffs(
        metrics, calibrate(metrics, read_table(spark, data_dir, "labels"))
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return decisions.select("doc_id", *metric_columns, "base_failed", "kept")


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's sequence id and offset."""
    chunks = build_document_chunks(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_chunks(chunks.drop("token_ids"), SEQUENCE_LENGTH)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, parse them back and apply the loss mask, then return digests of the results."""
    formatted = chat.assemble_conversations(chat.format_turns(conversations))
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    parsed = formatted.withColumns(
        {
            "turns": chat.parse_conversation(F.col("text")),
            "learned": chat.unescape(F.array_join(loss_segments["text"], "")),
        }
    )
    turn_texts = F.transform(
        "turns",
        lambda turn: F.concat(
            null_to_empty(turn["role"]), F.lit("\n"), turn["text"], F.lit("\n")
        ),
    )
    return parsed.select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_texts, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid",
        "first_out_of_order",
    )


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return train_toxicity(docs, labels.filter(~_is_held_out()))


def remove_boilerplate(docs: DataFrame) -> DataFrame:
    cleaned = drop_boilerplate_lines(docs, host="source")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def build_document_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    chunks = chunk_documents(
        docs,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        SEQUENCE_LENGTH,
        end_id=0,
    )
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0

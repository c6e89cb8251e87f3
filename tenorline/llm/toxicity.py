"""Toxicity scores from a linear model over character n-grams scaled by naive Bayes log-count ratios.

Based on S. Wang and C. Manning, "Baselines and bigrams" (2012), with a logistic loss so that scores are
probabilities. Counting, fitting and scoring all run on the executors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorline.llm.batches import limit_batch_bytes
from tenorline.llm.expressions import null_to_empty
from tenorline.session import Scratch

HASH_BITS = 22

# 32-bit Fibonacci hashing multiplier.
_FIBONACCI_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class ToxicitySpec:
    """Training hyperparameters. ``max_train_rows`` caps the sample size, with at most half from each class."""

    gram_sizes: tuple[int, ...] = (4, 5, 6)
    max_features: int = 2048
    max_train_rows: int = 20_000
    smoothing: float = 2.0
    penalty: float = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: a text's log odds are ``bias`` plus the ``weights`` of the hashed ``grams`` it contains."""

    gram_sizes: tuple[int, ...]
    grams: tuple[int, ...]
    weights: tuple[float, ...]
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    spec: ToxicitySpec = ToxicitySpec(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 (toxic) or 0 (clean) in ``labels``.

    Rows are sampled by id hash, and class weights are balanced. Other label values, null ids and labels
    without a matching document are ignored. Ids are deduplicated by taking the maximum label and text.
    If either class is missing, the model returns a constant score, below 0.5 if no example is toxic.
    """
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select(
        F.col(id_column).alias("id"), null_to_empty(text_column).alias("text")
    )
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    doc_labels = doc_labels.join(texts.select("id").distinct(), "id")
    toxic, clean = (
        doc_labels.filter(F.col("label") == value)
        .orderBy(F.xxhash64("id"), "id")
        .limit(spec.max_train_rows // 2)
        for value in (1, 0)
    )
    sampled_texts = texts.join(F.broadcast(toxic.union(clean)), "id")
    with Scratch() as scratch:
        sample = scratch.table(
            sampled_texts.groupBy("id", "label")
            .agg(F.max("text").alias("text"))
            .drop("id")
        )
        n_toxic, n_clean = sample.agg(
            F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
        ).first()
        ratios = (
            _log_count_ratios(scratch.table(_count_ngrams(sample, spec)), spec)
            if n_toxic and n_clean
            else {}
        )
        if not ratios:
            return ToxicityModel(
                spec.gram_sizes, (), (), float(np.log((n_toxic + 0.5) / (n_clean + 1)))
            )
        examples = sample.select(
            "label",
            (
                (n_toxic + n_clean)
                / 2
                / F.when(F.col("label") == 1, n_toxic).otherwise(n_clean)
            ).alias("weight"),
            array_to_vector(
                _ngram_features(F.col("text"), ratios, spec.gram_sizes)
            ).alias("features"),
        )
        reg_param = spec.penalty / (n_toxic + n_clean)
        lr_model = LogisticRegression(
            regParam=reg_param, standardization=False, weightCol="weight", maxIter=60
        ).fit(examples)
    weights = lr_model.coefficients.toArray() * list(ratios.values())
    return ToxicityModel(
        spec.gram_sizes, tuple(ratios), tuple(weights.tolist()), lr_model.intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``). Null text is treated as empty."""
    limit_batch_bytes(docs.sparkSession)
    scored = docs.withColumn("score", toxicity_score(F.col(text_column), model))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that the text as a whole is toxic."""

    @F.arrow_udf("double")
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        match_ngrams = _make_ngram_matcher(model.grams, model.gram_sizes)
        weights = np.array(model.weights)
        for texts in batches:
            log_odds = model.bias + np.array(
                [weights[match_ngrams(doc.as_py())].sum() for doc in texts]
            )
            yield pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    return predict_toxicity(null_to_empty(text))


def hash_ngrams(text: str, sizes: tuple[int, ...]) -> np.ndarray:
    """Hash every character n-gram of the lowercased text, normalized to a single space around each word."""
    normalized = f" {' '.join(text.lower().split())} "
    code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    ngram_hashes = []
    for size in range(1, max(sizes) + 1):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[size - 1 :]
        ) * _FIBONACCI_HASH_MULTIPLIER
        if size in sizes:
            ngram_hashes.append(hashes >> 32 - HASH_BITS)
    return np.concatenate(ngram_hashes)


def _make_ngram_matcher(
    ngrams: tuple[int, ...], sizes: tuple[int, ...]
) -> Callable[[str], np.ndarray]:
    """Return a function that maps a text to a boolean mask of the ``ngrams`` it contains."""
    feature_indices = np.full(
        1 << HASH_BITS, len(ngrams), np.min_scalar_type(len(ngrams))
    )
    feature_indices[list(ngrams)] = np.arange(len(ngrams))

    def match_ngrams(text: str) -> np.ndarray:
        is_present = np.zeros(len(ngrams) + 1, bool)
        is_present[feature_indices.take(hash_ngrams(text, sizes))] = True
        return is_present[:-1]

    return match_ngrams


def _count_ngrams(sample: DataFrame, spec: ToxicitySpec) -> DataFrame:
    """Compute each n-gram's document frequency in the ``clean`` and ``toxic`` classes."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << HASH_BITS), np.int32)
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                # NumPy increments a repeated index only once, so this counts documents rather than occurrences.
                counts[label, hash_ngrams(text.as_py(), spec.gram_sizes)] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"gram": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    partial_counts = sample.mapInArrow(
        count_partition, "gram long, clean int, toxic int"
    )
    return partial_counts.groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _log_count_ratios(counts: DataFrame, spec: ToxicitySpec) -> dict[int, float]:
    """Return naive Bayes log-count ratios for the most discriminative n-grams, ranked by a likelihood-ratio test."""
    totals = [
        1 + (total or 0) for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    ]
    log_rates, log_likelihood_ratio = [], F.lit(0.0)
    for count, total in zip((F.col("toxic"), F.col("clean")), totals):
        class_share = total / sum(totals)
        log_rates.append(F.log(count / class_share + spec.smoothing))
        log_likelihood_ratio += F.coalesce(
            count * F.log(count / class_share / (F.col("toxic") + F.col("clean"))),
            F.lit(0.0),
        )
    top_ngrams = counts.orderBy(log_likelihood_ratio.desc(), "gram").limit(
        spec.max_features
    )
    return dict(top_ngrams.select("gram", log_rates[0] - log_rates[1]).collect())


def _ngram_features(
    text: Column, ratios: dict[int, float], sizes: tuple[int, ...]
) -> Column:
    @F.arrow_udf("array<float>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        match_ngrams = _make_ngram_matcher(tuple(ratios), sizes)
        scale = np.float32(list(ratios.values()))
        for texts in (
            batch.slice(start, 512)
            for batch in batches
            for start in range(0, len(batch), 512)
        ):
            features = np.stack([match_ngrams(doc.as_py()) for doc in texts]) * scale
            yield pa.FixedSizeListArray.from_arrays(features.ravel(), len(scale)).cast(
                pa.list_(pa.float32())
            )

    return featurize(text)

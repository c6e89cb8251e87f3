"""Quality filter cutoffs with a statistical guarantee on the false rejection rate.

Based on A. Angelopoulos et al., "Learn then test" (2021). In each stratum, a third of the labelled
documents is used to propose a cutoff for each rule. Relaxing all cutoffs together in equal steps gives a
sequence of levels. The other two thirds are the holdout set: an exact binomial test certifies the levels
whose false rejection rate is within the limit, and the strictest of them is used. Levels are nested, so
fixed-sequence testing applies and the Bonferroni correction is needed only across strata.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorline.llm.expressions import let
from tenorline.llm.joins import salted_join
from tenorline.session import Scratch, materialize

# Maps each rule to its (numerator, denominator) columns. A text is rejected if the ratio exceeds the cutoff.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

MAX_BROADCAST_STRATA = 100_000
_RATIO_STEPS = 200


@dataclass(frozen=True)
class RiskSpec:
    """Risk control parameters for cutoff calibration.

    With probability ``confidence``, the fraction of good documents rejected is at most
    ``max_false_rejection`` in all strata simultaneously. This holds for documents that pass the base
    rule and come from the same distribution as the labelled ones.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    n_levels: int = 20
    rules: Mapping[str, tuple[str, str]] = field(default_factory=RULES.copy)


@dataclass(frozen=True)
class Calibration:
    """Calibration result for ``n_strata`` tested strata.

    ``certificates`` has one row per stratum that passed the test: ``stratum``, ``level``, ``cutoffs``
    (one field per rule), ``n_good``, ``n_rejected`` and ``p_value``.
    """

    spec: RiskSpec
    certificates: DataFrame
    n_strata: int


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    spec: RiskSpec = RiskSpec(),
    stratum: str = "lang",
    id_column: str = "doc_id",
    label: str = "quality",
) -> Calibration:
    """Calibrate cutoffs on the rows of ``compute_text_metrics`` that are labelled 1 (good) or 0 (bad).

    Other labels, null ids and texts that fail the base rule are ignored. An id with both labels counts
    as good. A null stratum is treated as a regular stratum.
    """
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg((F.max("label") == 1).alias("good"))
    )
    eligible = metrics.filter(~F.col("base_failed")).select(
        id_column, stratum, F.xxhash64(stratum), _rule_ratios(spec)
    )
    is_held_out = F.pmod(F.xxhash64("id"), F.lit(3)) > 0
    with Scratch() as scratch:
        labelled = scratch.table(
            eligible.toDF("id", "stratum", "key", "shares")
            .distinct()
            .join(doc_labels, "id")
        )
        proposals = _propose_cutoffs(labelled.filter(~is_held_out), spec)
        holdout = salted_join(
            labelled.filter(is_held_out & F.col("good")), proposals, ["key"], "id"
        )
        rejection_counts = scratch.table(_rejections_by_level(holdout, spec))
        n_strata = rejection_counts.count() // spec.n_levels
        return Calibration(
            spec,
            materialize(_certify_cutoffs(rejection_counts, n_strata, spec)),
            n_strata,
        )


def apply_cutoffs(
    metrics: DataFrame, calibration: Calibration, stratum: str = "lang"
) -> DataFrame:
    """Add or replace ``kept``, which is true if the text passes the base rule and its stratum's certified cutoffs.

    A stratum with too few labels to certify any cutoffs falls back to the base rule alone.
    """
    rows = metrics.select(
        F.xxhash64(stratum).alias("key"),
        _rule_ratios(calibration.spec),
        F.struct("*").alias("row"),
    )
    cutoffs = calibration.certificates.select(
        F.xxhash64("stratum").alias("key"), "cutoffs"
    )
    if calibration.n_strata <= MAX_BROADCAST_STRATA:
        rows = rows.join(F.broadcast(cutoffs), "key", "left")
    else:
        rows = salted_join(rows, cutoffs, ["key"], "shares", "left")
    is_kept = ~F.col("row.base_failed") & ~F.coalesce(
        _violates_any_rule(calibration.spec), F.lit(False)
    )
    return rows.select(F.col("row").withField("kept", is_kept).alias("row")).select(
        "row.*"
    )


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Return the exact probability of at most ``k`` events in ``n`` trials, summed in log space to avoid underflow."""

    def accumulate(acc: Column, i: Column) -> Column:
        def add_term(log_term: Column) -> Column:
            log_total = F.greatest(log_term, acc["total"]) + F.log1p(
                F.exp(-F.abs(log_term - acc["total"]))
            )
            return F.struct(log_term.alias("term"), log_total.alias("total"))

        return let(acc["term"] + F.log((n - i + 1) / i * (p / (1 - p))), add_term)

    log_p_zero = n * math.log1p(-p)
    log_sums = F.aggregate(
        F.sequence(F.lit(1), k),
        F.struct(log_p_zero.alias("term"), log_p_zero.alias("total")),
        accumulate,
    )
    return F.exp(F.when(k == 0, log_p_zero).otherwise(log_sums["total"]))


def _rule_ratios(spec: RiskSpec) -> Column:
    ratios = (
        F.least(F.col(numerator) / F.greatest(denominator, F.lit(1)), F.lit(1.0))
        for numerator, denominator in spec.rules.values()
    )
    return F.struct(
        *(ratio.alias(rule) for rule, ratio in zip(spec.rules, ratios))
    ).alias("shares")


def _violates_any_rule(spec: RiskSpec) -> Column:
    return F.array_contains(
        F.array(
            *(F.col("shares")[rule] > F.col("cutoffs")[rule] for rule in spec.rules)
        ),
        True,
    )


def _propose_cutoffs(labelled: DataFrame, spec: RiskSpec) -> DataFrame:
    """Per stratum and rule, choose the cutoff that maximizes bad documents rejected minus good ones rejected.

    The cutoff is the midpoint of the gap between adjacent observed ratios. A rule with no positive gain
    gets a cutoff of 1, which no ratio exceeds.
    """
    ratios = labelled.select("key", "good", "shares.*").unpivot(
        ["key", "good"], None, "rule", "share"
    )
    desc_window = Window.partitionBy("key", "rule").orderBy(F.desc("step"))
    cutoff = (F.col("step") - 1 + F.lead("step", default=0).over(desc_window)) / (
        2 * _RATIO_STEPS
    )
    best_cutoffs = (
        F.max(F.when(F.col("rule") == rule, F.struct("gain", "cutoff")))["cutoff"]
        for rule in spec.rules
    )
    proposed = F.struct(
        *(
            F.coalesce(value, F.lit(1.0)).alias(rule)
            for rule, value in zip(spec.rules, best_cutoffs)
        )
    )
    return (
        ratios.groupBy(
            "key", "rule", F.ceil(F.col("share") * _RATIO_STEPS).alias("step")
        )
        .agg(F.sum(F.when(F.col("good"), -1).otherwise(1)).alias("gain"))
        .withColumns({"gain": F.sum("gain").over(desc_window), "cutoff": cutoff})
        .filter("gain > 0 AND step > 0")
        .groupBy("key")
        .agg(proposed.alias("proposed"))
    )


def _rejections_by_level(holdout: DataFrame, spec: RiskSpec) -> DataFrame:
    proposed = F.col("proposed")
    relaxation = F.col("level") / spec.n_levels
    cutoffs = F.struct(
        *(
            (proposed[rule] + (1 - proposed[rule]) * relaxation).alias(rule)
            for rule in spec.rules
        )
    )
    return (
        holdout.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(spec.n_levels - 1)))
        )
        .withColumn("cutoffs", cutoffs)
        .groupBy("stratum", "level", "cutoffs")
        .agg(
            F.count("*").alias("n_good"),
            F.count_if(_violates_any_rule(spec)).alias("n_rejected"),
        )
    )


def _certify_cutoffs(
    rejection_counts: DataFrame, n_strata: int, spec: RiskSpec
) -> DataFrame:
    return (
        rejection_counts.filter(
            F.col("n_rejected") < spec.max_false_rejection * F.col("n_good")
        )
        .withColumn(
            "p_value",
            binomial_cdf(
                F.col("n_rejected"), F.col("n_good"), spec.max_false_rejection
            ),
        )
        .filter(F.col("p_value") * n_strata <= 1 - spec.confidence)
        .groupBy("stratum")
        .agg(
            F.min(
                F.struct("level", "cutoffs", "n_good", "n_rejected", "p_value")
            ).alias("strictest")
        )
        .select("stratum", "strictest.*")
    )

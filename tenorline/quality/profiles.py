"""Profile the raw quotes using mergeable aggregates and sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorline.functions.dates import to_month_rank
from tenorline.functions.parsing import MISSING_VALUE_MARKER, parse_price
from tenorline.operators.faults import PARSE_ERROR_REASONS, find_field_faults
from tenorline.operators.quotes import deduplicate_lines, filter_product_lines

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_price_quantiles(
    lines: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Return approximate price percentiles per product and month.

    Each is an actual quoted price with a rank error of at most ``n / accuracy``.
    """
    quantiles = F.percentile_approx(
        "price", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        deduplicate_lines(filter_product_lines(lines), "metric_id", "prior_settle")
        .withColumn("price", parse_price("prior_settle"))
        .groupBy("metric_id", to_month_rank("snapshot_date").alias("trade_month"))
        .agg(F.count("price").alias("n_prices"), quantiles.alias("bands"))
        .filter("n_prices > 0")
        .selectExpr(
            "*", *(f"bands[{i}] AS p{pct:02d}" for i, pct in enumerate(percentiles))
        )
        .drop("bands")
    )


def profile_text_columns(lines: DataFrame) -> DataFrame:
    """Return null count, dash count, maximum length and approximate distinct count per string column.

    A single scan computes the monthly profiles, whose sketches are then merged into the ``all`` period.
    """

    def build_profile(col_name: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return F.expr(f"""
            struct(
                '{col_name}' AS col_name,
                count(*) AS n_rows,
                count(*) - count({col_name}) AS n_null,
                count_if({col_name} = '{MISSING_VALUE_MARKER}') AS n_dash,
                max(length({col_name})) AS max_length,
                hll_sketch_agg(IF({col_name} IS NULL, NULL, xxhash64({col_name})), {_SKETCH_BITS}) AS sketch)
        """)

    profiles = [
        build_profile(col_name) for col_name, dtype in lines.dtypes if dtype == "string"
    ]
    return (
        lines.groupBy(F.trunc("snapshot_date", "month").alias("month"))
        .agg(F.array(*profiles).alias("profiles"))
        .selectExpr(
            "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period", "profiles"
        )
        .selectExpr("period", "inline(profiles)")
        .groupBy("period", "col_name")
        .agg(
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("n_rows", "n_null", "n_dash")
            ),
            F.max("max_length").alias("max_length"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def find_frequent_faults(lines: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return unparseable values that account for at least ``min_share`` of the errors with their reason.

    Parse errors are rare and partial aggregation combines duplicates before the shuffle, so the
    counts are exact and no sketch is needed.
    """
    value_counts = (
        find_field_faults(lines, PARSE_ERROR_REASONS)
        .filter("raw_value IS NOT NULL")
        .groupBy("reason", "raw_value")
        .agg(F.count("*").alias("est_count"))
    )
    # Small enough to broadcast: one row for each of the four reasons.
    reason_totals = F.broadcast(
        value_counts.groupBy("reason").agg(F.sum("est_count").alias("n_faults"))
    )
    return (
        value_counts.join(reason_totals, "reason")
        .filter(F.col("est_count") >= min_share * F.col("n_faults"))
        .select("reason", "raw_value", "n_faults", "est_count")
    )

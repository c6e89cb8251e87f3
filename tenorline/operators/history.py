"""Price history: the union of published daily curves, each trimmed after its last complete row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorline.functions.numbers import nan_to_null
from tenorline.keys import FEED_DATE_KEYS
from tenorline.operators.curves import is_complete, trim_curves
from tenorline.spec import DEFAULT_SPEC, CurveSpec

HISTORY_KEYS = (*FEED_DATE_KEYS, "curve_file_id", "row_pos")
# Keys for a history that also includes curves with no published file yet.
MERGED_KEYS = (*FEED_DATE_KEYS, "origin", "row_pos")


def join_file_rows(
    files: DataFrame, curve_rows: DataFrame, spec: CurveSpec = DEFAULT_SPEC
) -> DataFrame:
    """Join curve rows to their file's metadata, converting NaN prices to null."""
    price_cols = {price: nan_to_null(price) for price in spec.price_columns}
    return curve_rows.withColumns(price_cols).join(files, "curve_file_id")


def compute_trim_points(
    curve_rows: DataFrame, spec: CurveSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the positions of the last row and the last complete row of each file."""
    return curve_rows.groupBy("curve_file_id").agg(
        F.max("row_pos").alias("last_pos"),
        F.max(F.when(is_complete(spec), F.col("row_pos"))).alias("last_complete_pos"),
    )


def _filter_by_trim_points(
    curve_rows: DataFrame, trim_points: DataFrame, condition: str
) -> DataFrame:
    """Filter rows by their file's trim points. The semi join ensures the rows are never broadcast."""
    renamed_points = trim_points.withColumnRenamed("curve_file_id", "of_file")
    return curve_rows.join(
        renamed_points,
        F.expr(f"curve_file_id = of_file AND ({condition})"),
        "left_semi",
    )


def stack_history(
    files: DataFrame,
    curve_rows: DataFrame,
    spec: CurveSpec = DEFAULT_SPEC,
    legacy_cut: bool = False,
    keys: Sequence[str] = HISTORY_KEYS,
) -> DataFrame:
    """Return the rows of each file in ``files``, up to and including its last complete row.

    ``legacy_cut`` is for comparing with older histories, which were trimmed one row earlier: a file
    with trailing incomplete rows also loses its last complete row, and a file with no complete row
    loses only its last row.

    Trim points are computed by aggregation, so a very long file is not forced into a single task.
    """
    keep_condition = "row_pos <= last_complete_pos"
    if legacy_cut:
        keep_condition = "last_complete_pos = last_pos OR row_pos < coalesce(last_complete_pos, last_pos)"
    trimmed_df = _filter_by_trim_points(
        curve_rows, compute_trim_points(curve_rows, spec), keep_condition
    )
    return join_file_rows(files, trimmed_df, spec).select(*keys, *spec.columns)


def build_trim_report(
    files: DataFrame, curve_rows: DataFrame, spec: CurveSpec = DEFAULT_SPEC
) -> DataFrame:
    """Report, for each file, how many rows are incomplete and how many are kept in the history."""
    flagged_df = curve_rows.withColumn("is_full", is_complete(spec))
    file_stats = flagged_df.groupBy("curve_file_id").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(NOT is_full) AS n_incomplete"),
        F.expr("max_by(month_rank, row_pos) FILTER (WHERE is_full) AS last_month_rank"),
    )
    gap_rows = _filter_by_trim_points(
        flagged_df.filter("NOT is_full"),
        compute_trim_points(curve_rows, spec),
        "row_pos < last_complete_pos",
    )
    return (
        files.join(file_stats, "curve_file_id", "left")
        .join(
            gap_rows.groupBy("curve_file_id").agg(F.count("*").alias("n_holes")),
            "curve_file_id",
            "left",
        )
        .fillna(0, ["n_rows", "n_incomplete", "n_holes"])
        .withColumn("n_kept", F.expr("n_rows - n_incomplete + n_holes"))
        .select(
            "curve_file_id",
            *FEED_DATE_KEYS,
            "n_rows",
            "n_incomplete",
            "n_kept",
            "n_holes",
            "last_month_rank",
        )
    )


def stack_history_with_origin(
    files: DataFrame, curve_rows: DataFrame, spec: CurveSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build the history like ``stack_history``, with each row's file name as its ``origin``."""
    return stack_history(
        files.withColumnRenamed("file_name", "origin"),
        curve_rows,
        spec,
        keys=MERGED_KEYS,
    )


def curves_to_history(curves: DataFrame, spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """Convert newly built curves to trimmed history rows, with ``origin`` set to ``new``."""
    return trim_curves(curves, spec=spec).selectExpr(
        *FEED_DATE_KEYS, "'new' AS origin", "tenor AS row_pos", *spec.columns
    )


def refresh_history(
    files: DataFrame,
    curve_rows: DataFrame,
    curves: DataFrame,
    spec: CurveSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Upsert ``curves`` into the history. Each curve replaces all files for its feed and date."""
    retained_files = files.join(
        curves.filter("tenor = 0"), list(FEED_DATE_KEYS), "left_anti"
    )
    return stack_history_with_origin(retained_files, curve_rows, spec).unionByName(
        curves_to_history(curves, spec)
    )

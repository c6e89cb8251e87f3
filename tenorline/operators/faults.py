"""Data quality checks on raw quote lines, reporting one row per line and fault reason."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorline.functions.parsing import (
    has_value,
    parse_contract_month,
    parse_date,
    parse_price,
    parse_timestamp_date,
)
from tenorline.keys import CONTRACT_KEYS, LINE_KEYS, SNAPSHOT_KEYS
from tenorline.operators.quotes import (
    IS_CONTRACT,
    parse_contract_lines,
    filter_by_snapshot_dates,
    filter_product_lines,
    with_month_and_price,
)

PARSE_ERROR_REASONS = ("bad_month", "bad_price", "bad_stamp", "bad_date")
BLOCK_LINES = 16_384


def _field_checks() -> dict[str, tuple[str, Column]]:
    """Map each fault reason to the field to report and its failure condition.

    A missing price or timestamp is not a fault.
    """
    is_quote = F.isnotnull("metric_id")
    is_invalid_price = has_value("prior_settle") & parse_price("prior_settle").isNull()
    is_invalid_timestamp = (
        has_value("updated") & parse_timestamp_date("updated").isNull()
    )
    return {
        "no_product": ("month_label", F.expr("metric_id IS NULL AND row_pos != 0")),
        "bad_month": (
            "month_label",
            is_quote & parse_contract_month("month_label").isNull(),
        ),
        "bad_price": ("prior_settle", is_quote & is_invalid_price),
        "bad_stamp": ("updated", is_quote & is_invalid_timestamp),
        "bad_date": (
            "collected_date",
            is_quote & parse_date("collected_date").isNull(),
        ),
    }


def find_field_faults(lines: DataFrame, reasons: Iterable[str]) -> DataFrame:
    """Return the faults found by the row-level checks for ``reasons``. Only failing lines are shuffled."""
    checks = _field_checks()
    field_by_reason = {reason: checks[reason][0] for reason in reasons}
    check_structs = ", ".join(
        f"struct('{reason}' AS reason, {field} AS raw_value, {reason} AS applies)"
        for reason, field in field_by_reason.items()
    )
    return (
        lines.withColumns({reason: checks[reason][1] for reason in field_by_reason})
        .selectExpr(*LINE_KEYS, "metric_id", f"inline(array({check_structs}))")
        .filter("applies")
        .select(*LINE_KEYS, "reason", "metric_id", "raw_value")
        .distinct()
    )


def aggregate_cell_blocks(lines: DataFrame, values: Sequence[str]) -> DataFrame:
    """Return the last line's ``row_pos`` and ``values`` per snapshot, product, month and position block.

    ``left_out`` lists the block's other lines, or all of them if the month cannot be parsed. Blocks
    bound the size of that array; nearly every file fits in a single block.
    """
    block = F.expr(f"greatest(row_pos, 0) DIV {BLOCK_LINES}").alias("block")
    last_values = [F.expr(f"max_by({value}, row_pos) AS {value}") for value in values]
    return (
        with_month_and_price(filter_product_lines(lines))
        .groupBy(*SNAPSHOT_KEYS, *CONTRACT_KEYS, block)
        .agg(
            F.max("row_pos").alias("row_pos"),
            *last_values,
            F.collect_set(F.struct("row_pos", "month_label")).alias("lines"),
        )
        .withColumn(
            "left_out",
            F.expr(
                "filter(lines, line -> month_rank IS NULL OR line.row_pos < row_pos)"
            ),
        )
        .drop("block", "lines")
    )


def lines_left_out(
    blocks: DataFrame, contract_lines: DataFrame | None = None
) -> DataFrame:
    """Return the product lines excluded from curves because of an unparseable or duplicate month.

    The last line of a block may be superseded by a later block. This is checked only for dates with
    lines beyond the first block, which are looked up in ``contract_lines`` if given, or else in ``blocks``.
    """
    cell_keys = [*SNAPSHOT_KEYS, *CONTRACT_KEYS]
    overflow_df = (blocks if contract_lines is None else contract_lines).filter(
        f"row_pos >= {BLOCK_LINES} AND {IS_CONTRACT}"
    )
    last_positions = overflow_df.groupBy(*cell_keys).agg(
        F.max("row_pos").alias("last_pos")
    )
    superseded_df = (
        filter_by_snapshot_dates(blocks, overflow_df)
        .join(last_positions, cell_keys)
        .filter("row_pos < last_pos")
    )
    excluded_df = blocks.selectExpr(*cell_keys, "inline(left_out)").union(
        superseded_df.select(*cell_keys, "row_pos", "month_label")
    )
    reason_expr = "IF(month_rank IS NULL, 'bad_month', 'repeated_cell') AS reason"
    return excluded_df.selectExpr(
        *LINE_KEYS, reason_expr, "metric_id", "month_label AS raw_value"
    )


def find_duplicate_cells(lines: DataFrame) -> DataFrame:
    """Return the lines superseded by a later line with the same snapshot, product and month."""
    return lines_left_out(
        aggregate_cell_blocks(lines, ["month_label"]).filter(IS_CONTRACT),
        parse_contract_lines(lines),
    )


def find_all_faults(lines: DataFrame) -> DataFrame:
    """Return all faults that would block or corrupt a curve: field faults and duplicate cells."""
    return find_field_faults(lines, ["no_product", *PARSE_ERROR_REASONS]).unionByName(
        find_duplicate_cells(lines)
    )

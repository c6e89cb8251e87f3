"""Forward curves: one row per contract month and one price column per product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorline.functions.names import display_name, lookup_key
from tenorline.functions.parsing import parse_date, parse_timestamp_date
from tenorline.keys import FEED_DATE_KEYS, SNAPSHOT_KEYS
from tenorline.operators.quotes import (
    IS_CONTRACT,
    parse_contract_lines,
    get_last_per_contract,
    get_latest_versions,
    filter_by_snapshots,
    split_update_timestamp,
)
from tenorline.session import materialize
from tenorline.spec import DEFAULT_SPEC, CurveSpec, Product

CELL_FIELDS = ("month_label", "price", "collected_date", "updated")


def build_curves(
    lines: DataFrame,
    keys: Sequence[str] = SNAPSHOT_KEYS,
    spec: CurveSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Pivot the lines of each snapshot, identified by ``keys``, into a curve.

    All spellings of a contract month map to one row, and ``tenor`` is the zero-based row index. A
    product missing from a snapshot yields a null column, so one bad day cannot fail the others.
    """
    return pivot_cells(
        get_last_per_contract(parse_contract_lines(lines), keys, CELL_FIELDS),
        keys,
        spec,
    )


def build_curves_for_snapshots(
    lines: DataFrame, snapshots: DataFrame, spec: CurveSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build curves for only the given feeds, dates and versions.

    ``snapshots`` is materialized first so that its size is known. With only a size estimate, Spark may
    push the join below the aggregation and then not broadcast it, which shuffles the raw lines and runs
    all steps in a single task.
    """
    snapshots = materialize(snapshots.select("version_no", *FEED_DATE_KEYS))
    cells = get_last_per_contract(
        parse_contract_lines(lines), SNAPSHOT_KEYS, CELL_FIELDS
    )
    return pivot_cells(filter_by_snapshots(cells, snapshots), SNAPSHOT_KEYS, spec)


def build_curves_from_blocks(
    blocks: DataFrame, spec: CurveSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build curves from the output of ``aggregate_cell_blocks``.

    The few cells that span multiple blocks are deduplicated after the shuffle.
    """
    partitioned_df = blocks.filter(IS_CONTRACT).repartition(*SNAPSHOT_KEYS)
    return _pivot_to_curves(
        get_last_per_contract(partitioned_df, SNAPSHOT_KEYS, CELL_FIELDS),
        SNAPSHOT_KEYS,
        spec,
    )


def pivot_cells(
    cells: DataFrame,
    keys: Sequence[str] = SNAPSHOT_KEYS,
    spec: CurveSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build curves from deduplicated cells: one row of ``CELL_FIELDS`` per snapshot, product and month."""
    # A snapshot has at most products x months rows here. The pivot, tenor and trim reuse this shuffle.
    return _pivot_to_curves(cells.repartition(*keys), keys, spec)


def _pivot_to_curves(
    cells: DataFrame, keys: Sequence[str], spec: CurveSpec
) -> DataFrame:
    pivoted_df = _pivot_products(cells, keys, spec)
    tenor = F.row_number().over(Window.partitionBy(*keys).orderBy("month_rank")) - 1
    derived_cols = {
        "lookup_key": lookup_key("collected_date", F.col("tenor")),
        **{
            conversion.column: F.col(conversion.source) / conversion.divisor
            for conversion in spec.conversions
        },
    }
    curves = split_update_timestamp(pivoted_df.withColumn("tenor", tenor))
    return curves.withColumns(derived_cols).select(*keys, "tenor", *spec.columns)


def _pivot_products(
    cells: DataFrame, keys: Sequence[str], spec: CurveSpec
) -> DataFrame:
    """Pivot product prices into columns, with one row per snapshot and month.

    A month's collected date and update timestamp each come from the first product, by ``metric_id``,
    that has a valid value, whether or not that product has a price.
    """
    derived_cols = {
        "display_name": display_name("metric_id", spec),
        "collected_date": parse_date("collected_date"),
        "updated_date": parse_timestamp_date("updated"),
    }
    return (
        cells.withColumns(derived_cols)
        .groupBy(*keys, "month_rank")
        .agg(
            F.expr("min(month_label) AS month_label"),
            *(
                _product_price(product, spec).alias(product.column)
                for product in spec.products
            ),
            _first_non_null_by_product("collected_date", having="collected_date"),
            _first_non_null_by_product("updated", having="updated_date"),
        )
    )


def _product_price(product: Product, spec: CurveSpec) -> Column:
    if spec.matches_display_names:
        return F.min_by(
            "price",
            F.when(F.col("display_name") == product.display_name, F.col("metric_id")),
        )
    return F.max(F.when(F.col("metric_id") == product.metric_id, F.col("price")))


def _first_non_null_by_product(value_col: str, having: str) -> Column:
    return F.expr(
        f"min_by({value_col}, metric_id) FILTER (WHERE {having} IS NOT NULL) AS {value_col}"
    )


def build_all_version_curves(
    lines: DataFrame, spec: CurveSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build a curve for every snapshot, with ``is_latest`` flagging the latest version per feed and date."""
    latest_versions = get_latest_versions(lines).withColumnRenamed(
        "version_no", "latest_version"
    )
    return (
        build_curves(lines, SNAPSHOT_KEYS, spec)
        .join(latest_versions, list(FEED_DATE_KEYS))
        .selectExpr(
            *SNAPSHOT_KEYS,
            "version_no = latest_version AS is_latest",
            "tenor",
            *spec.columns,
        )
    )


def is_complete(spec: CurveSpec = DEFAULT_SPEC) -> Column:
    """Return a predicate that is true when none of a curve row's required prices is null or NaN."""
    conditions = [
        f"{price} IS NOT NULL AND NOT isnan({price})" for price in spec.required_prices
    ]
    return F.expr(" AND ".join(conditions) or "true")


def trim_curves(
    curves: DataFrame,
    keys: Sequence[str] = SNAPSHOT_KEYS,
    spec: CurveSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Drop the rows after each curve's last complete tenor. Earlier incomplete rows are kept."""
    last_complete_tenor = F.max(F.when(is_complete(spec), F.col("tenor"))).over(
        Window.partitionBy(*keys)
    )
    return (
        curves.withColumn("_last", last_complete_tenor)
        .filter("tenor <= _last")
        .drop("_last")
    )

"""Context metadata published with curves: the source, the dates and the feed's product catalog."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorline.functions.names import iso_date
from tenorline.keys import FEED_DATE_KEYS
from tenorline.operators.ordering import with_row_index
from tenorline.spec import DEFAULT_SPEC, CurveSpec


def get_report_dates(curves: DataFrame) -> DataFrame:
    """Return the report date of each daily curve, which is the collected date of its first row."""
    return curves.filter("tenor = 0").select(*FEED_DATE_KEYS, "collected_date")


def get_date_ranges(
    history: DataFrame, keys: Sequence[str] = ("feed_id",)
) -> DataFrame:
    """Return the first and last collected date in the history per ``keys`` (by default, per feed)."""
    return history.groupBy(*keys).agg(
        F.min("collected_date").alias("first_date"),
        F.max("collected_date").alias("last_date"),
    )


def daily_context(
    curves: DataFrame, catalog: DataFrame, spec: CurveSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build the context rows for every feed and date that has a curve."""
    return _build_context(
        get_report_dates(curves),
        FEED_DATE_KEYS,
        {"Date": "collected_date"},
        catalog,
        spec,
    )


def history_context(
    history: DataFrame, catalog: DataFrame, spec: CurveSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build the context rows for every feed that has a history."""
    return build_context_from_ranges(get_date_ranges(history), catalog, spec)


def build_context_from_ranges(
    date_ranges: DataFrame, catalog: DataFrame, spec: CurveSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build the history context rows from the per-feed output of ``get_date_ranges``."""
    date_columns = {
        "First Date in File": "first_date",
        "Last Date in File": "last_date",
    }
    return _build_context(date_ranges, ["feed_id"], date_columns, catalog, spec)


def _build_context(
    reports: DataFrame,
    keys: Sequence[str],
    date_columns: Mapping[str, str],
    catalog: DataFrame,
    spec: CurveSpec,
) -> DataFrame:
    """Explode each report into header rows plus a placeholder row that is joined to the catalog.

    A union of header rows and catalog rows would compute ``reports`` twice.
    """
    headers = {
        "Source": F.lit(spec.source_label),
        **{k: iso_date(v) for k, v in date_columns.items()},
    }
    header_structs = [
        F.struct(F.lit(k).alias("name"), v.alias("value")) for k, v in headers.items()
    ]
    catalog_entries = with_row_index(
        catalog,
        "entry_pos",
        ["feed_id"],
        ["row_pos"],
        block=F.expr("row_pos DIV 65536"),
    ).withColumn("slot", F.lit(len(header_structs)))
    return (
        reports.select(
            *keys,
            F.posexplode(F.array(*header_structs, F.lit(None))).alias(
                "slot", "heading"
            ),
        )
        .join(catalog_entries, ["feed_id", "slot"], "left")
        .filter("heading IS NOT NULL OR entry_pos IS NOT NULL")
        .selectExpr(
            *keys,
            "slot + coalesce(entry_pos, 0) AS pos",
            "coalesce(heading.name, metric_id) AS entry_name",
            "coalesce(heading.value, href) AS href",
        )
    )

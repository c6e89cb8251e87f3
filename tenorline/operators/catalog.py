"""Transformations for per-feed product catalogs and published product names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorline.functions.names import display_name
from tenorline.keys import FEED_PRODUCT_KEYS
from tenorline.operators.ordering import with_row_index
from tenorline.operators.quotes import filter_product_lines
from tenorline.spec import DEFAULT_SPEC, CurveSpec


def resolve_catalog(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog to one row per feed and product, keeping the URL from the last line."""
    return (
        filter_product_lines(catalog)
        .groupBy(*FEED_PRODUCT_KEYS)
        .agg(
            F.max_by("href", "row_pos").alias("href"),
            F.min("row_pos").alias("first_pos"),
            F.count("*").alias("n_lines"),
            F.count_distinct("href").alias("n_hrefs"),
        )
    )


def listed_products(catalog: DataFrame) -> DataFrame:
    return filter_product_lines(catalog).select(*FEED_PRODUCT_KEYS).distinct()


def shuffle_catalog(catalog: DataFrame, seed: int = 42) -> DataFrame:
    """Assign a pseudorandom crawl order per feed. It is hash-based, so it is deterministic for a given seed."""
    sort_hash = F.xxhash64(F.lit(seed).cast("bigint"), *FEED_PRODUCT_KEYS)
    products = resolve_catalog(catalog).select(*FEED_PRODUCT_KEYS, "href")
    leading_byte = F.shiftright(sort_hash, 56)
    return with_row_index(
        products, "visit_pos", ["feed_id"], [sort_hash, "metric_id"], leading_byte
    )


def published_names(
    lines: DataFrame, template: Sequence[str], spec: CurveSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each quoted product's column name, and whether it is in the template or collides within its feed."""
    name = F.col("display_name")
    name_count = F.count("*").over(Window.partitionBy("feed_id", name))
    return (
        filter_product_lines(lines)
        .groupBy(*FEED_PRODUCT_KEYS)
        .agg(F.count_distinct("snapshot_date", "version_no").alias("n_snapshots"))
        .withColumn("display_name", display_name("metric_id", spec))
        .select(
            *FEED_PRODUCT_KEYS,
            name,
            name.isin(*template).alias("in_template"),
            (name_count > 1).alias("is_ambiguous"),
            "n_snapshots",
        )
    )

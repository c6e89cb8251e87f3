"""Validate template columns against the quoted products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorline.functions.names import display_name
from tenorline.operators.quotes import IS_CONTRACT
from tenorline.spec import CurveSpec


def unsupplied_names(
    quotes: DataFrame, template: Sequence[str], spec: CurveSpec
) -> DataFrame:
    """Return template price columns that match no quoted product's display name, such as misspelt ones."""
    price_cols = [
        product.display_name
        for product in spec.products
        if product.display_name in template
    ]
    expected = quotes.sparkSession.tvf.explode(
        F.lit(price_cols).cast("array<string>")
    ).toDF("col_name")
    quoted_products = quotes.filter(IS_CONTRACT).select("metric_id").distinct()
    return expected.subtract(quoted_products.select(display_name("metric_id", spec)))

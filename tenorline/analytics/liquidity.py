"""Trading volume by tenor. Prices for contract months that never trade are only estimates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorline.functions.dates import to_month_rank
from tenorline.functions.parsing import parse_volume
from tenorline.keys import FEED_PRODUCT_KEYS
from tenorline.operators.quotes import build_settlements


def volume_by_tenor(lines_df: DataFrame) -> DataFrame:
    """Aggregate traded lots by feed, product, calendar month and tenor."""
    curve_volume = F.sum("total_volume").over(
        Window.partitionBy(*FEED_PRODUCT_KEYS, "trade_month")
    )
    return (
        build_settlements(lines_df, {"lots": parse_volume("volume")})
        .filter("lots IS NOT NULL")
        .groupBy(
            *FEED_PRODUCT_KEYS,
            to_month_rank("snapshot_date").alias("trade_month"),
            "nearby"
        )
        .agg(
            F.expr("count(*) AS n_days"),
            F.expr("count_if(lots > 0) AS n_traded_days"),
            F.expr("sum(lots) AS total_volume"),
        )
        .withColumn("volume_share", F.try_divide("total_volume", curve_volume))
    )

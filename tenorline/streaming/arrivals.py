"""Hourly counts of incoming quote lines: total, late, duplicate and unpriced.

Detecting duplicates that arrive arbitrarily late requires tracking every line seen. The job stores
this state as bitmaps, with one bit per line.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenorline.functions.dates import start_of_hour
from tenorline.functions.parsing import parse_price
from tenorline.keys import LINE_KEYS
from tenorline.operators.line_counts import (
    LINE_BLOCK,
    count_from_bitmaps,
    build_line_bitmaps,
)
from tenorline.session import persisted
from tenorline.sinks.store import Store
from tenorline.streaming.batches import start_job

_HOUR_KEYS = ["landed_date", "hour_start"]
_FEED_HOUR_KEYS = ["feed_id", *_HOUR_KEYS]


def start_arrival_monitor(
    lines: DataFrame,
    store: Store,
    late_after_days: int = 2,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``hourly_arrivals`` table. Bitmaps are keyed by batch ID, so replays are idempotent."""
    bitmap_table = store.table("arrival_tallies")
    hourly_table = store.table("hourly_arrivals")
    predicates = {
        "n_lines": "true",
        "n_late": f"datediff(landed_date, snapshot_date) >= {int(late_after_days)}",
        "n_unpriced": "is_unpriced",
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast("bigint")
        with persisted(
            build_line_bitmaps(batch_df, _HOUR_KEYS, predicates).withColumn(
                "batch_id", batch_id_col
            )
        ) as new_bitmaps:
            bitmap_table.add_missing(
                new_bitmaps, ["batch_id", *LINE_BLOCK, *_HOUR_KEYS]
            )
            affected_hours = new_bitmaps.select(*_FEED_HOUR_KEYS).distinct()
            stored_bitmaps = bitmap_table.read_around(new_bitmaps).join(
                affected_hours, _FEED_HOUR_KEYS, "left_semi"
            )
            sum_exprs = [
                F.sum(count_col).alias(count_col)
                for count_col in ("n_delivered", *predicates)
            ]
            block_counts = count_from_bitmaps(stored_bitmaps, _HOUR_KEYS, predicates)
            hourly_table.replace(
                block_counts.groupBy(*_FEED_HOUR_KEYS).agg(*sum_exprs), affected_hours
            )

    arrivals = lines.select(
        *LINE_KEYS,
        F.to_date("landed_at").alias("landed_date"),
        start_of_hour("landed_at").alias("hour_start"),
        (F.isnotnull("metric_id") & parse_price("prior_settle").isNull()).alias(
            "is_unpriced"
        ),
    )
    return start_job(arrivals, store, "arrival_monitor", process_batch, interval)

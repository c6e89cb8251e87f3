"""Sessionize pages into collection runs using only their capture timestamps."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorline.operators.ordering import with_streak_id


@dataclass(frozen=True)
class RunRules:
    """Sessionization rules: pages at most ``gap`` apart share a run; runs over ``longest`` are split at midnight."""

    gap: datetime.timedelta = datetime.timedelta(minutes=15)
    longest: datetime.timedelta = datetime.timedelta(hours=4)

    def __post_init__(self) -> None:
        if self.gap < datetime.timedelta(seconds=1):
            raise ValueError("The gap must be a second or more")


def with_snapshot_date(pages: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Add the end date of each page's run. ``pages`` is scanned twice and should not include page text.

    Pages in the same ``gap``-sized time bucket of a day always share a run, so only the buckets are
    sorted. Their number is bounded by the date range, regardless of a feed's volume.
    """
    day_seconds = (
        F.hour("collected_at") * 3600
        + F.minute("collected_at") * 60
        + F.second("collected_at")
    )
    bucket_columns = {
        "_day": F.to_date("collected_at"),
        "_slot": F.floor(day_seconds / int(rules.gap.total_seconds())),
    }
    bucketed = pages.withColumns(bucket_columns)
    keys = ["feed_id", *bucket_columns]
    buckets = bucketed.groupBy(*keys).agg(
        F.min("collected_at").alias("first"), F.max("collected_at").alias("last")
    )
    feed_window = Window.partitionBy("feed_id").orderBy("first")
    run_window = Window.partitionBy("feed_id", "run")
    is_same_run = F.col("first") - F.lag("last").over(feed_window) <= rules.gap
    run_start = F.min("first").over(run_window)
    run_end = F.max("last").over(run_window)
    date = F.when(run_end - run_start > rules.longest, F.col("_day")).otherwise(
        F.to_date(run_end)
    )
    bucket_dates = with_streak_id(buckets, "run", feed_window, is_same_run).select(
        *keys, date.alias("snapshot_date")
    )
    return bucketed.join(bucket_dates, keys).select(*pages.columns, "snapshot_date")

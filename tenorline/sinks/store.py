"""Storage for the jobs' tables, reports and models under a single root directory."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tenorline.paths import SharedPath
from tenorline.sinks.parquet_table import FeedBuckets, ParquetTable

# Rows that contain an entire page or file are about 1,000 times larger than other rows.
_DOCUMENTS_PER_FILE = 20_000

# Table name -> (partition column within each feed bucket, sort columns within each partition,
# optional override for the maximum rows per file).
_TABLE_LAYOUTS = {
    "page_archive": ("capture_date", ["feed_id", "capture_id"], _DOCUMENTS_PER_FILE),
    "run_versions": ("snapshot_date", ["feed_id"]),
    "finished_dates": (None, ["feed_id", "snapshot_date"]),
    "loaded_quotes": ("snapshot_date", ["feed_id", "file_id", "row_pos"]),
    "refused_files": ("delivery_date", ["feed_id", "file_id"], _DOCUMENTS_PER_FILE),
    "quote_faults": ("snapshot_date", ["feed_id", "version_no", "row_pos"]),
    "lines_left_out": ("snapshot_date", ["feed_id", "row_pos"]),
    "settlements": ("snapshot_date", ["feed_id", "metric_id", "month_rank"]),
    "price_intervals": (
        "month_rank",
        ["feed_id", "metric_id", "from_date", "from_version"],
    ),
    "history": ("snapshot_date", ["feed_id", "origin", "row_pos"]),
    "history_dates": (None, ["feed_id", "snapshot_date"]),
    "history_context": (None, ["feed_id", "pos"]),
    "curve_cells": ("snapshot_date", ["feed_id", "metric_id", "month_rank"]),
    "daily_curves": ("snapshot_date", ["feed_id", "tenor"]),
    "daily_context": ("snapshot_date", ["feed_id", "pos"]),
    "chosen_files": ("snapshot_date", ["feed_id"]),
    "delivered_history": ("snapshot_date", ["feed_id", "tenor"]),
    "page_quotes": (
        "capture_date",
        ["feed_id", "collected_at", "metric_id", "row_pos"],
    ),
    "pages_without_table": ("capture_date", ["feed_id", "capture_id"]),
    "price_board": (None, ["feed_id", "metric_id", "month_rank"]),
    "arrival_tallies": ("landed_date", ["feed_id", "hour_start", "version_no"]),
    "hourly_arrivals": ("landed_date", ["feed_id", "hour_start"]),
    "price_cells": ("snapshot_date", ["feed_id", "metric_id", "month_rank"]),
    "closing_prices": ("month_start", ["feed_id", "metric_id", "month_rank"]),
    "price_alerts": ("snapshot_date", ["feed_id", "metric_id", "month_rank"]),
}


@dataclass(frozen=True)
class Store:
    """A storage root accessible to all executors. Use a separate store for each streaming job.

    ``buckets`` only applies to newly created tables.
    """

    spark: SparkSession
    root: str
    buckets: FeedBuckets = FeedBuckets()

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str) -> ParquetTable:
        # The archive is append-only and every task writes to it, so bucketing would only create small files.
        buckets = FeedBuckets(most=1) if name == "page_archive" else self.buckets
        return ParquetTable(
            self.spark, self.path(name), *_TABLE_LAYOUTS[name], buckets=buckets
        )

    def write_report(self, name: str, df: DataFrame) -> None:
        """Overwrite the named report. Only the latest run's report is retained."""
        df.write.parquet(self.path(f"reports/{name}"), mode="overwrite")

    def read_report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(f"reports/{name}"))

    def save_model(self, name: str, parameters: dict | list) -> None:
        """Save a small set of model parameters as a new JSON version, retaining earlier versions."""
        model_dir = SharedPath(self.spark, self.path(f"models/{name}"))
        (model_dir / f"{_latest_model_version(model_dir) + 1}.json").create(
            json.dumps(parameters)
        )

    def load_model(self, name: str) -> dict | list:
        """Load the parameters of the latest model version."""
        model_dir = SharedPath(self.spark, self.path(f"models/{name}"))
        if not (version := _latest_model_version(model_dir)):
            raise FileNotFoundError(f"No model has been saved in {model_dir}")
        return json.loads((model_dir / f"{version}.json").read_text())


def _latest_model_version(model_dir: SharedPath) -> int:
    stems = (name.removesuffix(".json") for name in model_dir.children())
    return max((int(stem) for stem in stems if stem.isdigit()), default=0)

"""Read input tables from a folder, each stored as ``<name>.parquet`` (a file or a directory)."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tenorline.paths import SharedPath
from tenorline.session import repartition_for_parsing
from tenorline.sources.schemas import SCHEMAS

# Maximum number of columns in a spreadsheet.
MAX_TEMPLATE_COLUMNS = 16_384


def get_template_names(template_columns: DataFrame) -> list[str]:
    """Collect the template column names to the driver, since they define the published curve schema."""
    rows = template_columns.orderBy("col_pos").take(MAX_TEMPLATE_COLUMNS + 1)
    if len(rows) > MAX_TEMPLATE_COLUMNS:
        raise ValueError(
            f"A template cannot have more than {MAX_TEMPLATE_COLUMNS} columns"
        )
    return [row.col_name for row in rows]


class Tables:
    """Batch and streaming readers for the tables defined in ``tenorline.sources.schemas``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, max_bytes_per_trigger: int = 256 << 30) -> DataFrame:
        """Read the table as a file stream. A large backlog is split across multiple micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes_per_trigger
        )
        path = SharedPath(self.spark, f"{self.folder}/{name}.parquet")
        # The streaming file source only accepts a single file if its path is a glob pattern.
        return reader.parquet(
            str(path) if path.is_dir() else f"{self.folder}/{{{name}}}.parquet"
        )

    @cached_property
    def quote_rows(self) -> DataFrame:
        return self.read("quote_rows")

    @cached_property
    def page_captures(self) -> DataFrame:
        return repartition_for_parsing(self.read("page_captures"), "capture_id")

    @cached_property
    def inbox_files(self) -> DataFrame:
        return repartition_for_parsing(self.read("inbox_files"), "file_id")

    @cached_property
    def folder_listing(self) -> DataFrame:
        return self.read("folder_listing")

    @cached_property
    def curve_files(self) -> DataFrame:
        return self.read("curve_files")

    @cached_property
    def curve_rows(self) -> DataFrame:
        return self.read("curve_rows")

    @cached_property
    def catalog_entries(self) -> DataFrame:
        return self.read("catalog_entries")

    @cached_property
    def template(self) -> list[str]:
        return get_template_names(self.read("template_columns"))

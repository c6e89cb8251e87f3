"""Read raw folders as input tables. Each feed's files are under ``<root>/feed_id=<n>/<folder>/``."""

import itertools
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorline.operators.manifest import PAGE_FOLDER, parse_listing
from tenorline.task_files import open_folder, get_executor_uri

_FEED_FOLDER_PATTERN = r"feed_id=(-?[0-9]{1,18})"
_NAMES_PER_BATCH = 10_000
_FILES_PER_BATCH = 64
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# SQL expression for a listing entry's path relative to the root.
ENTRY_PATH = "concat('feed_id=', feed_id, '/', folder, '/', file_name) AS path"


def _num_reader_tasks(spark: SparkSession) -> int:
    """Return an explicit partition count, since Spark would size tasks by path length, not file size."""
    return 2 * spark.sparkContext.defaultParallelism


def list_folders(
    spark: SparkSession, root: str, folder: str | None = None, name_pattern: str = ".*"
) -> DataFrame:
    """List ``root`` using the ``folder_listing`` schema, with timestamps in the session time zone.

    If ``folder`` is given, only that folder of each feed is scanned. ``name_pattern`` is a regex that
    must match the full entry name. Feed folders are listed independently and in parallel.

    ``entry_id`` is a hash of the entry's path and modification time, so it is stable across listings
    for an unchanged file and changes when the file is redelivered.
    """
    uri = get_executor_uri(spark, root)
    root_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    feed_dirs = _list_children(root_df, uri, _FEED_FOLDER_PATTERN).filter("is_dir")
    if folder:
        folders = feed_dirs.select(F.concat("path", F.lit(f"/{folder}")).alias("path"))
    else:
        folders = _list_children(
            feed_dirs.repartition(_num_reader_tasks(spark), "path"), uri, ".*"
        ).filter("is_dir")
    return _list_children(
        folders.repartition(_num_reader_tasks(spark), "path"), uri, name_pattern
    ).selectExpr(
        "xxhash64(path, nanos) AS entry_id",
        f"bigint(regexp_extract(path, '{_FEED_FOLDER_PATTERN}')) AS feed_id",
        "split_part(path, '/', 2) AS folder",
        "split_part(path, '/', 3) AS file_name",
        "is_dir",
        "CAST(timestamp_micros(nanos DIV 1000) AS timestamp_ntz) AS modified_at",
    )


def _list_children(parent_dirs: DataFrame, uri: str, name_pattern: str) -> DataFrame:
    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = open_folder(uri)
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        entries = (
            entry
            for path in paths
            for entry in file_system.get_file_info(fs.FileSelector(path, True))
        )
        matches = (
            entry
            for entry in entries
            if re.fullmatch(name_pattern, entry.base_name, re.DOTALL)
        )
        for chunk in itertools.batched(matches, _NAMES_PER_BATCH):
            rows = [
                {
                    "path": entry.path,
                    "is_dir": not entry.is_file,
                    "nanos": entry.mtime_ns or 0,
                }
                for entry in chunk
            ]
            yield pa.RecordBatch.from_pylist(rows)

    return parent_dirs.mapInArrow(
        list_partition, "path string, is_dir boolean, nanos bigint"
    )


def with_file_text(files: DataFrame, root: str, output_col: str) -> DataFrame:
    """Read the file at each row's ``path`` under ``root`` into ``output_col``. Fails if a file is missing."""
    spark = files.sparkSession
    uri = get_executor_uri(spark, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = open_folder(uri)
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                texts = [
                    _read_text(file_system, path) for path in chunk["path"].to_pylist()
                ]
                yield chunk.append_column(output_col, pa.array(texts, pa.string()))

    schema = files.withColumn(output_col, F.lit(None).cast("string")).schema
    return files.repartition(_num_reader_tasks(spark), "path").mapInArrow(
        read_partition, schema
    )


def _read_text(file_system: fs.FileSystem, path: str) -> str:
    with file_system.open_input_file(path) as file:
        return file.read().decode(errors="replace")


def read_listed_files(entries: DataFrame, root: str) -> DataFrame:
    """Read listed files into the ``inbox_files`` schema. Every entry is opened, so filter them first."""
    files = entries.selectExpr(
        "entry_id AS file_id", "feed_id", "file_name", "modified_at", ENTRY_PATH
    )
    return with_file_text(files, root, "csv_text").drop("path")


def read_files(
    spark: SparkSession, root: str, folder: str, name_pattern: str = r"[^.].*"
) -> DataFrame:
    """Read matching files in each feed's ``folder``, including empty ones, into the ``inbox_files`` schema."""
    return read_listed_files(
        list_folders(spark, root, folder, name_pattern).filter("NOT is_dir"), root
    )


def read_named_files(
    spark: SparkSession, paths: Sequence[str], feed_id: int
) -> DataFrame:
    """Read one feed's files from arbitrary paths into the ``inbox_files`` schema. Spark skips empty files."""
    return _as_deliveries(
        spark.read.load(list(paths), "binaryFile", _BINARY_FILE_SCHEMA), str(feed_id)
    )


def stream_files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Streaming version of ``read_files``. Spark's file source reads each path once and skips empty files."""
    files = spark.readStream.load(
        f"{root}/feed_id=*/{folder}", "binaryFile", _BINARY_FILE_SCHEMA
    )
    return _as_deliveries(
        files, f"regexp_extract(split_part(path, '/', -3), '{_FEED_FOLDER_PATTERN}')"
    )


def _as_deliveries(files: DataFrame, feed_id_expr: str) -> DataFrame:
    return files.selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        f"bigint({feed_id_expr}) AS feed_id",
        "split_part(path, '/', -1) AS file_name",
        "CAST(modificationTime AS timestamp_ntz) AS modified_at",
        "make_valid_utf8(string(content)) AS csv_text",
    )


def list_saved_pages(spark: SparkSession, root: str) -> DataFrame:
    """List pages saved as ``outputs_txt/<date> ~ <product> ~ v<n>.txt``, with a ``path`` but no content.

    The file's modification time is used as the capture time. Version numbers are omitted because they
    increment per product and do not identify a run.
    """
    pages = parse_listing(list_folders(spark, root, PAGE_FOLDER)).filter("is_valid")
    return pages.selectExpr(
        "entry_id AS capture_id",
        "feed_id",
        "label AS metric_id",
        "modified_at AS collected_at",
        "snapshot_date AS named_date",
        ENTRY_PATH,
    )


def read_saved_pages(spark: SparkSession, root: str) -> DataFrame:
    """Return every page from ``list_saved_pages`` with its content in an ``html`` column."""
    return with_file_text(list_saved_pages(spark, root), root, "html")

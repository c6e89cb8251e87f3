"""Directories of task output files, committed atomically through a manifest.

Each task writes to a temporary path and renames the file on completion. Retries are idempotent, as
they write the same bytes. The manifest, a Parquet table of the written files, is renamed into place
last. Readers only open files listed in the manifest, so a failed job can safely be rerun.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tenorline.paths import SharedPath
from tenorline.session import get_shuffle_partitions

MANIFEST_DIR = "manifest"


def commit_manifest(entries_df: DataFrame, directory: str) -> DataFrame:
    """Evaluate ``entries_df``, then commit and return the manifest. Fails if the directory is already committed."""
    spark = entries_df.sparkSession
    manifest_path = SharedPath(spark, directory) / MANIFEST_DIR
    if manifest_path.exists():
        raise FileExistsError(f"{directory} is already committed")
    staging_path = (
        SharedPath(spark, directory) / f"{MANIFEST_DIR}-{uuid.uuid4().hex}.draft"
    )
    try:
        entries_df.write.parquet(str(staging_path))
        staging_path.move_to(manifest_path)
    finally:
        staging_path.remove()
    return read_manifest(spark, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.parquet(str(SharedPath(spark, directory) / MANIFEST_DIR))


def repartition_for_read(entries_df: DataFrame) -> DataFrame:
    """Repartition small rows that each trigger a large read, since Spark would size tasks by the rows alone."""
    return entries_df.repartition(
        max(1, min(entries_df.count(), get_shuffle_partitions(entries_df.sparkSession)))
    )

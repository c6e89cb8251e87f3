"""A partitioned Parquet table that supports inserts and upserts by key.

Tables grow with the number of feeds, so they are partitioned first by feed bucket and then, usually, by
date. Only the partitions affected by a change are listed, read and rewritten. Concurrent writers are
not supported.
"""

import json
import logging
import math
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenorline.paths import SharedPath
from tenorline.session import persisted, run_concurrently

_log = logging.getLogger(__name__)

BUCKET = "feed_bucket"

_METADATA_FILE = "_table.json"
_PENDING = "_pending"
_READY, _INSTALLED = "_READY", "_INSTALLED"
_FEWEST_BUCKETS, _MOST_BUCKETS = 16, 1024

# The bucket, followed by the partition column value if the table has one; both as strings.
Partition = tuple[str, ...]


class SchemaMismatchError(ValueError):
    """Raised when a batch's schema does not match the table schema."""


@dataclass(frozen=True)
class FeedBuckets:
    """Assigns each range of ``width`` consecutive feed IDs to a bucket, modulo ``most`` buckets.

    Each bucket adds a directory and a file per date. To avoid small files when ``most`` is not set, a table
    gets more than 16 buckets only if its first write has enough rows to fill their files.
    """

    width: int = 64
    most: int | None = None

    def fitted(self, num_files: int) -> "FeedBuckets":
        """Return buckets sized for a table whose largest date fills ``num_files`` files."""
        return FeedBuckets(
            self.width, min(max(num_files, _FEWEST_BUCKETS), _MOST_BUCKETS)
        )

    def of_feed(self) -> Column:
        return F.expr(
            f"int(pmod(feed_id DIV {self.width}, {self.most or _FEWEST_BUCKETS}))"
        )


class ParquetTable:
    """A Parquet table whose schema and bucketing are fixed by the first write.

    ``feed_id`` and the partition value must be non-null. ``partition_by`` is a low-cardinality date or
    integer column, such as one with a value per day. Within a partition, rows are sorted and split into
    files by ``order_by``, so a large day or feed is written by many tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None,
        order_by: Sequence[str] = ("feed_id",),
        rows_per_file: int = 4_000_000,
        buckets: FeedBuckets = FeedBuckets(),
    ):
        self.spark = spark
        self.path = SharedPath(spark, path)
        self._levels = [BUCKET, partition_by] if partition_by else [BUCKET]
        self._order = [*self._levels, *order_by]
        self._rows_per_file = rows_per_file
        self._first_buckets = buckets

    def exists(self) -> bool:
        return (self.path / _METADATA_FILE).exists()

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._definition["schema"])

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the files of other partitions."""
        return self._read(
            self._stored() if partitions is None else self._stored_among(partitions)
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions that the rows of ``df`` belong to."""
        return self.read(self.partitions_of(df))

    def read_onwards(self, df: DataFrame) -> DataFrame:
        """Like ``read_around``, but also read all later dates in the same buckets."""
        min_dates = dict(sorted(self.partitions_of(df), reverse=True))
        return self._read(
            {
                (bucket, date)
                for bucket, date in self._stored(min_dates)
                if date >= min_dates[bucket]
            }
        )

    def read_buckets(self, df: DataFrame) -> DataFrame:
        """Like ``read_around``, but also read all other dates in the same buckets."""
        return self._read(
            self._stored(partition[0] for partition in self.partitions_of(df))
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        return set(self._sizes(df))

    def append(self, df: DataFrame) -> None:
        """Append rows known to be new without repartitioning. Use for data that is too large to shuffle."""
        self._prepare(df)
        sorted_df = self._bucketed(df).sortWithinPartitions(*self._order)
        sorted_df.write.parquet(str(self.path), "append", self._levels)

    def add_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append only the rows whose ``key`` does not already exist in the target partitions."""
        with persisted(df):
            self._prepare(df)
            if _list_partition_values(self.path, BUCKET):
                df = df.join(self.read_around(df).select(*key), list(key), "left_anti")
            with persisted(df):
                self._write(df, "append")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        with persisted(df):
            self._prepare(df)
            self._write(df, "overwrite", self._stored())

    def replace(self, df: DataFrame, keys: DataFrame) -> None:
        """Upsert by deleting the stored rows that match ``keys`` and inserting ``df``.

        ``keys`` must include the feed and partition columns and cover every row of ``df``. A key with no
        rows in ``df`` is deleted. Rewritten partitions also contain rows for other keys, which must survive
        a failed commit, so the data is staged first and the next write completes any interrupted commit.
        """
        if not self.exists():
            self.overwrite(df)
            return
        self._prepare(df)
        affected = (
            self._stored_among(self.partitions_of(keys))
            if _list_partition_values(self.path, BUCKET)
            else set()
        )
        if not affected:
            with persisted(df):
                self._write(df, "overwrite")
            return
        unchanged_df = self._read(affected).join(keys, keys.columns, "left_anti")
        staging_dir = self.path / _PENDING / uuid.uuid4().hex
        unchanged_df.unionByName(df).write.parquet(str(staging_dir))
        (staging_dir / _READY).create(json.dumps(sorted(affected)))
        self._install(staging_dir)
        (staging_dir / _READY).remove()
        staging_dir.remove()

    def recover(self) -> None:
        """Complete any upsert that an earlier run staged but did not commit."""
        for name in (self.path / _PENDING).children():
            staging_dir = self.path / _PENDING / name
            if (staging_dir / _READY).exists() and not (
                staging_dir / _INSTALLED
            ).exists():
                _log.warning(
                    "Finishing an interrupted write; %s can be deleted afterwards",
                    staging_dir,
                )
                self._install(staging_dir)
                (staging_dir / _INSTALLED).create()

    @cached_property
    def _definition(self) -> dict:
        return json.loads((self.path / _METADATA_FILE).read_text())

    def _prepare(self, df: DataFrame) -> None:
        if not self.exists():
            if any(not name.startswith(("_", ".")) for name in self.path.children()):
                raise FileExistsError(
                    f"{self.path} holds data that is not a table of this layout"
                )
            metadata = {
                "schema": df.schema.toNullable().jsonValue(),
                "buckets": asdict(self._buckets_for(df)),
            }
            (self.path / _METADATA_FILE).create(json.dumps(metadata))
        expected = self.schema.simpleString()
        actual = df.schema.simpleString()
        if actual != expected:
            raise SchemaMismatchError(
                f"{self.path} has {expected}, but the batch has {actual}"
            )
        self.recover()

    def _buckets_for(self, df: DataFrame) -> FeedBuckets:
        if self._first_buckets.most:
            return self._first_buckets
        (max_row_count,) = (
            df.groupBy(*self._levels[1:]).count().agg(F.max("count")).first()
        )
        return self._first_buckets.fitted(
            math.ceil((max_row_count or 0) / self._rows_per_file)
        )

    def _install(self, staging_dir: SharedPath) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(str(staging_dir))
        self._write(
            staged_df,
            "overwrite",
            set(map(tuple, json.loads((staging_dir / _READY).read_text()))),
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        partitions_to_replace: Collection[Partition] = (),
    ) -> None:
        """Write ``df``, which should be cached or materialized because it is counted and sampled first."""
        if row_counts := self._sizes(df):
            num_tasks = max(
                math.ceil(sum(row_counts.values()) / self._rows_per_file),
                min(len(row_counts), self.spark.sparkContext.defaultParallelism),
            )
            (
                self._bucketed(df.to(self.schema))
                .repartitionByRange(num_tasks, *self._order)
                .sortWithinPartitions(*self._order)
                .write.option("partitionOverwriteMode", "dynamic")
                .parquet(str(self.path), mode, self._levels)
            )
        # Dynamic partition overwrite skips partitions with no new rows, so overwrite those with an empty file.
        if empty_partitions := set(partitions_to_replace) - set(row_counts):
            empty_df = self._read([]).drop(*self._levels)
            run_concurrently(
                self.spark,
                *(
                    partial(empty_df.write.parquet, self._folder(p), "overwrite")
                    for p in empty_partitions
                ),
            )

    def _bucketed(self, df: DataFrame) -> DataFrame:
        buckets = (
            FeedBuckets(**self._definition["buckets"])
            if self.exists()
            else self._first_buckets
        )
        return df.withColumn(BUCKET, buckets.of_feed())

    def _sizes(self, df: DataFrame) -> dict[Partition, int]:
        counts_df = (
            self._bucketed(df)
            .groupBy(*(F.col(column).cast("string") for column in self._levels))
            .count()
        )
        return {row[:-1]: row[-1] for row in counts_df.collect()}

    def _read(self, partitions: Iterable[Partition]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", str(self.path))
        return reader.parquet(*map(self._folder, sorted(partitions))).to(self.schema)

    def _folder(self, partition: Partition) -> str:
        return "/".join(
            [
                str(self.path),
                *(
                    f"{column}={value}"
                    for column, value in zip(self._levels, partition)
                ),
            ]
        )

    def _stored(self, buckets: Iterable[str] | None = None) -> set[Partition]:
        existing = _list_partition_values(self.path, BUCKET)
        selected = existing if buckets is None else existing.intersection(buckets)
        if len(self._levels) == 1:
            return {(bucket,) for bucket in selected}
        return {
            (b, value)
            for b in selected
            for value in _list_partition_values(
                self.path / f"{BUCKET}={b}", self._levels[1]
            )
        }

    def _stored_among(self, partitions: Collection[Partition]) -> set[Partition]:
        return self._stored(partition[0] for partition in partitions).intersection(
            partitions
        )


def _list_partition_values(folder: SharedPath, column: str) -> set[str]:
    return {
        name.removeprefix(f"{column}=")
        for name in folder.children()
        if name.startswith(f"{column}=")
    }

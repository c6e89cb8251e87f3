"""Read and write web pages as WARC archives. Output bytes are independent of row order and partitioning."""

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tenorline.llm.batches import SLICE_BYTES, iter_slices
from tenorline.llm.expressions import count_at_most
from tenorline.llm.file_sets import commit_manifest, repartition_for_read, read_manifest
from tenorline.llm.joins import salted_join
from tenorline.llm.warc_records import (
    NO_DATE,
    build_info_record,
    build_page_record,
    read_pages,
)
from tenorline.session import Scratch, get_shuffle_partitions
from tenorline.task_files import drafted, open_folder, get_executor_uri

_TEXT, _LONG = pa.string(), pa.int64()
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": _TEXT,
        "first_id": _LONG,
        "last_id": _LONG,
        "n_records": _LONG,
        "n_bytes": _LONG,
        "sha256": _TEXT,
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": _LONG,
        "url": _TEXT,
        "date": _TEXT,
        "record_id": _TEXT,
        "record_type": _TEXT,
        "refers_to": _LONG,
        "refers_to_record": _TEXT,
        "payload_bytes": _LONG,
        "payload_digest": _TEXT,
        "payload": pa.binary(),
    }
)
# Approximate size of a record's headers.
_RECORD_OVERHEAD_BYTES = 512
_SAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class WarcSpec:
    """Options for writing WARC files.

    ``max_shards`` defaults to the session's shuffle partitions; set it to get identical files across sessions.
    """

    max_file_bytes: int = 256 << 20
    min_revisit_bytes: int = 0
    min_shard_bytes: int = 1 << 20
    max_shards: int | None = None


def write_warc(
    pages: DataFrame,
    folder: str,
    spec: WarcSpec = WarcSpec(),
    id_column: str = "page_id",
    url: str = "url",
    payload: str = "html",
    captured_at: str | None = None,
) -> DataFrame:
    """Write one WARC record per row, sorted by id, and return the file manifest.

    Each shard covers a range of ids and rolls over to a new file when a record would push the compressed
    size over the limit. Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id is
    written as the response, and all other rows, including its own duplicates, as revisits. A null payload
    is treated as empty, null ids sort first, and a missing URL or date is written as ``NO_URL`` or ``NO_DATE``.

    Payloads are shuffled only once: duplicates are detected by digest, and a marker row pointing to the
    original page is sorted ahead of the rows it applies to.
    """
    uri = get_executor_uri(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in iter_slices(batch["payload"])
            for row in batch[part].to_pylist()
        )
        files = itertools.groupby(
            _roll_files(_iter_records(rows), spec.max_file_bytes), itemgetter(0)
        )
        for name, records in files:
            yield pa.RecordBatch.from_pylist(
                [_write_file(open_folder(uri), name, records)], _MANIFEST_SCHEMA
            )

    page_rows = pages.select(
        F.struct(
            F.col(id_column).cast("long").alias("id"),
            F.xxhash64(url).alias("lot"),
            F.col(url).alias("url"),
            _format_warc_date(captured_at).alias("date"),
        ).alias("page"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    with Scratch() as scratch:
        index = scratch.table(
            page_rows.select(
                "page", "content", F.length("payload").cast("long").alias("size")
            )
        )
        by_digest = index.where(F.col("size") >= spec.min_revisit_bytes).groupBy(
            "content"
        )
        originals = by_digest.agg(
            F.min("page").alias("origin"), F.count("*").alias("n")
        ).where("n > 1")
        revisit_markers = salted_join(index, originals, ["content"], "page").select(
            "page", "content", "origin"
        )
        bounds = _compute_shard_bounds(index, spec)
        shard = count_at_most(
            F.from_json(
                F.lit(f"[{','.join(bounds)}]"), "array<struct<id:long,lot:long>>"
            ),
            _page_sort_key(),
        )
        sorted_rows = (
            page_rows.unionByName(revisit_markers, allowMissingColumns=True)
            .withColumn("shard", shard)
            .repartitionById(len(bounds) + 1, "shard")
            .sortWithinPartitions("page.id", "page", "content", F.isnull("origin"))
        )
        return commit_manifest(
            sorted_rows.mapInArrow(
                write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
            ),
            folder,
        )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed folder into one row per response or revisit. Only responses have a ``payload``.

    Fails if a record is corrupt or a file's record count does not match the manifest.
    """
    uri = get_executor_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_folder(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            n_records = 0
            with filesystem.open_input_stream(entry["file"], compression=None) as file:
                for pages in _batch_pages(read_pages(file)):
                    n_records += len(pages)
                    yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)
            if n_records != entry["n_records"]:
                raise ValueError(
                    f"{entry['file']} has {n_records} of {entry['n_records']} records"
                )

    return repartition_for_read(read_manifest(spark, folder)).mapInArrow(
        read_partition, from_arrow_schema(_PAGE_SCHEMA)
    )


def _format_warc_date(captured_at: str | None) -> Column:
    if not captured_at:
        return F.lit(NO_DATE)
    in_utc = F.convert_timezone(
        None, F.lit("UTC"), F.col(captured_at).cast("timestamp_ntz")
    ).cast("string")
    return F.coalesce(
        F.concat(F.translate(in_utc, " ", "T"), F.lit("Z")), F.lit(NO_DATE)
    )


def _page_sort_key() -> Column:
    return F.struct("page.id", "page.lot")


def _compute_shard_bounds(index: DataFrame, spec: WarcSpec) -> list[str]:
    """Return the JSON-encoded sort keys that split the pages into shards of roughly equal size.

    Spark's range partitioning resamples on every run. Sampling pages by hash instead, with probability
    proportional to their size, makes the bounds deterministic.
    """
    weight = F.col("size") + _RECORD_OVERHEAD_BYTES
    total_bytes = index.agg(F.sum(weight)).first()[0] or 1
    n_shards = min(
        spec.max_shards or get_shuffle_partitions(index.sparkSession),
        math.ceil(total_bytes / spec.min_shard_bytes),
    )
    is_sampled = (
        F.pmod(
            F.xxhash64("page"),
            F.lit(math.ceil(total_bytes / n_shards / _SAMPLES_PER_SHARD)),
        )
        < weight
    )
    sort_keys = (
        index.where(is_sampled)
        .select(_page_sort_key().alias("place"))
        .distinct()
        .orderBy("place")
    )
    sample = [key for (key,) in sort_keys.select(F.to_json("place")).collect()]
    return [
        sample[i]
        for i in sorted(
            {len(sample) * shard // n_shards for shard in range(n_shards)} - {0}
        )
    ]


def _iter_records(rows: Iterable[dict]) -> Iterator[tuple[int, int | None, bytes]]:
    for (page, _), group in itertools.groupby(rows, itemgetter("page", "content")):
        original, occurrence = None, 0
        for row in group:
            if row["origin"]:
                original = row["origin"]
            else:
                refers_to = original if original != page or occurrence else None
                yield row["shard"], page["id"], build_page_record(
                    page, row["payload"], occurrence, refers_to
                )
                occurrence += 1


def _roll_files(
    records: Iterable[tuple[int, int | None, bytes]], max_bytes: int
) -> Iterator[tuple]:
    """Assign a shard's records to files by size, prepending a warcinfo record to each file's first record."""
    file_numbers, size = itertools.count(), math.inf
    for shard, page_id, record in records:
        if size + len(record) > max_bytes:
            name = f"pages-{shard:06d}-{next(file_numbers):05d}.warc.gz"
            record = build_info_record(name, record) + record
            size = 0
        size += len(record)
        yield name, page_id, record


def _write_file(
    folder: fs.SubTreeFileSystem, name: str, records: Iterable[tuple]
) -> dict:
    entry, checksum = {"file": name}, hashlib.sha256()
    with drafted(folder, name) as file:
        for n_records, (_, page_id, record) in enumerate(records, 1):
            file.write(record)
            checksum.update(record)
            entry.setdefault("first_id", page_id)
            entry |= {
                "last_id": page_id,
                "n_records": n_records,
                "n_bytes": file.tell(),
            }
    return entry | {"sha256": checksum.hexdigest()}


def _batch_pages(pages: Iterable[dict]) -> Iterator[list[dict]]:
    batch, size = [], 0
    for page in pages:
        batch.append(page)
        size += len(page["payload"] or b"") + _RECORD_OVERHEAD_BYTES
        if size >= SLICE_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch

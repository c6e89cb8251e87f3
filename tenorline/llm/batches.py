"""Arrow batch utilities for running NumPy code on Spark partitions."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tenorline.functions import ColumnOrName
from tenorline.llm.expressions import fingerprint

SLICE_BYTES = 4 << 20
OUTPUT_BATCH_ROWS = 10_000

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at ``SLICE_BYTES``, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and Spark's default allows batches of up to 64 MB.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(SLICE_BYTES))


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield balanced slices of about ``target_size`` bytes or list items to bound memory use at any batch size."""
    sizes = (
        values.value_lengths()
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    ).fill_null(0)
    if len(sizes):
        offsets = sizes_to_offsets(sizes.to_numpy())
        boundaries = (
            np.flatnonzero(
                np.diff(
                    offsets[:-1] * round(offsets[-1] / target_size) // (offsets[-1] + 1)
                )
            )
            + 1
        )
        yield from itertools.starmap(
            slice, itertools.pairwise([0, *boundaries.tolist(), len(sizes)])
        )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``values`` between consecutive offsets."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binary_array(
    array: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary array without nulls. Inverse of ``to_binary_array``."""
    _, offsets, data = array.cast(pa.binary()).buffers()
    byte_offsets = np.frombuffer(offsets, np.int32)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def cache_per_worker[Data, Built](
    spark: SparkSession, build: Callable[[Data], Built], data: Data
) -> Callable[[], Built]:
    """Broadcast fixed-size ``data``, such as a vocabulary, and lazily cache ``build(data)`` per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build


def map_groups(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    columns: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to each bounded-size group. It must return one array per output column, all of type long.

    Unlike ``applyInArrow``, this sends many groups per batch, which matters when most groups are tiny.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for _, parts in itertools.groupby(_iter_group_slices(batches), itemgetter(0)):
            first, *rest = map(itemgetter(1), parts)
            result = func(pa.concat_batches([first, *rest]) if rest else first)
            if len(result[0]):
                buffer.append(result)
                n_rows += len(result[0])
            if n_rows >= OUTPUT_BATCH_ROWS:
                yield _concat_results(buffer, columns)
                buffer, n_rows = [], 0
        if buffer:
            yield _concat_results(buffer, columns)

    partitioned_df = df.withColumn("_group", fingerprint(*keys)).repartition(
        "_group.low"
    )
    schema = ", ".join(f"{name} long" for name in columns)
    return partitioned_df.sortWithinPartitions("_group.low", "_group.high").mapInArrow(
        process_partition, schema
    )


def _iter_group_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        low, high = (field.to_numpy() for field in batch["_group"].flatten())
        boundaries = np.flatnonzero((low[1:] != low[:-1]) | (high[1:] != high[:-1])) + 1
        for start, stop in itertools.pairwise([0, *boundaries.tolist(), len(batch)]):
            yield (low[start], high[start]), batch.slice(start, stop - start)


def _concat_results(
    results: Sequence[Sequence[np.ndarray]], columns: Sequence[str]
) -> pa.RecordBatch:
    return pa.record_batch(
        [np.concatenate(parts, dtype=np.int64) for parts in zip(*results)],
        list(columns),
    )

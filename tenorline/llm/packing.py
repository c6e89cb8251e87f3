"""Pack documents into training sequences using best-two-fit bin packing.

Based on D. Friesen and M. Langston, "Analysis of a compound bin packing algorithm" (1991).
"""

import bisect
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorline.llm.batches import (
    to_binary_array,
    map_groups,
    concat_ranges,
    iter_slices,
)
from tenorline.llm.expressions import null_to_empty
from tenorline.llm.joins import with_salt
from tenorline.llm.tokens import make_document_encoder
from tenorline.session import materialize

CHUNKS_PER_POOL = 20_000


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks of ``capacity`` tokens.

    Returns the id column, ``piece`` (the chunk index), ``start``, ``length`` and ``token_ids``
    (little-endian 32-bit bytes). A document's last chunk may be shorter. A null or empty text yields
    only ``end_id``. Every row is treated as a separate document, regardless of its id.
    """
    encode = make_document_encoder(docs.sparkSession, tokenizer_path, end_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], 2 << 20)
        ):
            token_ids, offsets = encode(rows["text"])
            n_chunks = -(-np.diff(offsets) // capacity)
            row_index = np.repeat(np.arange(len(rows)), n_chunks)
            chunk_index = concat_ranges(0, n_chunks)
            chunk_offsets = np.append(
                offsets[row_index] + chunk_index * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "id": rows["id"].take(row_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": chunk_index * capacity,
                    "length": np.diff(chunk_offsets),
                    "token_ids": to_binary_array(token_ids, chunk_offsets),
                }
            )

    texts = docs.select(F.col(id_column).alias("id"), null_to_empty(text).alias("text"))
    schema = (
        f"id {texts.dtypes[0][1]}, piece int, start long, length long, token_ids binary"
    )
    return texts.mapInArrow(chunk_batches, schema).withColumnRenamed("id", id_column)


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    id_column: str = "doc_id",
    pool_pieces: int = CHUNKS_PER_POOL,
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to chunks with ``piece`` and ``length`` columns.

    Chunks are hash-partitioned into pools of about ``pool_pieces``, which are packed independently
    using only the lengths. Each pool has the corpus's length distribution, so pooling costs about one
    underfilled sequence per pool. Ties are broken by id and ``piece``. A null length counts as 0, and a
    chunk longer than ``capacity`` gets its own sequence. Existing ``sequence_id`` and ``offset``
    columns are overwritten.
    """

    def pack_pool(pool: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        pool = pool.sort_by(
            [("id", "ascending"), ("piece", "ascending"), ("number", "ascending")]
        )
        bins, offsets = best_two_fit(pool["length"].to_pylist(), capacity)
        return pool["number"].to_numpy(), pool["pool"].to_numpy() << 32 | bins, offsets

    indexed = materialize(
        chunks.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")
        )
    )
    row = F.col("row")
    n_pools = max(1, math.ceil(indexed.count() / pool_pieces))
    lengths = indexed.select(
        "number",
        row[id_column].alias("id"),
        "row.piece",
        F.coalesce("row.length", F.lit(0)).alias("length"),
    )
    pool_id = F.pmod(F.xxhash64("id", "piece", "_salt"), F.lit(n_pools))
    pooled = with_salt(lengths, ["id", "piece"], "number").withColumn("pool", pool_id)
    assignments = map_groups(
        pooled, ["pool"], pack_pool, ["number", "sequence_id", "offset"]
    )
    packed_row = row.withField("sequence_id", F.col("sequence_id")).withField(
        "offset", F.col("offset")
    )
    return (
        indexed.join(assignments, "number")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence, with its ``token_ids`` and the offsets and lengths of its ``documents``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", id_column, "piece", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.transform("parts", lambda chunk: chunk.dropFields("token_ids")).alias(
                "documents"
            ),
        )
    )


def best_two_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins and return each item's bin index and offset.

    Each bin is filled greedily with the largest item that fits. If the bin holds more than one item,
    its smallest is then swapped for two unpacked items when that leaves less unused capacity.
    """
    unpacked = _UnpackedItems(lengths)
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    n_bins = 0
    while unpacked.sizes:
        items = [unpacked.take(unpacked.sizes[-1])]
        remaining = capacity - lengths[items[0]]
        while n_fitting := bisect.bisect_right(unpacked.sizes, remaining):
            items.append(unpacked.take(unpacked.sizes[n_fitting - 1]))
            remaining -= lengths[items[-1]]
        min_size = lengths[items[-1]]
        if (
            remaining
            and len(items) > 1
            and (
                pair := unpacked.tightest_pair(
                    above=min_size, within=min_size + remaining
                )
            )
        ):
            replacements = [unpacked.take(size) for size in pair]
            unpacked.put(items.pop(), min_size)
            items += replacements
        offset = 0
        for item in items:
            bins[item], offsets[item] = n_bins, offset
            offset += lengths[item]
        n_bins += 1
    return bins, offsets


class _UnpackedItems:
    """Items not yet assigned to a bin, indexed by size. ``sizes`` lists the available sizes in ascending order."""

    def __init__(self, lengths: Sequence[int]):
        self._items: dict[int, list[int]] = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self._items[lengths[item]].append(item)
        self.sizes = sorted(self._items)

    def take(self, size: int) -> int:
        if len(self._items[size]) == 1:
            del self.sizes[bisect.bisect_left(self.sizes, size)]
        return self._items[size].pop()

    def put(self, item: int, size: int) -> None:
        if not self._items[size]:
            bisect.insort(self.sizes, size)
        self._items[size].append(item)

    def tightest_pair(self, above: int, within: int) -> tuple[int, int] | None:
        """Return the two available sizes with the largest sum in ``(above, within]``, or None.

        Ties go to the most balanced pair, to preserve small items for later bins.
        """
        best_pair = None
        for small in reversed(
            self.sizes[: bisect.bisect_right(self.sizes, within // 2)]
        ):
            large = self.sizes[bisect.bisect_right(self.sizes, within - small) - 1]
            if small + large > above and (large > small or len(self._items[small]) > 1):
                best_pair, above = (large, small), small + large
                if above == within:
                    break
        return best_pair

"""Storage of token ids in Re-Pair compressed shards, supporting full scans and random access.

A file is a sequence of self-contained shards, each holding whole documents. All numbers are little-endian:

    header      ``_HEADER_FORMAT``: magic number, bytes per symbol, and table sizes
    doc_ids     int64 per document with a non-null id (documents with null ids come first)
    doc_ends    uint32 per document: its end token offset within the shard
    alphabet    uint32 per terminal symbol: its token id
    rules       two symbols per rule
    lengths     uint32 per rule: the number of token ids it expands to
    seek index  uint32 per ``SEEK_INDEX_INTERVAL`` symbols: the token offset of that symbol
    symbols     the compressed sequence

The manifest has one row per shard, with its file offset and its document and token counts.
"""

import itertools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenorline.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    sizes_to_offsets,
    iter_slices,
)
from tenorline.llm.expressions import null_to_empty
from tenorline.llm.file_sets import commit_manifest, repartition_for_read, read_manifest
from tenorline.llm.joins import salted_join
from tenorline.llm.repair import Grammar, compress
from tenorline.llm.tokens import make_document_encoder
from tenorline.task_files import drafted, open_folder, get_executor_uri

SEEK_INDEX_INTERVAL = 512

_MAGIC = b"RPR1"
_HEADER_FORMAT = "<4s6I"
_SHARD_SCHEMA = (
    "file string, offset long, n_bytes long, first_id long, last_id long, n_docs long, n_tokens long,"
    " start_in_file long"
)
# Windows are matched to shards with an equi-join on chunks of this many tokens.
_CHUNK_SIZE = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = SLICE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, ordered by document id, and return the manifest.

    Null or empty text is written as just ``end_id``. Every row is a document: null ids sort first, and
    duplicate ids are ordered by text hash. Documents are never split across shards.
    """
    spark = docs.sparkSession
    encode = make_document_encoder(spark, tokenizer_path, end_id)
    uri = get_executor_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], shard_text_bytes)
        )
        if (first_shard := next(shards, None)) is None:
            return
        file_name = f"tokens-{TaskContext.get().partitionId():07d}.repair"
        entries = []
        start = 0
        with drafted(open_folder(uri), file_name) as file:
            for shard in itertools.chain([first_shard], shards):
                ids, offsets = encode(shard["text"])
                entries.append(
                    {
                        "file": file_name,
                        "offset": file.tell(),
                        "n_bytes": file.write(
                            _serialize_shard(shard["id"], ids, offsets)
                        ),
                        "first_id": shard["id"][0].as_py(),
                        "last_id": shard["id"][-1].as_py(),
                        "n_docs": len(shard),
                        "n_tokens": len(ids),
                        "start_in_file": start,
                    }
                )
                start += len(ids)
        column_types = {
            column: pa.string() if column == "file" else pa.int64()
            for column in entries[0]
        }
        yield pa.RecordBatch.from_pylist(entries, pa.schema(column_types))

    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        null_to_empty(text_column).alias("text"),
    )
    sort_keys = ["id", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return commit_manifest(
        sorted_texts.mapInArrow(write_partition, _SHARD_SCHEMA), folder
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids`` (packed uint32)."""
    uri = get_executor_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_folder(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_file(entry["file"]) as file:
                shard = _ShardReader(file, entry["offset"])
                doc_offsets = np.append(0, shard.doc_ends)
                ids = to_binary_array(shard.ids(0, doc_offsets[-1]), doc_offsets)
            columns = [
                shard.doc_ids,
                entry["start"] + doc_offsets[:-1],
                np.diff(doc_offsets),
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])

    shards = repartition_for_read(_read_shard_manifest(spark, folder))
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def read_token_windows(windows: DataFrame, folder: str) -> DataFrame:
    """Read the ``token_ids`` of each distinct ``(start, length)`` window of the global token stream.

    Only the blocks that overlap a window are decoded. Windows are truncated at the end of the stream;
    null, empty and out-of-range windows produce no row.
    """
    spark = windows.sparkSession
    uri = get_executor_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_folder(uri)
        for batch in batches:
            row_offset = 0
            for (file_name, offset), segments in itertools.groupby(
                batch.to_pylist(), lambda row: (row["file"], row["offset"])
            ):
                with filesystem.open_input_file(file_name) as file:
                    shard = _ShardReader(file, offset)
                    ids = [
                        shard.ids(segment["low"], segment["high"]).tobytes()
                        for segment in segments
                    ]
                yield batch.slice(row_offset, len(ids)).append_column(
                    "ids", pa.array(ids, pa.binary())
                )
                row_offset += len(ids)

    def explode_chunks(start_column: str, size_column: str) -> Column:
        bounds = (F.col(start_column), F.col(start_column) + F.col(size_column) - 1)
        return F.explode(
            F.sequence(*(F.floor(bound / _CHUNK_SIZE) for bound in bounds))
        ).alias("stretch")

    shards = _read_shard_manifest(spark, folder).select(
        explode_chunks("start", "n_tokens"), F.struct("*").alias("shard")
    )
    shards_by_chunk = shards.groupBy("stretch").agg(
        F.collect_list("shard").alias("shards")
    )
    window_chunks = (
        windows.select("start", "length")
        .filter("length > 0")
        .distinct()
        .select("*", explode_chunks("start", "length"))
    )
    start_in_shard = F.col("start") - F.col("shard.start")
    segments = (
        salted_join(window_chunks, shards_by_chunk, ["stretch"], "start")
        .withColumn("shard", F.explode("shards"))
        .withColumns(
            {
                "low": F.greatest(start_in_shard, F.lit(0)),
                "high": F.least(start_in_shard + F.col("length"), "shard.n_tokens"),
            }
        )
        .filter("low < high")
        .select("start", "length", "shard.file", "shard.offset", "low", "high")
        .sortWithinPartitions("file", "offset")
    )
    ordered_segments = F.sort_array(F.collect_list(F.struct("file", "offset", "ids")))[
        "ids"
    ]
    token_ids = F.aggregate(
        ordered_segments, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    decoded = segments.mapInArrow(
        read_partition, f"{segments.schema.toDDL()}, ids binary"
    )
    return decoded.groupBy("start", "length").agg(token_ids.alias("token_ids"))


def _read_shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest with each shard's global ``start`` offset. The running total covers only one row per file."""
    manifest = read_manifest(spark, folder)
    file_sizes = manifest.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    file_starts = file_sizes.select(
        "file",
        (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias("before"),
    )
    start = F.col("before") + F.col("start_in_file")
    return manifest.join(file_starts, "file").select(
        "file", "offset", "n_tokens", start.alias("start")
    )


def _serialize_shard(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> bytes:
    grammar, symbols = compress(ids)
    n_terminals = len(grammar.alphabet)
    symbol_dtype = f"<u{symbols.itemsize}"
    tokens_per_block = np.add.reduceat(
        grammar.lengths.take(symbols), np.arange(0, len(symbols), SEEK_INDEX_INTERVAL)
    )
    sizes = (
        len(doc_ids),
        doc_ids.null_count,
        n_terminals,
        len(grammar.rules),
        len(symbols),
    )
    tables = (
        doc_ids.drop_null().to_numpy().astype("<i8"),
        offsets[1:].astype("<u4"),
        grammar.alphabet.astype("<u4"),
        grammar.rules.astype(symbol_dtype),
        grammar.lengths[n_terminals:].astype("<u4"),
        sizes_to_offsets(tokens_per_block)[:-1].astype("<u4"),
        symbols.astype(symbol_dtype),
    )
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, _MAGIC, symbols.itemsize, *sizes),
            *(table.tobytes() for table in tables),
        ]
    )


class _ShardReader:
    """Loads a shard's tables up front and reads its symbols on demand."""

    def __init__(self, file: pa.NativeFile, offset: int):
        self._file = file
        file.seek(offset)
        header = file.read(struct.calcsize(_HEADER_FORMAT))
        (
            magic,
            symbol_bytes,
            n_docs,
            n_null_ids,
            n_terminals,
            n_rules,
            self._n_symbols,
        ) = struct.unpack(_HEADER_FORMAT, header)
        if magic != _MAGIC:
            raise ValueError(f"No token shard at byte {offset}")
        self._symbol = np.dtype(f"<u{symbol_bytes}")
        non_null_ids = pa.array(self._table("<i8", n_docs - n_null_ids))
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(n_null_ids, pa.int64()), non_null_ids]
        )
        self.doc_ends = self._table("<u4", n_docs).astype(np.int64)
        alphabet = self._table("<u4", n_terminals)
        rules = self._table(self._symbol, 2 * n_rules)
        lengths = np.append(np.ones(n_terminals, np.int64), self._table("<u4", n_rules))
        self._grammar = Grammar(
            alphabet, rules.reshape(-1, 2).astype(np.int64), lengths
        )
        self._marks = self._table(
            "<u4", -(-self._n_symbols // SEEK_INDEX_INTERVAL)
        ).astype(np.int64)
        self._symbols_at = file.tell()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, using the seek index to decode only the enclosing blocks."""
        start_block = np.searchsorted(self._marks, start, "right") - 1
        stop_block = np.searchsorted(self._marks, stop)
        self._file.seek(
            self._symbols_at + start_block * SEEK_INDEX_INTERVAL * self._symbol.itemsize
        )
        symbols = self._table(
            self._symbol,
            min(stop_block * SEEK_INDEX_INTERVAL, self._n_symbols)
            - start_block * SEEK_INDEX_INTERVAL,
        )
        return self._grammar.expand(symbols)[
            start - self._marks[start_block] : stop - self._marks[start_block]
        ]

    def _table(self, dtype: str | np.dtype, size: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read(size * np.dtype(dtype).itemsize), dtype, size
        )

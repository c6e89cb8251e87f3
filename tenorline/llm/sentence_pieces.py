"""SentencePiece encoding and decoding of whole texts, without a shuffle."""

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tenorline.llm.batches import (
    from_binary_array,
    limit_batch_bytes,
    sizes_to_offsets,
    cache_per_worker,
    iter_slices,
)
from tenorline.llm.piece_lattice import PieceLattice
from tenorline.llm.tokens import WordCache, flatten_token_ids

SPACE_SYMBOL = "▁"


def encode_pieces(
    docs: DataFrame, model_path: str, text_column: str = "text", ids_column: str = "ids"
) -> DataFrame:
    """Add or replace ``ids_column`` with each text's piece ids. Null stays null; empty text gives an empty array.

    SentencePiece only normalizes the text. ``PieceLattice`` segments it, once per distinct word in a batch.
    """
    limit_batch_bytes(docs.sparkSession)
    get_encoder = cache_per_worker(
        docs.sparkSession, PieceEncoder, Path(model_path).read_bytes()
    )

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            get_encoder().encode(texts[rows])
            for texts in batches
            for rows in iter_slices(texts)
        )

    return docs.withColumn(ids_column, encode(text_column))


def decode_pieces(
    df: DataFrame,
    model_path: str,
    ids_column: str = "ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Add or replace ``text_column`` with the normalized text decoded from each id array. Null stays null.

    Control ids are skipped, null and out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8
    bytes become U+FFFD. As in SentencePiece itself, a U+2581 in the original text decodes to a space.
    """
    limit_batch_bytes(df.sparkSession)
    get_decoder = cache_per_worker(
        df.sparkSession, PieceDecoder, Path(model_path).read_bytes()
    )

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            get_decoder().decode(id_lists[rows])
            for id_lists in batches
            for rows in iter_slices(id_lists, 1 << 20)
        )

    return df.withColumn(text_column, decode(ids_column))


def encode_and_verify(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Like ``encode_pieces``, but also add ``round_trip``: true if the ids decode to the text or the text is null.

    Encoding and decoding run in the same Python worker to avoid serializing the ids to the JVM and back.
    """
    limit_batch_bytes(docs.sparkSession)
    model = Path(model_path).read_bytes()
    get_codecs = cache_per_worker(
        docs.sparkSession, lambda data: (PieceEncoder(data), PieceDecoder(data)), model
    )

    @F.arrow_udf("ids array<int>, round_trip boolean")
    def check_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = get_codecs()
        for texts in (batch[rows] for batch in batches for rows in iter_slices(batch)):
            ids = encoder.encode(texts)
            is_match = pc.equal(decoder.decode(ids), texts).fill_null(True)
            yield pa.StructArray.from_arrays([ids, is_match], ["ids", "round_trip"])

    encoded = docs.withColumn("ids", check_round_trip(text_column))
    return encoded.withColumns(
        {"round_trip": F.col("ids.round_trip"), "ids": F.col("ids.ids")}
    )


class PieceEncoder:
    def __init__(self, model: bytes):
        lattice = PieceLattice(model)
        self._processor = lattice.processor
        # Text can be split at any character boundary whose two adjacent bytes never occur together in a piece.
        self._parts_at = np.ones((256, 256), bool)
        self._parts_at[:, 0x80:0xC0] = False
        for piece in map(str.encode, _pieces(self._processor)):
            self._parts_at[list(piece[:-1]), list(piece[1:])] = False
        self._words = WordCache(
            self._find_cuts, lambda words: flatten_token_ids(lattice.segment(words))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = [
            self._processor.normalize(text) if text else ""
            for text in texts.to_pylist()
        ]
        ids, offsets = self._words.encode(pa.array(normalized, pa.string()))
        # Collapse each run of out-of-vocabulary characters into a single unknown piece.
        unk_positions = np.flatnonzero(ids == self._processor.unk_id())
        duplicates = np.setdiff1d(
            unk_positions[1:][np.diff(unk_positions) == 1], offsets
        )
        ids = np.delete(ids, duplicates)
        offsets = offsets - np.searchsorted(duplicates, offsets)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids.view(np.int32), mask=texts.is_null()
        )

    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        return (
            np.flatnonzero(
                self._parts_at.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
            )
            + 1
        )


class PieceDecoder:
    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self._unknown = processor.unk_id()
        self._surfaces = pa.array(
            [
                _piece_to_bytes(processor, piece_id)
                for piece_id in range(processor.vocab_size())
            ]
        )
        has_dummy_prefix = processor.normalize("a").startswith(SPACE_SYMBOL)
        self._loses_blank = np.array(
            [
                has_dummy_prefix and piece.startswith(SPACE_SYMBOL)
                for piece in _pieces(processor)
            ]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.append(
            np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown),
            self._unknown,
        )
        data, offsets = from_binary_array(self._surfaces.take(ids), np.uint8)
        bounds = offsets[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        # Strip the dummy prefix (the leading space added by encoding) from the first non-empty piece.
        starts = (
            bounds
            + self._loses_blank[ids[np.searchsorted(offsets, bounds, "right") - 1]]
        )
        texts = pa.array(
            [
                _decode_utf8(data[start:stop].tobytes())
                for start, stop in zip(starts, bounds[1:])
            ],
            pa.string(),
        )
        return pc.if_else(id_lists.is_valid(), texts, None)


def _pieces(processor: SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(processor.vocab_size())))


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    if processor.is_byte(piece_id):
        return bytes.fromhex(processor.id_to_piece(piece_id)[3:5])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return processor.id_to_piece(piece_id).replace(SPACE_SYMBOL, " ").encode()


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]",
            "\N{REPLACEMENT CHARACTER}",
            raw.decode(errors="surrogateescape"),
        )

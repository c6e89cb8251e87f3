"""Segment normalized text into the pieces of a SentencePiece model.

A suffix array over a batch of words finds every occurrence of every piece. These lattice edges are
sorted by position and relaxed in order, recording the last piece on the best path to each position:

- In a unigram model, the best path has the highest total score.
- In a BPE model, it is the unique path on which every pair of adjacent pieces is reproduced by running
  BPE on the pair's characters (M. Berglund and B. van der Merwe, "Formalizing BPE tokenization", 2023).
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
from sentencepiece import SentencePieceProcessor

from tenorline.llm.batches import sizes_to_offsets
from tenorline.llm.suffix_array import (
    find_occurrences,
    build_pattern_matrix,
    text_to_symbols,
)

# Field numbers and enum values from SentencePiece's protobuf model format.
_PIECE_FIELD = 1
_TRAINER_FIELD = 2
_TYPE_FIELD = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_UNKNOWN_PENALTY = 10.0

_BATCH_CHARS = 1 << 19
_CACHED_PAIRS = 1 << 20


class PieceLattice:
    """Lattice-based segmenter for unigram and BPE models.

    Raises ``ValueError`` for word and character models, and for models with user-defined or unused pieces.
    """

    def __init__(self, model_proto: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model_proto)
        piece_types, (model_type,) = (
            _read_message_types(model_proto, field) or [_UNIGRAM]
            for field in (_PIECE_FIELD, _TRAINER_FIELD)
        )
        if model_type not in (_UNIGRAM, _BPE) or {_USER_DEFINED, _UNUSED} & set(
            piece_types
        ):
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces are supported"
            )
        self._relax = self._relax_merges if model_type == _BPE else self._relax_scores
        self._unknown = processor.unk_id()
        self._pieces = [
            processor.id_to_piece(piece_id) if piece_type == _NORMAL else ""
            for piece_id, piece_type in enumerate(piece_types)
        ]
        self._patterns = build_pattern_matrix(self._pieces)
        self._sizes = [len(piece) or 1 for piece in self._pieces]
        self._score_of = {
            piece: processor.get_score(piece_id)
            for piece_id, piece in enumerate(self._pieces)
            if piece
        }
        unk_score = min(self._score_of.values()) - _UNKNOWN_PENALTY
        self._scores = [self._score_of.get(piece, unk_score) for piece in self._pieces]
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._may_follow: list[dict[int, bool]] = [{} for _ in piece_types]

    def segment(self, words: list[str]) -> Iterator[list[int]]:
        """Yield each word's piece ids. Unknown characters use byte fallback if available, or else the unknown id."""
        end_offsets = itertools.accumulate(map(len, words))
        for _, batch in itertools.groupby(
            words, lambda _: next(end_offsets) // _BATCH_CHARS
        ):
            yield from self._segment_batch(list(batch))

    def _segment_batch(self, words: list[str]) -> Iterator[list[int]]:
        offsets = sizes_to_offsets([len(word) + 1 for word in words])
        symbols = text_to_symbols(" ".join([*words, ""]))
        symbols[offsets[1:] - 1] = 0
        backpointers = self._relax(*self._edges(symbols), len(symbols))
        sizes = self._sizes
        unk_id = self._unknown
        for word, start in zip(words, offsets.tolist()):
            ids, end = [], start + len(word)
            while end > start:
                piece_id = backpointers[end]
                end -= sizes[piece_id]
                if piece_id != unk_id:
                    ids.append(piece_id)
                elif self._byte_ids[0] != unk_id:
                    ids += (
                        self._byte_ids[byte]
                        for byte in reversed(word[end - start].encode())
                    )
                else:
                    ids.append(unk_id)
            yield ids[::-1]

    def _edges(self, symbols: np.ndarray) -> tuple[memoryview, memoryview]:
        """Return each edge's end position and piece id, sorted by end position and then longest first."""
        starts, piece_ids = find_occurrences(symbols, self._patterns)
        sizes = np.array(self._sizes)[piece_ids]
        is_unknown = symbols > 0
        is_unknown[starts[sizes == 1]] = False
        # Bit-pack each edge into one integer, which sorts much faster than three columns.
        packed_edges = starts + sizes << 32 | 1023 - sizes << 22 | piece_ids
        edges = np.sort(
            np.append(
                packed_edges,
                np.flatnonzero(is_unknown) + 1 << 32 | 1023 << 22 | self._unknown,
            )
        )
        return memoryview(edges >> 32), memoryview(edges & (1 << 22) - 1)

    def _relax_scores(
        self, ends: memoryview, piece_ids: memoryview, n_positions: int
    ) -> list[int]:
        backpointers = [self._unknown] * n_positions
        best_scores = [0.0] * n_positions
        sizes = self._sizes
        scores = self._scores
        last_end = 0
        for end, piece_id in zip(ends, piece_ids):
            score = best_scores[end - sizes[piece_id]] + scores[piece_id]
            if end != last_end or score > best_scores[end]:
                backpointers[end], best_scores[end], last_end = piece_id, score, end
        return backpointers

    def _relax_merges(
        self, ends: memoryview, piece_ids: memoryview, n_positions: int
    ) -> list[int]:
        backpointers = [self._unknown] * n_positions
        sizes = self._sizes
        pair_cache = self._may_follow
        last_end = 0
        for end, piece_id in zip(ends, piece_ids):
            if end != last_end:
                prev_id = backpointers[end - sizes[piece_id]]
                try:
                    is_valid_pair = pair_cache[piece_id][prev_id]
                except KeyError:
                    is_valid_pair = pair_cache[piece_id][prev_id] = (
                        self._survive_merging(prev_id, piece_id)
                    )
                if is_valid_pair:
                    backpointers[end], last_end = piece_id, end
        if sum(map(len, pair_cache)) > _CACHED_PAIRS:
            self._may_follow = [{} for _ in pair_cache]
        return backpointers

    def _survive_merging(self, left_id: int, right_id: int) -> bool:
        """Return whether running BPE on two pieces' characters reproduces them. The unknown piece counts as empty."""
        pieces = [
            piece for piece in (self._pieces[left_id], self._pieces[right_id]) if piece
        ]
        tokens = list("".join(pieces))
        while scores := [
            self._score_of.get(left + right, -math.inf)
            for left, right in itertools.pairwise(tokens)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
        return tokens == pieces


def _read_message_types(model_proto: bytes, field: int) -> list[int]:
    """Return the type of each message in a model field. Both the piece type and the model type default to 1."""
    return [
        dict(_iter_protobuf_fields(value)).get(_TYPE_FIELD, 1)
        for number, value in _iter_protobuf_fields(model_proto)
        if number == field
    ]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = iter(message)

    def read_varint(byte: int) -> int:
        return byte if byte < 0x80 else byte & 0x7F | read_varint(next(stream)) << 7

    for byte in stream:
        field_number, wire_type = divmod(read_varint(byte), 8)
        value = {1: 8, 5: 4}.get(wire_type) or read_varint(next(stream))
        yield field_number, (
            bytes(itertools.islice(stream, value)) if wire_type else value
        )

"""Text tokenization with a per-worker cache, so that each frequent word is encoded only once."""

import functools
import itertools
import os
import unicodedata
from collections.abc import Callable, Iterable
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tenorline.llm.batches import (
    to_binary_array,
    from_binary_array,
    limit_batch_bytes,
    sizes_to_offsets,
    cache_per_worker,
)

# Token ids are passed between operators as bytes of this dtype, which is also what training code memory-maps.
TOKEN_DTYPE = np.dtype("<u4")

MAX_CACHED_WORDS = 1_000_000

_PUNCTUATION = '!"#$%&()*+,-./:;?'

# The flattened token ids of a batch of texts, and the offsets that delimit each text's ids.
Encoded = tuple[np.ndarray, np.ndarray]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class WordCache:
    """Encodes texts word by word, with caching. ``find_boundaries`` returns byte offsets that no token can cross."""

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], Encoded],
    ):
        self._find_cuts = find_boundaries
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> Encoded:
        data, text_offsets = from_binary_array(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._find_cuts(data)] = True
        # Ignore a boundary before a text's last byte, since it may depend on the first byte of the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = from_binary_array(
            self._look_up(words.dictionary).take(words.indices), TOKEN_DTYPE
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        # Build the hash table on the batch's words, since there are far fewer of them than in the cache.
        matches = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = distinct_words.filter(cache_indices < 0)
        encoded = to_binary_array(
            *self._encode_words(
                misses.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
        )
        ids = pc.replace_with_mask(
            self._ids.take(pa.array(cache_indices, mask=cache_indices < 0)),
            cache_indices < 0,
            encoded,
        )
        # No eviction: frequent words appear early, so a full cache simply stops growing.
        if len(self._words) < MAX_CACHED_WORDS:
            is_short = pc.less_equal(pc.binary_length(misses), 32)
            self._words = pa.concat_arrays([self._words, misses.filter(is_short)])
            self._ids = pa.concat_arrays([self._ids, encoded.filter(is_short)])
        return ids


def flatten_token_ids(id_lists: Iterable[list[int]]) -> Encoded:
    ids, sizes = [], []
    for id_list in id_lists:
        ids += id_list
        sizes.append(len(id_list))
    return np.array(ids, TOKEN_DTYPE), sizes_to_offsets(sizes)


def make_document_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[pa.Array], Encoded]:
    """Return an executor-side function that encodes texts with a ``tokenizers`` file and appends ``end_id`` to each."""
    limit_batch_bytes(spark)
    get_word_cache = cache_per_worker(
        spark, load_tokenizer, Path(path).read_text(encoding="utf-8")
    )

    def encode(texts: pa.Array) -> Encoded:
        ids, offsets = get_word_cache().encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    return encode


def load_tokenizer(definition: str) -> WordCache:
    """Load a tokenizer, caching by word if its tokens respect word boundaries and encoding whole texts otherwise."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None

    def encode_texts(texts: list[str]) -> Encoded:
        return flatten_token_ids(
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    punctuation_samples = [f"the{char}end café{char * 2}" for char in _PUNCTUATION]
    probe = " and ".join(
        [
            "It's one, two.  Three!\n\nFour;\n five: six?) 12 345.\nEnd",
            *punctuation_samples,
            *added_tokens,
        ]
    )
    word_cache = WordCache(
        _find_word_boundaries, functools.partial(_encode_words_batched, tokenizer)
    )
    if tokenizer.pre_tokenizer and np.array_equal(
        word_cache.encode(pa.array([probe]))[0], encode_texts([probe])[0]
    ):
        return word_cache
    return WordCache(lambda _: np.empty(0, int), encode_texts)


def _encode_words_batched(tokenizer: Tokenizer, words: list[str]) -> Encoded:
    """Encode plain words in batches and split the ids by offset, since call overhead costs as much as a word."""
    ids, starts, chunk_sizes = [], [], []
    for is_plain, group in itertools.groupby(words, _is_plain_word):
        for chunk in map("".join, itertools.batched(group, 128 if is_plain else 1)):
            encoding = tokenizer.encode(chunk, add_special_tokens=False)
            ids += encoding.ids
            starts += map(itemgetter(0), encoding.offsets)
            chunk_sizes.append((len(chunk), len(encoding)))
    n_chars, n_tokens = np.array(chunk_sizes, int).reshape(-1, 2).T
    char_offsets = np.repeat(sizes_to_offsets(n_chars)[:-1], n_tokens) + np.array(
        starts, int
    )
    return np.array(ids, TOKEN_DTYPE), np.searchsorted(
        char_offsets, sizes_to_offsets(list(map(len, words)))
    )


def _is_plain_word(word: str) -> bool:
    """Return whether ``word`` is one space or newline followed by NFC-normalized, non-whitespace characters."""
    return (
        word[0] in " \n"
        and word.split() == [word[1:]]
        and unicodedata.is_normalized("NFC", word)
    )


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _letter_suffix_mask(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the last two UTF-8 bytes of each letter in ``characters``.

    Letters must remain letters when lowercased. This excludes the dotted capital I, whose lowercase
    form ends in a combining mark.
    """
    table = np.zeros((256, 256), bool)
    for *leading_bytes, last_byte in (
        character.encode() for character in characters if character.lower().isalpha()
    ):
        table[leading_bytes or slice(None), last_byte] = True
    return table


_IS_WHITESPACE = _byte_mask(b" \n")
_IS_PUNCTUATION = _byte_mask(_PUNCTUATION.encode())
# Whether a text ends in an ASCII, Latin or Cyrillic letter, indexed by its last two UTF-8 bytes.
_ENDS_IN_LETTER = _letter_suffix_mask(
    chr(code) for code in [*range(0x250), *range(0x400, 0x500)]
)
# In UTF-8, all non-ASCII whitespace starts with one of the four excluded bytes.
_STARTS_VISIBLE = _byte_mask(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of each space or newline directly before a word, and of punctuation after a letter."""
    candidates = np.flatnonzero(data[1:-1] < ord("A")) + 1
    candidate_bytes = data[candidates]
    space_offsets = candidates[_IS_WHITESPACE[candidate_bytes]]
    punct_offsets = candidates[_IS_PUNCTUATION[candidate_bytes]]
    follows_letter = _ENDS_IN_LETTER[data[punct_offsets - 2], data[punct_offsets - 1]]
    return np.append(
        space_offsets[_STARTS_VISIBLE[data[space_offsets + 1]]],
        punct_offsets[follows_letter],
    )

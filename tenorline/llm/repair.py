"""Re-Pair grammar compression of token ids.

Based on N. Larsson and A. Moffat, "Off-line dictionary-based compression" (2000). Each pass replaces
many frequent pairs at once; when two pairs overlap, the more frequent one takes priority.
"""

from dataclasses import dataclass

import numpy as np

from tenorline.llm.batches import to_binary_array, from_binary_array, sizes_to_offsets
from tenorline.llm.tokens import TOKEN_DTYPE

# Storing a rule and its length costs four symbols, so a rule needs at least five uses to save space.
MIN_PAIR_COUNT = 5
# Stop when a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.03

_HASH_TABLE_BITS = 18
# 64-bit Fibonacci hashing multiplier.
_FIBONACCI_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols index the token ids in ``alphabet`` first, followed by the ``rules``.

    Each rule is a pair of earlier symbols. ``lengths`` holds the number of ids each symbol expands to.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Decode any slice of symbols to token ids, expanding each distinct symbol in it only once."""
        is_used = np.zeros(len(self.lengths), bool)
        is_used[symbols] = True
        pending = np.flatnonzero(is_used)
        offsets = sizes_to_offsets(self.lengths[pending])
        ids = np.empty(offsets[-1], TOKEN_DTYPE)
        positions = offsets[:-1]
        while len(pending):
            is_rule = pending >= len(self.alphabet)
            ids[positions[~is_rule]] = self.alphabet[pending[~is_rule]]
            left, right = self.rules[pending[is_rule] - len(self.alphabet)].T
            pending = np.append(left, right)
            positions = np.append(
                positions[is_rule], positions[is_rule] + self.lengths[left]
            )
        expansion_indices = np.cumsum(is_used, dtype=np.int32) - 1
        return from_binary_array(
            to_binary_array(ids, offsets).take(expansion_indices.take(symbols)),
            TOKEN_DTYPE,
        )[0]


def compress(ids: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Compress ``ids`` into a grammar and a symbol sequence. Symbols are 16-bit unless the alphabet needs more."""
    is_used = np.zeros(int(ids.max(initial=0)) + 1, bool)
    is_used[ids] = True
    alphabet = np.flatnonzero(is_used).astype(TOKEN_DTYPE)
    max_symbols = max(1 << 16, len(alphabet) + (1 << 13))
    symbol_dtype = np.min_scalar_type(max_symbols - 1)
    symbols = (np.cumsum(is_used) - 1).astype(symbol_dtype).take(ids)
    rules = np.empty((0, 2), symbol_dtype)
    lengths = np.ones(len(alphabet), np.uint32)
    while len(symbols) > MIN_PAIR_COUNT:
        n_before = len(symbols)
        # Reserve half of the unused symbols for the longer phrases found in later passes.
        symbols, new_rules = _replace_pairs(
            symbols, len(lengths), (max_symbols - len(lengths)) // 2
        )
        rules = np.vstack([rules, new_rules])
        lengths = np.append(lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32))
        if len(symbols) > (1 - MIN_GAIN) * n_before:
            break
    return Grammar(alphabet, rules, lengths), symbols


def _replace_pairs(
    symbols: np.ndarray, next_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    ranks = _frequency_ranks(symbols, max_rules)
    positions = _select_non_overlapping_pairs(ranks)
    ranks = ranks[positions]
    is_frequent = np.bincount(ranks) >= MIN_PAIR_COUNT
    positions = positions[is_frequent[ranks]]
    rule_ids = (np.cumsum(is_frequent) - 1)[ranks[is_frequent[ranks]]]
    rules = np.empty((np.count_nonzero(is_frequent), 2), symbols.dtype)
    rule_positions = np.empty(len(rules), np.int64)
    rule_positions[rule_ids] = positions
    rules[:, 0], rules[:, 1] = symbols[rule_positions], symbols[rule_positions + 1]
    symbols[positions] = next_symbol + rule_ids
    return np.delete(symbols, positions + 1), rules


def _frequency_ranks(symbols: np.ndarray, max_rules: int) -> np.ndarray:
    """Rank each adjacent pair by frequency: higher is more frequent, and 0 means not among the top pairs."""
    bits = 8 * symbols.itemsize
    key_dtype = np.dtype(f"u{2 * symbols.itemsize}")
    keys = symbols[:-1].astype(key_dtype) << bits | symbols[1:]
    pairs, counts = np.unique(keys, return_counts=True)
    frequent_indices = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    top_indices = frequent_indices[
        np.argsort(-counts[frequent_indices], kind="stable")[:max_rules]
    ]
    ranked_pairs = np.append(key_dtype.type(0), pairs[top_indices[::-1]])

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (
            values * (_FIBONACCI_HASH_MULTIPLIER >> 64 - 2 * bits)
            >> 2 * bits - _HASH_TABLE_BITS
        )

    # On a hash collision, the less frequent pair is deferred to the next pass.
    hash_table = np.zeros(1 << _HASH_TABLE_BITS, symbols.dtype)
    np.maximum.at(
        hash_table,
        hash_to_slots(ranked_pairs),
        np.arange(len(ranked_pairs), dtype=symbols.dtype),
    )
    ranks = hash_table.take(hash_to_slots(keys))
    return ranks * (ranked_pairs.take(ranks) == keys)


def _select_non_overlapping_pairs(ranks: np.ndarray) -> np.ndarray:
    """Return the positions of pairs that outrank both neighbours, with a second round over the remaining gaps."""
    # In a run of identical symbols, break ties in favour of even positions.
    priority = np.pad(ranks << 1, 1)
    priority[1:-1:2] |= ranks[::2] > 0
    is_selected = np.zeros(len(priority), bool)
    for _ in range(2):
        is_selected[1:-1] |= (priority[1:-1] > priority[:-2]) & (
            priority[1:-1] > priority[2:]
        )
        priority[1:-1] *= ~(is_selected[:-2] | is_selected[1:-1] | is_selected[2:])
    return np.flatnonzero(is_selected[1:-1])

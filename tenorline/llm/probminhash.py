"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures that estimate it.

Based on O. Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability)
Jaccard similarity" (2020), and R. Moulton and Y. Jiang, "Maximally consistent sampling" (2018).
"""

from collections.abc import Sequence

import numpy as np
import xxhash

SLOT_DTYPE = np.dtype("<u2")

# The sorted 64-bit hashes of a text's shingles, and their occurrence counts.
Shingles = tuple[np.ndarray, np.ndarray]

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def weighted_shingles(text: str, width: int) -> Shingles:
    """Hash and count shingles of ``width`` lowercased words. A shorter text, even an empty one, is one shingle."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    shingles = np.zeros(max(len(words) - width + 1, 1), np.uint64)
    for offset in range(min(width, len(words))):
        shingles = shingles * _GOLDEN + word_hashes[offset : offset + len(shingles)]
    return np.unique(shingles, return_counts=True)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Return the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over all shared shingles i.

    This equals the standard Jaccard similarity if no shingle repeats. With shingles sorted by ``x / y``,
    the maximum switches arguments only once, at i, so cumulative sums give all the denominators.
    """
    positions = np.searchsorted(right[0], left[0]).clip(max=len(right[0]) - 1)
    is_shared = right[0][positions] == left[0]
    x = left[1][is_shared]
    y = right[1][positions[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_above = left[1].sum() - np.cumsum(x)
    y_below = right[1].sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_above / x + y_below / y)))


def compute_signatures(shingle_sets: Sequence[Shingles], n_slots: int) -> np.ndarray:
    """Return one ProbMinHash signature of ``n_slots`` slots per text.

    The probability that two texts match in a slot is their probability Jaccard similarity.

    Each shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a random
    slot, which keeps the shingle with the earliest arrival. A shingle stops once its arrival time exceeds
    the minimum time in every slot of its text, which for long texts is usually after one arrival.
    """
    elements = np.concatenate([hashes for hashes, _ in shingle_sets])
    inv_weights = 1 / np.concatenate([weights for _, weights in shingle_sets])
    text_index = np.repeat(
        np.arange(len(shingle_sets)), [len(hashes) for hashes, _ in shingle_sets]
    )
    min_times = np.full(len(shingle_sets) * n_slots, np.inf)
    min_elements = np.zeros(len(min_times), np.uint64)
    last_times, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        draws = np.arange(n_drawn, n_drawn + max(1, n_drawn // 2), dtype=np.uint64)[
            :, None
        ]
        bits = _mix_bits(elements + (draws + 1) * _GOLDEN)
        times = (
            last_times
            - np.cumsum(np.log(((bits >> 24) + 0.5) / 2**40), axis=0) * inv_weights
        )
        slot_index = text_index * n_slots + ((bits & 0xFFFFFF) * n_slots >> 24).view(
            np.int64
        )
        np.minimum.at(min_times, slot_index.ravel(), times.ravel())
        is_min = times == min_times[slot_index]
        min_elements[slot_index[is_min]] = np.broadcast_to(elements, is_min.shape)[
            is_min
        ]
        active = times[-1] < min_times.reshape(-1, n_slots).max(axis=1)[text_index]
        elements = elements[active]
        inv_weights = inv_weights[active]
        text_index = text_index[active]
        last_times = times[-1][active]
        n_drawn += len(draws)
    # Rehash with a per-slot salt before truncating, so that collisions are independent across slots.
    return _mix_bits(
        min_elements.reshape(-1, n_slots) + np.arange(n_slots, dtype=np.uint64)
    ).astype(SLOT_DTYPE)


def _mix_bits(bits: np.ndarray) -> np.ndarray:
    bits = (bits ^ bits >> 30) * _MIX_1
    bits = (bits ^ bits >> 27) * _MIX_2
    return bits ^ bits >> 31

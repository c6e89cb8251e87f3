"""Cross-polytope LSH with fast Hadamard rotations and multiprobe buckets.

Based on A. Andoni et al., "Practical and optimal LSH for angular distance" (2015).
"""

import numpy as np

# Number of rotated coordinates per hash, fixed so that recall is similar at any dimensionality.
NUM_AXES = 64


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in ``O(d log d)`` time."""
    dim = len(columns)
    for _ in range(dim.bit_length() - 1):
        even, odd = columns[0::2], columns[1::2]
        columns = np.concatenate([even + odd, even - odd])
    return columns / dim**0.5


def probe_buckets(
    unit_vectors: np.ndarray, n_tables: int, n_hashes: int, n_probes: int, seed: int
) -> np.ndarray:
    """Return ``n_probes`` distinct bucket ids per hash table for each unit vector.

    A hash is the signed axis nearest to the rotated vector, and a bucket id combines ``n_hashes`` hashes.
    Each additional probe replaces one hash with a next-nearest axis, in order of increasing similarity loss.
    """
    padded_dim = max(NUM_AXES, 1 << (unit_vectors.shape[1] - 1).bit_length())
    padded = np.zeros((padded_dim, len(unit_vectors)), np.float32)
    padded[: unit_vectors.shape[1]] = unit_vectors.T
    sign_flips = np.random.default_rng(seed).choice(
        np.float32([-1, 1]), (n_tables, n_hashes, 3, padded_dim, 1)
    )
    place_values = (2 * NUM_AXES) ** np.arange(n_hashes)[:, None]
    buckets = []
    for table, rotations in enumerate(sign_flips):
        rotated = np.stack(
            [_rotate(padded, rotation)[:NUM_AXES].T for rotation in rotations], axis=1
        )
        axes = np.argsort(-np.abs(rotated), axis=2)[:, :, :n_probes]
        projections = np.take_along_axis(rotated, axes, axis=2)
        hash_terms = (2 * axes + (projections < 0)) * place_values
        primary = table * (2 * NUM_AXES) ** n_hashes + hash_terms[:, :, :1].sum(axis=1)
        deltas = (hash_terms[:, :, 1:] - hash_terms[:, :, :1]).reshape(
            len(unit_vectors), -1
        )
        losses = (
            np.abs(projections[:, :, :1]) - np.abs(projections[:, :, 1:])
        ).reshape(len(unit_vectors), -1)
        buckets += [
            primary,
            primary
            + np.take_along_axis(deltas, np.argsort(losses)[:, : n_probes - 1], axis=1),
        ]
    return np.hstack(buckets)


def _rotate(columns: np.ndarray, sign_flips: np.ndarray) -> np.ndarray:
    for signs in sign_flips:
        columns = hadamard_transform(columns * signs)
    return columns

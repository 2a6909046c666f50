"""In-memory array routines for encoding vectors as pivot permutations and comparing them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logloom.llm.cells import iter_row_blocks

_KMEANS_ITERATIONS = 4


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with ``dim`` columns, zero-padding or truncating as needed."""
    vectors = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Fit unit-length pivots with spherical k-means, initialized from a shuffled sample's first distinct directions."""
    unit_vectors = _normalize_vectors(sample)
    pivots = unit_vectors[
        np.sort(np.unique(unit_vectors, axis=0, return_index=True)[1])[:num_pivots]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = pivots.copy()
        for rows in iter_row_blocks(len(unit_vectors), len(pivots)):
            np.add.at(
                cluster_sums,
                np.argmax(unit_vectors[rows] @ pivots.T, axis=1),
                unit_vectors[rows],
            )
        pivots = _normalize_vectors(cluster_sums)
    return pivots


def find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest pivots by cosine similarity, nearest first."""
    nearest = np.empty((len(vectors), k), np.uint16)
    for rows in iter_row_blocks(len(vectors), len(pivots)):
        neg_similarities = -_normalize_vectors(vectors[rows]) @ pivots.T
        top_indices = np.argpartition(neg_similarities, k - 1, axis=1)[:, :k]
        order = np.argsort(
            np.take_along_axis(neg_similarities, top_indices, axis=1), axis=1
        )
        nearest[rows] = np.take_along_axis(top_indices, order, axis=1)
    return nearest


def compute_pivot_ranks(queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the zero-based rank of every pivot by proximity to each query, indexed by ``[pivot, query]``."""
    ranks = np.empty((len(pivots), len(queries)), np.int16)
    ranks[
        find_nearest_pivots(queries, pivots, len(pivots)),
        np.arange(len(queries))[:, None],
    ] = np.arange(len(pivots))
    return ranks


def footrule_distance(permutations: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return Spearman's footrule (total rank displacement of a vector's pivots), indexed by ``[vector, query]``."""
    positions = np.arange(permutations.shape[1], dtype=np.int16)[:, None]
    distances = np.empty((len(permutations), ranks.shape[1]), np.int32)
    for rows in iter_row_blocks(len(permutations), 8 * len(positions) * ranks.shape[1]):
        displacements = ranks[permutations[rows]]
        displacements -= positions
        distances[rows] = np.abs(displacements, out=displacements).sum(
            axis=1, dtype=np.int32
        )
    return distances


def inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner products of row pairs, summing left to right so that identical vectors tie exactly."""
    products = np.empty(len(left_rows))
    for pairs in iter_row_blocks(len(products), 8 * left.shape[1]):
        products[pairs] = np.cumsum(
            left[left_rows[pairs]] * right[right_rows[pairs]], axis=1
        )[:, -1]
    return products


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True), np.finfo(vectors.dtype).tiny
    )
    return (
        scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    ).astype(np.float32)

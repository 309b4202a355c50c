"""Arrow/NumPy conversion and linear algebra for bounded batches of vectors within a task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_ROWS = 192
STRIP_CELLS = 65_536
MIN_STRIP_ROWS = 16
EXPONENT_THRESHOLD = 200
CHOLESKY_BLOCK_ROWS = 384


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. Inverse of :func:`to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def apply_in_chunks(
    func: Callable[..., np.ndarray], *matrices: np.ndarray
) -> np.ndarray:
    """Apply a row-wise function to zero-padded chunks of a fixed shape.

    Chunks fit in the CPU cache, and the fixed shape makes a row's rounding independent of the batch it arrives in.
    """
    n_rows = len(matrices[0])
    padded = [
        np.pad(matrix, ((0, -n_rows % CHUNK_ROWS), (0, 0))) for matrix in matrices
    ]
    results = [
        func(*(m[start : start + CHUNK_ROWS] for m in padded))
        for start in range(0, n_rows, CHUNK_ROWS)
    ]
    return np.concatenate(results)[:n_rows]


def _centre_and_scale(
    vectors: np.ndarray, centre: np.ndarray, bandwidth: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return centred, bandwidth-scaled vectors (clipped so squaring cannot overflow) and ``-0.5 * ||x||^2`` for each."""
    scaled = ((vectors - centre) / bandwidth).clip(-1e150, 1e150)
    return scaled, -0.5 * np.einsum("ij,ij->i", scaled, scaled)


def _exponent_by_differences(
    left: np.ndarray, right: np.ndarray, bandwidth: float
) -> np.ndarray:
    with np.errstate(over="ignore"):
        return -0.5 * sum(
            ((a[:, None] - b) / bandwidth) ** 2 for a, b in zip(left.T, right.T)
        )


def iter_kernel_strips(
    left: np.ndarray, right: np.ndarray, bandwidth: float, height: int | None = None
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the Gaussian kernel matrix between the rows of two matrices as ``(row slice, strip)`` pairs.

    Squared distances come from a single matrix product. This loses precision when both points are far from
    the bulk of the data, so those few outlier pairs are recomputed from coordinate differences.
    """
    sample = np.sort(right[:: len(right) // 15 + 1], axis=0)
    (a, a_norm_term), (b, b_norm_term) = (
        _centre_and_scale(side, sample[len(sample) // 2], bandwidth)
        for side in (left, right)
    )
    a = np.column_stack([a, a_norm_term, np.ones(len(a))])
    b = np.vstack([b.T, np.ones(len(b)), b_norm_term])
    outlier_cols = np.flatnonzero(b_norm_term < -EXPONENT_THRESHOLD)
    height = height or max(STRIP_CELLS // len(right), MIN_STRIP_ROWS)
    for start in range(0, len(left), height):
        rows = slice(start, start + height)
        exponent = a[rows] @ b
        if len(outlier_cols):
            outlier_rows = np.flatnonzero(a_norm_term[rows] < -EXPONENT_THRESHOLD)
            exact = _exponent_by_differences(
                left[rows][outlier_rows], right[outlier_cols], bandwidth
            )
            exponent[np.ix_(outlier_rows, outlier_cols)] = exact
        yield rows, np.exp(np.minimum(exponent, 0.0, out=exponent), out=exponent)


def kernel_block(left: np.ndarray, right: np.ndarray, bandwidth: float) -> np.ndarray:
    """Compute the full kernel matrix as a single strip from :func:`iter_kernel_strips`."""
    return next(iter_kernel_strips(left, right, bandwidth, height=len(left)))[1]


def inverse_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix's Cholesky factor by block recursion, since NumPy has no triangular solver."""

    def invert_triangular(lower: np.ndarray) -> np.ndarray:
        if (half := len(lower) // 2) < MIN_STRIP_ROWS:
            return np.linalg.inv(lower)
        top_inv = invert_triangular(lower[:half, :half])
        bottom_inv = invert_triangular(lower[half:, half:])
        return np.block(
            [
                [top_inv, lower[:half, half:]],
                [-bottom_inv @ lower[half:, :half] @ top_inv, bottom_inv],
            ]
        )

    return invert_triangular(np.linalg.cholesky(matrix))


def solve_ridge(
    points: np.ndarray, labels: np.ndarray, bandwidth: float, penalty: float
) -> np.ndarray:
    """Solve ``(K + penalty I) alpha = labels`` with a blocked Cholesky factorisation that stores only half of K."""
    alpha, factor_rows = labels.astype(float), []
    for block in (
        slice(start, start + CHOLESKY_BLOCK_ROWS)
        for start in range(0, len(points), CHOLESKY_BLOCK_ROWS)
    ):
        strip, pivot = np.hsplit(
            kernel_block(points[block], points[: block.stop], bandwidth), [block.start]
        )
        for cols, prev_strip, inverse in factor_rows:
            strip[:, cols] = (
                strip[:, cols] - strip[:, : cols.start] @ prev_strip.T
            ) @ inverse.T
        inverse = inverse_cholesky(
            pivot + penalty * np.eye(len(pivot)) - strip @ strip.T
        )
        alpha[block] = inverse @ (alpha[block] - strip @ alpha[: block.start])
        factor_rows.append((block, strip, inverse))
    for block, strip, inverse in reversed(factor_rows):
        alpha[block] = alpha[block] @ inverse
        alpha[: block.start] -= alpha[block] @ strip
    return alpha

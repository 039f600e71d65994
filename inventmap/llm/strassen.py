"""Strassen's algorithm (1969) for int64 matrix multiplication, using seven half-size products instead of eight.

Unlike floats, integers have no rounding error, so the extra additions lose no accuracy. Intermediate overflow
is also harmless: every step holds modulo 2 ** 64, so an entry is exact whenever its final value fits in int64.
"""

import numpy as np

# Below this size in any dimension, another recursion level costs more in additions than it saves in multiplication.
LEAF_SIZE = 16


def multiply(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Compute ``left @ right`` for matrices of any shape, zero-padding them so that every level splits evenly."""
    levels = max((min(*left.shape, right.shape[1]) // leaf_size).bit_length() - 1, 0)
    operands = (np.ascontiguousarray(matrix, np.int64) for matrix in (left, right.T))
    padded = (
        np.pad(matrix, [(0, -size % 2**levels) for size in matrix.shape])
        for matrix in operands
    )
    return _multiply_transposed(*padded, levels)[: len(left), : right.shape[1]]


def _multiply_transposed(a: np.ndarray, b: np.ndarray, levels: int) -> np.ndarray:
    """Compute ``a @ b.T``. Storing the second operand transposed lets the base case read both in row-major order."""
    if not levels:
        return np.einsum("ik,jk->ij", a, b)
    (a11, a12, a21, a22), (b11, b21, b12, b22) = _split_quadrants(a), _split_quadrants(
        b
    )
    result = np.empty((len(a), len(b)), np.int64)
    c11, c12, c21, c22 = _split_quadrants(result)

    m1 = _multiply_transposed(a11 + a22, b11 + b22, levels - 1)
    m2 = _multiply_transposed(a21 + a22, b11, levels - 1)
    m3 = _multiply_transposed(a11, b12 - b22, levels - 1)
    m4 = _multiply_transposed(a22, b21 - b11, levels - 1)
    m5 = _multiply_transposed(a11 + a12, b22, levels - 1)
    m6 = _multiply_transposed(a21 - a11, b11 + b12, levels - 1)
    m7 = _multiply_transposed(a12 - a22, b21 + b22, levels - 1)
    c11[:], c12[:] = m1 + m4 - m5 + m7, m3 + m5
    c21[:], c22[:] = m2 + m4, m1 - m2 + m3 + m6
    return result


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    rows = len(matrix) // 2
    columns = matrix.shape[1] // 2
    return (
        matrix[:rows, :columns],
        matrix[:rows, columns:],
        matrix[rows:, :columns],
        matrix[rows:, columns:],
    )

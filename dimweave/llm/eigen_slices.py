"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

How many eigenvalues lie below a shift is the number of negative pivots in the LDLᵀ factors of the shifted
matrix. Such counts isolate each eigenvalue in an interval of its own, Rayleigh quotient iteration finds it
from there, and counts on both sides of the result certify its number.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues.

    Reflections keep the inertia at every shift, and LDLᵀ of this form needs no pivoting to count right.
    """
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


class Inertia:
    """Counts of eigenvalues above a shift."""

    def __init__(self, matrix: np.ndarray):
        diagonal, beside = tridiagonal(matrix)
        self.diagonal, self.squares = diagonal.tolist(), [0.0, *(beside ** 2).tolist()]
        reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
        self.low, self.high = float(min(diagonal - reach)), float(max(diagonal + reach))
        self.scale = max(abs(self.low), abs(self.high), np.finfo(float).tiny)

    def above(self, shift: float) -> int:
        positive, pivot = 0, 1.0
        for value, square in zip(self.diagonal, self.squares):
            pivot = value - shift - square / pivot
            if pivot == 0:
                pivot = -EPS * self.scale
            positive += pivot > 0
        return positive


def isolate(inertia: Inertia, number: int) -> tuple[float, float]:
    """An interval that holds eigenvalue ``number`` from the top alone, or one as narrow as rounding allows."""
    margin = 4 * EPS * inertia.scale
    low, high = inertia.low - margin, inertia.high + margin
    while high - low > margin and not (inertia.above(low) == number and inertia.above(high) == number - 1):
        middle = (low + high) / 2
        if inertia.above(middle) >= number:
            low = middle
        else:
            high = middle
    return low, high


def _solved(matrix: np.ndarray, shift: float, vector: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
    """One inverse step, kept at right angles to the vectors found before."""
    shifted = matrix - shift * np.eye(len(matrix))
    try:
        out = np.linalg.solve(shifted, vector)
    except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
        out = np.linalg.solve(shifted + EPS * np.abs(matrix).max() * np.eye(len(matrix)), vector)
    for other in found:
        out = out - (other @ out) * other
    return out / np.linalg.norm(out)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues in falling order, and their unit eigenvectors as rows.

    Only eigenvalues clearly above zero are returned, so there may be fewer. The vectors of equal
    eigenvalues are some orthogonal ones of their space.
    """
    width = len(matrix)
    values, vectors = [], []
    if not width or not np.abs(matrix).max() > 0:
        return np.zeros(0), np.zeros((0, width))
    inertia = Inertia(matrix)
    tolerance = 16 * width * EPS * inertia.scale
    for number in range(1, min(count, width) + 1):
        low, high = isolate(inertia, number)
        if high <= tolerance:
            break
        while True:
            value = (low + high) / 2
            vector = _solved(matrix, value, np.cos(np.arange(1, width + 1) * number), vectors)
            vector = _solved(matrix, value, vector, vectors)
            for _ in range(20):
                quotient = vector @ matrix @ vector
                if not low <= quotient <= high:
                    break  # on its way to a neighbour: start again from a narrower interval
                error = np.linalg.norm(matrix @ vector - quotient * vector)
                value = quotient
                if error <= tolerance / 4:
                    break
                vector = _solved(matrix, quotient, vector, vectors)
            quotient = vector @ matrix @ vector
            settled = np.linalg.norm(matrix @ vector - quotient * vector) <= tolerance
            certain = inertia.above(quotient - tolerance) >= number > inertia.above(quotient + tolerance)
            if settled and certain or high - low <= 4 * EPS * inertia.scale:
                break
            middle = (low + high) / 2
            low, high = (middle, high) if inertia.above(middle) >= number else (low, middle)
        if quotient <= tolerance:
            break
        values.append(quotient)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(-1, width)

"""Eigenvalues and eigenvectors of a scatter matrix, kept current one vector at a time.

A spectrum holds how many vectors it has seen, their exact sums, and the
decomposition of the scatter matrix around their mean. A new vector moves the
mean and adds a matrix of rank one; the new eigenvalues are the roots of the
secular equation. Spectra of different parts combine by such steps as well.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: Most steps towards a root; four or five are usual.
STEPS = 40


def _secular_roots(apart: np.ndarray, squares: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Distances of each value to each root of 1 + sum(squares / (values - root)) = 0.

    apart: distance of each value (row) to each root's left neighbour (column).
    gaps: the interval after each value in which its root lies. A root is sought
    from the nearer end of its interval, as a distance from there, so that it
    keeps its digits when it is close. Each step solves the equation with the
    pole at that end kept and the other terms as a straight line.
    """
    size = len(squares)
    inner = np.arange(size) < size - 1
    from_right = inner & (1 + squares @ (1 / (apart - gaps / 2)) < 0)
    apart = apart - np.where(from_right, gaps, 0)
    low = np.where(from_right, -gaps / 2, 0)
    high = np.where(from_right, 0, np.where(inner, gaps / 2, gaps))
    side = np.where(from_right, -1.0, 1.0)
    ends = np.arange(size) + from_right
    pole = squares[ends]
    root = (low + high) / 2
    for _ in range(STEPS):
        near = 1 / (apart - root)
        whole = 1 + squares @ near
        low, high = np.where(whole < 0, root, low), np.where(whole < 0, high, root)
        slope = np.maximum(squares @ (near * near) - pole / root**2, 1e-300)
        level = whole + pole / root - slope * root
        far = np.sqrt(level * level + 4 * slope * pole)
        same = level * side >= 0
        step = np.where(same, 2 * pole / np.where(same, level + side * far, 1), (side * far - level) / (2 * slope))
        moved = np.abs(step - root) > 1e-13 * np.abs(root)
        root = np.where((step > low) & (step < high) | ~moved, step, (low + high) / 2)
        if not moved.any():
            break
    return apart - root


def rank_one_update(values: np.ndarray, z: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(values) + weight * z zᵀ, for ascending values and weight > 0.

    Entries of z that are as good as zero keep their eigenpair, and of equal
    values all but one are turned to such a zero: both are deflated, and only
    the rest enters the secular equation.
    """
    vectors = np.eye(len(values))
    scale = max(values[-1], weight * float(z @ z))
    if scale == 0:
        return values, vectors
    tiny = 1e-15 * scale
    equal = np.flatnonzero(np.diff(values) <= tiny)
    z = z.copy()
    for i in equal:
        length = np.hypot(z[i], z[i + 1])
        if length > 0:
            c, s = z[i + 1] / length, z[i] / length
            z[i], z[i + 1] = 0.0, length
            left, right = vectors[:, i].copy(), vectors[:, i + 1].copy()
            vectors[:, i], vectors[:, i + 1] = c * left - s * right, s * left + c * right
    live = np.flatnonzero(weight * z * z > tiny * 1e-3)
    if len(live):
        d, w = values[live], z[live]
        apart = _secular_roots(d[:, None] - d, weight * w * w, np.append(np.diff(d), weight * float(w @ w)))
        # the vector that has exactly these roots, which keeps the eigenvectors orthogonal
        others = d - d[:, None]
        np.fill_diagonal(others, 1)
        fitted = np.abs(np.prod(apart / others, axis=1))
        turned = (np.sqrt(fitted) * np.sign(w))[:, None] / apart
        turned /= np.sqrt((turned * turned).sum(axis=0))
        if len(equal):
            vectors[:, live] = vectors[:, live] @ turned
        else:
            vectors[np.ix_(live, live)] = turned
        values = values.copy()
        values[live] = d - np.diag(apart)
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Count, sums and decomposed scatter matrix of integer vectors."""

    def __init__(self, count: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.count, self.sums, self.values, self.vectors = count, sums, values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, dtype=np.int64), np.zeros(size), np.eye(size))

    def _turn(self, direction: np.ndarray, weight: float) -> None:
        self.values, turned = rank_one_update(self.values, direction @ self.vectors, weight)
        self.vectors = self.vectors @ turned

    def add(self, vectors: Iterable[np.ndarray]) -> None:
        for x in vectors:
            if self.count:
                self._turn((self.count * x - self.sums) / self.count, self.count / (self.count + 1))
            self.count += 1
            self.sums = self.sums + x

    def combine(self, other: Spectrum) -> None:
        """Take in another part: its own spectrum, and the distance between the two means."""
        if other.count and self.count:
            apart = other.sums / other.count - self.sums / self.count
            self._turn(apart, self.count * other.count / (self.count + other.count))
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self._turn(vector, value)
        self.count += other.count
        self.sums = self.sums + other.sums
        self.vectors = np.linalg.qr(self.vectors)[0]

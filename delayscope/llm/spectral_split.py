"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of the matrix less a shift has eigenvalue 1 where the matrix lies above
the shift and -1 where it lies below, so it yields projectors on two invariant subspaces.
Each is split in turn until single directions remain.  Polar factors come from
the QR-based dynamically weighted Halley iteration, which needs about six steps however
close the shift is to an eigenvalue.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix."""
    x, low, eye = a / np.linalg.norm(a), _EPS, np.eye(len(a))
    for _ in range(40):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        wa = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)))
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, eye]))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[: len(a)] @ q[len(a) :].T
        step, x = np.linalg.norm(new - x), new
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
        if step < 1e-14 * len(a):
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces, the one with the larger eigenvalues first."""
    diagonal, best = np.diag(a), None
    # The mean always lies between the least and the greatest eigenvalue; the median splits more evenly.
    for shift in (np.median(diagonal), diagonal.mean(), *np.quantile(diagonal, (0.25, 0.75, 0.4, 0.6))):
        shifted = a - shift * np.eye(len(a))
        if not shifted.any():
            continue
        projector = (polar_factor(shifted) + np.eye(len(a))) / 2
        above = int(round(np.trace(projector)))
        if not 0 < above < len(a):
            continue
        mixed = projector @ np.random.default_rng(0).standard_normal((len(a), above))
        mixed = projector @ np.linalg.qr(mixed)[0]
        q, _ = np.linalg.qr(mixed, mode="complete")
        upper, lower = q[:, :above], q[:, above:]
        coupling = np.linalg.norm(lower.T @ a @ upper)
        if best is None or coupling < best[0]:
            best = coupling, upper, lower
        if coupling <= 10 * _EPS * len(a) * np.linalg.norm(a):
            break
    if best is None:  # no shift tells the eigenvalues apart, so any directions do
        return np.eye(len(a))[:, :1], np.eye(len(a))[:, 1:]
    return best[1:]


def _directions(a: np.ndarray, scale: float) -> np.ndarray:
    off = a - np.diag(np.diag(a))
    if len(a) == 1 or np.linalg.norm(off) <= _EPS * scale:
        return np.eye(len(a))
    parts = []
    for basis in _halves(a):
        inner = basis.T @ a @ basis
        parts.append(basis @ _directions((inner + inner.T) / 2, scale))
    return np.hstack(parts)


def principal_directions(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and their unit eigenvectors as columns.

    The largest entry of each vector is positive.
    """
    vectors = _directions(a, np.linalg.norm(a))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])

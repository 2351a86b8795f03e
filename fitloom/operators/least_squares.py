"""NumPy routines for alternating least squares, applied to the members or ratings within a single task.

A member's normal equations are stored as the pairwise products of the other side's factors and the rating, summed
over the member's ratings. Partial sums can be merged, so one member's ratings may span any number of tasks.
"""

from dataclasses import dataclass

import numpy as np

from fitloom.functions.arrays import mix_hash64
from fitloom.functions.draws import DEFAULT_SEED


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. Each vector's L2 regularization weight is ``penalty`` times its number of ratings."""

    rank: int = 8
    iterations: int = 8
    penalty: float = 0.1
    seed: int = DEFAULT_SEED


def init_factors(member_ids: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """Generate unit vectors by hashing the ids and seed, so initialization is independent of partitioning."""
    hashes = mix_hash64(
        mix_hash64(member_ids)[:, None]
        + mix_hash64(mix_hash64(np.array([seed])) + np.arange(rank, dtype=np.uint64))
    )
    vectors = ((hashes >> 12) + 0.5) / 2.0**52 - 0.5
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sum_normal_equations(terms: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sum the pairwise products of terms for each member, returning one array per product.

    ``terms`` has one row per term, and ``offsets`` gives the start index of each member's ratings.
    """
    return [
        np.add.reduceat(terms[i] * terms[j], offsets)
        for i, j in zip(*np.triu_indices(len(terms)))
    ]


def solve_normal_equations(
    equations: np.ndarray, n_ratings: np.ndarray, rank: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the regularized least-squares factor vector and its RMSE for each row of ``equations``."""
    rows, columns = np.triu_indices(rank + 1)
    sums = np.empty((len(n_ratings), rank + 1, rank + 1))
    sums[:, rows, columns] = sums[:, columns, rows] = equations
    gram = sums[:, :rank, :rank] + penalty * n_ratings[:, None, None] * np.eye(rank)
    try:
        factors = np.linalg.solve(gram, sums[:, :rank, rank:])[..., 0]
    except np.linalg.LinAlgError:
        factors = (np.linalg.pinv(gram, hermitian=True) @ sums[:, :rank, rank:])[..., 0]
    residual_coeffs = np.column_stack([factors, -np.ones(len(factors))])
    squared_errors = (residual_coeffs[:, None] @ sums @ residual_coeffs[..., None])[
        :, 0, 0
    ].clip(min=0)
    return factors, np.sqrt(squared_errors / n_ratings)

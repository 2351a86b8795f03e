"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process, vectorized over dishes.

Predictions depend on the seating arrangement only through each dish's table count. Dishes in a restaurant are
coupled through its total table count, but are conditionally independent given an auxiliary gamma variable, the
*mass*. Given the mass, a dish's ``c`` customers occupy ``t`` tables with probability proportional to
``S(c, t) * weight**t``, where ``S`` are the generalized Stirling numbers and ``weight`` is
discount * mass * parent probability.
"""

import math
from dataclasses import dataclass

import numpy as np

_MAX_TABULATED_CUSTOMERS = 512
_CELLS_PER_BATCH = 2**18
_BISECTION_STEPS = 50


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "discount must lie between 0 and 1, and strength be positive"
            )

    def predict(
        self, customers, tables, total_customers, total_tables, parent_probability
    ):
        """Return the predictive probability of a dish for a restaurant's next customer."""
        backoff = (self.strength + self.discount * total_tables) * parent_probability
        return (customers - self.discount * tables + backoff) / (
            self.strength + total_customers
        )

    def guess_tables(self, customers: np.ndarray) -> np.ndarray:
        """Return initial table counts for the sampler."""
        return np.rint(customers**self.discount).astype(np.int64)

    def draw_mass(self, total_tables, rng: np.random.Generator):
        """Sample each restaurant's auxiliary gamma variable given its total table count."""
        return rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self, customers: np.ndarray, dish_mass: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Resample each dish's table count. ``dish_mass`` is the restaurant's mass times the parent probability.

        Uses tabulated Stirling numbers for up to 512 customers and a saddle-point approximation above that.
        """
        weights = np.maximum(self.discount * np.asarray(dish_mass, float), 1e-300)
        n_buckets = (
            min(int(customers.max(initial=1)), _MAX_TABULATED_CUSTOMERS) - 1
        ).bit_length()
        tables = np.minimum(customers, 1)
        log_stirling = log_stirling_numbers(2**n_buckets, self.discount)
        for width in 2 ** np.arange(1, n_buckets + 1):
            bucket = np.flatnonzero((customers > width // 2) & (customers <= width))
            for dishes in np.array_split(
                bucket, len(bucket) * width // _CELLS_PER_BATCH + 1
            ):
                odds = log_stirling[customers[dishes], 1 : width + 1].T.copy()
                odds += np.outer(np.arange(width), np.log(weights[dishes]))
                odds = np.cumsum(np.exp(odds - odds.max(axis=0)), axis=0)
                tables[dishes] = 1 + (odds < rng.random(len(dishes)) * odds[-1]).sum(
                    axis=0
                )
        is_large = customers > _MAX_TABULATED_CUSTOMERS
        if is_large.any():
            tables[is_large] = self._draw_many_tables(
                customers[is_large], weights[is_large], rng
            )
        return tables

    def draw_shares(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        dish_mass: float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample a restaurant's unnormalized dish distribution given its seating, assuming a uniform parent.

        Occupied tables contribute a gamma variable. Empty tables contribute an exponentially tilted stable
        variable, drawn as a sum of terms by rejection sampling from Kanter's representation.
        """
        discount = self.discount
        n_terms = math.ceil(dish_mass)
        shares = rng.gamma(customers - discount * tables)
        for _ in range(n_terms):
            pending = np.arange(len(customers))
            while len(pending):
                angle = rng.uniform(1e-12, np.pi, len(pending))
                exp_sample = rng.exponential(size=len(pending))
                scale = (
                    dish_mass
                    / n_terms
                    / np.sin(angle)
                    * (np.sin((1 - discount) * angle) / exp_sample) ** (1 - discount)
                )
                stable = np.sin(discount * angle) * scale ** (1 / discount)
                accepted = stable < rng.exponential(size=len(pending))
                shares[pending[accepted]] += stable[accepted]
                pending = pending[~accepted]
        return shares

    def _draw_many_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample approximate table counts for large customer counts from a moment-matched binomial.

        Excluding the first customer's table, the count is Poisson, conditioned on the table sizes summing to the
        customer count. The mean and variance come from tilting the sizes so that this holds in expectation.
        """
        discount = self.discount
        low = np.full(len(customers), -60.0)
        high = np.full(len(customers), 60.0)
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            odds = np.exp(mid)
            first_size = (1 - discount) * odds
            others_size = weights * odds / (1 + odds) ** discount
            exceeds_target = 1 + first_size + others_size > customers
            low = np.where(exceeds_target, low, mid)
            high = np.where(exceeds_target, mid, high)
        mean = -weights / discount * np.expm1(-discount * np.log1p(odds))
        size_variance = first_size * (1 + odds) + others_size * (1 + first_size)
        success_probability = np.maximum(
            others_size / size_variance * others_size / mean, 1e-6
        )
        n_trials = np.ceil(mean / success_probability).astype(np.int64)
        return np.minimum(
            1 + rng.binomial(n_trials, np.minimum(mean / n_trials, 1)), customers
        )


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Return log generalized Stirling numbers, indexed by ``[c, t]`` for ``c`` customers at ``t`` tables."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    np.fill_diagonal(log_stirling, 0)
    for n in range(1, max_customers):
        existing_table_term = log_stirling[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        log_stirling[n + 1, 1 : n + 1] = np.logaddexp(
            log_stirling[n, :n], existing_table_term
        )
    return log_stirling

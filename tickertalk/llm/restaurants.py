"""Sampling and prediction for the Pitman-Yor Chinese restaurant process.

A seating arrangement is stored as the table count per dish, which is sufficient for prediction
(Teh 2006, "A Bayesian interpretation of interpolated Kneser-Ney").
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tickertalk.llm.arrays import run_offsets, run_starts

# Maximum customers per dish for which table counts are sampled using precomputed Stirling numbers.
MAX_TABULATED_CUSTOMERS = 128


@dataclass(frozen=True)
class PitmanYorPrior:
    """The prior for one level of a hierarchical Pitman-Yor process."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength must be positive"
            )

    def predict(
        self, customer_counts, table_counts, total_customers, total_tables, parent_prob
    ) -> np.ndarray:
        """Return a dish's predictive probability, given its probability `parent_prob` in the parent distribution."""
        new_table_weight = (self.strength + self.discount * total_tables) * parent_prob
        return (customer_counts - self.discount * table_counts + new_table_weight) / (
            self.strength + total_customers
        )

    def draw_openness(
        self, total_tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the auxiliary new-table weight, which makes a restaurant's dishes conditionally independent."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self, customer_counts: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count for each dish, resampling all of its customers as one block.

        A dish's rate is the auxiliary weight from `draw_openness` times its weight in the parent. The probability of
        `t` tables is proportional to `rate ** t` times the generalised Stirling number of its customer count and `t`.
        """
        table_counts = np.minimum(customer_counts, 1)
        log_rates = np.log(np.maximum(rates, np.finfo(float).tiny))
        log_stirling = self._log_stirling()
        exact_indices = np.flatnonzero(
            (customer_counts > 1) & (customer_counts <= MAX_TABULATED_CUSTOMERS)
        )
        exact_indices = exact_indices[
            np.argsort(customer_counts[exact_indices].astype(np.uint16), kind="stable")
        ]
        for start, end in pairwise(
            run_offsets(run_starts(customer_counts[exact_indices]))
        ):
            count = customer_counts[exact_indices[start]]
            for batch_indices in np.array_split(
                exact_indices[start:end], (end - start) * count // 2**20 + 1
            ):
                log_weights = (
                    log_stirling[count, 1 : count + 1, None]
                    + np.arange(count)[:, None] * log_rates[batch_indices]
                )
                cumulative_weights = np.exp(
                    log_weights - log_weights.max(axis=0)
                ).cumsum(axis=0)
                table_counts[batch_indices] += (
                    cumulative_weights
                    < rng.random(len(batch_indices)) * cumulative_weights[-1]
                ).sum(axis=0)
        approx_indices = np.flatnonzero(customer_counts > MAX_TABULATED_CUSTOMERS)
        remaining_customers = customer_counts[approx_indices] - 1
        table_counts[approx_indices] += rng.binomial(
            remaining_customers,
            self._opening_share(remaining_customers, log_rates[approx_indices]),
        )
        return table_counts

    def _log_stirling(self) -> np.ndarray:
        """Compute the log generalised Stirling numbers (total seating weights), indexed by `[customers, tables]`."""
        log_stirling = np.full(
            (MAX_TABULATED_CUSTOMERS + 1, MAX_TABULATED_CUSTOMERS + 1), -np.inf
        )
        log_stirling[1, 1] = 0
        for n in range(1, MAX_TABULATED_CUSTOMERS):
            table_counts = np.arange(1, n + 1)
            log_stirling[n + 1, table_counts] = log_stirling[n, table_counts] + np.log(
                n - self.discount * table_counts
            )
            log_stirling[n + 1, table_counts + 1] = np.logaddexp(
                log_stirling[n + 1, table_counts + 1], log_stirling[n, table_counts]
            )
        return log_stirling

    def _opening_share(
        self, customer_counts: np.ndarray, log_rates: np.ndarray
    ) -> np.ndarray:
        """Estimate the fraction of customers that open a table, using a saddle-point approximation for large counts.

        Newton's method solves `rate * z * (1 - z) ** (discount - 1) = customer_counts` for the logit of `z`.
        """
        target = np.log(customer_counts) - log_rates
        logit = np.zeros(len(customer_counts))
        for _ in range(20):
            softplus = np.logaddexp(0, logit)
            logit -= (logit - self.discount * softplus - target) / (
                1 - self.discount * np.exp(logit - softplus)
            )
        return np.minimum(
            -np.expm1(-self.discount * np.logaddexp(0, logit))
            * np.exp(-target)
            / self.discount,
            1,
        )

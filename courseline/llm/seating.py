"""Vectorized Gibbs sampling of table counts in Pitman-Yor Chinese restaurant processes.

The c customers of a dish occupy t tables with probability proportional to S(c, t) * weight ** t,
where S is a generalised Stirling number. Dishes are coupled only through the restaurant's total
table count, and one auxiliary Gamma variable per restaurant makes them conditionally independent
(Teh 2006; Buntine and Hutter 2012). All dishes of all restaurants can then be resampled in parallel.
"""

from typing import NamedTuple

import numpy as np

from courseline.llm.arrays import group_indices

MAX_EXACT_CUSTOMERS = 64


class PitmanYor(NamedTuple):
    """Hyperparameters shared by the restaurants of one level: 0 < discount < 1, strength > 0."""

    discount: float
    strength: float

    def draw_openness(
        self, tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the auxiliary variable. A dish's weight is this times its parent probability."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count of each dish.

        Dishes with up to MAX_EXACT_CUSTOMERS are sampled exactly from the Stirling numbers. That
        lookup table is quadratic in size, so larger dishes use a saddle-point approximation.
        """
        tables = np.minimum(customers, 1)
        to_sample = np.flatnonzero(customers > 1)
        log_weights = np.log(np.maximum(weights[to_sample], 1e-30))
        stirling = log_stirling(self.discount, MAX_EXACT_CUSTOMERS)
        for size, dishes in group_indices(
            np.minimum(customers[to_sample], MAX_EXACT_CUSTOMERS + 1)
        ):
            if size > MAX_EXACT_CUSTOMERS:
                extra = self._further_tables(
                    customers[to_sample[dishes]] - 1, log_weights[dishes], rng
                )
            else:
                logits = np.outer(range(size), log_weights[dishes])
                logits += stirling[size, 1 : size + 1, None]
                cum_mass = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
                extra = (cum_mass < rng.random(len(dishes)) * cum_mass[-1]).sum(axis=0)
            tables[to_sample[dishes]] += extra
        return tables

    def predictive(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray | int,
        total_tables: np.ndarray | int,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return the predictive probability of a dish for a restaurant's next customer."""
        backoff = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + backoff) / (
            self.strength + total_customers
        )

    def _further_tables(
        self, remaining: np.ndarray, log_weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the tables opened by customers after the first, from a moment-matched binomial.

        Additional tables follow a Poisson process, and all table sizes are exponentially tilted by
        z. Bisection finds the odds of z at which the expected customer count matches the observed
        one. The moments are conditional on that total, and the mean is corrected for skewness.
        """
        complement = 1 - self.discount
        low = np.full(len(remaining), -60.0)
        high = np.log(remaining / complement)
        for _ in range(40):
            middle = (low + high) / 2
            odds = np.exp(middle)
            at_new_tables = np.exp(log_weights) * odds / (1 + odds) ** self.discount
            too_high = at_new_tables + complement * odds > remaining
            low = np.where(too_high, low, middle)
            high = np.where(too_high, middle, high)
        size = 1 + complement * odds
        first_variance = complement * odds * (1 + odds)
        variance = at_new_tables * size + first_variance
        skew = at_new_tables * (size**2 + first_variance) + first_variance * (
            1 + 2 * odds
        )
        mean = (
            np.exp(log_weights)
            * -np.expm1(-self.discount * np.log1p(odds))
            / self.discount
        )
        mean += at_new_tables * (skew / variance - size) / (2 * variance)
        mean = np.clip(mean, 1e-9, remaining)
        trials = np.clip(
            np.round(variance * (mean / at_new_tables) ** 2), np.ceil(mean), 1e15
        )
        return np.minimum(
            rng.binomial(trials.astype(np.int64), mean / trials), remaining
        )


def log_stirling(discount: float, size: int) -> np.ndarray:
    """Tabulate the log generalised Stirling numbers log S(c, t) for c up to `size`.

    Uses the recurrence S(c + 1, t) = S(c, t - 1) + (c - t * discount) S(c, t).
    """
    table = np.full((size + 1, size + 1), -np.inf)
    table[1, 1] = 0
    for c in range(1, size):
        row = table[c, 1 : c + 1]
        join_existing = np.r_[row + np.log(c - discount * np.arange(1, c + 1)), -np.inf]
        table[c + 1, 1 : c + 2] = np.logaddexp(np.r_[-np.inf, row], join_existing)
    return table

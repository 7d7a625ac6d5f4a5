"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through each dish's table count. Given discount
d, strength s and a dish with parent probability p, c customers occupy t tables with weight
S(c, t) p^t, where the generalised Stirling number S sums over seating arrangements. All dishes in a
restaurant with T tables share the additional factor s (s + d) ... (s + (T - 1) d), which is a
moment of a gamma variable. Given that auxiliary variable, each dish is resampled independently.
"""

from dataclasses import dataclass

import numpy as np

from tillwise.llm.arrays import run_start_mask

# Largest customer count for which table counts are sampled using exact Stirling numbers.
MAX_EXACT_CUSTOMERS = 256


@dataclass(frozen=True)
class PitmanYorPrior:
    """Prior shared by all restaurants at one level of the hierarchy.

    Attributes:
        discount: Mass that each table reserves for the parent distribution, between 0 and 1.
        strength: Concentration, the mass that the whole restaurant reserves for the parent (> 0).
    """

    discount: float
    strength: float

    def __post_init__(self):
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def parent_mass(self, tables: np.ndarray) -> np.ndarray:
        """Return the weight of a new table, before normalising by customer count plus strength."""
        return self.strength + self.discount * tables

    def draw_openness(self, tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample each restaurant's auxiliary variable (per-table factor) given its table count."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts per dish. `weights` is auxiliary variable * parent probability."""
        log_weights = np.log(np.maximum(weights, 1e-300))
        stirling = log_stirling(MAX_EXACT_CUSTOMERS, self.discount)
        capped_counts = np.minimum(customers, MAX_EXACT_CUSTOMERS + 1).astype(np.int16)
        order = np.argsort(capped_counts, kind="stable")
        tables = np.ones(len(customers), np.int64)
        for dishes in np.split(
            order, np.flatnonzero(run_start_mask(capped_counts[order]))
        )[1:]:
            n_customers = int(capped_counts[dishes[0]])
            if n_customers > MAX_EXACT_CUSTOMERS:
                tables[dishes] = self._draw_for_crowds(
                    customers[dishes], log_weights[dishes], rng
                )
            elif n_customers > 1:
                log_probs = np.outer(range(n_customers), log_weights[dishes])
                log_probs += stirling[n_customers, 1 : n_customers + 1, None]
                cdf = np.exp(log_probs - log_probs.max(axis=0)).cumsum(axis=0)
                tables[dishes] += (cdf < rng.random(len(dishes)) * cdf[-1]).sum(axis=0)
        return tables

    def _draw_for_crowds(
        self, customers: np.ndarray, log_weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts from a binomial matched to the saddle-point mean and variance.

        The distribution has the generating function exp(weight (1 - (1 - z)^d) / d), whose saddle
        point solves weight z (1 - z)^(d - 1) = customers.
        """
        discount = self.discount
        target = np.log(customers) - log_weights
        logit = np.zeros(len(customers))
        for step in 2.0 ** np.arange(16, -24, -1):
            value = (1 - discount) * np.logaddexp(0, logit) - np.logaddexp(0, -logit)
            logit += np.where(value < target, step, -step)
        log_gap = -np.logaddexp(0, logit)
        gap = np.exp(log_gap)
        mean = -np.exp(log_weights) * np.expm1(discount * log_gap) / discount
        success_prob = np.clip(
            customers * gap / (1 - discount + discount * gap) / mean, 1e-6, 1
        )
        trials = np.ceil(mean / success_prob).astype(np.int64)
        return np.minimum(1 + rng.binomial(trials, mean / trials), customers)


def log_stirling(size: int, discount: float) -> np.ndarray:
    """Compute log generalised Stirling numbers, indexed by [customers, tables] up to `size`."""
    log_s = np.full((size + 1, size + 1), -np.inf)
    log_s[1, 1] = 0
    for n_customers in range(1, size):
        tables = np.arange(1, n_customers + 1)
        log_existing = log_s[n_customers, tables] + np.log(
            n_customers - discount * tables
        )
        log_s[n_customers + 1, tables] = np.logaddexp(
            log_existing, log_s[n_customers, tables - 1]
        )
        log_s[n_customers + 1, n_customers + 1] = 0
    return log_s

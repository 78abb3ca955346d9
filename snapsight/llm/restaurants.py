"""The Chinese restaurant process for a Pitman-Yor prior, vectorized over dishes.

The ``c`` customers (observations) of a dish (word type) are partitioned into ``t`` tables.
Predictions depend on the seating arrangement only through these counts, so only counts are sampled.
"""

from dataclasses import dataclass

import numpy as np

# Up to this many customers, table counts are sampled from their exact distribution.
MAX_EXACT_CUSTOMERS = 128
_SADDLE_STEPS = 50


@dataclass(frozen=True)
class Prior:
    """The Pitman-Yor parameters for one level of the hierarchy.

    Attributes:
        discount: Amount subtracted from a dish's count per table, between 0 and 1.
        strength: Concentration parameter, which weights the parent distribution; positive.
    """

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0."
            )

    def predict(
        self, customers, tables, total_customers, total_tables, parent_prob
    ) -> np.ndarray:
        """Return a dish's predictive probability, given its probability under the parent."""
        new_table_weight = self.strength + self.discount * total_tables
        weight = customers - self.discount * tables + new_table_weight * parent_prob
        return weight / (self.strength + total_customers)

    def draw_openness(
        self, total_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Gibbs step: sample each restaurant's new-table weight ("openness") given its table count.

        The factor that couples a restaurant's dishes is a moment of this auxiliary gamma variable.
        Conditional on it, the dishes are independent and can be sampled in different tasks.
        """
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self, customers: np.ndarray, table_weight: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Gibbs step: resample the number of tables for each dish.

        ``table_weight`` is the restaurant's new-table weight times the dish's parent probability.
        The probability of ``t`` tables is proportional to its ``t``-th power times the generalised
        Stirling number, which sums over all ways of seating the customers at ``t`` tables.
        """
        counts = np.broadcast_to(customers, table_weight.shape).ravel()
        weights = np.maximum(table_weight.ravel().astype(float), np.finfo(float).tiny)
        tables = np.minimum(counts, 1)
        capped = np.minimum(counts, MAX_EXACT_CUSTOMERS + 1).astype(np.uint8)
        ends = np.cumsum(np.bincount(capped, minlength=MAX_EXACT_CUSTOMERS + 2))
        indices_by_count = np.split(np.argsort(capped, kind="stable"), ends[:-1])

        log_stirling = np.zeros(1)
        for count in range(2, MAX_EXACT_CUSTOMERS + 1):
            log_existing = log_stirling + np.log(
                count - 1 - self.discount * np.arange(1, count)
            )
            log_stirling = np.logaddexp(
                np.append(log_existing, -np.inf), np.append(-np.inf, log_stirling)
            )
            indices = indices_by_count[count]
            if len(indices):
                logits = log_stirling[:, None] + np.outer(
                    np.arange(count), np.log(weights[indices])
                )
                cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
                tables[indices] += (
                    cumulative < cumulative[-1] * rng.random(len(indices))
                ).sum(axis=0)
        approx_indices = indices_by_count[-1]
        tables[approx_indices] = self._draw_crowded(
            counts[approx_indices], weights[approx_indices], rng
        )
        return tables.reshape(table_weight.shape)

    def _draw_crowded(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts for high-count dishes with a saddle-point normal approximation.

        The saddle point ``x`` solves ``weight * x / (1 - x) ** (1 - discount) == customers``.
        """
        discount = self.discount
        target = np.log(customers) - np.log(weights)
        low = np.full_like(target, -60.0)
        high = np.full_like(target, 60.0)
        for _ in range(_SADDLE_STEPS):
            logit = (low + high) / 2
            below_target = logit - discount * np.logaddexp(0, logit) < target
            low = np.where(below_target, logit, low)
            high = np.where(below_target, high, logit)
        odds = np.exp(high)
        mean = weights / discount * -np.expm1(-discount * np.log1p(odds))
        variance = np.maximum(mean - customers / (1 + (1 - discount) * odds), 0)
        samples = rng.normal(mean + odds / (1 + odds), np.sqrt(variance))
        return np.rint(samples).clip(1, customers).astype(np.int64)

"""Vectorized Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Prediction depends only on the number of tables serving each dish (Teh, 2006). With discount ``d``, concentration
``c`` and ``T`` tables in total, a restaurant's seating arrangement has weight ``d^T * Gamma(c / d + T)`` times
``S(n, t) * p^t`` for each dish with ``n`` customers, ``t`` tables and parent probability ``p``, where ``S`` is a
generalised Stirling number. Given an auxiliary variable ``x ~ d * Gamma(c / d + T)``, the dishes are conditionally
independent, with ``P(t)`` proportional to ``S(n, t) * (x * p)^t``. A restaurant's dishes can therefore be resampled
in different tasks.

Random numbers are derived by hashing a key and a seed, so samples are deterministic across tasks and retries.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from tickgrove.llm.batches import mix64
from tickgrove.llm.stirling import integrated_log_stirling, log_stirling

# Stirling numbers come from a lookup table up to this many customers, and from numerical integration above it.
# Sampling is exact in both cases.
MAX_TABULATED_CUSTOMERS = 512

_INTEGRATION_BATCH_SIZE = 512


def sample_auxiliary_variables(
    tables: np.ndarray,
    discount: float,
    concentration: float,
    keys: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Sample each restaurant's auxiliary variable with the Marsaglia-Tsang gamma sampler. Requires ``tables >= 1``."""
    adjusted_shape = concentration / discount + tables - 1 / 3
    samples = np.empty(len(keys))
    pending = np.arange(len(keys))
    for stream in count(2, 3):
        if not len(pending):
            return samples
        normal = _sample_normal(keys[pending], seed, stream)
        scale = adjusted_shape[pending]
        cube = np.maximum(1 + normal / np.sqrt(9 * scale), 1e-100) ** 3
        samples[pending] = discount * scale * cube
        pending = pending[
            np.log(_sample_uniform(keys[pending], seed, stream + 2))
            >= normal**2 / 2 + scale * (1 - cube + np.log(cube))
        ]


def build_stirling_table(discount: float) -> np.ndarray:
    """Build the lookup table for `sample_table_counts`, indexed by ``[tables, customers]``. Reuse it within a task."""
    return np.ascontiguousarray(log_stirling(MAX_TABULATED_CUSTOMERS, discount).T)


def sample_table_counts(
    customers: np.ndarray,
    rates: np.ndarray,
    discount: float,
    keys: np.ndarray,
    seed: int,
    stirling_table: np.ndarray | None = None,
) -> np.ndarray:
    """Sample each dish's table count. A dish's rate is the auxiliary variable times its parent probability."""
    tables = np.ones(len(customers), np.int64)
    stirling_table = (
        build_stirling_table(discount) if stirling_table is None else stirling_table
    )
    for bucket_max in (
        2**power for power in range(1, MAX_TABULATED_CUSTOMERS.bit_length())
    ):
        indices = np.flatnonzero(
            (customers > bucket_max // 2) & (customers <= bucket_max)
        )
        weights = stirling_table[1 : bucket_max + 1].take(customers[indices], axis=1)
        weights += np.outer(np.arange(bucket_max), np.log(rates[indices]))
        weights -= weights.max(axis=0)
        # Clamp at e^-100: smaller weights can't be sampled with 52 random bits, and exp is slow when it underflows.
        np.exp(np.maximum(weights, -100, out=weights), out=weights)
        cumulative = np.cumsum(weights, axis=0, out=weights)
        tables[indices] += (
            cumulative < cumulative[-1] * _sample_uniform(keys[indices], seed, 0)
        ).sum(axis=0)
    large_indices = np.flatnonzero(customers > MAX_TABULATED_CUSTOMERS)
    for start in range(0, len(large_indices), _INTEGRATION_BATCH_SIZE):
        indices = large_indices[start : start + _INTEGRATION_BATCH_SIZE]
        tables[indices] = _rejection_sample(
            customers[indices], rates[indices], discount, keys[indices], seed
        )
    return tables


def table_count_moments(
    customers: np.ndarray, rates: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and variance of the table count for large customer counts.

    The number of tables other than the first customer's is Poisson, conditioned on seating all remaining customers.
    Table sizes are exponentially tilted by ``z^size`` so that this holds in expectation, and ``1 - z`` is found by
    bisection.
    """
    low = np.full(len(customers), -60.0)
    high = np.zeros(len(customers))
    for _ in range(50):
        mid = (low + high) / 2
        w, z = np.exp(mid), -np.expm1(mid)
        first_size = (1 - discount) * z / w
        others_size = rates * z * w ** (discount - 1)
        too_many = first_size + others_size > customers - 1
        low = np.where(too_many, mid, low)
        high = np.where(too_many, high, mid)
    other_tables = rates * (1 - w**discount) / discount
    return 1 + other_tables, np.maximum(
        other_tables
        - others_size**2 / (first_size / w + others_size * (1 + first_size)),
        0,
    )


def _rejection_sample(
    customers: np.ndarray,
    rates: np.ndarray,
    discount: float,
    keys: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Rejection-sample table counts, evaluating about five Stirling numbers each regardless of the customer count.

    The weights are log-concave (Kurtz, 1972), so a chord between two log weights is an upper bound outside its
    endpoints. The chords on either side of the mean form an envelope of four geometric segments. The moments only
    position the chords: poor estimates raise the rejection rate, but accepted samples are still exact.
    """

    def log_weight(tables: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return integrated_log_stirling(
            customers[indices], tables, discount
        ) + tables * np.log(rates[indices])

    pending = np.arange(len(customers))
    mean, variance = table_count_moments(customers, rates, discount)
    center = np.clip(np.rint(mean), 2, customers - 1)
    spread = np.floor(np.sqrt(variance)) + 1
    knots = np.clip(center + np.outer([-1, 0, 1], spread), 1, customers)
    knot_log_weights = np.stack([log_weight(tables, pending) for tables in knots])
    slope = np.tile(np.diff(knot_log_weights, axis=0) / np.diff(knots, axis=0), (2, 1))
    lower = np.vstack([np.ones_like(center), knots + 1])
    upper = np.vstack([knots, customers])
    peak = np.where(slope > 0, upper, lower)
    decay = np.maximum(np.abs(slope), 1e-100)
    truncated_mass = -np.expm1(-decay * (upper - lower + 1))
    log_peak = slope * (peak - center)
    cumulative_mass = np.cumsum(
        np.exp(log_peak - log_peak.max(axis=0)) * truncated_mass / -np.expm1(-decay),
        axis=0,
    )

    samples = np.empty(len(customers), np.int64)
    # Start high to avoid the random streams of `sample_auxiliary_variables`, which count up from 2.
    for stream in count(2**15, 3):
        if not len(pending):
            return samples
        u_segment, u_position, u_accept = (
            _sample_uniform(keys[pending], seed, stream + i) for i in range(3)
        )
        segment = (
            cumulative_mass[:, pending] < u_segment * cumulative_mass[-1, pending]
        ).sum(axis=0), pending
        distance = np.floor(
            -np.log1p(-u_position * truncated_mass[segment]) / decay[segment]
        )
        proposal = peak[segment] + np.where(slope[segment] > 0, -distance, distance)
        samples[pending] = np.clip(proposal, lower[segment], upper[segment])
        offset = samples[pending] - center[pending]
        threshold = np.log(u_accept) + slope[segment] * offset
        # Squeeze test: a chord is a lower bound between its endpoints, so many proposals pass without integration.
        needs_full_test = (np.abs(offset) > spread[pending]) | (
            threshold > (slope[:2, pending] * offset).min(axis=0)
        )
        pending = pending[needs_full_test]
        pending = pending[
            threshold[needs_full_test]
            > log_weight(samples[pending], pending) - knot_log_weights[1, pending]
        ]


def _sample_uniform(keys: np.ndarray, seed: int, stream: int) -> np.ndarray:
    bits = mix64(
        mix64(keys.view(np.uint64))
        + mix64(np.array([(seed << 16) + stream + 1], np.uint64))
    )
    return ((bits >> np.uint64(12)) + 0.5) / 2**52


def _sample_normal(keys: np.ndarray, seed: int, stream: int) -> np.ndarray:
    return np.sqrt(-2 * np.log(_sample_uniform(keys, seed, stream))) * np.cos(
        2 * np.pi * _sample_uniform(keys, seed, stream + 1)
    )

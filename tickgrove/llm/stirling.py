"""Generalised Stirling numbers ``S(n, t)``: the total weight of all seatings of ``n`` customers at ``t`` tables.

Small values are tabulated using the recurrence. Individual values of any size are computed as a contour integral,
where about a hundred quadrature nodes give at least nine digits of precision.
"""

from __future__ import annotations

import math

import numpy as np


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate ``log S(n, t)`` for all ``n, t <= max_customers``. Each customer joins a table or starts a new one."""
    log_values = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_values[0, 0] = 0
    for n in range(max_customers):
        join_terms = log_values[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        log_values[n + 1, 1 : n + 2] = np.logaddexp(
            log_values[n, : n + 1], np.append(join_terms, -np.inf)
        )
    return log_values


def integrated_log_stirling(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute ``log S(n, t)`` by numerical integration, for ``1 <= t <= n`` and ``n`` in the hundreds or above.

    ``S(n, t) * d^t * t! / n!`` is the coefficient of ``z^n`` in ``g^t``, where ``g = 1 - w^d`` and ``w = 1 - z``.
    Its Cauchy integral is taken along a ray from the saddle point, angled to the side where the integrand decays
    faster.
    """
    n = customers[:, None].astype(float)
    t = tables[:, None].astype(float)
    d = discount
    low = np.full_like(n, -60.0)
    high = np.full_like(n, 60.0)
    for _ in range(40):
        log_odds = (low + high) / 2
        w, z, log_power = (
            1 / (1 + np.exp(-log_odds)),
            1 / (1 + np.exp(log_odds)),
            -d * np.log1p(np.exp(-log_odds)),
        )
        power, g = np.exp(log_power), -np.expm1(log_power)
        is_decreasing = t * d * power * z > (n + 1) * w * g
        low = np.where(is_decreasing, log_odds, low)
        high = np.where(is_decreasing, high, log_odds)
    log_g = -np.log1p(power / g)
    curvature = (n + 1) / z * ((1 - d) / w - (n + 1 - t) / (t * z))

    def log_factors(shift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the logs of ``g^t`` and ``z^-(n + 1)`` at ``w + shift``, minus their values at the saddle point."""
        return t * _log1p(-power / g * np.expm1(d * _log1p(shift / w))), -(
            n + 1
        ) * _log1p(-shift / z)

    angle = min(math.pi / 8, math.pi / 2 * (1 / d - 1))
    left = 1j * np.exp(1j * angle) * np.maximum(curvature**-0.5, 1 / n)
    ray = np.where(
        sum(log_factors(10 * left)).real < sum(log_factors(-10 * left.conj())).real,
        left,
        -left.conj(),
    )

    # Trapezoid rule with a double-exponential change of variable, truncated where the integrand is negligible.
    step = angle / 4.5
    nodes = np.arange(-3.2, math.log(35 / math.sin(angle)), step)
    shift = ray * np.exp(nodes - np.exp(-nodes))
    table_term, customer_term = log_factors(shift)
    exponent = table_term + customer_term
    integrand = np.exp(
        np.where(np.minimum.accumulate(exponent.real, axis=1) < -40, -np.inf, exponent)
    )

    # With few tables g^t is close to 1, which contributes 0 to the integral. Subtract the 1 to avoid cancellation.
    has_few_tables = (t < n**d / 100)[:, 0]
    integrand[has_few_tables] = np.exp(
        (customer_term - t * log_g)[has_few_tables]
    ) * np.expm1((table_term + t * log_g)[has_few_tables])
    integral = (
        (integrand * shift * (1 + np.exp(-nodes))).imag.sum(axis=1) * step / math.pi
    )
    log_saddle_value = (t * (log_g - math.log(d)) + (n + 1) * np.log1p(w / z))[:, 0]
    return (
        np.log(integral)
        + log_saddle_value
        + _log_factorial(customers)
        - _log_factorial(tables)
    )


def _log_factorial(values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.lgamma, values + 1), float, len(values))


def _log1p(value: np.ndarray) -> np.ndarray:
    """Compute complex ``log(1 + value)``. ``np.log1p`` loses the real part for small complex arguments."""
    return np.log1p(
        value.real * (2 + value.real) + value.imag**2
    ) / 2 + 1j * np.arctan2(value.imag, 1 + value.real)

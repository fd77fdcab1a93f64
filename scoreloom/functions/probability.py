"""Two-sided p-values for the normal and Student's t distributions."""

import math

_NORMAL_APPROX_DEGREES = 200_000


def normal_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def student_p_value(t: float, dof: int) -> float:
    t = abs(t)
    if t == 0:
        return 1.0
    if dof > _NORMAL_APPROX_DEGREES:
        # The gamma ratio loses precision here; the normal approximation with one correction term is accurate to 1e-10.
        return normal_p_value(t) + math.exp(-t * t / 2) / math.sqrt(2 * math.pi) * (
            t**3 + t
        ) / (2 * dof)
    x = dof / (dof + t * t)
    complement = t * t / (dof + t * t)
    if x < (dof + 2) / (dof + 5):
        return _incomplete_beta(dof / 2, 0.5, x, complement)
    return 1 - _incomplete_beta(0.5, dof / 2, complement, x)


def _incomplete_beta(a: float, b: float, x: float, complement: float) -> float:
    """Evaluate the regularised incomplete beta function using its continued fraction (DLMF 8.17.22)."""
    if x == 0:
        return 0.0
    fraction = 1.0
    for m in range(200 + 2 * math.isqrt(int(a + b)), -1, -1):
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        fraction = 1 + odd_term / (1 + even_term / fraction)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(complement) - log_beta) / (
        a * fraction
    )

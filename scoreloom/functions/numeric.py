"""SQL expressions for non-finite values, ratios and equal-width binning."""

from collections.abc import Callable

_CANCELLATION_NOISE = "1e-14D"


def is_finite(value: str) -> str:
    """Check that a number is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def safe_divide(dividend: str, divisor: str) -> str:
    """Return the quotient, or 0 if the divisor is zero or either operand is null."""
    return f"coalesce(try_divide({dividend}, {divisor}), 0D)"


def money_sum(amount: str, gross: str | None = None) -> str:
    """Build an aggregate that sums amounts, returning 0 if there are none.

    Offsetting sales and refunds leave a floating-point error that depends on summation order. It
    is set to exactly 0 so that ratios do not divide by it. For pre-aggregated amounts, pass the
    sum of the underlying absolute values as ``gross``.
    """
    gross = gross or f"abs({amount})"
    return f"if(abs(sum({amount})) > {_CANCELLATION_NOISE} * sum({gross}), sum({amount}), 0D)"


def dispersion_or_zero(agg_func: str, value: str) -> str:
    """Build a dispersion aggregate such as ``stddev_samp`` that is exactly 0 for fewer than two distinct values."""
    return f"if(max({value}) > min({value}), {agg_func}({value}), 0D)"


def sigmoid(log_odds: str) -> str:
    """Convert ``log_odds`` to a probability."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def first_match(predicate: Callable[[int], str], low: int, high: int) -> str:
    """Return the lowest integer in ``[low, high]`` that satisfies ``predicate``, or ``high`` if none does.

    Uses binary search, so the predicate must be monotonic: once true, it stays true for all higher integers.
    """
    if low == high:
        return str(low)
    mid = (low + high) // 2
    return f"if({predicate(mid)}, {first_match(predicate, low, mid)}, {first_match(predicate, mid + 1, high)})"


def equal_width_edge(edge_index: str, low: str, high: str, num_bins: int) -> str:
    """Return edge ``edge_index`` of ``num_bins`` equal-width bins. The last edge is exactly ``high``."""
    return f"if({edge_index} = {num_bins}, {high}, {low} + ({edge_index}) * (({high} - {low}) / {num_bins}))"


def equal_width_bin(
    value: str, low: str, width: str, num_bins: int, upper_included: bool = False
) -> str:
    """Return the 1-based index of the bin containing ``value``.

    The value is compared directly with the bin edges, because dividing by the width would assign
    some boundary values to the wrong bin.
    """
    operator = "<=" if upper_included else "<"
    return first_match(
        lambda edge_index: f"{value} {operator} {low} + {edge_index} * {width}",
        1,
        num_bins,
    )

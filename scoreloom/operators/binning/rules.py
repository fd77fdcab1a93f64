"""User-defined settings for binning and variable selection."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from scoreloom.operators.core.frames import collect_settings_rows

log = logging.getLogger(__name__)

TRENDS = ("ascending", "descending")
NUMERICAL = "numerical"
CATEGORICAL = "categorical"


class Rule(NamedTuple):
    """Binning rule for one variable. ``user_splits`` are manual bin edges, including the outer edges.

    If ``dtype`` is unset, numeric columns are treated as numerical and string columns as categorical.
    """

    max_bins: int = 8
    monotonic_trend: str | None = None
    user_splits: tuple[float, ...] = ()
    dtype: str | None = None


@dataclass(frozen=True)
class BinningSettings:
    """Per-variable rules, the minimum share of rows per bin, and the variable selection thresholds.

    An information value above ``max_iv`` is suspiciously high and usually indicates target leakage.
    """

    rules: Mapping[str, Rule] = field(default_factory=dict)
    min_bin_share: Fraction = Fraction(1, 20)
    min_iv: float = 0.02
    max_iv: float = 0.8
    min_quality: float = 0.01

    def __post_init__(self) -> None:
        object.__setattr__(self, "min_bin_share", Fraction(str(self.min_bin_share)))
        errors = [
            f"{name} needs at least 2 bins"
            for name, rule in self.rules.items()
            if rule.max_bins < 2
        ]
        if not {rule.dtype for rule in self.rules.values()} <= {
            None,
            NUMERICAL,
            CATEGORICAL,
        }:
            errors.append(f"dtype must be {NUMERICAL} or {CATEGORICAL}")
        if not 0 < self.min_bin_share < 1:
            errors.append("min_bin_share must lie between 0 and 1")
        if self.min_iv >= self.max_iv:
            errors.append("min_iv must be below max_iv")
        if errors:
            raise ValueError("; ".join(errors))
        for name, rule in self.rules.items():
            if rule.monotonic_trend not in (None, *TRENDS):
                log.warning(
                    "Unknown trend %r for %s is not enforced",
                    rule.monotonic_trend,
                    name,
                )

    @classmethod
    def from_table(cls, rules_df: DataFrame, **thresholds) -> BinningSettings:
        """Load settings from a DataFrame with the ``binning_rules`` schema."""
        return cls(
            {
                row.var_name: Rule(
                    row.max_bins,
                    row.monotonic_trend,
                    tuple(row.user_splits or ()),
                    row.dtype,
                )
                for row in collect_settings_rows(rules_df)
            },
            **thresholds,
        )

    def rule(self, variable: str) -> Rule:
        return self.rules.get(variable, Rule())

    def with_categorical(self, variables: Iterable[str]) -> BinningSettings:
        """Return a copy that treats ``variables`` as categorical, regardless of their data type."""
        return replace(
            self,
            rules={
                **self.rules,
                **{name: Rule(dtype=CATEGORICAL) for name in variables},
            },
        )

"""Scorecards that convert a logistic regression on WoE features into points per bin.

The model predicts the log-odds of default, so a higher score means higher risk.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numeric import finite_or_null
from scoreloom.functions.sql import (
    array,
    aliased_columns,
    number,
    text,
    without_wholestage_codegen,
)
from scoreloom.operators.binning.encoding import BinLookup
from scoreloom.operators.core.long_form import elements, var_name

BASE_ROW = "Base Score"
INTERCEPT = "intercept"

# SQL expression for the display label of a points table row.
BIN_LABEL = "if(woe IS NULL, 'N/A', coalesce(category, string(bin_id)))"


@dataclass(frozen=True)
class PointScale:
    """Score scaling: ``base_odds`` maps to ``base_score``, and the odds double every ``points_to_double`` points."""

    base_score: float = 600
    base_odds: float = 20
    points_to_double: float = 20

    @property
    def factor(self) -> float:
        return self.points_to_double / math.log(2)

    @property
    def offset(self) -> float:
        return self.base_score - self.factor * math.log(self.base_odds)


STANDARD_SCALE = PointScale()


def points_table(
    bins_df: DataFrame, coefficients_df: DataFrame, scale: PointScale = STANDARD_SCALE
) -> DataFrame:
    """Return the bins of the model's variables with ``coefficient`` and ``points``, plus a base score row.

    ``standalone_points`` is the score a bin would give if its variable were the only predictor.
    """
    factor = number(scale.factor)
    offset = number(scale.offset)
    bin_points_df = bins_df.join(coefficients_df, "var_name").select(
        "*",
        *aliased_columns(
            points=f"int(rint({factor} * coefficient * woe))",
            standalone_points=f"int(rint({offset} + {factor} * woe))",
        ),
    )
    base_score_df = coefficients_df.filter(f"var_name = {text(INTERCEPT)}").select(
        "coefficient",
        *aliased_columns(
            var_name=text(BASE_ROW),
            bin_id="0L",
            points=f"int(rint({offset} + {factor} * coefficient))",
        ),
    )
    return bin_points_df.unionByName(base_score_df, allowMissingColumns=True)


def point_ranges(points: DataFrame) -> DataFrame:
    """Compute each variable's points range and the overall score range from a ``points_table``."""
    return (
        points.groupBy("var_name")
        .agg(
            *aliased_columns(
                min_points="min(points)",
                max_points="max(points)",
                points_range="max(points) - min(points)",
            )
        )
        .select(
            "*",
            *aliased_columns(
                min_score="int(sum(min_points) OVER ())",
                max_score="int(sum(max_points) OVER ())",
            ),
        )
    )


class Scorecard:
    """Scores rows using a newly computed or stored ``points_table``. See ``BinLookup`` for ``tolerance``."""

    def __init__(self, points: DataFrame, tolerance: float = 0.0):
        self._points = points
        self._lookup = BinLookup(points, tolerance)
        if BASE_ROW not in self._lookup.bins:
            raise ValueError("The scorecard has no base score")
        self._base_points = self._lookup.bins.pop(BASE_ROW)[0].points

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``credit_score`` and ``unmatched``, the number of variables that matched no bin and scored 0 points."""
        lookup = self._lookup
        points = [
            lookup.choose(df, variable, lambda row: str(row.points), "0")
            for variable in lookup.bins
        ]
        unmatched_flags = [
            lookup.choose(df, variable, lambda _: "0", "1") for variable in lookup.bins
        ]
        terms_by_col = {
            "credit_score": [str(self._base_points), *points],
            "unmatched": ["0", *unmatched_flags],
        }
        return df.select(
            "*",
            *aliased_columns(
                {
                    name: without_wholestage_codegen(" + ".join(terms))
                    for name, terms in terms_by_col.items()
                }
            ),
        )

    def explain(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Break down the score of each distinct key into one row per variable, plus one for the base score.

        Bins are matched before deduplication, so bin IDs are shuffled instead of feature values.
        Unmatched variables get 0 points.
        """
        variables = [BASE_ROW, *self._lookup.bins]
        bin_ids_expr = without_wholestage_codegen(
            array(
                [
                    "0L",
                    *(self._lookup.bin_id(df, variable) for variable in variables[1:]),
                ]
            )
        )
        matched_df = (
            self.score(df)
            .select(*key_cols, "credit_score", *aliased_columns(matches=bin_ids_expr))
            .distinct()
        )
        coefficients_df = self._points.select("var_name", "coefficient").distinct()
        bins_df = self._points.drop("coefficient").select(
            "*", *aliased_columns(value="bin_id", bin_label=BIN_LABEL)
        )
        return (
            elements(matched_df, "matches", [*key_cols, "credit_score"])
            .select("*", var_name(variables))
            .join(F.broadcast(coefficients_df), "var_name")
            .join(F.broadcast(bins_df), ["var_name", "value"], "left")
            .fillna(0, ["points"])
            .select(
                *key_cols,
                "var_name",
                "bin_label",
                "woe",
                "coefficient",
                "points",
                "standalone_points",
                "credit_score",
            )
        )


def cutoff_table(scored_df: DataFrame) -> DataFrame:
    """Compute the approval rate, defaults and shortfall from approving all scores at or below each cutoff.

    Scores are integers within the scorecard's range, so the unpartitioned window covers only a few hundred rows.
    """
    per_score_df = scored_df.groupBy(*aliased_columns(cutoff="credit_score")).agg(
        *aliased_columns(
            rows="count(*)",
            bad="sum(target)",
            due=f"sum({finite_or_null('loan_total_due')})",
        ),
        *aliased_columns(shortfall=f"sum({finite_or_null('loan_shortfall')})"),
    )
    cumulative_df = per_score_df.select(
        "cutoff",
        *aliased_columns(
            approved_rows="sum(rows) OVER (ORDER BY cutoff)",
            bad_rows="sum(bad) OVER (ORDER BY cutoff)",
            all_rows="sum(rows) OVER ()",
            total_due="coalesce(sum(due) OVER (ORDER BY cutoff), 0D)",
            total_shortfall="coalesce(sum(shortfall) OVER (ORDER BY cutoff), 0D)",
        ),
    )
    return cumulative_df.selectExpr(
        "cutoff",
        "approved_rows",
        "bad_rows",
        "approved_rows / all_rows AS approval_rate",
        "bad_rows / approved_rows AS bad_rate",
        "total_due",
        "total_shortfall",
        "try_divide(total_shortfall, total_due) AS loss_rate",
    )

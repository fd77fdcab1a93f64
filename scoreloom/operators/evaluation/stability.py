"""Population stability index (PSI), which measures drift between expected and actual distributions.

Both populations are binned by the deciles of the expected values. Bins include their lower bound, and the last
also includes its upper bound. Values outside the expected range are not binned but count towards the total.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numeric import finite_or_null, first_match
from scoreloom.functions.sql import case, aliased_columns, number, text
from scoreloom.operators.core.frames import small_frame
from scoreloom.operators.core.long_form import (
    all_values,
    fill_missing_variables,
    var_name,
)
from scoreloom.operators.core.quantiles import (
    column_quantiles,
    quantile_levels,
    group_quantiles,
)
from scoreloom.operators.core.skew import join_group_summary

PSI_BINS = 10
MIN_BIN_FRACTION = 0.0001

# Conventional interpretation of a PSI below each threshold.
PSI_VERDICTS = ((0.1, "No significant change"), (0.25, "Minor change"))
MAJOR_CHANGE_VERDICT = "Major change - investigate"

_IS_CONSTANT_EXPR = "max(lowest = highest)"


def build_decile_bounds(quantiles_col: str = "quantiles") -> list[Column]:
    """Build the bin boundary columns for ``with_decile`` from an array of eleven ascending decile edges.

    Duplicate edges produce empty bins, which contribute nothing to PSI. No bin starts at the maximum
    value, since it belongs to the preceding bin.
    """
    lowest, *inner_edges, highest = (
        f"{quantiles_col}[{k}]" for k in range(PSI_BINS + 1)
    )
    upper_bounds = {
        f"end_{k}": f"if({edge} < {highest}, {edge}, double('inf'))"
        for k, edge in enumerate(inner_edges)
    }
    return aliased_columns(upper_bounds, lowest=lowest, highest=highest)


def with_decile(df: DataFrame) -> DataFrame:
    """Add the zero-based ``decile`` of each ``value``. Requires the columns from ``build_decile_bounds``."""
    bin_expr = first_match(lambda k: f"value < end_{k}", 0, PSI_BINS - 1)
    return df.select(
        "*",
        *aliased_columns(
            decile=f"if(value >= lowest AND value <= highest, {bin_expr}, NULL)"
        ),
    )


def build_decile_count_aggs(prefix: str, condition: str = "true") -> dict[str, str]:
    """Build the ``<prefix>_rows`` and ``<prefix>_<bin>`` count aggregates over ``value`` and ``decile``."""
    bin_aggs = {
        f"{prefix}_{k}": f"count_if({condition} AND decile = {k})"
        for k in range(PSI_BINS)
    }
    return {
        f"{prefix}_rows": f"count_if({condition} AND value IS NOT NULL)",
        **bin_aggs,
    }


def build_psi_columns(is_constant: str = "single_value") -> list[Column]:
    """Build ``psi`` and ``verdict`` from the ``expected`` and ``actual`` counts of ``build_decile_count_aggs``.

    PSI is null when either population is empty, and infinite when all expected values are equal.
    """
    terms, epsilon = [], number(MIN_BIN_FRACTION)
    for k in range(PSI_BINS):
        expected, actual = (
            f"greatest({prefix}_{k} / {prefix}_rows, {epsilon})"
            for prefix in ("expected", "actual")
        )
        terms.append(f"({actual} - {expected}) * ln({actual} / {expected})")
    psi_expr = f"if(expected_rows > 0 AND actual_rows > 0, if({is_constant}, double('inf'), {' + '.join(terms)}), NULL)"
    verdict_cases = [
        ("psi IS NULL", "NULL"),
        *[(f"psi < {number(bound)}", text(name)) for bound, name in PSI_VERDICTS],
    ]
    return aliased_columns(
        psi=psi_expr, verdict=case(verdict_cases, text(MAJOR_CHANGE_VERDICT))
    )


def compute_feature_psi(
    expected_df: DataFrame,
    actual_df: DataFrame,
    columns: Sequence[str],
    periods: Sequence[str] = (),
) -> DataFrame:
    """Compute the PSI of each feature, grouped by the ``periods`` columns of ``actual_df``."""
    quantiles = column_quantiles(expected_df, columns, quantile_levels(PSI_BINS))
    deciles_df = small_frame(
        expected_df.sparkSession,
        [
            (var_no, quantiles[name])
            for var_no, name in enumerate(columns)
            if name in quantiles
        ],
        "var_no int, quantiles array<double>",
    ).select("var_no", *build_decile_bounds())

    def assign_bins(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        values_df = all_values(df, columns, id_columns).withColumn(
            "value", F.expr(finite_or_null("value"))
        )
        return with_decile(values_df.join(F.broadcast(deciles_df), "var_no", "left"))

    expected_counts_df = (
        assign_bins(expected_df, [])
        .groupBy("var_no")
        .agg(
            *aliased_columns(
                build_decile_count_aggs("expected"), single_value=_IS_CONSTANT_EXPR
            )
        )
    )
    actual_counts_df = (
        assign_bins(actual_df, periods)
        .groupBy(*periods, "var_no")
        .agg(*aliased_columns(build_decile_count_aggs("actual")))
    )
    return (
        (
            actual_counts_df
            if periods
            else fill_missing_variables(actual_counts_df, columns)
        )
        .join(F.broadcast(expected_counts_df), "var_no", "left")
        .fillna(0, ["expected_rows", "actual_rows"])
        .select(
            *periods,
            var_name(columns),
            "expected_rows",
            "actual_rows",
            *build_psi_columns(),
        )
    )


def compute_score_psi(predictions: DataFrame) -> DataFrame:
    """Compute the PSI of each model's test probabilities against its training probabilities."""
    valid_probability = "if(predicted_probability >= 0 AND predicted_probability <= 1, predicted_probability, NULL)"
    values_df = predictions.select(
        "model_name", "data_split", *aliased_columns(value=valid_probability)
    )
    train_counts_df = (
        values_df.filter("data_split = 'train' AND value IS NOT NULL")
        .groupBy("model_name", "value")
        .agg(*aliased_columns(rows="count(*)"))
    )
    deciles_df = group_quantiles(train_counts_df, ["model_name"], PSI_BINS).select(
        "model_name", *build_decile_bounds()
    )
    count_aggs = build_decile_count_aggs(
        "expected", "data_split = 'train'"
    ) | build_decile_count_aggs("actual", "data_split = 'test'")
    return (
        with_decile(join_group_summary(values_df, deciles_df, ["model_name"], "left"))
        .groupBy("model_name")
        .agg(*aliased_columns(count_aggs, single_value=_IS_CONSTANT_EXPR))
        .select("model_name", "expected_rows", "actual_rows", *build_psi_columns())
    )

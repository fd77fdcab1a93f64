"""Feature selection for binned variables. Results have one row per variable or bin, regardless of input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numeric import safe_divide
from scoreloom.functions.sql import case, aliased_columns, number, text
from scoreloom.operators.binning.rules import TRENDS
from scoreloom.operators.binning.woe import Binning
from scoreloom.operators.core.frames import small_frame
from scoreloom.operators.labels import OUTCOME_COLUMNS
from scoreloom.operators.profiling.correlation import compute_pairwise_correlations

# Conventional information value (IV) strength bands, as (exclusive upper bound, label).
STRENGTHS = ((0.02, "Not useful"), (0.1, "Weak"), (0.3, "Medium"), (0.5, "Strong"))
BEYOND_STRONG = "Suspicious"
MAX_FEATURES = 20

_IV_RANK = "row_number() OVER (ORDER BY round(iv, 9) DESC, var_name)"


def rate_variables(binning: Binning) -> DataFrame:
    """Return each variable's IV, binning quality score, selection status and any failure reason.

    The quality score starts at 0.5, with penalties for too few or too many bins and for each bin below ``min_bin_share``.
    """
    settings = binning.settings
    count_factor = (
        "CASE WHEN count(*) < 3 THEN 0.5D WHEN count(*) > 10 THEN 0.7D ELSE 1D END"
    )
    numerator, denominator = settings.min_bin_share.as_integer_ratio()
    metrics_df = (
        binning.bins.selectExpr(
            "*",
            f"{denominator}BD * total < {numerator}BD * sum(total) OVER (PARTITION BY var_name) AS thin",
        )
        .groupBy("var_name")
        .agg(
            *aliased_columns(
                bins="int(count(*))",
                iv="max(iv)",
                quality=f"greatest(0.5D * {count_factor} * pow(0.8D, count_if(thin)), 0.01D)",
            )
        )
    )
    iv_in_range = f"iv BETWEEN {number(settings.min_iv)} AND {number(settings.max_iv)}"
    variables_df = binning.variables.join(metrics_df, "var_name", "left")
    return variables_df.select(
        "var_name",
        *aliased_columns(
            dtype="if(bins IS NULL, 'unknown', dtype)",
            bins="coalesce(bins, 0)",
            iv="coalesce(iv, 0D)",
            quality_score="coalesce(quality, 0D)",
            selected=f"coalesce({iv_in_range} AND quality >= {number(settings.min_quality)}, false)",
            monotonic_trend="if(bins IS NULL, 'None', coalesce(monotonic_trend, 'None'))",
            failed="bins IS NULL",
            failure_reason="if(bins IS NULL, reason_if_unbinned, NULL)",
        ),
    )


def selected_bins(binning: Binning) -> DataFrame:
    """Return the bins of the selected variables in the schema expected by ``BinLookup`` and scorecards."""
    selected_vars = [
        row.var_name for row in rate_variables(binning).filter("selected").collect()
    ]
    bins_df = binning.bins.filter(F.col("var_name").isin(selected_vars))
    return bins_df.selectExpr(
        "bigint(bin_no) AS bin_id",
        "var_name",
        "lower_edge",
        "upper_edge",
        "category",
        "woe",
    )


def strongest_variables(binning: Binning, top_n: int = MAX_FEATURES) -> DataFrame:
    """Return the ``top_n`` variables by IV with their strength labels, regardless of selection status."""
    strength_expr = case(
        [(f"iv < {number(bound)}", text(label)) for bound, label in STRENGTHS],
        text(BEYOND_STRONG),
    )
    return (
        rate_variables(binning)
        .filter("NOT failed")
        .select(
            "var_name",
            *aliased_columns(iv_rank=_IV_RANK),
            "iv",
            *aliased_columns(strength=strength_expr),
        )
        .filter(f"iv_rank <= {top_n}")
    )


def trend_violations(binning: Binning) -> DataFrame:
    """Count monotonicity violations between adjacent bins, before enforcement, for variables with a required trend."""
    lagged_df = binning.bins.selectExpr(
        "var_name",
        "raw_woe",
        "lag(raw_woe) OVER (PARTITION BY var_name ORDER BY bin_no) AS previous",
    )
    is_violation = (
        "if(monotonic_trend = 'ascending', raw_woe < previous, raw_woe > previous)"
    )
    return (
        binning.variables.filter(F.col("monotonic_trend").isin(*TRENDS))
        .join(lagged_df, "var_name", "left")
        .groupBy("var_name", "monotonic_trend")
        .agg(
            *aliased_columns(
                bins="int(count(raw_woe))", violations=f"int(count_if({is_violation}))"
            )
        )
        .select(
            "*",
            *aliased_columns(
                violation_rate=safe_divide("violations", "greatest(bins - 1, 0)"),
                is_monotonic="violations = 0",
            ),
        )
    )


def shortlist(
    df: DataFrame,
    binning: Binning,
    excluded_cols: Sequence[str] = OUTCOME_COLUMNS,
    limit: int = MAX_FEATURES,
) -> DataFrame:
    """Greedily shortlist up to ``limit`` of the selected numeric variables in descending IV order.

    A variable that is highly correlated with one already shortlisted is marked redundant.
    """
    candidates = (
        rate_variables(binning)
        .filter("selected AND dtype = 'numerical'")
        .filter(~F.col("var_name").isin(*excluded_cols))
        .select("var_name", "iv", *aliased_columns(iv_rank=_IV_RANK))
        .orderBy("iv_rank")
        .collect()
    )
    redundant_pairs = set()
    if len(candidates) > 1:
        correlations_df = compute_pairwise_correlations(
            df, [candidate.var_name for candidate in candidates]
        )
        redundant_pairs = {
            (row.var_a, row.var_b)
            for row in correlations_df.filter("is_redundant").collect()
        }
    shortlisted, result_rows = [], []
    for candidate in candidates:
        redundant_with = next(
            (
                name
                for name in shortlisted
                if (name, candidate.var_name) in redundant_pairs
            ),
            None,
        )
        verdict = (
            "redundant"
            if redundant_with
            else "kept" if len(shortlisted) < limit else "over_limit"
        )
        if verdict == "kept":
            shortlisted.append(candidate.var_name)
        result_rows.append((*candidate, verdict, redundant_with))
    schema = (
        "var_name string, iv double, iv_rank int, verdict string, redundant_with string"
    )
    return small_frame(df.sparkSession, result_rows, schema)

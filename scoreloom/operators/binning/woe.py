"""Weight of evidence (WoE) and information value (IV) for binned variables.

A bin's WoE is the log of its share of good rows divided by its share of bad rows,
so a positive WoE means lower risk than average.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numeric import finite_or_null
from scoreloom.functions.sql import aliased_columns, number, quoted
from scoreloom.operators.binning.edges import (
    RANK_TOLERANCE,
    NumericBins,
    resolve_bins,
    quantile_bins,
)
from scoreloom.operators.binning.rules import CATEGORICAL, NUMERICAL, BinningSettings
from scoreloom.operators.core.frames import (
    materialize_summary,
    small_frame,
    run_concurrently,
)
from scoreloom.operators.core.long_form import (
    TARGET,
    category_columns,
    numeric_columns,
    unpivot,
)

# Keeps the logarithm finite for a bin that lacks one of the classes.
SMOOTHING = number(1e-6)

TABLE_COLUMNS = (
    "total",
    "good",
    "bad",
    "good_rate",
    "bad_rate",
    "raw_woe",
    "woe",
    "iv_component",
    "iv",
)

_BIN_COUNTS_SCHEMA = "var_name string, bin_no int, lower_edge double, upper_edge double, category string, total long, bad long"

# Bin label for reports, such as "(-0.001, 0.5]". Matching always uses the exact edges.
_LABEL = (
    "coalesce(category, '(' || format_number(lower_edge - if(bin_no = 1, 0.001D, 0D), '0.0##') || ', ' "
    "|| format_number(upper_edge, '0.0##') || ']')"
)


@dataclass(frozen=True)
class Binning:
    """Fitted binning result. Both DataFrames are small and already materialized.

    ``bins`` has ``var_name, bin_no, lower_edge, upper_edge, category, label`` and the ``TABLE_COLUMNS`` for
    every bin that meets the minimum size. ``variables`` lists all variables, including unbinned ones.
    """

    bins: DataFrame
    variables: DataFrame
    settings: BinningSettings

    def without(self, names: Sequence[str], reason: str) -> Binning:
        """Return a copy with the named variables' bins removed and ``reason`` recorded for them."""
        is_excluded = F.col("var_name").isin(list(names))
        reason_expr = F.when(is_excluded, reason).otherwise(F.col("reason_if_unbinned"))
        return Binning(
            self.bins.filter(~is_excluded),
            self.variables.withColumn("reason_if_unbinned", reason_expr),
            self.settings,
        )


def with_woe(bins_df: DataFrame, trend_expr: str = "''") -> DataFrame:
    """Add the ``TABLE_COLUMNS`` to ``(var_name, bin_no, total, bad)`` rows.

    If ``trend_expr`` specifies a monotonic trend, a WoE that violates it is replaced by the previous bin's WoE.
    Violating bins are not merged, so the IV can become negative.
    """

    def build_share_expr(count_col: str) -> str:
        return f"{count_col} / (sum({count_col}) OVER (PARTITION BY var_name) + {SMOOTHING})"

    window_suffix = "(raw_woe) OVER (PARTITION BY var_name ORDER BY bin_no)"
    monotonic_woe = f"CASE {trend_expr} WHEN 'ascending' THEN max{window_suffix} WHEN 'descending' THEN min{window_suffix} ELSE raw_woe END"
    return (
        bins_df.selectExpr("*", "total - bad AS good")
        .select(
            "*",
            *aliased_columns(
                good_share=build_share_expr("good"), bad_share=build_share_expr("bad")
            ),
        )
        .select(
            "*",
            *aliased_columns(
                good_rate=f"good / (total + {SMOOTHING})",
                bad_rate=f"bad / (total + {SMOOTHING})",
                raw_woe=f"ln((good_share + {SMOOTHING}) / (bad_share + {SMOOTHING}))",
            ),
        )
        .select("*", *aliased_columns(woe=monotonic_woe))
        .selectExpr("*", "(good_share - bad_share) * woe AS iv_component")
        .selectExpr("*", "sum(iv_component) OVER (PARTITION BY var_name) AS iv")
        .drop("good_share", "bad_share")
    )


def _numeric_rows(
    bins_by_var: Mapping[str, NumericBins], min_share: Fraction | None = None
) -> list[tuple]:
    """Convert numeric bins to ``_BIN_COUNTS_SCHEMA`` rows.

    If ``min_share`` is set, bins with a smaller share of their variable's values are dropped.
    """
    return [
        (name, bin_no, *edges, None, total, bad)
        for name, bins in bins_by_var.items()
        for bin_no, (edges, total, bad) in enumerate(
            zip(pairwise(bins.edges), bins.total, bins.bad), 1
        )
        if min_share is None or total >= max(int(bins.n_rows * min_share), 1)
    ]


def as_category(df: DataFrame, column: str) -> str:
    """Build a SQL cast of ``column`` to string. Whole numbers have no decimals, and non-finite numbers become null."""
    value = quoted(column)
    if df.schema[column].dataType.typeName() not in ("double", "float", "decimal"):
        return f"string({value})"
    bigint_expr = f"try_cast({value} AS bigint)"
    return f"if({bigint_expr} = {value}, string({bigint_expr}), string({finite_or_null(f'double({value})')}))"


def _category_rows(
    df: DataFrame, columns: Sequence[str], min_share: Fraction
) -> list[tuple]:
    """Return one bin per category with at least ``min_share`` of its variable's non-null values.

    Only a few categories can meet the threshold, so the collected result is small regardless of cardinality.
    """
    if not columns:
        return []
    category_exprs = [as_category(df, column) for column in columns]
    values_df = unpivot(df, category_exprs, "string", [TARGET]).filter(
        "value IS NOT NULL"
    )
    totals_df = values_df.groupBy("var_no").agg(
        *aliased_columns(variable_rows="count(*)")
    )
    frequent_categories = (
        values_df.groupBy("var_no", "value")
        .agg(*aliased_columns(total="count(*)", bad="sum(target)"))
        .join(F.broadcast(totals_df), "var_no")
        .filter(
            f"total >= variable_rows * {min_share.numerator} DIV {min_share.denominator}"
        )
        .collect()
    )
    return [
        (name, bin_no, None, None, row.value, row.total, row.bad)
        for var_no, name in enumerate(columns)
        for bin_no, row in enumerate(
            sorted(row for row in frequent_categories if row.var_no == var_no), 1
        )
    ]


def _unbinnable_reason(name: str, bins_by_var: Mapping[str, NumericBins]) -> str | None:
    if name not in bins_by_var:
        return "it has no finite values"
    return (
        "it has a single value or edge" if len(bins_by_var[name].edges) == 1 else None
    )


def fit_binning(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    settings: BinningSettings,
) -> Binning:
    """Fit bins for the given variables against the target. Variables that cannot be binned are left without bins."""
    spark = df.sparkSession
    min_share = settings.min_bin_share
    numeric_bins, category_rows = run_concurrently(
        spark,
        lambda: resolve_bins(df, numeric_cols, settings),
        lambda: _category_rows(df, categorical_cols, min_share),
    )
    variable_info = [
        (name, NUMERICAL, _unbinnable_reason(name, numeric_bins))
        for name in numeric_cols
    ]
    variable_info += [(name, CATEGORICAL, None) for name in categorical_cols]
    variables_df = small_frame(
        spark,
        [
            (
                name,
                dtype,
                settings.rule(name).monotonic_trend,
                failure_reason or "no bin holds enough rows",
            )
            for name, dtype, failure_reason in variable_info
        ],
        "var_name string, dtype string, monotonic_trend string, reason_if_unbinned string",
    )
    numeric_rows = [
        (*row, settings.rule(row[0]).monotonic_trend)
        for row in _numeric_rows(numeric_bins, min_share)
    ]
    counts_df = small_frame(
        spark,
        numeric_rows + [(*row, None) for row in category_rows],
        f"{_BIN_COUNTS_SCHEMA}, trend string",
    )
    bins_df = with_woe(counts_df, "trend").select(
        "var_name",
        "bin_no",
        "lower_edge",
        "upper_edge",
        "category",
        *aliased_columns(label=_LABEL),
        *TABLE_COLUMNS,
    )
    return Binning(materialize_summary(bins_df), variables_df, settings)


def bin_all_variables(
    df: DataFrame, settings: BinningSettings, variables: Sequence[str] | None = None
) -> Binning:
    """Run ``fit_binning`` using the ``dtype`` from each variable's rule.

    ``variables`` defaults to all numeric and string columns except the IDs and the target.
    A string column that is declared numerical is left unbinned.
    """
    string_cols = category_columns(df)
    variables = numeric_columns(df) + string_cols if variables is None else variables
    categorical_cols = [
        name
        for name in variables
        if name in string_cols or settings.rule(name).dtype == CATEGORICAL
    ]
    binning = fit_binning(
        df,
        [name for name in variables if name not in categorical_cols],
        categorical_cols,
        settings,
    )
    mismatched_cols = [
        name for name in categorical_cols if settings.rule(name).dtype == NUMERICAL
    ]
    return (
        binning.without(mismatched_cols, "it holds text but is declared numerical")
        if mismatched_cols
        else binning
    )


def quantile_screen(
    df: DataFrame, columns: Sequence[str], settings: BinningSettings
) -> DataFrame:
    """Compute WoE over approximately equal-frequency bins, using two scans regardless of row count."""
    rows = _numeric_rows(quantile_bins(df, columns, settings, RANK_TOLERANCE))
    return with_woe(small_frame(df.sparkSession, rows, _BIN_COUNTS_SCHEMA)).select(
        "var_name",
        "bin_no",
        "lower_edge",
        "upper_edge",
        "good",
        "bad",
        "woe",
        "iv_component",
    )

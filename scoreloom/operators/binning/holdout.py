"""Validation of the information value (IV) of fitted bins on holdout data."""

from collections import defaultdict

from pyspark.sql import DataFrame, Row

from scoreloom.functions.sql import case, aliased_columns, number, quoted, text
from scoreloom.operators.binning.woe import SMOOTHING, Binning, as_category
from scoreloom.operators.core.frames import materialize_summary
from scoreloom.operators.core.long_form import TARGET, unpivot, var_name


def _bin_condition(df: DataFrame, bin_row: Row) -> str:
    """Build the SQL predicate for a bin. As in fitting, only the first bin includes its lower edge."""
    if bin_row.category is not None:
        return f"{as_category(df, bin_row.var_name)} = {text(bin_row.category)}"
    value = quoted(bin_row.var_name)
    lower_op = ">=" if bin_row.bin_no == 1 else ">"
    return f"{value} <= {number(bin_row.upper_edge)} AND {value} {lower_op} {number(bin_row.lower_edge)}"


def _count_holdout_bins(holdout_df: DataFrame, binning: Binning) -> DataFrame:
    """Count rows per variable and bin in one scan. Unmatched values and missing columns get ``bin_no`` 0."""
    branches_by_var = defaultdict(list)
    for bin_row in binning.bins.collect():
        condition = (
            _bin_condition(holdout_df, bin_row)
            if bin_row.var_name in holdout_df.columns
            else "false"
        )
        branches_by_var[bin_row.var_name].append((condition, str(bin_row.bin_no)))
    binned_df = unpivot(
        holdout_df,
        [case(branches, "0") for branches in branches_by_var.values()],
        "int",
        [TARGET],
    )
    counts_df = binned_df.groupBy("var_no", "value").agg(
        *aliased_columns(test_rows="count(*)", test_bad="sum(target)")
    )
    return materialize_summary(
        counts_df.select(
            var_name(list(branches_by_var)),
            *aliased_columns(bin_no="value"),
            "test_rows",
            "test_bad",
        )
    )


def validate_bins(binning: Binning, holdout_df: DataFrame) -> DataFrame:
    """Compare per-bin counts and per-variable IV between the training and holdout sets.

    ``test_iv`` weights the holdout class shares by the fitted WoE, so it drops, possibly below zero,
    when the bins no longer separate the classes. An unbinned variable gets one row with its ``failure_reason``.
    """

    def build_share_expr(count_expr: str) -> str:
        return f"({count_expr}) / (sum({count_expr}) OVER (PARTITION BY var_name) + {SMOOTHING})"

    counts_df = _count_holdout_bins(holdout_df, binning)
    unmatched_df = counts_df.filter("bin_no = 0").selectExpr(
        "var_name", "test_rows AS test_unmatched"
    )
    bin_stats_df = (
        binning.bins.join(counts_df, ["var_name", "bin_no"], "left")
        .join(unmatched_df, "var_name", "left")
        .fillna(0, ["test_rows", "test_bad", "test_unmatched"])
        .select(
            "*",
            *aliased_columns(
                component=f"({build_share_expr('test_rows - test_bad')} - {build_share_expr('test_bad')}) * woe"
            ),
        )
    )
    return binning.variables.join(bin_stats_df, "var_name", "left").select(
        "var_name",
        "dtype",
        *aliased_columns(bin_label="coalesce(category, string(bin_no), 'N/A')"),
        "woe",
        *aliased_columns(train_rows="total", train_bad="bad", train_iv="iv"),
        "test_rows",
        "test_bad",
        *aliased_columns(test_iv="sum(component) OVER (PARTITION BY var_name)"),
        "test_unmatched",
        *aliased_columns(failure_reason="if(bin_no IS NULL, reason_if_unbinned, NULL)"),
    )

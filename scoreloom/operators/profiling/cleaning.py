"""Column pruning and missing value imputation.

Each step aggregates to one row of statistics per column, applies its rules to those statistics, and
returns a report together with the cleaned table as a lazy projection.
"""

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from scoreloom.functions.numeric import finite_or_null, is_finite
from scoreloom.functions.sql import aliased_columns, number, quoted, text
from scoreloom.operators.core.frames import small_frame, run_concurrently
from scoreloom.operators.core.long_form import (
    all_values,
    category_columns,
    double_columns,
    fill_missing_variables,
    numeric_columns,
    unpivot,
    var_name,
)
from scoreloom.operators.core.quantiles import MEDIAN, column_quantiles
from scoreloom.operators.core.tallies import TallyResult, Tally, examine_columns

MAX_MISSING_PCT = 90
MIN_VARIANCE = 0.01
MAX_MODE_FRACTION = 0.95

# Strings that represent a missing value in a feature table.
NULL_PLACEHOLDERS = ("", "N/A", "NA", "NaT")


class CleaningResult(NamedTuple):
    report: DataFrame
    table: DataFrame


def _collect_column_stats(summary_df: DataFrame, columns: list[str]) -> dict[str, Row]:
    return {
        columns[row.var_no]: row
        for row in fill_missing_variables(summary_df, columns).collect()
    }


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    double_cols = set(double_columns(df))
    exprs = {
        name: finite_or_null(quoted(name)) if name in double_cols else quoted(name)
        for name in df.columns
    }
    return df.select(*aliased_columns(exprs))


def _count_missing_values(
    long_df: DataFrame,
    missing_condition: str,
    invalid_condition: str,
    valid_number_expr: str,
) -> DataFrame:
    return long_df.groupBy("var_no").agg(
        *aliased_columns(
            rows="count(*)",
            missing=f"count_if({missing_condition})",
            missing_pct=f"bround(100D * count_if({missing_condition}) / count(*), 1)",
            gaps=f"count_if({missing_condition} OR {invalid_condition})",
            total=f"coalesce(sum({valid_number_expr}), 0D)",
            mean=f"avg({valid_number_expr})",
        )
    )


def fill_missing(
    df: DataFrame, max_missing_pct: float = MAX_MISSING_PCT, method: str = "drop"
) -> CleaningResult:
    """Drop columns that exceed ``max_missing_pct`` and fill missing values in the rest with zero.

    In a column with missing values, infinities and placeholder strings are filled too; other columns are
    left unchanged. With ``method="median"``, numeric columns above the threshold are imputed with their median.
    """
    if method not in ("drop", "median"):
        raise ValueError(f"method must be 'drop' or 'median', not {method!r}")
    numeric_cols = numeric_columns(df)
    double_cols = double_columns(df)
    non_numeric_cols = [column for column in df.columns if column not in numeric_cols]
    placeholders = ", ".join(map(text, NULL_PLACEHOLDERS))
    numeric_summary = _count_missing_values(
        all_values(df, numeric_cols),
        "nanvl(value, NULL) IS NULL",
        f"NOT {is_finite('value')}",
        finite_or_null("value"),
    )
    string_summary = _count_missing_values(
        unpivot(
            df, [f"string({quoted(column)})" for column in non_numeric_cols], "string"
        ),
        "value IS NULL",
        f"value IN ({placeholders})",
        "double(NULL)",
    )
    numeric_stats, string_stats = run_concurrently(
        df.sparkSession,
        lambda: _collect_column_stats(numeric_summary, numeric_cols),
        lambda: _collect_column_stats(string_summary, non_numeric_cols),
    )
    column_stats = numeric_stats | string_stats
    sparse_cols = [
        column
        for column in df.columns
        if (column_stats[column].missing_pct or 0) > max_missing_pct
    ]
    medians = {}
    if method == "median" and (
        sparse_numeric_cols := [
            column for column in sparse_cols if column in numeric_cols
        ]
    ):
        medians = {
            column: median
            for column, (median,) in column_quantiles(
                df, sparse_numeric_cols, MEDIAN
            ).items()
        }

    report_rows, cleaned_exprs = [], {}
    for column, data_type in df.dtypes:
        stats = column_stats[column]
        col_expr = quoted(column)
        if not stats.missing:
            action, changed_count, mean, cleaned_exprs[column] = (
                "untouched",
                0,
                stats.mean,
                col_expr,
            )
        elif column in sparse_cols and column not in medians:
            action, changed_count, mean = "dropped", 0, None
        else:
            action, changed_count = "filled", stats.gaps
            mean = (stats.total + stats.gaps * medians.get(column, 0.0)) / stats.rows
            valid_expr = (
                finite_or_null(col_expr)
                if column in numeric_cols
                else f"if(string({col_expr}) IN ({placeholders}), NULL, {col_expr})"
            )
            fill_value = (
                number(medians[column])
                if column in medians
                else f"try_cast('0' AS {data_type})"
            )
            cleaned_exprs[column] = f"coalesce({valid_expr}, {fill_value})"
        report_rows.append(
            (
                column,
                action,
                stats.missing or 0,
                changed_count,
                mean if column in double_cols else None,
            )
        )
    schema = "column_name string, action string, missing_count bigint, changed_count bigint, mean_after double"
    return CleaningResult(
        small_frame(df.sparkSession, report_rows, schema),
        df.select(*aliased_columns(cleaned_exprs)),
    )


def _compute_variation_stats(long_df: DataFrame, variance_expr: str) -> DataFrame:
    return long_df.groupBy("var_no").agg(
        *aliased_columns(
            constant="count(value) = 0 OR (count(value) = count(*) AND min(value) = max(value))",
            variance=variance_expr,
            fingerprint="xxhash64(typeof(min(value)), count(value), min(value), max(value), bit_xor(xxhash64(value)))",
        )
    )


def _find_duplicate_columns(
    df: DataFrame, candidate_pairs: list[tuple[str, str]]
) -> set[tuple[str, str]]:
    """Return the candidate column pairs whose values are equal in every row."""
    if not candidate_pairs:
        return set()
    mismatch_exprs = [
        f"count_if(NOT {quoted(left)} <=> {quoted(right)})"
        for left, right in candidate_pairs
    ]
    return {
        pair
        for pair, count in zip(
            candidate_pairs, nullify_non_finite(df).selectExpr(*mismatch_exprs).first()
        )
        if not count
    }


def prune_columns(df: DataFrame, min_variance: float = MIN_VARIANCE) -> CleaningResult:
    """Drop constant and quasi-constant columns, and duplicates of an earlier column.

    A fingerprint of each column's values identifies candidate duplicates, which a second
    scan of just those columns then compares row by row.
    """
    numeric_cols = numeric_columns(df)
    categorical_cols = category_columns(df)
    numeric_summary = _compute_variation_stats(
        all_values(df, numeric_cols).withColumn(
            "value", F.expr(finite_or_null("value"))
        ),
        "var_pop(coalesce(value, 0D))",
    )
    string_summary = _compute_variation_stats(
        unpivot(df, list(map(quoted, categorical_cols)), "string"), "double(NULL)"
    )
    numeric_stats, string_stats = run_concurrently(
        df.sparkSession,
        lambda: _collect_column_stats(numeric_summary, numeric_cols),
        lambda: _collect_column_stats(string_summary, categorical_cols),
    )
    column_stats = numeric_stats | string_stats

    def classify_by_variance(stats: Row) -> str:
        if stats.constant:
            return "constant"
        return (
            "quasi_constant"
            if stats.variance is not None and stats.variance <= min_variance
            else "kept"
        )

    verdicts = {
        column: classify_by_variance(column_stats[column])
        for column in df.columns
        if column in column_stats
    }
    candidate_cols = [
        column
        for column, verdict in verdicts.items()
        if verdict == "kept" and column_stats[column].fingerprint
    ]
    duplicate_pairs = _find_duplicate_columns(
        df,
        [
            pair
            for pair in combinations(candidate_cols, 2)
            if column_stats[pair[0]].fingerprint == column_stats[pair[1]].fingerprint
        ],
    )
    duplicate_of = {
        column: next(
            (other for other in candidate_cols if (other, column) in duplicate_pairs),
            None,
        )
        for column in verdicts
    }
    verdicts |= {
        column: "duplicate" for column, original in duplicate_of.items() if original
    }
    report_df = small_frame(
        df.sparkSession,
        [
            (column, verdict, duplicate_of[column], column_stats[column].variance)
            for column, verdict in verdicts.items()
        ],
        "column_name string, verdict string, duplicate_of string, variance double",
    )
    return CleaningResult(
        report_df,
        df.drop(*[column for column, verdict in verdicts.items() if verdict != "kept"]),
    )


def quality_report(
    train_df: DataFrame,
    test_df: DataFrame,
    max_mode_fraction: float = MAX_MODE_FRACTION,
) -> DataFrame:
    """Report each numeric column's missing counts in both sets and whether it is quasi-constant in training.

    A column with at most one distinct training value is marked ``dropped``. A quasi-constant
    column is only flagged, because a rare indicator may still be predictive.
    """
    columns = numeric_columns(train_df)
    train_summary = (
        all_values(train_df, columns)
        .groupBy("var_no", *aliased_columns(value=finite_or_null("value")))
        .count()
        .groupBy("var_no")
        .agg(
            *aliased_columns(
                train_missing="sum(if(value IS NULL, count, 0))",
                train_distinct="count(value)",
                top_share="max(if(value IS NULL, 0, count)) / sum(count)",
            )
        )
    )
    missing_count_expr = f"count_if({finite_or_null('value')} IS NULL)"
    test_summary = (
        all_values(test_df, columns)
        .groupBy("var_no")
        .agg(*aliased_columns(test_missing=missing_count_expr))
    )
    return (
        fill_missing_variables(train_summary, columns)
        .join(test_summary, "var_no", "left")
        .fillna(0)
        .select(
            var_name(columns, "column_name"),
            "train_missing",
            "test_missing",
            "train_distinct",
            *aliased_columns(dropped="train_distinct <= 1"),
            "top_share",
            *aliased_columns(
                quasi_constant=f"train_distinct > 1 AND top_share > {number(max_mode_fraction)}"
            ),
        )
    )


def screen_feature_quality(
    train_df: DataFrame,
    test_df: DataFrame,
    max_mode_fraction: float = MAX_MODE_FRACTION,
) -> DataFrame:
    """Run the ``quality_report`` checks without distinct counts, which avoids shuffling the values."""
    spark = train_df.sparkSession
    columns = numeric_columns(train_df)

    def compute_mode_stats(_: str, tally: Tally) -> TallyResult:
        valid_count = int(tally.rows.sum())
        return TallyResult(
            (valid_count, int(tally.rows.max())),
            tally.rows >= max_mode_fraction * valid_count,
        )

    test_summary = (
        all_values(test_df, columns)
        .groupBy("var_no")
        .agg(*aliased_columns(missing=f"count_if({finite_or_null('value')} IS NULL)"))
    )
    num_train_rows, train_stats, test_missing_counts = run_concurrently(
        spark,
        train_df.count,
        lambda: examine_columns(train_df, columns, compute_mode_stats),
        lambda: dict(test_summary.collect()),
    )
    report_rows = []
    for var_no, column in enumerate(columns):
        valid_count, mode_count = train_stats.get(column, (0, 0))
        is_quasi_constant = (
            mode_count < valid_count and mode_count > max_mode_fraction * num_train_rows
        )
        report_rows.append(
            (
                column,
                num_train_rows - valid_count,
                test_missing_counts.get(var_no, 0),
                mode_count == valid_count,
                is_quasi_constant,
            )
        )
    schema = "column_name string, train_missing bigint, test_missing bigint, dropped boolean, quasi_constant boolean"
    return small_frame(spark, report_rows, schema)

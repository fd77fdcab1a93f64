"""Summary statistics, with one output row per input column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numeric import finite_or_null, dispersion_or_zero
from scoreloom.functions.sql import array, aliased_columns, number, quoted
from scoreloom.operators.core.long_form import (
    TARGET,
    all_values,
    double_columns,
    fill_missing_variables,
    finite_values,
    numeric_columns,
    unpivot,
    var_name,
)

PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Approximate quantiles have a relative rank error of at most 1/2000; distinct counts have an error of about 0.8%.
QUANTILE_ACCURACY = 2000
APPROX_DISTINCT_EXPR = "hll_sketch_estimate(hll_sketch_agg(xxhash64(value), 14))"


def summarise_missing_values(df: DataFrame) -> DataFrame:
    """Return the columns that contain nulls or NaN, ranked by missing count."""
    double_cols = set(double_columns(df))
    is_missing_exprs = [
        (
            f"nanvl({quoted(column)}, NULL) IS NULL"
            if column in double_cols
            else f"{quoted(column)} IS NULL"
        )
        for column in df.columns
    ]
    return (
        unpivot(df, is_missing_exprs, "boolean")
        .groupBy("var_no")
        .agg(
            *aliased_columns(
                missing_count="count_if(value)",
                missing_pct="bround(100D * count_if(value) / count(*), 1)",
            )
        )
        .filter("missing_count > 0")
        .select(
            var_name(df.columns, "column_name"),
            "missing_count",
            "missing_pct",
            *aliased_columns(
                missing_rank="row_number() OVER (ORDER BY missing_count DESC, var_no)"
            ),
        )
    )


def _count_distinct_values(values_df: DataFrame) -> DataFrame:
    return (
        values_df.groupBy("var_no", "value")
        .count()
        .groupBy("var_no")
        .agg(
            *aliased_columns(
                null_count="sum(if(value IS NULL, count, 0))", unique_count="count(*)"
            )
        )
    )


def summarise_columns(df: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per column, plus range and moments for numeric features and the target.

    NaN and infinities count as null, and null counts as one distinct value. Skewness is bias-corrected.
    """
    numeric_cols = [
        column for column in df.columns if column in {*numeric_columns(df), TARGET}
    ]
    other_cols = [column for column in df.columns if column not in numeric_cols]
    columns = numeric_cols + other_cols
    numeric_df = all_values(df, numeric_cols).withColumn(
        "value", F.expr(finite_or_null("value"))
    )
    string_df = unpivot(
        df, [f"string({quoted(column)})" for column in other_cols], "string"
    )
    counts_df = _count_distinct_values(numeric_df).unionByName(
        _count_distinct_values(string_df).withColumn(
            "var_no", F.col("var_no") + len(numeric_cols)
        )
    )
    count_expr = "double(count(value))"
    bias_correction_expr = (
        f"sqrt({count_expr} * ({count_expr} - 1)) / ({count_expr} - 2)"
    )
    moments_df = numeric_df.groupBy("var_no").agg(
        *aliased_columns(
            min_value="min(value)",
            max_value="max(value)",
            mean_value="avg(value)",
            std_value=f"if({count_expr} < 2, NULL, {dispersion_or_zero('stddev_samp', 'value')})",
            skewness=f"if({count_expr} < 3, NULL, {dispersion_or_zero('skewness', 'value')} * {bias_correction_expr})",
        )
    )
    dtypes = dict(df.dtypes)
    return (
        fill_missing_variables(counts_df, columns)
        .join(moments_df, "var_no", "left")
        .select(
            var_name(columns, "column_name"),
            var_name([dtypes[column] for column in columns], "data_type"),
            *aliased_columns(
                null_count="coalesce(null_count, 0)",
                unique_count="coalesce(unique_count, 0)",
            ),
            *moments_df.columns[1:],
        )
    )


def summarise_columns_approx(df: DataFrame) -> DataFrame:
    """Compute the count, min, max, approximate distinct count and approximate percentiles of each double column.

    Scans the data once and shuffles only sketches.
    """
    columns = double_columns(df)
    stats_df = (
        finite_values(df, columns)
        .groupBy("var_no")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                approx_distinct=f"least({APPROX_DISTINCT_EXPR}, count(*))",
                min_value="min(value)",
                max_value="max(value)",
                estimates=f"percentile_approx(value, {array(map(number, PERCENTILES.values()))}, {QUANTILE_ACCURACY})",
            )
        )
    )
    return fill_missing_variables(stats_df, columns).select(
        var_name(columns),
        *aliased_columns(
            n_rows="coalesce(n_rows, 0)", approx_distinct="coalesce(approx_distinct, 0)"
        ),
        "min_value",
        "max_value",
        *aliased_columns(
            {name: f"estimates[{i}]" for i, name in enumerate(PERCENTILES)}
        ),
    )

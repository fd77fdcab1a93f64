"""Feature distributions, overall and by class, as tables ready for plotting.

The statistics joined back to the values have only one or two rows per column, so they are broadcast.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numeric import is_finite
from scoreloom.functions.sql import aliased_columns, number, quoted
from scoreloom.operators.core.frames import materialize_summary, small_frame
from scoreloom.operators.core.histograms import equal_width_histogram, value_range
from scoreloom.operators.core.long_form import (
    TARGET,
    double_columns,
    finite_values,
    numeric_columns,
    var_name,
)
from scoreloom.operators.core.quantiles import (
    QUARTILES,
    class_quantiles,
    column_quantiles,
)
from scoreloom.operators.profiling.cleaning import CleaningResult

IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9
HISTOGRAM_BINS = 30
KDE_POINTS = 200

_CELLS_PER_BANDWIDTH = 16
_KERNEL_RADIUS = 10
_IS_OUTLIER_EXPR = f"(value < lower_bound - {number(FENCE_TOLERANCE)} OR value > upper_bound + {number(FENCE_TOLERANCE)})"


def _with_fences(
    values_df: DataFrame,
    quartiles: Mapping[int, Sequence[float]],
    iqr_multiplier: float,
) -> DataFrame:
    fences = [
        (
            var_no,
            q1,
            median,
            q3,
            q1 - iqr_multiplier * (q3 - q1),
            q3 + iqr_multiplier * (q3 - q1),
        )
        for var_no, (q1, median, q3) in quartiles.items()
    ]
    schema = "var_no int, q1 double, median_value double, q3 double, lower_bound double, upper_bound double"
    return values_df.join(
        F.broadcast(small_frame(values_df.sparkSession, fences, schema)), "var_no"
    )


def find_outliers(df: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Return the values more than ``iqr_multiplier`` interquartile ranges below their column's Q1 or above its Q3."""
    columns = numeric_columns(df)
    quartiles = {
        columns.index(name): values
        for name, values in column_quantiles(df, columns, QUARTILES).items()
    }
    return (
        _with_fences(finite_values(df, columns, ["row_id"]), quartiles, iqr_multiplier)
        .filter(_IS_OUTLIER_EXPR)
        .select(
            "row_id",
            var_name(columns),
            *aliased_columns(feature_value="value"),
            "lower_bound",
            "upper_bound",
        )
    )


def winsorize(
    df: DataFrame, lower_fraction: float = 0.01, upper_fraction: float = 0.01
) -> CleaningResult:
    """Clip the bottom ``lower_fraction`` and top ``upper_fraction`` of each feature to the nearest unclipped value.

    The report lists each feature's caps and the number of values clipped at each end.
    """
    if min(lower_fraction, upper_fraction) < 0 or lower_fraction + upper_fraction >= 1:
        raise ValueError(
            "The capped shares must not be negative and must leave some values"
        )

    def get_cap_probabilities(n_rows: int) -> list[Fraction]:
        n_lower, n_upper = (
            floor(Fraction(str(fraction)) * n_rows)
            for fraction in (lower_fraction, upper_fraction)
        )
        return [
            Fraction(rank, max(n_rows - 1, 1))
            for rank in (n_lower, n_rows - 1 - n_upper)
        ]

    columns = double_columns(df)
    values_df = finite_values(df, columns)
    caps = column_quantiles(df, columns, get_cap_probabilities)
    cap_rows = [(columns.index(name), *bounds) for name, bounds in caps.items()]
    caps_df = small_frame(
        df.sparkSession, cap_rows, "var_no int, low double, high double"
    )
    report_df = (
        values_df.join(F.broadcast(caps_df), "var_no")
        .groupBy("var_no")
        .agg(
            var_name(columns),
            *aliased_columns(
                n_rows="count(*)",
                lower_cap="min(low)",
                upper_cap="min(high)",
                raised_count="count_if(value < low)",
                lowered_count="count_if(value > high)",
                mean_before="avg(value)",
                mean_after="avg(least(greatest(value, low), high))",
            ),
        )
        .drop("var_no")
    )
    select_exprs = {column: quoted(column) for column in df.columns}
    for name, (low, high) in caps.items():
        col_expr = quoted(name)
        clipped_expr = f"least(greatest({col_expr}, {number(low)}), {number(high)})"
        select_exprs[name] = f"if({is_finite(col_expr)}, {clipped_expr}, {col_expr})"
    return CleaningResult(report_df, df.select(*aliased_columns(select_exprs)))


def boxplots(df: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per feature and class."""
    columns = numeric_columns(df)
    class_values_df = finite_values(df, columns, [TARGET]).selectExpr(
        "2 * var_no + target AS var_no", "value"
    )
    class_quartiles = class_quantiles(df, columns, QUARTILES)
    quartiles = {
        2 * columns.index(name) + target: values
        for (name, target), values in class_quartiles.items()
    }
    return (
        _with_fences(class_values_df, quartiles, iqr_multiplier)
        .groupBy("var_no")
        .agg(
            var_name(columns, position="int(var_no DIV 2)"),
            *aliased_columns(
                target="var_no % 2",
                n_rows="count(*)",
                min_value="min(value)",
                q1="min(q1)",
                median_value="min(median_value)",
                q3="min(q3)",
                max_value="max(value)",
                whisker_low=f"min(if({_IS_OUTLIER_EXPR}, NULL, value))",
                whisker_high=f"max(if({_IS_OUTLIER_EXPR}, NULL, value))",
                outlier_count=f"count_if({_IS_OUTLIER_EXPR})",
            ),
        )
        .drop("var_no")
    )


def histograms(df: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute a histogram per feature and class, using the same bin edges for both classes."""
    columns = numeric_columns(df)
    values_df = finite_values(df, columns, [TARGET])
    with_range_df = values_df.join(
        F.broadcast(value_range(values_df, ["var_no"])), "var_no"
    )
    return equal_width_histogram(with_range_df, ["var_no", TARGET], n_bins).select(
        var_name(columns),
        TARGET,
        "bin_no",
        "lower_edge",
        "upper_edge",
        "n_rows",
        "share",
    )


def density_curves(df: DataFrame, n_points: int = KDE_POINTS) -> DataFrame:
    """Compute a Gaussian kernel density estimate per feature and class, using Scott's rule for the bandwidth.

    Values are pre-aggregated into bins 1/16 of a bandwidth wide, which changes the density by less
    than 0.5%. Each bin contributes only to the grid points within the kernel radius, so the cost
    after the scan does not grow with the row count.
    """
    columns = numeric_columns(df)
    keys = ["var_no", TARGET]
    values_df = finite_values(df, columns, [TARGET])
    grids_df = materialize_summary(
        values_df.groupBy(*keys)
        .agg(
            *aliased_columns(
                size="count(*)",
                low="min(value)",
                high="max(value)",
                deviation="stddev_samp(value)",
            )
        )
        .filter("high > low")
        .selectExpr("*", "deviation * pow(size, -0.2D) AS bandwidth")
        .selectExpr(
            "*",
            "low - 3 * bandwidth AS start",
            f"(high - low + 6 * bandwidth) / {n_points - 1} AS step",
        )
    )
    radius_expr = f"{_KERNEL_RADIUS} * bandwidth"
    first_point_expr = f"int(greatest(floor((centre - {radius_expr}) / step), 0))"
    last_point_expr = (
        f"int(least(ceil((centre + {radius_expr}) / step), {n_points - 1}))"
    )
    kernel_sums_df = (
        values_df.join(F.broadcast(grids_df), keys)
        .groupBy(
            *keys,
            *aliased_columns(
                cell=f"floor((value - start) / bandwidth * {_CELLS_PER_BANDWIDTH})"
            ),
        )
        .agg(
            *aliased_columns(
                rows="count(*)",
                centre="avg(value - start)",
                bandwidth="min(bandwidth)",
                step="min(step)",
            )
        )
        .selectExpr(
            "*", f"explode(sequence({first_point_expr}, {last_point_expr})) AS point_no"
        )
        .groupBy(*keys, "point_no")
        .agg(
            *aliased_columns(
                mass="sum(rows * exp(-pow((point_no * step - centre) / bandwidth, 2) / 2))"
            )
        )
    )
    return (
        grids_df.selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS point_no")
        .join(kernel_sums_df, [*keys, "point_no"], "left")
        .select(
            var_name(columns),
            TARGET,
            "point_no",
            *aliased_columns(grid_value="start + point_no * step"),
            "bandwidth",
            *aliased_columns(
                density="coalesce(mass, 0D) / (size * bandwidth * sqrt(2 * pi()))"
            ),
        )
    )

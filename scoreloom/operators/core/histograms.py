"""Equal-width histograms of a ``value`` column, computed per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.functions.numeric import equal_width_bin, equal_width_edge
from scoreloom.functions.sql import aliased_columns


def value_range(values_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's ``low`` and ``high`` bounds. A constant group gets a range of width 1 around its value."""
    margin = "if(min(value) = max(value), 0.5D, 0D)"
    return values_df.groupBy(*group_cols).agg(
        *aliased_columns(low=f"min(value) - {margin}", high=f"max(value) + {margin}")
    )


def equal_width_histogram(
    df: DataFrame, group_cols: Sequence[str], num_bins: int
) -> DataFrame:
    """Count each group's values in ``num_bins`` bins from ``low`` to ``high``, including empty bins.

    Each bin includes its lower edge. The last bin also includes its upper edge.
    """
    return (
        df.selectExpr("*", f"(high - low) / {num_bins} AS width")
        .groupBy(
            *group_cols,
            *aliased_columns(bin_no=equal_width_bin("value", "low", "width", num_bins)),
        )
        .agg(*aliased_columns(n_rows="count(*)", low="min(low)", high="min(high)"))
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                counts="map_from_entries(collect_list(struct(bin_no, n_rows)))",
                total="sum(n_rows)",
                low="min(low)",
                high="min(high)",
            )
        )
        .selectExpr("*", f"explode(sequence(1, {num_bins})) AS bin_no")
        .select(
            *group_cols,
            "bin_no",
            *aliased_columns(
                lower_edge=equal_width_edge("bin_no - 1", "low", "high", num_bins),
                upper_edge=equal_width_edge("bin_no", "low", "high", num_bins),
                n_rows="coalesce(counts[bin_no], 0)",
                share="coalesce(counts[bin_no], 0) / total",
            ),
        )
    )

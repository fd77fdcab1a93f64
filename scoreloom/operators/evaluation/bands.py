"""Equal-width binning of scores into risk bands and histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numeric import equal_width_bin
from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.core.histograms import equal_width_histogram, value_range
from scoreloom.operators.core.skew import join_group_summary
from scoreloom.operators.evaluation.discrimination import (
    RANKING_METRICS,
    score_counts,
    short_score_curve,
)

BANDS = 10
HISTOGRAM_BINS = 30

_MIDDLE_BAND = BANDS // 2
_BAND_STATISTICS = {
    "n_rows": "count(*)",
    "good_count": "count_if(target = 0)",
    "bad_count": "count_if(target = 1)",
    "bad_rate": "avg(target)",
    "avg_score": "avg(score)",
    "min_score": "min(score)",
    "max_score": "max(score)",
}


def _aggregate_bands(banded_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``_BAND_STATISTICS`` per group and band, including empty bands."""
    return (
        banded_df.groupBy(*keys, "band")
        .agg(F.struct(*aliased_columns(_BAND_STATISTICS)).alias("statistics"))
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                bands="map_from_entries(collect_list(struct(band, statistics)))",
                overall_bad_rate="sum(statistics.bad_count) / sum(statistics.n_rows)",
            )
        )
        .selectExpr("*", f"explode(sequence(1, {BANDS})) AS band")
        .select(
            *keys,
            "band",
            "overall_bad_rate",
            *aliased_columns(
                {name: f"bands[band].{name}" for name in _BAND_STATISTICS}
            ),
        )
        .fillna(0, ["n_rows", "good_count", "bad_count"])
    )


def probability_bands(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bin each group's probabilities into ten equal-width bands, with each band's bad rate and lift over the group."""
    ranges_df = outcomes.groupBy(*keys).agg(
        *aliased_columns(low="min(score)", width=f"(max(score) - min(score)) / {BANDS}")
    )
    band_expr = f"if(width = 0, {_MIDDLE_BAND}, {equal_width_bin('score', 'low', 'width', BANDS, upper_included=True)})"
    banded_df = join_group_summary(outcomes, ranges_df, keys).select(
        "*", *aliased_columns(band=band_expr)
    )
    return _aggregate_bands(banded_df, keys).selectExpr(
        *keys,
        "band",
        "n_rows",
        "good_count",
        "bad_count",
        "try_divide(good_count, n_rows) AS good_rate",
        "bad_rate",
        "avg_score AS avg_probability",
        "min_score AS min_probability",
        "max_score AS max_probability",
        "try_divide(bad_rate, overall_bad_rate) AS lift",
    )


def rounded_report(df: DataFrame, decimals: int = 4) -> DataFrame:
    """Round all double columns for display, using half-even rounding."""
    return df.withColumns(
        {
            name: F.bround(name, decimals)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def credit_score_bands(scored_df: DataFrame) -> DataFrame:
    """Summarise ``credit_score`` in ten equal-width bands. Band 0 holds the overall totals with AUC and Gini.

    Scores are integers within the scorecard's range, so one scan reduces the data to a few hundred rows.
    """
    counts_df = score_counts(
        scored_df.selectExpr("credit_score AS score", "true_label AS target"), []
    )
    band_expr = f"if(low = high, {_MIDDLE_BAND}, int(greatest(ceil({BANDS} * (score - low) / (high - low)), 1)))"
    band_stats_df = (
        short_score_curve(counts_df, [])
        .select(
            "*", *aliased_columns(low="min(score) OVER ()", high="max(score) OVER ()")
        )
        .selectExpr("*", f"explode(array(0, {band_expr})) AS band")
        .groupBy("band")
        .agg(
            *aliased_columns(
                n_rows="sum(good + bad)",
                good_count="sum(good)",
                bad_count="sum(bad)",
                bad_rate="sum(bad) / sum(good + bad)",
                avg_score="sum(score * (good + bad)) / sum(good + bad)",
                min_score="min(score)",
                max_score="max(score)",
            ),
            *aliased_columns(
                {
                    name: f"if(band = 0, {RANKING_METRICS[name]}, NULL)"
                    for name in ("roc_auc", "gini")
                }
            ),
        )
    )
    all_bands_df = scored_df.sparkSession.range(BANDS + 1, numPartitions=1).selectExpr(
        "int(id) AS band"
    )
    return all_bands_df.join(band_stats_df, "band", "left").fillna(
        0, ["n_rows", "good_count", "bad_count"]
    )


def score_distribution(
    outcomes: DataFrame, keys: Sequence[str], num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute per-group score histograms for all, good and bad rows, each binned over its own range."""
    population_keys = [*keys, "population"]
    values_df = outcomes.selectExpr(
        *keys,
        "score AS value",
        "explode(array('all', if(target = 1, 'bad', 'good'))) AS population",
    )
    with_range_df = join_group_summary(
        values_df, value_range(values_df, population_keys), population_keys
    )
    histogram_df = equal_width_histogram(with_range_df, population_keys, num_bins)
    return histogram_df.selectExpr(
        "*", "try_divide(share, upper_edge - lower_edge) AS density"
    ).drop("share")

"""Profiling and cleaning jobs for the wide ``borrower_features`` table, run before model training."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators.core.long_form import numeric_columns
from scoreloom.operators.profiling import cleaning, distributions, significance, summary
from scoreloom.operators.profiling.correlation import compute_pairwise_correlations
from scoreloom.sources.store import Store
from scoreloom.sources.tables import read_table


def _read_borrower_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "borrower_features")


def missing_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that contain nulls or NaN, ranked by descending missing count."""
    return summary.summarise_missing_values(_read_borrower_features(spark, data_dir))


def feature_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-column null and distinct counts, range, mean, stddev and skewness to ``feature_summary``."""
    store = Store.for_job(spark, output_dir, "profile")
    return store.write(
        "feature_summary",
        summary.summarise_columns(_read_borrower_features(spark, data_dir)),
    )


def approx_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a very large table in a single scan, using approximate distinct counts and percentiles."""
    return summary.summarise_columns_approx(_read_borrower_features(spark, data_dir))


def handle_missing_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: str = "drop",
) -> DataFrame:
    """Impute missing values, write ``filled_features`` and report the action taken for each column.

    Columns with over 90% missing values are dropped, or imputed with their median if ``method="median"``.
    """
    report_df, filled_df = cleaning.fill_missing(
        _read_borrower_features(spark, data_dir), method=method
    )
    Store.for_job(spark, output_dir, "profile").write("filled_features", filled_df)
    return report_df


def prune_uninformative_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop constant, quasi-constant and duplicate columns, and write the result to ``pruned_features``.

    Returns a report of the pruning decision for each column.
    """
    report_df, pruned_df = cleaning.prune_columns(
        _read_borrower_features(spark, data_dir)
    )
    Store.for_job(spark, output_dir, "profile").write("pruned_features", pruned_df)
    return report_df


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feature value outside its column's interquartile range (IQR) outlier bounds."""
    return distributions.find_outliers(_read_borrower_features(spark, data_dir))


def winsorize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cap the lowest and highest 1% of every feature, write ``winsorized_features`` and report the caps."""
    report_df, winsorized_df = distributions.winsorize(
        _read_borrower_features(spark, data_dir)
    )
    Store.for_job(spark, output_dir, "profile").write(
        "winsorized_features", winsorized_df
    )
    return report_df


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations, flagging ``|r| >= 0.7`` as high and ``|r| >= 0.95`` as redundant."""
    features_df = _read_borrower_features(spark, data_dir)
    return compute_pairwise_correlations(features_df, numeric_columns(features_df))


def class_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics for each feature, separately for good and bad borrowers."""
    return distributions.boxplots(_read_borrower_features(spark, data_dir))


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms for each feature, separately for good and bad borrowers."""
    return distributions.histograms(_read_borrower_features(spark, data_dir))


def class_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's density at 200 points, separately for good and bad borrowers."""
    return distributions.density_curves(_read_borrower_features(spark, data_dir))


def feature_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test per feature for a difference in means between good and bad borrowers."""
    return significance.run_t_tests(_read_borrower_features(spark, data_dir))


def univariate_logit_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a univariate logistic regression per feature to test whether it predicts default."""
    return significance.fit_univariate_logits(_read_borrower_features(spark, data_dir))

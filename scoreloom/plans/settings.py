"""Load analyst-maintained configuration tables from the data directory in the form the operators expect."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators.binning.rules import BinningSettings
from scoreloom.operators.binning.scorecard import points_table
from scoreloom.operators.core.long_form import category_columns, double_columns
from scoreloom.sources.tables import MODEL_FEATURES, read_table


def read_settings(spark: SparkSession, data_dir: str) -> BinningSettings:
    """Read and validate the ``binning_rules`` table."""
    return BinningSettings.from_table(read_table(spark, data_dir, "binning_rules"))


def load_scorecard_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points per bin from ``scorecard_bins`` and ``scorecard_weights``."""
    return points_table(
        read_table(spark, data_dir, "scorecard_bins"),
        read_table(spark, data_dir, "scorecard_weights"),
    )


def get_candidate_variables(train_df: DataFrame) -> list[str]:
    """Return the numeric and categorical features a scorecard may use, excluding integer codes and flags."""
    eligible_columns = {
        *MODEL_FEATURES,
        *double_columns(train_df),
        *category_columns(train_df),
    }
    return [column for column in train_df.columns if column in eligible_columns]

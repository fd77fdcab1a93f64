"""Stage 3: split the feature table, fit bins on the training set and select the informative variables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.sql import aliased_columns, quoted
from scoreloom.operators.binning.rules import BinningSettings
from scoreloom.operators.binning.selection import rate_variables
from scoreloom.operators.binning.woe import bin_all_variables
from scoreloom.operators.core.frames import materialize_summary, run_concurrently
from scoreloom.operators.core.long_form import category_columns, numeric_columns
from scoreloom.operators.preparation.splits import TEST_FRACTION, with_split
from scoreloom.operators.profiling.cleaning import (
    nullify_non_finite,
    screen_feature_quality,
)
from scoreloom.sources.store import Store
from scoreloom.sources.tables import require_rows

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"


def _report_quality(quality_df: DataFrame) -> list[str]:
    """Log the data quality findings and return the columns to drop."""
    rows = quality_df.collect()
    findings = {
        "Missing values": [
            row.column_name for row in rows if row.train_missing or row.test_missing
        ],
        "Over 95% one value": [row.column_name for row in rows if row.quasi_constant],
        "Constant and dropped": [row.column_name for row in rows if row.dropped],
    }
    for finding, names in findings.items():
        if names:
            log.info("%s: %s", finding, ", ".join(names))
    return findings["Constant and dropped"]


def select_variables(
    features: DataFrame,
    store: Store,
    settings: BinningSettings,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Write ``train`` and ``test`` with the raw values of the selected variables.

    Also writes the ``quality_report``, ``binning_tables`` and ``iv_table`` diagnostics, and returns the
    IV table with the split row counts. Test rows do not influence binning or selection.
    """
    spark = store.spark
    variables = numeric_columns(features) + category_columns(features)
    require_rows(features, "the feature table")
    input_df = features.select(
        "row_id", "customer_id", *map(quoted, variables), "target"
    )
    split_df = with_split(input_df, test_fraction, folds=1).drop("fold")
    train_df, test_df = (
        split_df.filter(F.col("data_split") == split).drop("data_split")
        for split in (TRAIN, TEST)
    )
    quality_df, binning = run_concurrently(
        spark,
        lambda: screen_feature_quality(train_df, test_df),
        lambda: bin_all_variables(train_df, settings),
    )
    constant_columns = _report_quality(quality_df)
    binning = binning.without(constant_columns, "it is constant in the training set")
    iv_df = materialize_summary(
        rate_variables(binning).withColumn(
            "dropped", F.col("var_name").isin(constant_columns)
        )
    )
    rejected_columns = [row.var_name for row in iv_df.collect() if not row.selected]
    train_count, test_count, *_ = run_concurrently(
        spark,
        lambda: store.write(
            TRAIN, nullify_non_finite(train_df.drop(*rejected_columns))
        ).count(),
        lambda: store.write(
            TEST, nullify_non_finite(test_df.drop(*rejected_columns))
        ).count(),
        lambda: store.write(
            "binning_tables", binning.bins, partition_by="var_name", small=True
        ),
        lambda: store.write("quality_report", quality_df),
        lambda: store.write("iv_table", iv_df),
    )
    return iv_df.select(
        "*", *aliased_columns(train_rows=f"{train_count}L", test_rows=f"{test_count}L")
    )

"""Stage 2: build the feature table and profile it so analysts can define binning rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.functions.sql import quoted
from scoreloom.operators.core.frames import run_concurrently
from scoreloom.operators.core.long_form import ID_COLUMNS, TARGET
from scoreloom.operators.features.table import compute_feature_table
from scoreloom.operators.profiling.cleaning import prune_columns
from scoreloom.operators.profiling.distributions import (
    boxplots,
    density_curves,
    histograms,
)
from scoreloom.operators.profiling.significance import run_t_tests
from scoreloom.operators.profiling.summary import summarise_columns
from scoreloom.sources.store import Store
from scoreloom.sources.tables import require_rows

FEATURES = "features"


def derive_features(transactions: DataFrame, store: Store) -> DataFrame:
    """Write ``features``: one row per customer, merchant and distinct loan, with no missing values."""
    return store.write(
        FEATURES, compute_feature_table(require_rows(transactions, "the transactions"))
    )


def explore_features(
    transactions: DataFrame, store: Store, columns: Sequence[str] | None = None
) -> DataFrame:
    """Run ``derive_features``, then write and return ``feature_report``: profile, verdict and t-test per column.

    Retained columns are written to ``pruned_features``, and their per-class distributions to
    ``boxplots``, ``histograms`` and ``density_curves``. If ``columns`` is given, exactly those features
    are retained, and an error is raised if any of them is missing or was pruned.
    """
    features = derive_features(transactions, store)
    verdicts, pruned_df = prune_columns(features)
    if columns is not None:
        pruned_df = pruned_df.select(*ID_COLUMNS, *map(quoted, columns), TARGET)

    def write_feature_report() -> DataFrame:
        t_tests = run_t_tests(pruned_df).selectExpr(
            "var_name AS column_name", "t_stat", "p_value", "significance"
        )
        report = (
            summarise_columns(features)
            .join(verdicts, "column_name")
            .join(t_tests, "column_name", "left")
        )
        return store.write("feature_report", report)

    return run_concurrently(
        store.spark,
        write_feature_report,
        lambda: store.write("pruned_features", pruned_df),
        lambda: store.write("boxplots", boxplots(pruned_df)),
        lambda: store.write("histograms", histograms(pruned_df)),
        lambda: store.write("density_curves", density_curves(pruned_df)),
    )[0]

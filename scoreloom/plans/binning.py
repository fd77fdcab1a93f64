"""Jobs that bin the variables in ``borrower_features`` according to the analyst-defined ``binning_rules``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.sql import aliased_columns, quoted, text
from scoreloom.operators.binning import edges, selection
from scoreloom.operators.binning.encoding import BinLookup
from scoreloom.operators.binning.holdout import validate_bins
from scoreloom.operators.binning.rules import TRENDS, BinningSettings
from scoreloom.operators.binning.woe import (
    bin_all_variables,
    fit_binning,
    quantile_screen,
)
from scoreloom.operators.core.frames import small_frame, run_concurrently, union_all
from scoreloom.operators.core.long_form import numeric_columns, unpivot, var_name
from scoreloom.operators.labels import OUTCOME_COLUMNS
from scoreloom.plans.settings import get_candidate_variables, read_settings
from scoreloom.sources.store import Store
from scoreloom.sources.tables import read_table


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str], BinningSettings]:
    borrowers_df = read_table(spark, data_dir, "borrower_features")
    return borrowers_df, numeric_columns(borrowers_df), read_settings(spark, data_dir)


def tree_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bin edges that best separate good and bad borrowers for each numeric variable."""
    return edges.edge_rows(spark, edges.supervised_bins(*_load_inputs(spark, data_dir)))


def approx_tree_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supervised edges and their Gini decrease in fewer scans; each split is within 0.1% of the best gain."""
    bins_by_variable = edges.supervised_bins(
        *_load_inputs(spark, data_dir), edges.GAIN_TOLERANCE
    )
    rows = [
        (name, bins.n_rows, bins.edges, bins.gini_decrease)
        for name, bins in bins_by_variable.items()
    ]
    return small_frame(
        spark,
        rows,
        "var_name string, n_rows bigint, edges array<double>, gini_decrease double",
    )


def equal_frequency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equal-frequency bin edges for each numeric variable, using exact quantiles."""
    return edges.edge_rows(spark, edges.quantile_bins(*_load_inputs(spark, data_dir)))


def numeric_woe_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each numeric variable's weight-of-evidence (WoE) table; write ``woe_tables`` partitioned by variable."""
    borrowers_df, columns, settings = _load_inputs(spark, data_dir)
    woe_df = fit_binning(borrowers_df, columns, [], settings).bins.drop("category")
    Store.for_job(spark, output_dir, "binning").write(
        "woe_tables", woe_df, partition_by="var_name", small=True
    )
    return woe_df.drop("label")


def categorical_woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the WoE table for the loan types that each account for at least 5% of the rows."""
    borrowers_df = read_table(spark, data_dir, "borrower_features")
    bins_df = fit_binning(borrowers_df, [], ["loan_type"], BinningSettings()).bins
    return bins_df.drop(
        "var_name", "bin_no", "lower_edge", "upper_edge", "label", "raw_woe"
    )


def approx_quantile_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WoE over approximate equal-frequency bins to quickly screen all numeric variables."""
    return quantile_screen(*_load_inputs(spark, data_dir))


def iv_selection_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each variable's information value (IV), quality score and selection status.

    Also writes ``iv_table``, which includes the failure reasons.
    """
    borrowers_df, _, settings = _load_inputs(spark, data_dir)
    iv_df = selection.rate_variables(bin_all_variables(borrowers_df, settings))
    return (
        Store.for_job(spark, output_dir, "binning")
        .write("iv_table", iv_df)
        .drop("failure_reason")
    )


def iv_strength_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 variables by IV. Outcome columns are included to expose target leakage."""
    borrowers_df, _, settings = _load_inputs(spark, data_dir)
    return selection.strongest_variables(bin_all_variables(borrowers_df, settings))


def woe_monotonicity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the observed WoE violates the monotonic trends required by the binning rules."""
    borrowers_df, columns, settings = _load_inputs(spark, data_dir)
    constrained_cols = [
        column for column in columns if settings.rule(column).monotonic_trend in TRENDS
    ]
    return selection.trend_violations(
        fit_binning(borrowers_df, constrained_cols, [], settings)
    )


def shortlist_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 20 predictive numeric features, excluding those that leak the target or are redundant."""
    borrowers_df, columns, settings = _load_inputs(spark, data_dir)
    predictors = [column for column in columns if column not in OUTCOME_COLUMNS]
    return selection.shortlist(
        borrowers_df, fit_binning(borrowers_df, predictors, [], settings)
    )


def woe_encode_train_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """WoE-encode the selected variables in ``model_train`` and ``model_test``, using bins fitted on the training set.

    Writes ``fitted_bins``, plus ``encoded_train`` and ``encoded_test`` with a ``<variable>_woe`` column
    added per variable. Returns one row per input row and variable.
    """
    store = Store.for_job(spark, output_dir, "encoding")
    dfs = {
        split: read_table(spark, data_dir, f"model_{split}")
        for split in ("train", "test")
    }
    binning = bin_all_variables(
        dfs["train"],
        read_settings(spark, data_dir),
        get_candidate_variables(dfs["train"]),
    )
    bins_df = selection.selected_bins(binning)
    lookup = BinLookup(bins_df)

    def encode(split: str) -> DataFrame:
        encoded_df = store.write(
            f"encoded_{split}", lookup.with_woe_columns(dfs[split])
        )
        return encoded_df.select("*", *aliased_columns(data_split=text(split)))

    _, *encoded_dfs = run_concurrently(
        spark,
        lambda: store.write("fitted_bins", bins_df),
        lambda: encode("train"),
        lambda: encode("test"),
    )
    woe_cols = [quoted(f"{variable}_woe") for variable in lookup.bins]
    return unpivot(
        union_all(encoded_dfs), woe_cols, "double", ["data_split", "row_id", "target"]
    ).select(
        "data_split",
        "row_id",
        var_name(list(lookup.bins)),
        *aliased_columns(woe="value"),
        "target",
    )


def validate_bins_on_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    categorical: Sequence[str] = ("currency_code",),
) -> DataFrame:
    """Bin each variable in ``model_train`` by its declared type and validate its IV on ``model_test``.

    Columns in ``categorical`` are treated as categorical regardless of their data type.
    Also writes ``holdout_validation``, which includes the failure reasons.
    """
    settings = read_settings(spark, data_dir).with_categorical(categorical)
    binning = bin_all_variables(read_table(spark, data_dir, "model_train"), settings)
    report_df = validate_bins(binning, read_table(spark, data_dir, "model_test"))
    return (
        Store.for_job(spark, output_dir, "binning")
        .write("holdout_validation", report_df)
        .drop("failure_reason")
    )

"""Points scorecard development and out-of-time validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.sql import aliased_columns, vector
from scoreloom.operators.binning.encoding import BinLookup
from scoreloom.operators.binning.rules import BinningSettings
from scoreloom.operators.binning.scorecard import (
    INTERCEPT,
    Scorecard,
    point_ranges,
    points_table,
)
from scoreloom.operators.binning.selection import rate_variables, selected_bins
from scoreloom.operators.binning.woe import bin_all_variables
from scoreloom.operators.core.frames import (
    materialize_summary,
    small_frame,
    run_concurrently,
)
from scoreloom.operators.core.long_form import category_columns, double_columns
from scoreloom.operators.evaluation.discrimination import (
    RANKING_METRICS,
    score_counts,
    short_score_curve,
)
from scoreloom.operators.evaluation.stability import compute_feature_psi
from scoreloom.operators.features.table import compute_feature_table
from scoreloom.operators.labels import OUTCOME_COLUMNS
from scoreloom.operators.models import logistic
from scoreloom.operators.models.families import BASELINE_LOGISTIC_PARAMS
from scoreloom.operators.models.training_set import TrainingSet
from scoreloom.sources.store import Store

SCORECARD = "scorecard"


def _fit_weights(train_df: DataFrame, lookup: BinLookup) -> DataFrame:
    """Fit logistic regression coefficients on the WoE-encoded variables; empty if ``train_df`` has a single class."""
    woe_vector = vector(lookup.woe(train_df, variable) for variable in lookup.bins)
    encoded_df = train_df.selectExpr("row_id", "target", f"{woe_vector} AS features")
    training_set = TrainingSet.of(encoded_df, len(lookup.bins))
    coefficients = []
    if training_set.has_both_classes:
        model = logistic.fit(training_set, BASELINE_LOGISTIC_PARAMS)
        coefficients = [
            (INTERCEPT, model.intercept),
            *zip(lookup.bins, model.coefficients),
        ]
    return small_frame(
        train_df.sparkSession, coefficients, "var_name string, coefficient double"
    )


def develop_scorecard(
    train_df: DataFrame,
    variables: Sequence[str],
    settings: BinningSettings,
    store: Store,
) -> DataFrame:
    """Bin and select from ``variables``, fit a logistic regression and return the points table.

    The table is empty if ``train_df`` has a single class. Writes ``scorecard`` (loadable by ``Scorecard``),
    its ``point_ranges``, and the ``scorecard_binning`` and ``scorecard_iv`` diagnostics for all variables.
    """
    binning = bin_all_variables(train_df, settings, variables)
    bins = selected_bins(binning)
    points = materialize_summary(
        points_table(bins, _fit_weights(train_df, BinLookup(bins)))
    )
    run_concurrently(
        store.spark,
        lambda: store.write(SCORECARD, points),
        lambda: store.write("point_ranges", point_ranges(points)),
        lambda: store.write("scorecard_binning", binning.bins),
        lambda: store.write("scorecard_iv", rate_variables(binning)),
    )
    return points


def _build_vintage_report(scores: DataFrame) -> DataFrame:
    """Compute row count, bad rate, discrimination metrics and PSI per vintage.

    Scores are integers in a narrow range, so the score curves have few rows.
    """
    valid_scores = scores.filter("credit_score IS NOT NULL").withColumn(
        "score", F.col("credit_score")
    )
    curves = short_score_curve(score_counts(valid_scores, ["vintage"]), ["vintage"])
    psi_df = compute_feature_psi(
        valid_scores.filter("is_development"), valid_scores, ["score"], ["vintage"]
    )
    return (
        scores.groupBy("vintage")
        .agg(*aliased_columns(n_rows="count(*)", bad_rate="avg(target)"))
        .join(
            curves.groupBy("vintage").agg(*aliased_columns(RANKING_METRICS)),
            "vintage",
            "left",
        )
        .join(psi_df.select("vintage", "psi"), "vintage", "left")
    )


def validate_out_of_time(
    transactions: DataFrame, cut_off: str, settings: BinningSettings, store: Store
) -> DataFrame:
    """Develop a scorecard on vintages that start before ``cut_off`` and use it to score all vintages.

    A customer's vintage is the quarter of their first funding; customers with no funding date are excluded.
    Writes ``vintage_scores`` and ``vintage_report``, and returns the scores joined with their vintage's metrics.
    """
    vintages = (
        transactions.filter("first_funded_date IS NOT NULL")
        .groupBy("customer_id")
        .agg(*aliased_columns(vintage="trunc(date(min(first_funded_date)), 'quarter')"))
        .withColumn("is_development", F.col("vintage") < F.lit(cut_off).cast("date"))
    )
    loans = store.write(
        "vintage_features",
        compute_feature_table(transactions).join(vintages, "customer_id"),
    )
    variables = [
        name
        for name in double_columns(loans) + category_columns(loans)
        if name not in OUTCOME_COLUMNS
    ]
    points = develop_scorecard(
        loans.filter("is_development"), variables, settings, store
    )
    scored_df = (
        loans.selectExpr("*", "int(NULL) AS credit_score")
        if points.isEmpty()
        else Scorecard(points).score(loans)
    )
    loan_columns = [
        "customer_id",
        "merchant_id",
        "loan_type",
        "loan_total_due",
        "target",
        "vintage",
        "is_development",
    ]
    scores = store.write(
        "vintage_scores", scored_df.select(*loan_columns, "credit_score")
    )
    report = store.write("vintage_report", _build_vintage_report(scores))
    # The report has only one row per quarter, so it is safe to broadcast.
    return scores.join(F.broadcast(report), "vintage").select(
        *scores.columns, "roc_auc", "ks_statistic", "psi"
    )

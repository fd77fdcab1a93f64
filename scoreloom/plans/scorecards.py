"""Jobs that train a points scorecard, and apply and validate the production scorecard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators.applications import REVISION_KEY, distinct_revisions
from scoreloom.operators.binning.encoding import BinLookup, backtest
from scoreloom.operators.binning.scorecard import (
    BASE_ROW,
    BIN_LABEL,
    Scorecard,
    cutoff_table,
    point_ranges,
)
from scoreloom.operators.core.frames import small_frame
from scoreloom.operators.evaluation.bands import credit_score_bands, score_distribution
from scoreloom.operators.features.table import compute_account_features
from scoreloom.plans.settings import (
    get_candidate_variables,
    load_scorecard_points,
    read_settings,
)
from scoreloom.sources.store import Store
from scoreloom.sources.tables import read_table
from scoreloom.sources.workspace import checkpoint
from scoreloom.stages.scorecard import (
    SCORECARD,
    develop_scorecard,
    validate_out_of_time,
)

# Floating-point sums vary slightly with summation order; that error must not affect bin assignment.
EDGE_TOLERANCE = 1e-9

_SCORE_BREAKDOWN_SCHEMA = (
    "application_id bigint, revision int, var_name string, bin_label string, woe double, coefficient double, "
    "points int, standalone_points int, credit_score int"
)


def scorecard_points_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the production scorecard to ``points_table``, with per-variable point ranges and the score range."""
    points = load_scorecard_points(spark, data_dir)
    points_with_ranges_df = points.select(
        "var_name", "bin_id", "points", "standalone_points"
    ).join(point_ranges(points), "var_name")
    return Store.for_job(spark, output_dir, "scorecard").write(
        "points_table", points_with_ranges_df
    )


def woe_transform_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bin and weight of evidence (WoE) for each application revision and binned variable."""
    lookup = BinLookup(read_table(spark, data_dir, "scorecard_bins"))
    revisions_df = distinct_revisions(
        read_table(spark, data_dir, "loan_applications"), lookup.bins
    )
    return lookup.row_per_variable(revisions_df, REVISION_KEY)


def score_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each application revision and write ``application_scores``. Higher scores mean higher risk."""
    scored_df = Scorecard(load_scorecard_points(spark, data_dir)).score(
        read_table(spark, data_dir, "loan_applications")
    )
    revision_scores_df = distinct_revisions(
        scored_df, ["customer_id", "credit_score", "unmatched"]
    )
    return Store.for_job(spark, output_dir, "scorecard").write(
        "application_scores", revision_scores_df
    )


def _compute_test_score_bands(
    points: DataFrame, data_dir: str, store: Store
) -> DataFrame:
    scored_df = Scorecard(points).score(read_table(store.spark, data_dir, "model_test"))
    test_scores_df = store.write(
        "test_scores",
        scored_df.selectExpr("row_id", "credit_score", "target AS true_label"),
    )
    return credit_score_bands(test_scores_df)


def scorecard_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the production scorecard's AUC, Gini and ten score bands on ``model_test``; write ``test_scores``."""
    return _compute_test_score_bands(
        load_scorecard_points(spark, data_dir),
        data_dir,
        Store.for_job(spark, output_dir, "scorecard"),
    )


def credit_score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit score histograms on ``model_test``, overall and for good and bad borrowers."""
    scored_df = Scorecard(load_scorecard_points(spark, data_dir)).score(
        read_table(spark, data_dir, "model_test")
    )
    return score_distribution(
        checkpoint(scored_df.selectExpr("double(credit_score) AS score", "target")), []
    )


def approval_cutoff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval rate, default rate and unpaid amounts at each score cut-off."""
    scorecard = Scorecard(load_scorecard_points(spark, data_dir))
    return cutoff_table(
        scorecard.score(read_table(spark, data_dir, "borrower_features"))
    )


def scorecard_bin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and observed WoE per bin to detect scorecard drift."""
    return backtest(
        read_table(spark, data_dir, "borrower_features"),
        read_table(spark, data_dir, "scorecard_bins"),
    )


def _train_scorecard(data_dir: str, store: Store) -> DataFrame:
    train_df = read_table(store.spark, data_dir, "model_train")
    return develop_scorecard(
        train_df,
        get_candidate_variables(train_df),
        read_settings(store.spark, data_dir),
        store,
    )


def build_woe_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a scorecard on ``model_train``: bin and select features, fit a logistic model and scale it to points.

    Writes ``scorecard``, which ``Scorecard`` can load, its ``point_ranges``, and its
    ``test_scores`` and ``score_bands`` on ``model_test``.
    """
    store = Store.for_job(spark, output_dir, "scorecard")
    points = _train_scorecard(data_dir, store)
    if not points.isEmpty():
        store.write("score_bands", _compute_test_score_bands(points, data_dir, store))
    bin_label_expr = f"{BIN_LABEL} AS bin_label"
    return points.selectExpr(
        "var_name",
        bin_label_expr,
        "lower_edge",
        "upper_edge",
        "woe",
        "coefficient",
        "points",
    )


def score_with_built_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Train a scorecard on ``model_train`` and break down each application revision's score by variable.

    Writes the breakdown to ``application_points`` and the totals to ``card_scores``. If ``refit`` is false,
    the scorecard already stored in ``output_dir`` is reused and the training set is not read.
    """
    store = Store.for_job(spark, output_dir, "scorecard")
    if refit:
        _train_scorecard(data_dir, store)
    points = store.read(SCORECARD)
    applications_df = read_table(spark, data_dir, "loan_applications")
    if points.isEmpty():
        breakdown_df = small_frame(spark, [], _SCORE_BREAKDOWN_SCHEMA)
    else:
        breakdown_df = Scorecard(points).explain(applications_df, REVISION_KEY)
    stored_df = store.write("application_points", breakdown_df)
    store.write(
        "card_scores",
        stored_df.filter(F.col("var_name") == BASE_ROW).select(
            *REVISION_KEY, "credit_score"
        ),
    )
    return stored_df


def score_portfolio_from_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each (customer, merchant, loan type) account in ``merchant_txns`` with the production scorecard.

    Writes the result to ``portfolio_scores``.
    """
    scorecard = Scorecard(load_scorecard_points(spark, data_dir), EDGE_TOLERANCE)
    scored_df = scorecard.score(
        compute_account_features(read_table(spark, data_dir, "merchant_txns"))
    )
    portfolio_scores_df = scored_df.select(
        "customer_id", "merchant_id", "loan_type", "credit_score", "unmatched"
    )
    return Store.for_job(spark, output_dir, "scorecard").write(
        "portfolio_scores", portfolio_scores_df
    )


def develop_scorecard_out_of_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: str = "2024-07-01",
) -> DataFrame:
    """Train a scorecard on the ``merchant_txns`` quarters before ``cut_off`` and validate it on all quarters."""
    store = Store.for_job(spark, output_dir, "scorecard")
    settings = read_settings(spark, data_dir)
    return validate_out_of_time(
        read_table(spark, data_dir, "merchant_txns"), cut_off, settings, store
    )

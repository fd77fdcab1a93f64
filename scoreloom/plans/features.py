"""Label and behavioural feature jobs based on ``merchant_txns``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators import labels
from scoreloom.operators.features import activity, amounts, trends
from scoreloom.operators.features.incremental import IncrementalFeatureStore
from scoreloom.operators.features.lookbacks import (
    prepare_customer_sales,
    unpivot_lookbacks,
)
from scoreloom.operators.features.snapshots import build_month_end_snapshots
from scoreloom.operators.features.table import compute_feature_table
from scoreloom.sources.store import Store
from scoreloom.sources.tables import read_table


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merchant_txns")


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_customer_sales(_read_transactions(spark, data_dir))


def loan_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's distinct loans, labelled good (0) or bad (1)."""
    return labels.get_distinct_loans(_read_transactions(spark, data_dir))


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution at transaction grain and at loan grain.

    The two differ because a loan is repeated on each of its customer's sales.
    """
    transactions = _read_transactions(spark, data_dir)
    txn_distribution = labels.compute_class_distribution(
        labels.with_target(transactions), "transaction"
    )
    return txn_distribution.unionByName(
        labels.compute_class_distribution(
            labels.get_distinct_loans(transactions), "loan"
        )
    )


def recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from the first and last sale to funding, per customer and merchant."""
    return activity.compute_recency(_read_sales(spark, data_dir))


def window_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales count, amount, volatility and concentration features per customer and lookback."""
    return unpivot_lookbacks(
        amounts.compute_amount_features(_read_sales(spark, data_dir)),
        amounts.AMOUNT_MEASURES,
    )


def window_median_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and quartiles of sale amounts per customer and lookback, omitting lookbacks with no amounts."""
    return amounts.compute_amount_quartiles(_read_sales(spark, data_dir))


def window_zscore_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum absolute z-score of sale amounts per customer and lookback."""
    return unpivot_lookbacks(
        amounts.compute_zscore_features(_read_sales(spark, data_dir)),
        amounts.ZSCORE_MEASURES,
    )


def window_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active days and average daily sales count per customer and lookback."""
    return unpivot_lookbacks(
        activity.compute_activity_features(_read_sales(spark, data_dir)),
        activity.ACTIVITY_MEASURES,
    )


def approx_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct transaction timestamp count per customer and lookback (about 1% error, one shuffle)."""
    return unpivot_lookbacks(
        activity.estimate_active_days(_read_sales(spark, data_dir)),
        ["dated_rows", "active_days"],
    )


def transaction_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of whole days between each customer's consecutive sales."""
    return activity.compute_transaction_gaps(_read_sales(spark, data_dir))


def monthly_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales totals, counts and their slopes over the six 30-day periods before funding."""
    return trends.compute_monthly_trend(_read_sales(spark, data_dir))


def growth_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-window features per customer: growth, momentum, density and volatility-gap interactions."""
    return trends.compute_cross_window_features(_read_sales(spark, data_dir))


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all behavioural features, with the loan columns and target, to ``features``.

    The table has one row per customer, merchant and distinct loan.
    """
    store = Store.for_job(spark, output_dir, "features")
    return store.write(
        "features", compute_feature_table(_read_transactions(spark, data_dir))
    )


def monthly_feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Write point-in-time month-end features to ``snapshots``, partitioned by month, for stability analysis.

    If ``month`` is given (as the first day of the month), only that partition is overwritten.
    """
    store = Store.for_job(spark, output_dir, "snapshots")
    sales = _read_sales(spark, data_dir)
    if month is None:
        return store.write(
            "snapshots", build_month_end_snapshots(sales), partition_by="snapshot_month"
        )
    snapshots = build_month_end_snapshots(
        sales.filter(F.col("transaction_date") < F.add_months(F.lit(month), 1))
    )
    store.replace_partitions(
        "snapshots",
        snapshots.filter(F.col("snapshot_month") == month),
        "snapshot_month",
    )
    return store.read("snapshots")


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Update the stored lookback features with transactions received since the last run.

    The backlog is split into ``deliveries`` batches covering consecutive ``received_at`` ranges. Each batch is
    identified by its end timestamp and committed separately, so an interrupted run can resume. Late-arriving rows
    in an already applied range are detected from per-customer row counts, and those customers are recomputed.
    """
    feature_store = IncrementalFeatureStore(
        Store.for_job(spark, output_dir, "feature-ledger")
    )
    transactions = _read_transactions(spark, data_dir)
    if previous_batches := feature_store.deliveries():
        feature_store.reconcile(
            transactions.filter(
                f"received_at <= TIMESTAMP_NTZ '{previous_batches[-1]}'"
            )
        )

    def get_backlog() -> DataFrame:
        applied_batches = feature_store.deliveries()
        return (
            transactions.filter(f"received_at > TIMESTAMP_NTZ '{applied_batches[-1]}'")
            if applied_batches
            else transactions
        )

    batch_ends = get_backlog().selectExpr(
        *[
            f"string(min(received_at) + (max(received_at) - min(received_at)) * {batch_number} / {deliveries})"
            for batch_number in range(1, deliveries + 1)
        ]
    )
    for batch_end in filter(None, batch_ends.first()):
        feature_store.apply(
            batch_end,
            get_backlog().filter(f"received_at <= TIMESTAMP_NTZ '{batch_end}'"),
        )
    if not feature_store.deliveries():
        feature_store.apply("0001-01-01 00:00:00", transactions)
    return feature_store.features()

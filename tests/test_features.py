"""Tests for the feature table, approximate features, monthly snapshots and incremental refresh."""

from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from scoreloom.operators.features.amounts import (
    ZSCORE_MEASURES,
    compute_amount_quartiles,
    compute_zscore_features,
)
from scoreloom.operators.features.incremental import IncrementalFeatureStore
from scoreloom.operators.features.lookbacks import (
    prepare_customer_sales,
    unpivot_lookbacks,
)
from scoreloom.operators.features.snapshots import build_month_end_snapshots
from scoreloom.operators.features.table import compute_customer_features
from scoreloom.plans import features, features_sql
from scoreloom.sources.store import Store
from scoreloom.sources.tables import read_table
from tests.support import assert_same_rows, to_pandas, run_sql


def run_sql_and_pivot(sql: str, data_dir: str) -> pd.DataFrame:
    result = run_sql(sql, data_dir).to_pandas()
    if "lookback" not in result:
        return result
    pivoted = result.pivot(index="customer_id", columns="lookback")
    return pivoted.set_axis(
        ["_".join(column) for column in pivoted.columns], axis=1
    ).reset_index()


def test_feature_table_joins_all_features_per_customer_merchant_and_loan(
    spark, data_dir
):
    actual = to_pandas(features.build_feature_table(spark, data_dir))
    span_sql = f"WITH {features_sql.SALES_CTE} SELECT customer_id, max(days) AS span_days_all FROM sales GROUP BY ALL"
    expected = run_sql_and_pivot(features_sql.RECENCY_FEATURES, data_dir)
    for sql in (
        features_sql.WINDOW_AMOUNT_FEATURES,
        features_sql.WINDOW_ZSCORE_FEATURES,
        features_sql.WINDOW_ACTIVITY_FEATURES,
        features_sql.TRANSACTION_GAP_FEATURES,
        features_sql.MONTHLY_TREND_FEATURES,
        features_sql.GROWTH_INTERACTION_FEATURES,
        features_sql.LOAN_OUTCOME_LABELS,
        span_sql,
    ):
        expected = expected.merge(run_sql_and_pivot(sql, data_dir), on="customer_id")
    expected = (
        expected.rename(columns={"active_days_overall": "active_days_all"})
        .fillna({"loan_type": "0"})
        .fillna(0)
    )
    assert sorted(actual.pop("row_id")) == list(range(1, len(expected) + 1))
    assert len(actual.columns) == 98
    sort_keys = ["customer_id", "merchant_id", *actual.columns[-7:]]
    actual, expected = (
        df[actual.columns].sort_values(sort_keys, ignore_index=True)
        for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-9, atol=1e-9
    )


def test_constant_and_zero_sum_amounts_produce_exact_zeros(spark, odd_dir):
    result = to_pandas(
        compute_customer_features(
            prepare_customer_sales(read_table(spark, odd_dir, "merchant_txns"))
        ),
        "customer_id",
    )
    assert not result.loc[
        3, ["std_amount_7d", "cv_amount_7d", "mean_abs_z_7d", "max_abs_z_overall"]
    ].any()
    assert not result.loc[
        4,
        ["sum_amount_3m", "cv_amount_3m", "dependency_ratio_3m", "avg_amt_ratio_7d_3m"],
    ].any()


def test_active_days_counts_calendar_days_when_enabled(spark, odd_dir):
    sales = prepare_customer_sales(read_table(spark, odd_dir, "merchant_txns"))
    result = to_pandas(
        compute_customer_features(sales, calendar_days=True), "customer_id"
    )
    assert list(result.active_days_1m) == list(
        run_sql_and_pivot(
            features_sql.WINDOW_ACTIVITY_FEATURES, odd_dir
        ).calendar_days_1m
    )


def test_salting_large_accounts_preserves_zscores(spark, odd_dir, as_on_a_cluster):
    salted = compute_zscore_features(
        prepare_customer_sales(read_table(spark, odd_dir, "merchant_txns")),
        rows_per_salt=20,
    )
    assert_same_rows(
        unpivot_lookbacks(salted, ZSCORE_MEASURES),
        run_sql(features_sql.WINDOW_ZSCORE_FEATURES, odd_dir),
    )


def test_sorting_large_accounts_separately_preserves_quartiles(
    spark, odd_dir, as_on_a_cluster
):
    actual = compute_amount_quartiles(
        prepare_customer_sales(read_table(spark, odd_dir, "merchant_txns")),
        large_account_rows=10,
    )
    assert_same_rows(actual, run_sql(features_sql.WINDOW_MEDIAN_FEATURES, odd_dir))


def test_approx_active_days_is_within_tolerance(spark, data_dir):
    sql = f"""WITH {features_sql.SALES_CTE} SELECT customer_id, lookback, count(transaction_date) AS dated,
              count(DISTINCT transaction_date) AS exact FROM windowed GROUP BY ALL"""
    joined = to_pandas(features.approx_active_days(spark, data_dir)).merge(
        run_sql(sql, data_dir).to_pandas(), how="outer"
    )
    assert (joined.dated_rows == joined.dated).all()
    assert (joined.active_days <= joined.dated).all()
    assert (abs(joined.active_days - joined.exact) <= 0.03 * joined.exact).all()


def test_snapshot_backfill_overwrites_only_the_requested_month(
    spark, odd_dir, tmp_path
):
    keys = ("snapshot_month", "customer_id")
    output_dir = str(tmp_path / "out")
    expected = to_pandas(
        features.monthly_feature_snapshots(spark, odd_dir, output_dir), *keys
    ).sum_amount_1m
    expected[expected.index.get_level_values(0) == date(2024, 2, 1)] *= 2
    doubled_txns = read_table(spark, odd_dir, "merchant_txns").withColumn(
        "face_amount", 2 * F.col("face_amount")
    )
    doubled_txns.write.parquet(f"{tmp_path}/merchant_txns.parquet")
    actual = to_pandas(
        features.monthly_feature_snapshots(
            spark, str(tmp_path), output_dir, month="2024-02-01"
        ),
        *keys,
    )
    pd.testing.assert_series_equal(actual.sum_amount_1m, expected)


def test_snapshots_shuffle_daily_totals_without_per_month_fan_out(
    spark, as_on_a_cluster, shuffled_rows
):
    num_customers, num_days = 100, 13
    date_expr = f"TIMESTAMP_NTZ '2024-01-01 12:00:00' + make_dt_interval(int(id % {num_days}) * 20) AS transaction_date"
    sales = spark.range(10 * num_customers * num_days, numPartitions=4).selectExpr(
        f"id DIV {10 * num_days} AS customer_id",
        "id AS transaction_id",
        "1D AS amount",
        date_expr,
    )
    snapshots = build_month_end_snapshots(
        sales.withColumn("received_at", F.col("transaction_date"))
    )
    assert 0 < shuffled_rows(snapshots, "customer_id") <= 2 * num_customers * num_days


def test_snapshots_handle_late_arrivals_inactive_months_duplicates_and_nulls(spark):
    rows = [
        *[(1, 1, 5.0, datetime(2023, 1, 31, 12), datetime(2023, 3, 2))] * 2,
        (1, 2, 7.0, datetime(2023, 4, 30, 12), datetime(2024, 2, 2)),
        (1, 3, 1.0, datetime(2023, 12, 5), datetime(2025, 1, 2)),
        (1, 4, 1.0, datetime(2024, 4, 5), datetime(2025, 1, 2)),
        (1, 5, 9.0, None, datetime(2023, 1, 2)),
        (2, None, None, datetime(2023, 1, 1), None),
        (None, 6, 2.0, datetime(2023, 1, 30), datetime(2023, 1, 31)),
    ]
    timestamp_fields = "transaction_date timestamp_ntz, received_at timestamp_ntz"
    sales = spark.createDataFrame(
        rows,
        f"customer_id long, transaction_id long, amount double, {timestamp_fields}",
    )
    columns = (
        "customer_id",
        "snapshot_month",
        "days_since_last_txn",
        "txn_count_6m",
        "sum_amount_6m",
    )
    assert build_month_end_snapshots(sales).select(*columns).sort(
        *columns
    ).collect() == [
        (None, date(2023, 1, 1), 2, 1, 2.0),
        (1, date(2023, 1, 1), None, 0, 0.0),
        (1, date(2023, 4, 1), 89, 2, 10.0),
        (1, date(2023, 12, 1), 334, 0, 0.0),
        (1, date(2024, 4, 1), 366, 0, 0.0),
        (2, date(2023, 1, 1), 31, 0, 0.0),
    ]
    assert build_month_end_snapshots(sales.limit(0)).isEmpty()


def test_feature_store_recovers_from_interrupted_batch_and_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    transactions = read_table(spark, odd_dir, "merchant_txns")
    batches = {
        name: transactions.where(f"pmod(hash(face_amount), 3) = {bucket}")
        for bucket, name in enumerate("abc")
    }
    feature_store = IncrementalFeatureStore(Store(spark, str(tmp_path)))
    feature_store.apply("a", batches["a"])

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "upsert", raise_interrupted)
        feature_store.apply("b", batches["b"])
    assert feature_store.deliveries() == ["a"]
    assert [feature_store.apply(name, batches[name]) for name in "cbab"] == [
        True,
        True,
        False,
        False,
    ]
    assert_same_rows(
        feature_store.features(),
        run_sql(features_sql.INCREMENTAL_FEATURE_REFRESH, odd_dir),
    )


def test_incremental_refresh_processes_only_new_records(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_txns = read_table(spark, odd_dir, "merchant_txns").where(
        "received_at < '2024-01-15'"
    )
    initial_txns.write.parquet(f"{tmp_path}/merchant_txns.parquet")
    for source_dir in (str(tmp_path), odd_dir, odd_dir):
        result = features.incremental_feature_refresh(
            spark, source_dir, output_dir, deliveries=1
        )
    assert len(IncrementalFeatureStore(Store(spark, output_dir)).deliveries()) == 2
    assert_same_rows(result, run_sql(features_sql.INCREMENTAL_FEATURE_REFRESH, odd_dir))


def test_incremental_refresh_fully_processes_batch_split_across_runs(
    spark, odd_dir, tmp_path
):
    transactions = read_table(spark, odd_dir, "merchant_txns")
    output_dir = str(tmp_path / "out")
    in_first_run = F.expr(
        "received_at < '2024-03-01' AND pmod(hash(face_amount), 4) > 0"
    )
    for condition in (in_first_run, ~in_first_run):
        transactions.where(condition).write.mode("append").parquet(
            f"{tmp_path}/merchant_txns.parquet"
        )
        result = features.incremental_feature_refresh(
            spark, str(tmp_path), output_dir, deliveries=1
        )
    assert_same_rows(result, run_sql(features_sql.INCREMENTAL_FEATURE_REFRESH, odd_dir))

"""Recency and frequency features. Every function takes the output of ``prepare_customer_sales``."""

from pyspark.sql import DataFrame

from scoreloom.functions.dates import whole_days
from scoreloom.functions.numeric import safe_divide
from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.features.lookbacks import (
    OVERALL,
    WINDOW_DAYS,
    build_lookback_columns,
    within,
)

ACTIVITY_MEASURES = (
    "active_days",
    "calendar_days",
    "span_days",
    "active_days_ratio",
    "avg_txn_per_day",
)
RECENCY_AGGREGATES = {
    "days_since_last_txn": "coalesce(min(days), 0)",
    "days_since_first_txn": "coalesce(max(days), 0)",
}

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_PRECISION = 14

# Sales on the same date are less than a day apart, so their gaps truncate to 0. Only the interval from one date's
# last sale to the next date's first matters, so the window needs just one row per date, regardless of account size.
_SALE_TIME_AGGREGATES = {
    "first_sale": "min(transaction_date)",
    "last_sale": "max(transaction_date)",
}
_GAP_INTERVAL_EXPR = (
    "first_sale - lag(last_sale) OVER (PARTITION BY customer_id ORDER BY sale_date)"
)
_GAP_COUNT_EXPR = "greatest(sum(dated) - 1, 0)"
_GAP_AGGREGATES = {
    "gap_count": _GAP_COUNT_EXPR,
    "avg_days_between_txn": safe_divide(f"sum({whole_days('pause')})", _GAP_COUNT_EXPR),
}


def compute_recency(sales: DataFrame) -> DataFrame:
    """Compute the days from the last and first sale to funding, per customer and merchant."""
    return (
        sales.filter("merchant_id IS NOT NULL")
        .groupBy("customer_id", "merchant_id")
        .agg(*aliased_columns(RECENCY_AGGREGATES))
        .selectExpr("*", "days_since_first_txn - days_since_last_txn AS txn_days_range")
    )


def trading_moments(sales: DataFrame) -> DataFrame:
    """Aggregate sales by customer and timestamp, keeping the minimum ``days`` to identify the narrowest window."""
    return sales.groupBy("customer_id", "transaction_date").agg(
        *aliased_columns(
            days="min(days)", most_days="max(days)", dated="count(transaction_date)"
        ),
        *build_lookback_columns(
            lambda lookback: {
                "txn_count": f"count({within(lookback, 'transaction_id')})"
            }
        ),
    )


def compute_activity_features(sales: DataFrame) -> DataFrame:
    """Compute each customer's ``ACTIVITY_MEASURES`` per lookback, plus the ``compute_transaction_gaps`` columns.

    ``active_days`` counts distinct timestamps and ``calendar_days`` distinct dates. Rolling up from
    timestamps to dates to customers avoids ten distinct counts, each of which would duplicate the
    rows, and reduces skew by partitioning large accounts by timestamp.
    """

    def build_daily_aggs(lookback: str) -> dict[str, str]:
        return {
            "txn_count": f"sum(txn_count_{lookback})",
            "moments": f"count({within(lookback, 'transaction_date')})",
        }

    def build_customer_aggs(lookback: str) -> dict[str, str]:
        span = (
            "if(max(most_days) = 0, 1, max(most_days))"
            if lookback == OVERALL
            else f"{WINDOW_DAYS[lookback]}L"
        )
        return {
            "active_days": f"sum(moments_{lookback})",
            "calendar_days": f"count_if(moments_{lookback} > 0)",
            "span_days": span,
            "active_days_ratio": safe_divide(f"sum(moments_{lookback})", span),
            "avg_txn_per_day": safe_divide(f"sum(txn_count_{lookback})", span),
        }

    return (
        trading_moments(sales)
        .groupBy("customer_id", *aliased_columns(sale_date="date(transaction_date)"))
        .agg(
            *aliased_columns(
                _SALE_TIME_AGGREGATES, most_days="max(most_days)", dated="sum(dated)"
            ),
            *build_lookback_columns(build_daily_aggs),
        )
        .select("*", *aliased_columns(pause=_GAP_INTERVAL_EXPR))
        .groupBy("customer_id")
        .agg(
            *build_lookback_columns(build_customer_aggs),
            *aliased_columns(_GAP_AGGREGATES),
        )
    )


def estimate_active_days(sales: DataFrame) -> DataFrame:
    """Compute exact ``dated_rows`` and approximate ``active_days`` per customer and lookback.

    Only bounded-size sketches are shuffled, whereas an exact distinct count shuffles every timestamp.
    """

    def build_hll_aggs(lookback: str) -> dict[str, str]:
        hash_in_window = within(lookback, "moment")
        approx_distinct = (
            f"hll_sketch_estimate(hll_sketch_agg({hash_in_window}, {HLL_PRECISION}))"
        )
        return {
            "dated_rows": f"count({hash_in_window})",
            "active_days": f"least({approx_distinct}, count({hash_in_window}))",
        }

    timestamp_hash = "if(transaction_date IS NULL, NULL, xxhash64(transaction_date))"
    return (
        sales.select("*", *aliased_columns(moment=timestamp_hash))
        .groupBy("customer_id")
        .agg(*build_lookback_columns(build_hll_aggs))
    )


def compute_transaction_gaps(sales: DataFrame) -> DataFrame:
    """Compute the number of gaps between each customer's consecutive sales and their mean in whole days."""
    return (
        sales.groupBy(
            "customer_id", *aliased_columns(sale_date="date(transaction_date)")
        )
        .agg(*aliased_columns(_SALE_TIME_AGGREGATES, dated="count(transaction_date)"))
        .select("*", *aliased_columns(pause=_GAP_INTERVAL_EXPR))
        .groupBy("customer_id")
        .agg(*aliased_columns(_GAP_AGGREGATES))
    )

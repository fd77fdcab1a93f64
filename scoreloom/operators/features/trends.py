"""Sales trend features: monthly slopes and cross-window comparisons."""

from pyspark.sql import Column, DataFrame

from scoreloom.functions.numeric import safe_divide
from scoreloom.functions.sql import aliased_columns, number
from scoreloom.operators.features.activity import compute_transaction_gaps
from scoreloom.operators.features.amounts import compute_amount_features

TREND_MONTHS = 6
DAYS_PER_MONTH = 30
GROWTH_SMOOTHING = 1e-9

# Column names of the monthly aggregates.
MONTHLY_COLUMNS = tuple(
    f"{series}_m{month}"
    for series in ("amount", "count")
    for month in range(TREND_MONTHS)
)


def build_monthly_aggs() -> list[Column]:
    """Build the ``amount_m<k>`` and ``count_m<k>`` aggregates for the 30-day months before funding; month 0 is the oldest."""
    amount_aggs, count_aggs = {}, {}
    for month in range(TREND_MONTHS):
        min_days = (TREND_MONTHS - 1 - month) * DAYS_PER_MONTH
        in_month = f"days >= {min_days} AND days < {min_days + DAYS_PER_MONTH}"
        amount_aggs[f"amount_m{month}"] = (
            f"coalesce(sum(if({in_month}, amount, NULL)), 0D)"
        )
        count_aggs[f"count_m{month}"] = f"count(if({in_month}, transaction_id, NULL))"
    return aliased_columns(amount_aggs | count_aggs)


def build_slope_columns() -> list[Column]:
    """Build least-squares slope columns from the ``build_monthly_aggs`` totals."""
    offsets = [month - (TREND_MONTHS - 1) / 2 for month in range(TREND_MONTHS)]

    def build_slope_expr(series: str) -> str:
        numerator = " + ".join(
            f"{number(offset)} * {series}_m{month}"
            for month, offset in enumerate(offsets)
        )
        return f"({numerator}) / {number(sum(offset**2 for offset in offsets))}"

    return aliased_columns(
        sum_amount_slope_6m=build_slope_expr("amount"),
        txn_count_slope_6m=build_slope_expr("count"),
    )


def compute_monthly_trend(sales: DataFrame) -> DataFrame:
    """Compute the six monthly totals and their slopes per customer."""
    return (
        sales.groupBy("customer_id")
        .agg(*build_monthly_aggs())
        .select("*", *build_slope_columns())
    )


def build_growth_rate_columns() -> list[Column]:
    """Build each window's relative difference from the next wider one, using the ``compute_amount_features`` columns."""
    return aliased_columns(
        {
            f"{measure}_growth_{short_window}_vs_{long_window}": safe_divide(
                f"{measure}_{short_window} - {measure}_{long_window}",
                f"{measure}_{long_window} + {number(GROWTH_SMOOTHING)}",
            )
            for measure in ("txn_count", "sum_amount")
            for short_window, long_window in (("1m", "3m"), ("3m", "6m"))
        }
    )


def build_interaction_columns() -> list[Column]:
    """Build momentum, density and volatility-by-gap columns from ``compute_amount_features`` joined to ``compute_transaction_gaps``."""
    history_days = "if(span_days_all = 0, 1, span_days_all)"
    return aliased_columns(
        rec_ratio_txn_7d_1m=safe_divide("txn_count_7d", "txn_count_1m"),
        rec_ratio_txn_1m_3m=safe_divide("txn_count_1m", "txn_count_3m"),
        txn_density_3m=f"txn_count_3m / {history_days}",
        txn_density_6m=f"txn_count_6m / {history_days}",
        vol_recency_3m="cv_amount_3m * avg_days_between_txn",
        vol_recency_6m="cv_amount_6m * avg_days_between_txn",
        avg_amt_ratio_1m_6m=safe_divide("avg_amount_1m", "avg_amount_6m"),
        avg_amt_ratio_7d_3m=safe_divide("avg_amount_7d", "avg_amount_3m"),
        txn_slope_7d_1m="txn_count_7d - txn_count_1m / 4",
        txn_slope_1m_3m="txn_count_1m - txn_count_3m / 3",
    )


def compute_cross_window_features(sales: DataFrame) -> DataFrame:
    """Compute the growth rate and interaction features per customer."""
    base_features = compute_amount_features(sales).join(
        compute_transaction_gaps(sales), "customer_id"
    )
    return base_features.select(
        "customer_id", *build_growth_rate_columns(), *build_interaction_columns()
    )

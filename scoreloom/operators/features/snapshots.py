"""Point-in-time lookback features as of each month end, without look-ahead bias."""

from pyspark.sql import DataFrame

from scoreloom.functions.dates import month_start
from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.features.lookbacks import (
    WINDOW_DAYS,
    build_lookback_columns,
    within,
)

_MIN_DAYS_PER_MONTH = 28
_MAX_LOOKBACK_MONTHS = max(WINDOW_DAYS.values()) // _MIN_DAYS_PER_MONTH
_MEASURE_DEFAULTS = {"txn_count": "0L", "sum_amount": "0D"}


def build_month_end_snapshots(sales: DataFrame) -> DataFrame:
    """Build one snapshot per customer and active month from the output of ``prepare_customer_sales``.

    A sale counts from the first month by which it had both occurred and been received. Sales are aggregated
    per day. Each daily total is then exploded to the few active months whose lookbacks can include it, and
    to the month in which it became known, from which a running maximum forward-fills the latest sale.

    Collecting the active months already partitions the totals by customer, so the exploded rows need no shuffle.
    The number of totals per customer is bounded by the date range, regardless of sales volume.
    """
    daily_totals = (
        sales.filter("transaction_date IS NOT NULL")
        .groupBy(
            "customer_id",
            *aliased_columns(
                sale_month=month_start("transaction_date"),
                known_month=month_start("greatest(transaction_date, received_at)"),
                next_midnight="date(transaction_date - INTERVAL 1 MICROSECOND) + 1",
            ),
        )
        .agg(
            *aliased_columns(
                txn_count="count(transaction_id)", sum_amount="sum(amount)"
            )
        )
    )
    candidate_months = [
        f"add_months(sale_month, {offset})"
        for offset in range(_MAX_LOOKBACK_MONTHS + 1)
    ]
    late_arrival_month = f"if(known_month > {candidate_months[-1]}, known_month, NULL)"
    cutoff = "add_months(snapshot_month, 1)"
    exploded_totals = (
        daily_totals.selectExpr(
            "*",
            "collect_set(sale_month) OVER (PARTITION BY customer_id) AS trading_months",
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(candidate_months)}, {late_arrival_month})) AS snapshot_month",
        )
        .filter(
            "snapshot_month = known_month OR array_contains(trading_months, snapshot_month)"
        )
        .selectExpr(
            "*", "if(known_month <= snapshot_month, next_midnight, NULL) AS known_sale"
        )
        .selectExpr("*", f"datediff({cutoff}, known_sale) AS days")
    )

    def build_window_aggs(window: str) -> dict[str, str]:
        return {
            measure: f"coalesce(sum({within(window, measure)}), {default})"
            for measure, default in _MEASURE_DEFAULTS.items()
        }

    latest_sale = (
        "max(latest_sale) OVER (PARTITION BY customer_id ORDER BY snapshot_month)"
    )
    return (
        exploded_totals.groupBy("customer_id", "snapshot_month")
        .agg(
            *aliased_columns(
                traded="bool_or(sale_month = snapshot_month)",
                latest_sale="max(known_sale)",
            ),
            *build_lookback_columns(build_window_aggs, list(WINDOW_DAYS)),
        )
        .select(
            "*",
            *aliased_columns(
                days_since_last_txn=f"bigint(datediff({cutoff}, {latest_sale}))"
            ),
        )
        .filter("traded")
        .select(
            "customer_id",
            "snapshot_month",
            "days_since_last_txn",
            *[
                f"{measure}_{window}"
                for measure in _MEASURE_DEFAULTS
                for window in WINDOW_DAYS
            ],
        )
    )

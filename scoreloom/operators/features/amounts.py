"""Sales amount and volatility features, computed from the output of ``prepare_customer_sales``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from scoreloom.functions.numeric import money_sum, safe_divide, dispersion_or_zero
from scoreloom.functions.sql import array, aliased_columns, text
from scoreloom.operators.core.quantiles import group_quantiles
from scoreloom.operators.core.skew import ROWS_PER_SALT, find_hot_keys, salted_join
from scoreloom.operators.features.lookbacks import (
    LOOKBACKS,
    build_lookback_columns,
    unpivot_lookbacks,
    within,
)

AMOUNT_MEASURES = (
    "txn_count",
    "sum_amount",
    "avg_amount",
    "max_amount",
    "min_amount",
    "std_amount",
    "cv_amount",
    "amount_min_max_ratio",
    "dependency_ratio",
)
ZSCORE_MEASURES = ("mean_abs_z", "max_abs_z")


def amount_aggregates(lookback: str) -> dict[str, str]:
    """Build the count and amount aggregates for one lookback. Undefined statistics default to 0."""
    amount = within(lookback, "amount")
    return {
        "txn_count": f"count({within(lookback, 'transaction_id')})",
        "sum_amount": money_sum(amount),
        "avg_amount": safe_divide(money_sum(amount), f"count({amount})"),
        "max_amount": f"coalesce(max({amount}), 0D)",
        "min_amount": f"coalesce(min({amount}), 0D)",
        "std_amount": dispersion_or_zero("stddev_samp", amount),
    }


def _build_amount_ratio_exprs(lookback: str) -> dict[str, str]:
    return {
        "cv_amount": safe_divide(f"std_amount_{lookback}", f"avg_amount_{lookback}"),
        "amount_min_max_ratio": safe_divide(
            f"min_amount_{lookback}", f"max_amount_{lookback}"
        ),
        "dependency_ratio": safe_divide(
            f"max_amount_{lookback}", f"sum_amount_{lookback}"
        ),
    }


def compute_amount_features(sales: DataFrame) -> DataFrame:
    """Compute each customer's ``AMOUNT_MEASURES`` per lookback and the length of their history.

    Uses a single aggregation with a map-side combine, so large accounts do not cause skew.
    """
    totals = sales.groupBy("customer_id").agg(
        *build_lookback_columns(amount_aggregates),
        *build_lookback_columns(
            lambda lookback: {"amounts": f"count({within(lookback, 'amount')})"}
        ),
        *aliased_columns(sale_rows="count(*)", span_days_all="coalesce(max(days), 0)"),
    )
    return totals.select("*", *build_lookback_columns(_build_amount_ratio_exprs))


def build_partial_amount_aggs() -> list[Column]:
    """Build partial aggregates over a subset of a customer's sales, for ``merge_partial_amount_aggs`` to combine."""

    def build_lookback_aggs(lookback: str) -> dict[str, str]:
        amount = within(lookback, "amount")
        return {
            "txn_count": f"count({within(lookback, 'transaction_id')})",
            "amounts": f"count({amount})",
            "total": f"sum({amount})",
            "gross": f"sum(abs({amount}))",
            "variance": f"var_pop({amount})",
            "lowest": f"min({amount})",
            "highest": f"max({amount})",
        }

    return [
        *build_lookback_columns(build_lookback_aggs),
        *aliased_columns(
            sale_rows="count(*)", fewest_days="min(days)", most_days="max(days)"
        ),
    ]


def merge_partial_amount_aggs(
    partial_aggs: DataFrame, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Merge ``build_partial_amount_aggs`` rows into the ``compute_amount_features`` output, also summing ``sum_columns``."""

    def build_squared_deviation_exprs(lookback: str) -> dict[str, str]:
        total = f"total_{lookback}"
        count = f"amounts_{lookback}"
        mean = "try_divide({}, {})".format(
            *(
                f"sum({column}) OVER (PARTITION BY customer_id)"
                for column in (total, count)
            )
        )
        return {
            "scatter": f"{count} * (variance_{lookback} + pow(try_divide({total}, {count}) - {mean}, 2))"
        }

    def build_customer_aggs(lookback: str) -> dict[str, str]:
        total = money_sum(f"total_{lookback}", f"gross_{lookback}")
        count = f"sum(amounts_{lookback})"
        min_amount = f"min(lowest_{lookback})"
        max_amount = f"max(highest_{lookback})"
        return {
            "txn_count": f"sum(txn_count_{lookback})",
            "amounts": count,
            "sum_amount": total,
            "avg_amount": safe_divide(total, count),
            "max_amount": f"coalesce({max_amount}, 0D)",
            "min_amount": f"coalesce({min_amount}, 0D)",
            "std_amount": f"if({max_amount} > {min_amount}, sqrt(sum(scatter_{lookback}) / ({count} - 1)), 0D)",
        }

    sum_exprs = {column: f"sum({column})" for column in ("sale_rows", *sum_columns)}
    return (
        partial_aggs.select("*", *build_lookback_columns(build_squared_deviation_exprs))
        .groupBy("customer_id")
        .agg(
            *build_lookback_columns(build_customer_aggs),
            *aliased_columns(sum_exprs, span_days_all="coalesce(max(most_days), 0)"),
        )
        .select("*", *build_lookback_columns(_build_amount_ratio_exprs))
    )


def compute_zscore_features(
    sales: DataFrame,
    amount_features: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Compute the mean and maximum absolute z-score of the amounts per customer and lookback.

    Each row needs its customer's mean. A window function would shuffle an entire account to one task,
    so the means in ``amount_features`` (computed if not provided) are attached with a salted join.
    """

    def build_mean_std_exprs(lookback: str) -> dict[str, str]:
        std = f"std_amount_{lookback}"
        count = f"amounts_{lookback}"
        return {
            "mean": f"avg_amount_{lookback}",
            "deviation": f"if({std} > 0, {std} * sqrt(1 - 1 / {count}), NULL)",
        }

    def build_zscore_aggs(lookback: str) -> dict[str, str]:
        abs_z = f"abs({within(lookback, 'amount')} - mean_{lookback}) / deviation_{lookback}"
        max_abs_z = f"coalesce(max({abs_z}), 0D)"
        return {
            "mean_abs_z": f"least(avg({abs_z}), {max_abs_z}, 1D)",
            "max_abs_z": max_abs_z,
        }

    amount_features = (
        compute_amount_features(sales) if amount_features is None else amount_features
    )
    customer_stats = amount_features.select(
        "customer_id",
        *aliased_columns(key_rows="sale_rows"),
        *build_lookback_columns(build_mean_std_exprs),
    )
    sales_with_stats = salted_join(
        sales.select("customer_id", "days", "amount"),
        customer_stats,
        "customer_id",
        rows_per_salt,
    )
    return sales_with_stats.groupBy("customer_id").agg(
        *build_lookback_columns(build_zscore_aggs)
    )


def compute_amount_quartiles(
    sales: DataFrame, large_account_rows: int = ROWS_PER_SALT
) -> DataFrame:
    """Compute exact amount quartiles, which are robust to outliers, per customer and non-empty lookback.

    Spark's ``percentile`` holds all of an account's amounts in one task, so large accounts use a
    distributed sort instead.
    """
    amounts = sales.select("customer_id", "days", "amount").filter("amount IS NOT NULL")
    row_counts = sales.groupBy("customer_id").agg(*aliased_columns(key_rows="count(*)"))
    hot_keys = find_hot_keys(row_counts, "customer_id", large_account_rows)

    def build_percentile_aggs(lookback: str) -> dict[str, str]:
        return {
            "quantiles": f"percentile({within(lookback, 'amount')}, array(0, 0.25, 0.5, 0.75, 1))"
        }

    small_account_quantiles = (
        amounts.join(hot_keys, "customer_id", "anti")
        .groupBy("customer_id")
        .agg(*build_lookback_columns(build_percentile_aggs))
    )
    lookbacks = array(within(lookback, text(lookback)) for lookback in LOOKBACKS)
    value_counts = (
        amounts.join(hot_keys, "customer_id", "semi")
        .selectExpr(
            "customer_id", "amount AS value", f"explode({lookbacks}) AS lookback"
        )
        .filter("lookback IS NOT NULL")
        .groupBy("customer_id", "lookback", "value")
        .agg(*aliased_columns(rows="count(*)"))
    )
    quartiles = aliased_columns(
        q1_amount="quantiles[1]", median_amount="quantiles[2]", q3_amount="quantiles[3]"
    )
    return (
        unpivot_lookbacks(small_account_quantiles, ["quantiles"])
        .filter("quantiles IS NOT NULL")
        .unionByName(group_quantiles(value_counts, ["customer_id", "lookback"], 4))
        .select("customer_id", "lookback", *quartiles)
    )

"""The wide table of all behavioural features, used as the input to profiling and binning.

Sales are scanned three times: for totals per customer, merchant and loan, for z-scores, and for active days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.draws import DEFAULT_SEED
from scoreloom.functions.numeric import finite_or_null
from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.core.frames import run_concurrently
from scoreloom.operators.core.ordered import shuffled_rank
from scoreloom.operators.features.activity import (
    compute_activity_features,
    compute_recency,
)
from scoreloom.operators.features.amounts import (
    build_partial_amount_aggs,
    merge_partial_amount_aggs,
    compute_zscore_features,
)
from scoreloom.operators.features.lookbacks import (
    LOOKBACKS,
    WINDOW_DAYS,
    prepare_customer_sales,
)
from scoreloom.operators.features.trends import (
    MONTHLY_COLUMNS,
    build_growth_rate_columns,
    build_interaction_columns,
    build_slope_columns,
    build_monthly_aggs,
)
from scoreloom.operators.labels import LOAN_NUMERIC_COLUMNS, get_distinct_loans
from scoreloom.sources.workspace import checkpoint

_RECENCY_COLUMNS = ("days_since_last_txn", "days_since_first_txn", "txn_days_range")
_AMOUNT_STATISTICS = (
    "txn_count",
    "sum_amount",
    "avg_amount",
    "max_amount",
    "min_amount",
    "std_amount",
)
_ACCOUNT_KEY = ("customer_id", "merchant_id", "loan_type")
_LOAN_KEY = (*_ACCOUNT_KEY, *LOAN_NUMERIC_COLUMNS)


def _aggregate_by_loan(sales: DataFrame) -> DataFrame:
    loan_columns = aliased_columns(
        {column: finite_or_null(column) for column in LOAN_NUMERIC_COLUMNS}
    )
    return checkpoint(
        sales.groupBy(*_ACCOUNT_KEY, *loan_columns).agg(
            *build_partial_amount_aggs(), *build_monthly_aggs()
        )
    )


def _recency(totals: DataFrame) -> DataFrame:
    return compute_recency(
        totals.selectExpr(
            "customer_id",
            "merchant_id",
            "explode(array(fewest_days, most_days)) AS days",
        )
    )


def _build_feature_columns(customer_features: DataFrame) -> list[Column]:
    return aliased_columns(
        {
            column: f"double({column})"
            for column in (*_RECENCY_COLUMNS, *customer_features.columns[1:])
        }
    )


def compute_customer_features(
    sales: DataFrame, calendar_days: bool = False, totals: DataFrame | None = None
) -> DataFrame:
    """Compute all features that do not depend on the merchant or loan, one row per customer.

    If ``calendar_days`` is True, active days are distinct dates instead of distinct timestamps.
    """
    active_measure = "calendar_days" if calendar_days else "active_days"
    feature_exprs = []
    for window, window_days in WINDOW_DAYS.items():
        feature_exprs += [
            f"{measure}_{window}"
            for measure in (*_AMOUNT_STATISTICS, "cv_amount", "mean_abs_z", "max_abs_z")
        ]
        feature_exprs += [
            f"{active_measure}_{window} AS active_days_{window}",
            f"{active_measure}_{window} / {window_days} AS active_days_ratio_{window}",
            f"avg_txn_per_day_{window}",
            f"amount_min_max_ratio_{window}",
        ]
    feature_exprs += [f"{measure}_overall" for measure in _AMOUNT_STATISTICS]
    feature_exprs += [
        f"{active_measure}_overall AS active_days_all",
        "cv_amount_overall",
        "span_days_all",
        "avg_txn_per_day_overall",
    ]
    feature_exprs += ["mean_abs_z_overall", "max_abs_z_overall", "avg_days_between_txn"]
    feature_exprs += [f"dependency_ratio_{lookback}" for lookback in LOOKBACKS]
    amount_features = checkpoint(
        merge_partial_amount_aggs(
            _aggregate_by_loan(sales) if totals is None else totals, MONTHLY_COLUMNS
        )
    )
    return (
        amount_features.join(
            compute_zscore_features(sales, amount_features), "customer_id"
        )
        .join(compute_activity_features(sales), "customer_id")
        .select(
            "customer_id",
            *map(F.expr, feature_exprs),
            *build_growth_rate_columns(),
            *build_slope_columns(),
            *build_interaction_columns(),
        )
    )


def compute_feature_table(
    transactions: DataFrame, calendar_days: bool = False
) -> DataFrame:
    """Return the features, loan attributes and target for each customer, merchant and distinct loan.

    Features are doubles, and missing values default to 0 (``'0'`` for the loan type). ``row_id``
    is a deterministic row number that depends only on the contents of the rows.
    """
    sales = prepare_customer_sales(transactions)
    totals = _aggregate_by_loan(sales)

    def rank_loans() -> DataFrame:
        loans = checkpoint(
            _recency(totals).join(get_distinct_loans(totals), "customer_id")
        )
        return shuffled_rank(loans, [], _LOAN_KEY, "row_id", DEFAULT_SEED)

    ranked_loans, customer_features = run_concurrently(
        sales.sparkSession,
        rank_loans,
        lambda: compute_customer_features(sales, calendar_days, totals),
    )
    return ranked_loans.join(customer_features, "customer_id").select(
        *aliased_columns(row_id="place"),
        "customer_id",
        "merchant_id",
        *_build_feature_columns(customer_features),
        *aliased_columns(loan_type="coalesce(loan_type, '0')"),
        *aliased_columns(
            {column: f"coalesce({column}, 0D)" for column in LOAN_NUMERIC_COLUMNS}
        ),
        "target",
    )


def compute_account_features(transactions: DataFrame) -> DataFrame:
    """Return the ``compute_feature_table`` features for scoring: one row per customer, merchant and loan type, without outcomes."""
    sales = prepare_customer_sales(transactions)
    totals = _aggregate_by_loan(sales)
    loan_types = totals.select(
        "customer_id", *aliased_columns(loan_type="coalesce(loan_type, '0')")
    ).distinct()
    customer_features = compute_customer_features(sales, totals=totals)
    accounts = (
        _recency(totals)
        .join(loan_types, "customer_id")
        .join(customer_features, "customer_id")
    )
    return accounts.select(*_ACCOUNT_KEY, *_build_feature_columns(customer_features))

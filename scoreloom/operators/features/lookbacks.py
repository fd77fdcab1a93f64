"""Lookback windows relative to a loan's funding date, over which most features are defined."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from scoreloom.functions.dates import whole_days
from scoreloom.functions.numeric import finite_or_null
from scoreloom.functions.sql import aliased_columns, text

# Names of the windows and their lengths in days.
WINDOW_DAYS = {"7d": 7, "1m": 30, "3m": 90, "6m": 180}
OVERALL = "overall"
LOOKBACKS = (*WINDOW_DAYS, OVERALL)


def prepare_customer_sales(transactions: DataFrame) -> DataFrame:
    """Drop rows without a customer ID and add ``amount`` (null unless finite) and ``days`` before funding.

    Rows are not deduplicated. A sale after funding has negative ``days`` and falls in every window.
    """
    return (
        transactions.filter("customer_id IS NOT NULL")
        .selectExpr("*", "first_funded_date - transaction_date AS before_funding")
        .select(
            *transactions.columns,
            *aliased_columns(
                amount=finite_or_null("face_amount"), days=whole_days("before_funding")
            ),
        )
    )


def within(lookback: str, value_expr: str, days_column: str = "days") -> str:
    """Return SQL that yields ``value_expr`` inside the lookback and null outside, so one scan covers all windows."""
    return (
        value_expr
        if lookback == OVERALL
        else f"if({days_column} <= {WINDOW_DAYS[lookback]}, {value_expr}, NULL)"
    )


def build_lookback_columns(
    build_exprs: Callable[[str], Mapping[str, str]],
    lookbacks: Sequence[str] = LOOKBACKS,
) -> list[Column]:
    """Build ``<measure>_<lookback>`` columns from the expressions that ``build_exprs`` returns for each lookback."""
    return aliased_columns(
        {
            f"{name}_{lookback}": sql
            for lookback in lookbacks
            for name, sql in build_exprs(lookback).items()
        }
    )


def unpivot_lookbacks(
    wide_df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``<measure>_<lookback>`` columns into one row per customer and lookback."""
    stack_rows = [
        ", ".join([text(lookback), *[f"{name}_{lookback}" for name in measures]])
        for lookback in LOOKBACKS
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (lookback, {', '.join(measures)})"
    return wide_df.selectExpr("customer_id", stack_expr, *keep)

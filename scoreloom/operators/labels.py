"""The good/bad target label: a loan is good if it was repaid in full and at most ``MAX_DAYS_LATE`` days late."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numeric import finite_or_null
from scoreloom.functions.sql import aliased_columns, text

log = logging.getLogger(__name__)

MIN_REPAYMENT_RATE = 100
MAX_DAYS_LATE = 10

# Known only after repayment. These columns leak the target and must not be used as predictors.
OUTCOME_COLUMNS = (
    "loan_repaid_amounts",
    "loan_repayment_rate",
    "loan_repay_days",
    "loan_shortfall",
)
LOAN_NUMERIC_COLUMNS = ("loan_total_due", *OUTCOME_COLUMNS)


def with_target(df: DataFrame) -> DataFrame:
    """Add ``target``: 0 for a good loan, 1 for a bad one or one whose outcome is unknown."""
    is_repaid = f"{finite_or_null('loan_repayment_rate')} >= {MIN_REPAYMENT_RATE}"
    is_on_time = f"{finite_or_null('loan_repay_days')} <= {MAX_DAYS_LATE}"
    return df.withColumn("target", F.expr(f"if({is_repaid} AND {is_on_time}, 0, 1)"))


def get_distinct_loans(transactions: DataFrame) -> DataFrame:
    """Return each customer's distinct loans with their target."""
    loans = transactions.filter("customer_id IS NOT NULL").select(
        "customer_id",
        "loan_type",
        *aliased_columns(
            {column: finite_or_null(column) for column in LOAN_NUMERIC_COLUMNS}
        ),
    )
    return with_target(loans.distinct())


def compute_class_distribution(labelled_df: DataFrame, grain: str) -> DataFrame:
    """Compute the row count and share of each observed target class, tagged with ``grain``."""
    class_counts = labelled_df.groupBy(
        *aliased_columns(grain=text(grain)), "target"
    ).agg(*aliased_columns(n_rows="count(*)"))
    return class_counts.selectExpr(
        "*", "n_rows / sum(n_rows) OVER (PARTITION BY grain) AS share"
    )


def count_rows_by_class(labelled_df: DataFrame) -> dict[int, int]:
    """Count the good (0) and bad (1) rows."""
    good_count, bad_count = labelled_df.agg(
        *aliased_columns(good="count_if(target = 0)", bad="count_if(target = 1)")
    ).first()
    return {0: good_count, 1: bad_count}


def report_class_distribution(
    description: str, class_counts: Mapping[int, int]
) -> dict:
    """Log a dataset's row count and class shares, and return them for the job report."""
    row_count = class_counts[0] + class_counts[1]
    good_share, bad_share = (
        class_counts[target] / row_count if row_count else 0.0 for target in (0, 1)
    )
    log.info(
        "%s: %d rows, %.1f%% good, %.1f%% bad",
        description,
        row_count,
        100 * good_share,
        100 * bad_share,
    )
    return {
        "rows": row_count,
        "bad_rows": class_counts[1],
        "good_share": good_share,
        "bad_share": bad_share,
    }

"""Deduplicate loan application revisions, which may be delivered more than once."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

REVISION_KEY = ("application_id", "revision")


def distinct_revisions(applications: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return one row per revision, with the revision key and ``columns``.

    Redeliveries are exact duplicates, so map-side aggregation combines them before the shuffle.
    """
    return applications.select(*REVISION_KEY, *columns).distinct()


def current_revisions(applications: DataFrame) -> DataFrame:
    """Return the latest revision of each application. Each Spark task keeps one row per key before the shuffle."""
    row_number_expr = "row_number() OVER (PARTITION BY application_id ORDER BY revision DESC) AS _recency"
    return (
        applications.selectExpr("*", row_number_expr)
        .filter("_recency = 1")
        .drop("_recency")
    )

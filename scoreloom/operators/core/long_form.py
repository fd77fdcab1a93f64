"""Helpers for unpivoting a wide table into ``(var_no, value)`` rows, so one job can process all its columns.

``var_no`` is a column's index in the given list. Column names are attached last, which
avoids shuffling strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from scoreloom.functions.numeric import is_finite
from scoreloom.functions.sql import array, quoted, text, without_wholestage_codegen
from scoreloom.operators.core.frames import spread

ID_COLUMNS = ("row_id", "customer_id", "merchant_id")
TARGET = "target"


def _columns_of_type(df: DataFrame, data_types: type | tuple[type, ...]) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_types)
        and field.name not in (*ID_COLUMNS, TARGET)
    ]


def double_columns(df: DataFrame) -> list[str]:
    """Return the floating-point feature columns in schema order."""
    return _columns_of_type(df, (DoubleType, FloatType))


def numeric_columns(df: DataFrame) -> list[str]:
    """Return all numeric columns, including codes and flags, except the IDs and the target."""
    return _columns_of_type(df, NumericType)


def category_columns(df: DataFrame) -> list[str]:
    """Return all string columns except the IDs and the target."""
    return _columns_of_type(df, StringType)


def elements(df: DataFrame, array_col: str, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Explode ``array_col`` into one ``(*keep_cols, var_no, value)`` row per element."""
    # Use an outer explode: with an inner one, Spark would build the array two more times to check whether it is empty.
    return df.selectExpr(
        *keep_cols, f"posexplode_outer({array_col}) AS (var_no, value)"
    ).filter("var_no IS NOT NULL")


def unpivot(
    df: DataFrame,
    expressions: Sequence[str],
    data_type: str,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one ``(*keep_cols, var_no, value)`` row per input row and expression."""
    array_expr = without_wholestage_codegen(
        f"CAST({array(expressions)} AS array<{data_type}>)"
    )
    return elements(
        spread(df).selectExpr(*keep_cols, f"{array_expr} AS cells"), "cells", keep_cols
    )


def all_values(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the numeric ``columns`` as doubles, including null, NaN and infinite values."""
    return unpivot(
        df, [f"double({quoted(column)})" for column in columns], "double", keep_cols
    )


def finite_values(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the numeric ``columns`` as doubles, dropping null, NaN and infinite values."""
    return all_values(df, columns, keep_cols).filter(is_finite("value"))


def var_name(
    columns: Sequence[str], alias: str = "var_name", position: str = "var_no"
) -> Column:
    """Build a Column that maps the index in ``position`` to its name in ``columns``."""
    return F.expr(
        f"CAST({array(map(text, columns))} AS array<string>)[{position}] AS {alias}"
    )


def fill_missing_variables(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each column whose ``var_no`` is missing from ``summary_df``."""
    positions_df = summary_df.sparkSession.range(
        len(columns), numPartitions=1
    ).selectExpr("int(id) AS var_no")
    return positions_df.join(summary_df, "var_no", "left")

"""Read and write CSV tables with headers, for exchanging data with spreadsheets and single-node tools."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, NumericType

from scoreloom.functions.sql import aliased_columns, quoted, text
from scoreloom.sources.workspace import checkpoint

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Unquoted empty fields are always null. A custom nullValue stops quoted empty strings from becoming null too.
_READ_OPTIONS = _CSV_OPTIONS | {
    "enforceSchema": False,
    "nullValue": r"\N",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}

# Read customer and merchant IDs as strings to preserve leading zeros and letters.
_KEY_TYPES = {
    "row_id": "bigint",
    "customer_id": "string",
    "merchant_id": "string",
    "target": "int",
}


def _infer_column_types(spark: SparkSession, path: str) -> dict[str, str]:
    """Infer a feature table's column types: ``double`` for numeric columns, otherwise ``string`` (categorical)."""
    schema = spark.read.csv(path, inferSchema=True, **_READ_OPTIONS).schema
    return {
        field.name.lower(): (
            "double" if isinstance(field.dataType, NumericType) else "string"
        )
        for field in schema
    }


def read_csv_table(
    spark: SparkSession, path: str, declared_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV table and lowercase its column names. Values that cannot be cast become null.

    Without ``declared_types``, treat it as a feature table: infer the types and add ``row_id`` if it is missing.
    """
    raw_df = spark.read.csv(path, **_READ_OPTIONS)
    source_columns = [name.lower() for name in raw_df.columns]
    column_types = {
        name: _KEY_TYPES.get(name, dtype)
        for name, dtype in (declared_types or _infer_column_types(spark, path)).items()
    }
    if missing_columns := [name for name in column_types if name not in source_columns]:
        log.warning(
            "Columns that %s lacks are left empty: %s", path, ", ".join(missing_columns)
        )

    def build_cast_expr(name: str, dtype: str) -> str:
        expr = quoted(name) if name in source_columns else "string(NULL)"
        return (
            f"from_json({expr}, {text(dtype)})"
            if dtype.startswith("array")
            else f"try_cast({expr} AS {dtype})"
        )

    typed_df = raw_df.toDF(*source_columns).select(
        *aliased_columns(
            {name: build_cast_expr(name, dtype) for name, dtype in column_types.items()}
        )
    )
    if declared_types or "row_id" in column_types:
        return typed_df
    return checkpoint(
        typed_df.selectExpr("monotonically_increasing_id() AS row_id", "*")
    )


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition to a new directory, serializing arrays and other nested types as JSON."""
    column_exprs = {
        field.name: (
            quoted(field.name)
            if isinstance(field.dataType, AtomicType)
            else f"to_json({quoted(field.name)})"
        )
        for field in df.schema
    }
    df.select(*aliased_columns(column_exprs)).write.options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS", **_CSV_OPTIONS
    ).csv(path)

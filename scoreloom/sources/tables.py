"""Schemas and readers for the input tables.

Each table is a file or directory named ``<name>.parquet`` or ``<name>.csv`` under a common data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.sources.csv_tables import read_csv_table
from scoreloom.sources.folder import Folder
from scoreloom.sources.store import MissingInputError

# Schema of an exported sales transaction joined to its loan, in CSV column order.
EXPORT_FIELDS = {
    "customer_id": "string",
    "merchant_id": "string",
    "transaction_id": "bigint",
    "transaction_date": "timestamp_ntz",
    "face_amount": "double",
    "first_funded_date": "timestamp_ntz",
    "loan_type": "string",
    "loan_total_due": "double",
    "loan_repaid_amounts": "double",
    "loan_repayment_rate": "double",
    "loan_repay_days": "double",
    "loan_shortfall": "double",
}

# Default model features. Every loan application includes these columns.
MODEL_FEATURES = (
    "days_since_last_txn",
    "txn_count_7d",
    "sum_amount_7d",
    "avg_amount_7d",
    "max_amount_7d",
    "min_amount_7d",
    "std_amount_7d",
    "cv_amount_7d",
    "mean_abs_z_7d",
    "max_abs_z_7d",
    "avg_txn_per_day_7d",
    "amount_min_max_ratio_7d",
    "avg_amount_1m",
    "max_amount_1m",
    "min_amount_1m",
    "std_amount_1m",
    "cv_amount_1m",
    "mean_abs_z_1m",
    "max_abs_z_1m",
    "active_days_1m",
    "amount_min_max_ratio_1m",
    "avg_amount_3m",
    "max_amount_3m",
    "min_amount_3m",
    "max_abs_z_3m",
    "txn_count_6m",
    "avg_amount_6m",
    "avg_txn_per_day_6m",
    "txn_count_overall",
    "dependency_ratio_7d",
    "dependency_ratio_1m",
)

# Tables with a fixed schema. Feature tables may gain columns, so their schema is inferred from the files.
SCHEMAS = {
    "export_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "merchant_txns": EXPORT_FIELDS
    | {"customer_id": "bigint", "received_at": "timestamp_ntz"},
    "loan_applications": {
        "application_id": "bigint",
        "revision": "int",
        "customer_id": "bigint",
        "submitted_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **dict.fromkeys(MODEL_FEATURES, "double"),
        "loan_type": "string",
    },
    "model_scores": {
        "model_name": "string",
        "data_split": "string",
        "row_index": "bigint",
        "fold": "int",
        "true_label": "int",
        "predicted_label": "int",
        "predicted_probability": "double",
    },
    "binning_rules": {
        "var_name": "string",
        "dtype": "string",
        "max_bins": "int",
        "monotonic_trend": "string",
        "user_splits": "array<double>",
    },
    "scorecard_bins": {
        "bin_id": "bigint",
        "var_name": "string",
        "lower_edge": "double",
        "upper_edge": "double",
        "category": "string",
        "woe": "double",
    },
    "scorecard_weights": {"var_name": "string", "coefficient": "double"},
}

BYTES_PER_BATCH = 64 * 2**30


def declared_schema(name: str) -> str:
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[name].items()
    )


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    location = Folder(spark, f"{data_dir}/{name}.parquet")
    if not location.exists():
        raise MissingInputError(f"{location.path} does not exist")
    return location.path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from Parquet, falling back to CSV if the Parquet path does not exist."""
    folder = Folder(spark, data_dir)
    if (
        not (folder / f"{name}.parquet").exists()
        and (csv_location := folder / f"{name}.csv").exists()
    ):
        return read_csv_table(spark, csv_location.path, SCHEMAS.get(name))
    reader = spark.read.schema(declared_schema(name)) if name in SCHEMAS else spark.read
    return reader.parquet(_resolve_table_path(spark, data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet table as a streaming file source that picks up newly added files."""
    _resolve_table_path(spark, data_dir, name)
    reader = spark.readStream.schema(declared_schema(name)).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file source requires a literal path to be a directory; a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def require_rows(df: DataFrame, description: str) -> DataFrame:
    """Return ``df``, or raise ``MissingInputError`` if it is empty so the job fails before writing any output."""
    if df.isEmpty():
        raise MissingInputError(f"There are no rows in {description}")
    return df

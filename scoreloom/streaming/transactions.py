"""Streaming jobs over export lines and transactions.

Rerunning a job with the same ``output_dir`` processes only new files.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.features.activity import RECENCY_AGGREGATES
from scoreloom.operators.features.amounts import amount_aggregates
from scoreloom.operators.features.lookbacks import OVERALL, prepare_customer_sales
from scoreloom.operators.ingest import (
    file_audit,
    parse_labelled_records,
    find_malformed_lines,
)
from scoreloom.sources.store import Store
from scoreloom.sources.tables import stream_table
from scoreloom.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    build_append_writer,
    read_sink_table,
    run_streams,
    build_upsert_writer,
)


def stream_ingest_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Parse and label the ``export_lines`` stream and return the cumulative ``file_audit``.

    Rows are appended to the Parquet directory ``labelled_stream`` and malformed lines to ``quarantine_stream``.
    """
    store = Store.for_job(spark, output_dir, "stream-ingestion")
    lines = stream_table(spark, data_dir, "export_lines")
    audit = file_audit(lines)
    writers = {
        "labelled_stream": build_append_writer(
            parse_labelled_records(lines), store, "labelled_stream"
        ),
        "quarantine_stream": build_append_writer(
            find_malformed_lines(lines), store, "quarantine_stream"
        ),
        "file_audit": build_upsert_writer(audit, store, "file_audit", ["file_name"]),
    }
    run_streams(store, writers, trigger)
    return read_sink_table(store, "file_audit", audit.schema.toDDL())


def _aggregate_customer_features(transactions: DataFrame) -> DataFrame:
    """Aggregate recency, frequency and monetary features, keeping a small fixed-size state per customer.

    No watermark is set because sales must be counted however late they arrive.
    """
    overall_aggs = amount_aggregates(OVERALL)
    month_aggs = amount_aggregates("1m")
    count_aggs = {
        "txn_count_overall": overall_aggs.pop("txn_count"),
        "txn_count_1m": month_aggs["txn_count"],
    }
    amount_aggs = {
        f"{measure}_overall": sql for measure, sql in overall_aggs.items()
    } | {"sum_amount_1m": month_aggs["sum_amount"]}
    return (
        prepare_customer_sales(transactions)
        .groupBy("customer_id")
        .agg(*aliased_columns(RECENCY_AGGREGATES | count_aggs | amount_aggs))
    )


def stream_customer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Update ``customer_features`` from the ``merchant_txns`` stream, upserting changed customers per micro-batch."""
    store = Store.for_job(spark, output_dir, "stream-features")
    table_name = "customer_features"
    features = _aggregate_customer_features(
        stream_table(spark, data_dir, "merchant_txns")
    )
    run_streams(
        store,
        {table_name: build_upsert_writer(features, store, table_name, ["customer_id"])},
        trigger,
    )
    return read_sink_table(store, table_name, features.schema.toDDL())

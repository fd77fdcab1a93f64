"""Stage 1: ingest transactions and label them with the good/bad target."""

from pyspark.sql import DataFrame

from scoreloom.operators.core.frames import spread, run_concurrently
from scoreloom.operators.ingest import (
    filter_data_lines,
    parse_labelled_records,
    find_malformed_lines,
)
from scoreloom.operators.labels import (
    count_rows_by_class,
    report_class_distribution,
    with_target,
)
from scoreloom.sources.store import Store
from scoreloom.sources.tables import require_rows

LABELLED = "labelled"
QUARANTINE = "quarantine"


def _publish(df: DataFrame, store: Store) -> DataFrame:
    labelled_df = store.write(LABELLED, df)
    store.write_notes(
        "ingestion_report",
        report_class_distribution(
            "Labelled transactions", count_rows_by_class(labelled_df)
        ),
    )
    return labelled_df


def ingest_exports(lines: DataFrame, store: Store) -> DataFrame:
    """Parse export lines into ``labelled`` and write malformed ones to ``quarantine`` with file and line number.

    Fails before overwriting any output if the exports contain only headers and empty lines.
    """
    require_rows(filter_data_lines(lines), "the exports")
    lines = spread(lines, min_bytes=2**20)
    return run_concurrently(
        store.spark,
        lambda: _publish(parse_labelled_records(lines), store),
        lambda: store.write(QUARANTINE, find_malformed_lines(lines)),
    )[0]


def label_transactions(transactions: DataFrame, store: Store) -> DataFrame:
    """Add the target to already typed transactions and write them to ``labelled``."""
    return _publish(with_target(require_rows(transactions, "the transactions")), store)

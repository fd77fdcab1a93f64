"""Streaming sinks that write to a store without losing or duplicating rows on restart."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from scoreloom.functions.sql import aliased_columns, quoted
from scoreloom.operators.core.frames import small_frame
from scoreloom.sources.store import Store

# Process all available data, then stop. Pass ``{"processingTime": "1 minute"}`` instead to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

_POLL_SECONDS = 1


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key in the micro-batch where it first appears, however late duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task, whereas an aggregation combines
    them before the shuffle. The batch timestamp, which is stable across replays, distinguishes new keys
    from previously seen ones.
    """
    value_aggs = {
        column: f"first({quoted(column)})"
        for column in stream.columns
        if column not in keys
    }
    return (
        stream.selectExpr("*", "current_timestamp() AS _batch_time")
        .groupBy(*keys)
        .agg(
            *aliased_columns(value_aggs, _is_new="min(_batch_time) = max(_batch_time)")
        )
        .filter("_is_new")
        .drop("_is_new")
    )


def build_idempotent_writer(
    updates: DataFrame,
    store: Store,
    table_name: str,
    write_batch: Callable[[DataFrame, dict], None],
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` with each micro-batch and the metadata to commit to ``table_name``.

    The metadata records the batch ID, so a batch replayed after a restart is not written twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes(table_name).get("batch_id", -1):
            write_batch(batch_df, {"batch_id": batch_id})
        else:
            # A replayed batch must still be executed, or the streaming state would miss its updates.
            batch_df.write.format("noop").mode("append").save()

    return updates.writeStream.outputMode("update").foreachBatch(process_batch)


def build_upsert_writer(
    updates: DataFrame, store: Store, table_name: str, keys: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts the updated rows of a streaming aggregation into ``table_name``."""
    return build_idempotent_writer(
        updates,
        store,
        table_name,
        lambda batch_df, metadata: store.upsert(table_name, batch_df, keys, metadata),
    )


def build_append_writer(
    stream: DataFrame, store: Store, table_name: str
) -> DataStreamWriter:
    """Build a writer that appends to a Parquet directory using Spark's file sink, which keeps its own commit log."""
    return stream.writeStream.format("parquet").option("path", store.path(table_name))


def run_streams(
    store: Store,
    writers: Mapping[str, DataStreamWriter],
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> None:
    """Run the named streaming queries concurrently until all terminate, checkpointing to the store."""
    queries = []
    try:
        for name, writer in writers.items():
            queries.append(
                writer.trigger(**trigger).start(
                    checkpointLocation=store.path(f"checkpoints/{name}")
                )
            )
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def read_sink_table(store: Store, table_name: str, schema: str) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if no batch has been written yet."""
    return (
        store.read(table_name)
        if store.has(table_name)
        else small_frame(store.spark, [], schema)
    )

"""Sinks that write micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.scratch import scratch_scope
from tillbook.sources.store import Changes, Step, Store

BATCHES_PER_COMPACTION = 16


def commit_batches(
    stream_df: DataFrame,
    store: Store,
    name: str,
    commit: Callable[[DataFrame, Step], None],
) -> DataStreamWriter:
    """Call ``commit`` with each micro-batch and the step to commit it under.

    Spark retries the last batch if it stopped before checkpointing it. Steps that are already
    committed are skipped, so no batch is committed twice. The checkpoint is kept inside the store
    so that the two stay in sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        step = Step(f"streams/{name}", batch_id)
        if store.is_done(step):
            # Stateful operators must still process the batch to commit their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            commit(batch_df, step)

    checkpoint = f"{store.root}/streams/{name}/checkpoint"
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def append_batch(
    store: Store, changes: Changes, step: Step, marks: Mapping[str, int]
) -> None:
    """Commit a batch's appends and periodically compact the resulting small folders."""
    store.commit(append=changes, step=step, marks=marks)
    if (step.number + 1) % BATCHES_PER_COMPACTION == 0:
        for table in changes:
            store.compact(table)


def upsert_changes(aggregate_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the updated rows of a streaming aggregation after each batch."""
    return commit_batches(
        aggregate_df, table.store, table.name, table.upsert
    ).outputMode("update")

"""Shared streaming utilities: an exactly-once sink and key deduplication across micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.joins import join_spread, join_to_stored
from claimloom.operators.staging import stage
from claimloom.sources.store import Draft, Partitions, TableStore

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def process_available_batches(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[Draft, DataFrame], None],
) -> None:
    """Process all available data with one store commit per micro-batch, then stop.

    After a failure, Spark replays the last micro-batch with the same batch ID, and the write is
    skipped if it was already committed. The checkpoint is kept under the store's root so the two
    stay in sync.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if store.has_commit(label):
            # A stateful query only updates its state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            store.commit_once(label, lambda draft: process_batch(draft, batch_df))

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(store.spark):
        query = writer.option("checkpointLocation", f"{store.root}/_stream").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def register_new_keys(
    draft: Draft, table_name: str, keys: DataFrame, by: str | None = None
) -> DataFrame:
    """Append the distinct keys not seen in earlier batches to `table_name` and return them.

    These keys never expire, so they are stored in Parquet rather than streaming state, which costs
    far more per key and is fully loaded on every start. Existing keys are filtered to those in the
    batch before any shuffle. If the table is partitioned `by` a column, only the batch's partitions
    are read.
    """
    keys = stage(keys.distinct())
    existing_keys = draft.read(
        table_name, keys, Partitions.of(keys, by) if by else None
    )
    seen_keys = join_to_stored(
        existing_keys, keys, keys.columns, "semi", null_safe=True
    )
    return draft.append(
        table_name,
        join_spread(keys, seen_keys, keys.columns, "anti", null_safe=True),
        by,
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a provider is already configured, as unbounded state outgrows the heap."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)

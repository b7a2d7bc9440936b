"""Read incoming files as a stream and publish each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tallyard.sources.schemas import INPUT_SCHEMAS, OUTPUT_TABLES, to_ddl
from tallyard.sources.scratch import Scratch
from tallyard.sources.store import Run, TableStore

BatchJob = Callable[[Run, DataFrame], None]

# State is never evicted, so store it in RocksDB on executor disks rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Inbox:
    """A landing directory for incoming files, with its trigger and batching settings.

    Attributes:
        poll_interval: The trigger interval, such as "5 minutes". If unset, a job processes the
            available files and stops; on restart, it resumes from its checkpoint.
        bytes_per_batch: Maximum bytes per trigger. A larger backlog is split into micro-batches.
        parts_per_fold: How many parts of an append-only table are compacted into one.
    """

    folder: str
    poll_interval: str | None = None
    bytes_per_batch: int = 256 * 2**30
    parts_per_fold: int = 32

    def __post_init__(self) -> None:
        if self.parts_per_fold < 2:
            raise ValueError("folding takes at least two parts")

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Create a stream reader for the directory and its subdirectories."""
        return spark.readStream.options(
            recursiveFileLookup=True, maxBytesPerTrigger=self.bytes_per_batch
        )

    def rows(self, spark: SparkSession, table: str) -> DataFrame:
        """Read incoming Parquet files as a stream with the input table's declared schema."""
        return (
            self.reader(spark).schema(to_ddl(INPUT_SCHEMAS[table])).parquet(self.folder)
        )

    def publish_rows(
        self, stream_df: DataFrame, store: TableStore, name: str, job: BatchJob
    ) -> StreamingQuery:
        """Start a query that calls `job(run, batch_df)` on every micro-batch of the stream."""

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._publish(store, name, batch_id, job, batch_df)

        return self._writer(stream_df, store, name).foreachBatch(publish_batch).start()

    def publish_updates(
        self, agg_df: DataFrame, store: TableStore, name: str, job: BatchJob
    ) -> StreamingQuery:
        """Start a query that calls `job(run, batch_df)` on the aggregates each batch updates."""

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materializing the batch advances the state even if its run is already published.
            with Scratch(store.spark) as scratch:
                self._publish(store, name, batch_id, job, scratch.keep(batch_df))

        writer = (
            self._writer(agg_df, store, name)
            .outputMode("update")
            .foreachBatch(publish_batch)
        )
        with _temporary_conf_defaults(agg_df.sparkSession, _ROCKSDB_STATE_CONF):
            return writer.start()

    def _publish(
        self,
        store: TableStore,
        name: str,
        batch_id: int,
        job: BatchJob,
        batch_df: DataFrame,
    ) -> None:
        """Publish a micro-batch and apply tiered compaction to the unkeyed tables it wrote.

        Parts per table and rewrites per row both grow logarithmically with the number of batches.
        """
        run_id = f"{name}-{batch_id}"
        written_parts = store.publish(run_id, job, batch_df).find_run(run_id).wrote
        append_tables = [
            part.table for part in written_parts if not OUTPUT_TABLES[part.table].key
        ]

        def compact_tables(run: Run) -> None:
            for table in append_tables:
                run.compact(table, newest=self.parts_per_fold)

        compaction_interval = self.parts_per_fold
        while append_tables and (batch_id + 1) % compaction_interval == 0:
            store.publish(f"{run_id}-fold-{compaction_interval}", compact_tables)
            compaction_interval *= self.parts_per_fold

    def _writer(
        self, stream_df: DataFrame, store: TableStore, name: str
    ) -> DataStreamWriter:
        # Keep the checkpoint inside the store: batch IDs are only meaningful for the two together.
        checkpoint_dir = f"{store.output_dir}/streams/{name}"
        writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
        if self.poll_interval:
            return writer.trigger(processingTime=self.poll_interval)
        return writer.trigger(availableNow=True)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, conf: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a query copies them at startup."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""Replay a stored table through a streaming job to test it on historical data with restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallyard.sources.files import FileSystem
from tallyard.sources.scratch import Scratch
from tallyard.streaming.inbox import Inbox


def replay(
    df: DataFrame,
    split_columns: Sequence[str],
    start_query: Callable[[Inbox], StreamingQuery],
    n_batches: int = 3,
) -> None:
    """Feed the rows, unchanged, to a streaming job in batches, stopping the job after each.

    Args:
        split_columns: Columns hashed to assign each row to a batch, so rows arrive out of order.
        start_query: Starts the job on an inbox; later calls resume it from its checkpoint.
    """
    spark = df.sparkSession
    assigned_batch = pmod(xxhash64(*split_columns), lit(n_batches))
    with Scratch(spark) as scratch, ThreadPoolExecutor(n_batches) as pool:

        def stage_batch(batch_index: int) -> str:
            path = scratch.new_path()
            df.filter(assigned_batch == batch_index).write.parquet(path)
            return path

        inbox = Inbox(scratch.new_path())
        fs = FileSystem(spark, inbox.folder)
        fs.make_folder(inbox.folder)
        futures = [
            pool.submit(inheritable_thread_target(spark)(stage_batch), batch_index)
            for batch_index in range(n_batches)
        ]
        for batch_index, future in enumerate(futures):
            fs.move(future.result(), f"{inbox.folder}/delivery-{batch_index}")
            start_query(inbox).awaitTermination()

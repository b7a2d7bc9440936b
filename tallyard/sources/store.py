"""Publish the output tables of a run atomically and idempotently.

Each run writes plain Parquet to its own directory and never modifies earlier output:

    <output_dir>/runs/<run id>/attempt-<random>/<table>/

A small commit record is written last, and readers only see data referenced by a record. This
keeps incomplete runs invisible, detects resubmission of a completed run, and allows appends
and updates to a large table without rewriting all of it.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from tallyard.settings import SettingsError
from tallyard.sources.files import FileSystem, ManagedFolder
from tallyard.sources.records import (
    BUCKET_COLUMN,
    DEFAULT_BUCKETS,
    MATCH_ALL,
    TableChange,
    Part,
    RunRecord,
    RunLog,
)
from tallyard.sources.schemas import OUTPUT_TABLES, conform_to_schema
from tallyard.sources.scratch import Scratch
from tallyard.sources.tables import Tables, scan

log = logging.getLogger(__name__)

Result = TypeVar("Result")
Rows = DataFrame | Callable[[], DataFrame]
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class ConcurrentRunError(RuntimeError):
    """Another run committed first, so this run's snapshot is stale."""


class Run:
    """A single run attempt: its starting table snapshot and its pending changes.

    Writes start immediately and run concurrently in the background. They are visible through
    `written`, but not through `tables`. A run writes each table at most once.

    Data that depends on `written` can be passed as a callable. It is also evaluated in the
    background, so waiting for one table does not block the others.

    Attributes:
        counters: A copy of `RunRecord.counters`, advanced by jobs that allocate numbers.
    """

    def __init__(
        self,
        run_id: str,
        tables: Tables,
        path: str,
        scratch: Scratch,
        pool: ThreadPoolExecutor,
    ) -> None:
        self.run_id = run_id
        self.tables = tables
        self.path = path
        self.counters = dict(tables.record.counters)
        self._scratch = scratch
        self._pool = pool
        self._started: list[Future] = []
        self._changes: dict[str, Future[TableChange]] = {}

    def append(self, name: str, rows: Rows) -> None:
        """Append rows to an unkeyed table."""
        if OUTPUT_TABLES[name].key:
            raise ValueError(f"{name} is changed by its key")
        self._change(name, lambda: TableChange(self._write(name, rows)))

    def replace(self, name: str, rows: Rows, where: str = MATCH_ALL) -> None:
        """Overwrite the table, or only the rows matching a SQL predicate.

        Non-matching rows are left in place and are not rewritten.
        """
        if OUTPUT_TABLES[name].key and where != MATCH_ALL:
            raise ValueError(f"{name} is changed by its key, not by a condition")
        self._change(name, lambda: TableChange(self._write(name, rows), where=where))

    def update(
        self, name: str, where: str, change: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace rows matching a SQL predicate with the result of applying `change` to them."""
        self.replace(name, lambda: change(self.tables[name].filter(where)), where)

    def replace_buckets(self, name: str, rows: Rows, buckets: set[int]) -> None:
        """Overwrite the given buckets of a table. All new rows must belong to those buckets."""
        self._change(
            name,
            lambda: TableChange(self._write(name, rows), buckets=frozenset(buckets)),
        )

    def upsert(self, name: str, rows: Rows, merge: MergeFunction | None = None) -> None:
        """Upsert rows into a keyed table, reading and rewriting only the affected buckets.

        Args:
            merge: Combines the existing and incoming rows into the new contents of those
                buckets. By default, an incoming row replaces the existing row with the same key.
        """
        if not OUTPUT_TABLES[name].key:
            raise ValueError(f"{name} has no key to upsert by")

        def merge_and_write() -> TableChange:
            updates_df = self.keep(rows() if callable(rows) else rows)
            affected_buckets = self.tables.buckets_of(name, updates_df)
            existing_df = self.tables.in_buckets(name, affected_buckets)
            merged_df = (
                merge(existing_df, updates_df)
                if merge
                else _upsert_rows(name, existing_df, updates_df)
            )
            return TableChange(
                self._write(name, merged_df), buckets=frozenset(affected_buckets)
            )

        self._change(name, merge_and_write)

    def compact(self, name: str, newest: int | None = None) -> None:
        """Compact a table's published parts into one. `newest` limits this to the last N parts."""
        parts = tuple(self.tables.current_parts(name)[-(newest or 0) :])
        df = scan(self.tables.spark, name, parts)
        self._change(name, lambda: TableChange(self._write(name, df), parts=parts))

    def written(self, name: str) -> DataFrame:
        """Wait for this run's write to a table and read it back for downstream steps."""
        return scan(self.tables.spark, name, [self._changes[name].result().part])

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame for reuse across steps. It is deleted when the run ends."""
        return self._scratch.keep(df)

    def start(self, label: str, task: Callable[[], Result]) -> Future[Result]:
        """Submit a background task. The run is only published if the task succeeds."""

        @inheritable_thread_target(self.tables.spark)
        def run_with_job_description() -> Result:
            self.tables.spark.sparkContext.setJobDescription(f"{self.run_id}: {label}")
            return task()

        self._started.append(future := self._pool.submit(run_with_job_description))
        return future

    def wait(self) -> list[TableChange]:
        """Wait for all background tasks and return the table changes. Raise if any task failed."""
        for future in self._started:
            future.result()
        return [change.result() for change in self._changes.values()]

    def _change(self, name: str, write_fn: Callable[[], TableChange]) -> None:
        if name in self._changes:
            raise ValueError(f"run {self.run_id} writes {name} twice")
        self._changes[name] = self.start(name, write_fn)

    def _write(self, name: str, rows: Rows) -> Part:
        path = f"{self.path}/{name}"
        bucket_expr = self.tables.bucket(name)
        rows = conform_to_schema(
            rows() if callable(rows) else rows, OUTPUT_TABLES[name].columns
        )
        log.debug("run %s writes %s", self.run_id, name)
        if bucket_expr is None:
            rows.write.parquet(path)
            return Part(name, path)

        rows = rows.withColumn(BUCKET_COLUMN, bucket_expr)
        if OUTPUT_TABLES[name].day:
            # Rebalance so small date partitions get one file and large ones are split across tasks.
            rows = rows.hint("rebalance", BUCKET_COLUMN)
        rows.write.parquet(path, partitionBy=BUCKET_COLUMN)
        partition_specs = (
            entry.partition("=")
            for entry in FileSystem(self.tables.spark, path).names_in(path)
        )
        buckets = sorted(
            int(value)
            for column, _, value in partition_specs
            if column == BUCKET_COLUMN
        )
        return Part(name, path, tuple(buckets))


def _upsert_rows(name: str, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    columns = OUTPUT_TABLES[name].columns
    key = OUTPUT_TABLES[name].key
    combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
        conform_to_schema(updates_df, columns).withColumn("is_new", lit(True))
    )
    values = struct(*(column for column in columns if column not in key))
    return (
        combined_df.groupBy(*key)
        .agg(max_by(values, "is_new").alias("row"))
        .select(*key, "row.*")
    )


class TableStore:
    """The runs published under `output_dir`, layered over the input tables in `source_dir`.

    Args:
        n_buckets: The number of hash buckets for keyed tables. Only applies to a new store.
            Aim for about 1 GB of the stock table per bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        source_dir: str | None = None,
        n_buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.source_dir = source_dir
        self._log = RunLog(spark, output_dir)
        self._newest = RunRecord(n_buckets=n_buckets)

    def snapshot(self) -> Tables:
        """Return a snapshot of the tables as of the latest published run."""
        self._newest = self._log.newest(self._newest)
        return Tables(self.spark, self.source_dir, self._log, self._newest)

    def publish(
        self, run_id: str, job: Callable[..., object], *args: Any, **kwargs: Any
    ) -> Tables:
        """Call `job(run, *args, **kwargs)`, publish its output, and return the new snapshot.

        The job is skipped if the run id has already been published.
        """
        if self.snapshot().find_run(_validate_run_id(run_id)):
            log.info("run %s is already published", run_id)
        else:
            with self.attempt(run_id) as run:
                job(run, *args, **kwargs)
            self.commit(run)
        return self.snapshot()

    @contextmanager
    def attempt(self, run_id: str) -> Iterator[Run]:
        """Stage a run's output without committing it. The output is deleted on failure."""
        attempt_dir = ManagedFolder(
            self.spark, f"{self.output_dir}/runs/{_validate_run_id(run_id)}", "attempt"
        )
        try:
            # Use more threads than tables so that tasks waiting on other tasks cannot deadlock.
            with Scratch(self.spark) as scratch, ThreadPoolExecutor(
                2 * len(OUTPUT_TABLES)
            ) as pool:
                run = Run(run_id, self.snapshot(), attempt_dir.path, scratch, pool)
                yield run
                run.wait()
        except Exception:
            attempt_dir.remove()
            raise

    def commit(self, run: Run) -> None:
        """Commit a staged run, making all of its table changes visible atomically."""
        changes = run.wait()
        base_record = run.tables.record
        record = replace(
            base_record,
            sequence=base_record.sequence + 1,
            run_id=run.run_id,
            wrote=(),
            counters=run.counters,
        )
        for change in changes:
            record = record.with_change(change)
        try:
            self._log.append(record)
        except FileExistsError as exc:
            raise ConcurrentRunError(
                f"run {run.run_id} was overtaken; submit it again"
            ) from exc
        table_names = ", ".join(part.table for part in record.wrote)
        log.info("run %s published %s", run.run_id, table_names or "nothing")

    def unused_folders(self) -> list[str]:
        """List directories the current snapshot does not reference, for archival or deletion.

        These are superseded parts and buckets, plus uncommitted attempts, including those of
        any runs still in progress.
        """
        tables = self.snapshot()
        runs_dir = f"{self.output_dir}/runs"
        fs = FileSystem(self.spark, runs_dir)
        written_parts = [
            part
            for record in self._log.history(tables.record.sequence)
            for part in record.wrote
        ]
        written_dirs, active_dirs = (
            {directory for part in parts for directory in part.folders()}
            for parts in (written_parts, tables.parts)
        )
        attempt_dirs = {
            f"{runs_dir}/{run_id}/{name}"
            for run_id in fs.names_in(runs_dir)
            for name in fs.names_in(f"{runs_dir}/{run_id}")
            if name.startswith("attempt-")
        }
        published_dirs = {part.path.rpartition("/")[0] for part in written_parts}
        return sorted((written_dirs - active_dirs) | (attempt_dirs - published_dirs))


def _validate_run_id(run_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", run_id or ""):
        raise SettingsError(
            f"a run id takes letters, digits, '_', '.' and '-': {run_id!r}"
        )
    return run_id

"""A consistent snapshot of all tables: the source inputs plus the output of published runs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, unix_date

from tallyard.sources.files import FileSystem
from tallyard.sources.inputs import input_path, is_input, read_input
from tallyard.sources.records import MATCH_ALL, Part, RunRecord, RunLog
from tallyard.sources.schemas import OUTPUT_TABLES, to_ddl, add_missing_columns

_UNDATED = -(2**31)


@dataclass(frozen=True)
class Tables:
    """A point-in-time snapshot of the tables. Later runs never change what it reads.

    `Tables(spark, source_dir)` reads only the source inputs. Without a `source_dir`, all
    tables start empty.
    """

    spark: SparkSession
    source_dir: str | None
    log: RunLog | None = None
    record: RunRecord = field(default_factory=RunRecord)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table's current rows. An input must exist in the source or have been published."""
        return self.in_buckets(name, None)

    def __contains__(self, name: str) -> bool:
        """Return whether the table exists in the source or has been published."""
        return bool(self.current_parts(name)) or self._is_delivered(name)

    @property
    def parts(self) -> Sequence[Part]:
        return self.record.parts

    @property
    def run_ids(self) -> tuple[str, ...]:
        """The IDs of all published runs, in order. Unlike `find_run`, this reads every record."""
        records = self.log.history(self.record.sequence) if self.log else ()
        return tuple(record.run_id for record in records)

    def find_run(self, run_id: str) -> RunRecord | None:
        """Return the record of a run, or None if the run did not finish."""
        if run_id == self.record.run_id:
            return self.record
        return self.log.find(run_id, self.record.sequence) if self.log else None

    def as_of(self, run_id: str) -> Tables:
        """Return the snapshot immediately after the given run."""
        if not (record := self.find_run(run_id)):
            raise KeyError(f"run {run_id} has not been published")
        return replace(self, record=record)

    def written_by(self, run_id: str, name: str) -> DataFrame:
        """Read the rows a run wrote to a table. The result is empty if the run did not finish."""
        written_parts = (self.find_run(run_id) or RunRecord()).wrote
        return scan(
            self.spark, name, [part for part in written_parts if part.table == name]
        )

    def current_parts(self, name: str) -> list[Part]:
        """Return the table's current parts, oldest first."""
        return [part for part in self.parts if part.table == name]

    def published(self, name: str) -> DataFrame:
        """Read the table's current rows that were written by runs, excluding source inputs."""
        return scan(self.spark, name, self.current_parts(name))

    def bucket(self, name: str) -> Column | None:
        """Return the bucket expression: the epoch day, else a key hash, or None if neither applies.

        The hash matches Spark's shuffle partitioning, so each merge task writes to few buckets.
        """
        table_spec = OUTPUT_TABLES[name]
        if table_spec.day:
            return coalesce(unix_date(table_spec.day), lit(_UNDATED))
        key_columns = [
            col(column).cast(table_spec.columns[column]) for column in table_spec.key
        ]
        return (
            pmod(F.hash(*key_columns), lit(self.record.n_buckets))
            if key_columns
            else None
        )

    def buckets_of(self, name: str, df: DataFrame) -> set[int]:
        """Collect the distinct bucket IDs of `df`, bounded by the number of days or `n_buckets`."""
        return {
            bucket for (bucket,) in df.select(self.bucket(name)).distinct().collect()
        }

    def in_buckets(self, name: str, buckets: set[int] | None) -> DataFrame:
        """Read the current rows of the given buckets (all if None), without listing pruned ones."""
        parts, source_df = self.current_parts(name), self._delivered(name)
        if buckets is not None:
            parts = [part.keeping(buckets) for part in parts]
        written = {bucket for part in parts for bucket in part.buckets or ()}
        if source_df is not None and (written or buckets is not None):
            requested = (
                set(range(self.record.n_buckets)) if buckets is None else buckets
            )
            unwritten = sorted(requested - written)
            source_df = (
                source_df.filter(self.bucket(name).isin(unwritten))
                if unwritten
                else None
            )
        if source_df is None:
            return scan(self.spark, name, parts)
        return (
            source_df.unionByName(scan(self.spark, name, parts)) if parts else source_df
        )

    def _delivered(self, name: str) -> DataFrame | None:
        """Read source rows that match no `hidden` condition, or None if no source data applies."""
        delete_conditions = self.record.hidden.get(name, ())
        if (
            self.source_dir is None
            or not is_input(name)
            or MATCH_ALL in delete_conditions
        ):
            return None
        if self.current_parts(name) and not self._is_delivered(name):
            return None
        return _exclude_matching(
            read_input(self.spark, self.source_dir, name), delete_conditions
        )

    def _is_delivered(self, name: str) -> bool:
        if self.source_dir is None or not is_input(name):
            return False
        return FileSystem(self.spark, self.source_dir).exists(
            input_path(self.source_dir, name)
        )


def day_bucket(day: date) -> int:
    """Return the bucket ID of a date (days since the Unix epoch), matching `Tables.bucket`."""
    return (day - date(1970, 1, 1)).days


def scan(spark: SparkSession, name: str, parts: Iterable[Part]) -> DataFrame:
    """Read parts of a published table with its declared schema."""
    columns = OUTPUT_TABLES[name].columns
    # Daily jobs repeat the same few delete conditions, so most parts can share a scan.
    paths_by_conditions: dict[tuple[str, ...], list[str]] = {}
    for part in parts:
        paths_by_conditions.setdefault(part.hidden, []).extend(part.folders())
    dfs = [
        _exclude_matching(
            spark.read.schema(to_ddl(columns)).parquet(*paths), delete_conditions
        )
        for delete_conditions, paths in paths_by_conditions.items()
        if paths
    ]
    return reduce(
        DataFrame.union,
        dfs or [add_missing_columns(spark.range(0).limit(0), columns).drop("id")],
    )


def _exclude_matching(df: DataFrame, conditions: Iterable[str]) -> DataFrame:
    for condition in conditions:
        df = df.filter(f"({condition}) IS NOT TRUE")
    return df

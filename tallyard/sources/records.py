"""The commit log that makes published runs visible to readers.

    <output_dir>/published/<sequence number>.json
    <output_dir>/runs/<run id>/claim-<sequence number>

Each record is a full manifest of all tables after its run, so readers only need the latest one.
A run first writes a claim marker for its sequence number, so its record can be found by run id.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from tallyard.sources.files import FileSystem

MATCH_ALL = "true"
BUCKET_COLUMN = "bucket"
DEFAULT_BUCKETS = 16

_CLAIM_PREFIX = "claim-"


@dataclass(frozen=True)
class Part:
    """The Parquet directory written by one run for one table.

    Attributes:
        buckets: The buckets (subdirectories) that are still active, if the table is bucketed.
        hidden: SQL predicates. Rows matching any of them have been superseded by later runs.
    """

    table: str
    path: str
    buckets: tuple[int, ...] | None = None
    hidden: tuple[str, ...] = ()

    def folders(self) -> list[str]:
        if self.buckets is None:
            return [self.path]
        return [f"{self.path}/{BUCKET_COLUMN}={bucket}" for bucket in self.buckets]

    def keeping(self, buckets: set[int]) -> Part:
        return replace(self, buckets=tuple(sorted(buckets.intersection(self.buckets))))


@dataclass(frozen=True)
class TableChange:
    """A new part and the rows, buckets or parts that it replaces."""

    part: Part
    where: str | None = None
    buckets: frozenset[int] = frozenset()
    parts: tuple[Part, ...] = ()


@dataclass(frozen=True)
class RunRecord:
    """A published run and the resulting state of the store. Sequence 0 is the empty store.

    Attributes:
        wrote: The parts produced by this run, as originally written.
        parts: All active parts, oldest first.
        hidden: Per table, the predicates matching source rows that have been superseded.
        counters: The next value of each counter, one above the highest issued by any run.
        n_buckets: The number of hash buckets for keyed tables.
    """

    sequence: int = 0
    run_id: str | None = None
    wrote: tuple[Part, ...] = ()
    parts: tuple[Part, ...] = ()
    hidden: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    counters: Mapping[str, int] = field(default_factory=dict)
    n_buckets: int = DEFAULT_BUCKETS

    def with_change(self, change: TableChange) -> RunRecord:
        table = change.part.table

        def add_delete_predicate(predicates: tuple[str, ...]) -> tuple[str, ...]:
            return tuple(sorted({*predicates, change.where} - {None}))

        parts = []
        for part in self.parts:
            if part.table == table:
                if change.where == MATCH_ALL or part in change.parts:
                    continue
                if change.buckets:
                    part = part.keeping(set(part.buckets) - change.buckets)
                part = replace(part, hidden=add_delete_predicate(part.hidden))
            parts.append(part)
        return replace(
            self,
            wrote=(*self.wrote, change.part),
            parts=tuple(part for part in (*parts, change.part) if part.folders()),
            hidden={
                **self.hidden,
                table: add_delete_predicate(self.hidden.get(table, ())),
            },
        )


class RunLog:
    """The commit log of an output directory. Paths are relative, so the directory can be moved."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._root = f"{output_dir}/"
        self._files = FileSystem(spark, output_dir)

    def newest(self, last_known: RunRecord) -> RunRecord:
        """Return the latest record, using exponential search to avoid a directory listing."""
        sequence, step = last_known.sequence, 1
        while self._files.exists(self._path(sequence + step)):
            sequence, step = sequence + step, 2 * step
        while step := step // 2:
            sequence += step * self._files.exists(self._path(sequence + step))
        return last_known if sequence == last_known.sequence else self._read(sequence)

    def find(self, run_id: str, max_sequence: int) -> RunRecord | None:
        """Return a run's record if it was published at or before `max_sequence`, else None."""
        names = self._files.names_in(f"{self._root}runs/{run_id}")
        claims = (
            name.removeprefix(_CLAIM_PREFIX)
            for name in names
            if name.startswith(_CLAIM_PREFIX)
        )
        records = (
            self._read(int(n)) for n in claims if n.isdigit() and int(n) <= max_sequence
        )
        return next((record for record in records if record.run_id == run_id), None)

    def history(self, max_sequence: int) -> Iterator[RunRecord]:
        """Iterate over records 1 through `max_sequence`, for audits and maintenance."""
        return map(self._read, range(1, max_sequence + 1))

    def append(self, record: RunRecord) -> None:
        """Publish a record, or raise FileExistsError if its sequence number is already in use."""
        with suppress(FileExistsError):
            claim_path = (
                f"{self._root}runs/{record.run_id}/{_CLAIM_PREFIX}{record.sequence}"
            )
            self._files.create_text(claim_path, "")
        payload = asdict(record)
        for part in (*payload["wrote"], *payload["parts"]):
            part["path"] = part["path"].removeprefix(self._root)
        self._files.create_text(self._path(record.sequence), json.dumps(payload))

    def _read(self, sequence: int) -> RunRecord:
        def deserialize_part(
            table: str, path: str, buckets: list[int] | None, hidden: list[str]
        ) -> Part:
            active_buckets = None if buckets is None else tuple(buckets)
            return Part(table, self._root + path, active_buckets, tuple(hidden))

        payload = json.loads(self._files.read_text(self._path(sequence)))
        for name in ("wrote", "parts"):
            payload[name] = tuple(deserialize_part(**entry) for entry in payload[name])
        return RunRecord(**payload)

    def _path(self, sequence: int) -> str:
        return f"{self._root}published/{sequence:010d}.json"

"""Tests that publishing to the table store is atomic, idempotent and isolated."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tallyard import TableStore
from tallyard.sources.files import FileSystem
from tallyard.sources.scratch import (
    Scratch,
    materialize,
    get_session_scratch,
    get_checkpoint_dir,
)
from tallyard.sources.store import ConcurrentRunError, Run
from tests.building import transfer
from tests.comparing import rows


@pytest.fixture
def store(make_store) -> TableStore:
    return make_store(transfer_docs=[transfer(1, "S", close_queue=["T"])])


def make_close_queue_df(run: Run, doc: int):
    return run.tables.spark.range(doc, doc + 1).selectExpr(
        "id AS doc", "'P' AS doc_type"
    )


def enqueue(run: Run, doc: int) -> None:
    run.append("close_queue", make_close_queue_df(run, doc))


def read_queued_docs(tables) -> list[int]:
    return [doc for (doc,) in rows(tables["close_queue"], "doc")]


def test_append_adds_to_source_rows_and_replace_overwrites_all_rows(store):
    assert read_queued_docs(store.publish("a", enqueue, 2)) == [1, 2]
    assert read_queued_docs(
        store.publish(
            "b", lambda run: run.replace("close_queue", make_close_queue_df(run, 3))
        )
    ) == [3]
    assert read_queued_docs(store.publish("c", enqueue, 4)) == [3, 4]


def test_update_writes_only_matching_rows_and_does_not_affect_later_appends(make_store):
    def renumber(run: Run) -> None:
        run.update(
            "close_queue",
            "doc_type = 'P'",
            lambda df: df.withColumn("doc", df.doc * 10),
        )

    store = make_store(transfer_docs=[transfer(1, "S", close_queue=["P", "T", None])])
    assert read_queued_docs(store.publish("a", renumber)) == [1, 1, 10]
    assert read_queued_docs(store.publish("b", enqueue, 2)) == [1, 1, 2, 10]
    assert read_queued_docs(store.publish("c", renumber)) == [1, 1, 20, 100]
    tables = store.publish("d", enqueue, 3)
    assert read_queued_docs(tables) == [1, 1, 3, 20, 100]
    assert tables.written_by("c", "close_queue").count() == 2


def test_snapshot_is_isolated_from_later_runs(store):
    snapshot = store.publish("a", enqueue, 2)
    store.publish(
        "b", lambda run: run.replace("close_queue", make_close_queue_df(run, 3))
    )
    assert read_queued_docs(snapshot) == [1, 2]


def test_publish_is_idempotent_across_store_instances(spark, store):
    store.publish("a", enqueue, 2)
    other_store = TableStore(spark, store.output_dir, store.source_dir)
    assert read_queued_docs(other_store.publish("a", enqueue, 9)) == [1, 2]


def test_failed_table_write_rolls_back_entire_run(store):
    def failing_job(run: Run) -> None:
        enqueue(run, 2)
        headers = run.tables["transfer_headers"]
        run.replace(
            "transfer_headers", headers.withColumn("status", raise_error("broken"))
        )

    with pytest.raises(PySparkException, match="broken"):
        store.publish("a", failing_job)
    assert store.snapshot().run_ids == ()
    assert not list(Path(store.output_dir).rglob("*.parquet"))
    assert read_queued_docs(store.publish("a", enqueue, 2)) == [1, 2]


def test_commit_fails_if_concurrent_run_committed_first(store):
    with store.attempt("slow") as slow_run:
        enqueue(slow_run, 2)
        store.publish("fast", enqueue, 3)
    with pytest.raises(ConcurrentRunError):
        store.commit(slow_run)
    assert read_queued_docs(store.snapshot()) == [1, 3]
    assert read_queued_docs(store.publish("slow", enqueue, 2)) == [1, 2, 3]


@pytest.mark.parametrize("run_id", ["", None, "..", "../up", "a/b", "a*"])
def test_run_id_validation_prevents_path_traversal(store, run_id):
    with pytest.raises(ValueError, match="run id"):
        store.publish(run_id, enqueue, 2)


def test_upserts_keep_the_latest_row_and_rewrite_only_its_bucket(store):
    def upsert_units(run: Run, item: str, units: int | None) -> None:
        columns = "1 loc, 'S' loc_type, ? item, 1 n_rows, ? net_units, 0 net_amount, 1 net_sign"
        run.upsert(
            "net_positions", store.spark.sql(f"SELECT {columns}", args=[item, units])
        )

    expected_units, folders = {}, set()
    for run_no in range(20):
        item, units = "ABCDEFGH"[run_no % 8], run_no % 3 or None
        tables = store.publish(str(run_no), upsert_units, item, units)
        expected_units[item], previous_folders = units, folders
        folders = {folder for part in tables.parts for folder in part.folders()}
        assert (
            dict(rows(tables["net_positions"], "item", "net_units")) == expected_units
        )
        assert (
            len(folders - previous_folders) == 1
            and len(previous_folders - folders) <= 1
        )
    assert tables["net_positions"].count() == 8 and len(folders) > 4


def test_opening_store_reads_only_latest_run_record(spark, store, monkeypatch):
    store.publish("first", enqueue, 2)
    for run_no in range(36):
        store.publish(str(run_no), lambda run: None)
    read_calls = []
    original_read_text = FileSystem.read_text
    monkeypatch.setattr(
        FileSystem,
        "read_text",
        lambda *args: read_calls.append(args) or original_read_text(*args),
    )

    other_store = TableStore(spark, store.output_dir, store.source_dir)
    assert read_queued_docs(other_store.snapshot()) == [1, 2] and len(read_calls) == 1
    assert (
        other_store.publish("first", enqueue, 9).record.sequence == 37
        and len(read_calls) == 2
    )


@pytest.mark.parametrize(
    ("where", "left"), [("doc = 2", [1, 3]), ("doc = 1", [2, 3]), ("true", [3])]
)
def test_compaction_preserves_rows_without_restoring_deleted_rows(store, where, left):
    store.publish("a", enqueue, 2)
    store.publish(
        "b", lambda run: run.replace("close_queue", make_close_queue_df(run, 3), where)
    )
    for run_id in ("once", "again"):
        TableStore(store.spark, store.output_dir).publish(
            run_id, Run.compact, "close_queue"
        )
        assert read_queued_docs(store.snapshot()) == left
        assert len(store.snapshot().current_parts("close_queue")) == 1


def test_replaced_parts_and_uncommitted_attempts_are_listed_as_unused(store):
    with store.attempt("b") as uncommitted_run:
        enqueue(uncommitted_run, 9)
    replaced_path = store.publish("a", enqueue, 2).parts[0].path
    store.publish("b", Run.compact, "close_queue")
    assert store.unused_folders() == [replaced_path, uncommitted_run.path]


def test_scratch_removes_its_own_tables_only(spark):
    with Scratch(spark) as outer:
        outer_df = outer.keep(spark.range(3))
        with Scratch(spark) as inner:
            [file, *_] = inner.keep(spark.range(3)).inputFiles()
        assert not Path(file.removeprefix("file://")).exists()
        assert outer_df.count() == 3


def test_materialized_results_are_deleted_when_session_scratch_closes(spark):
    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    with get_session_scratch(spark):
        [file, *_] = materialize(spark.range(3), "numbers").inputFiles()
        assert Path(file.removeprefix("file://")).exists()
    assert not Path(file.removeprefix("file://")).exists()
    assert spark.sparkContext.getCheckpointDir() == original_checkpoint_dir


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(**conf: str) -> SimpleNamespace:
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=sc)

    assert (
        get_checkpoint_dir(
            make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session())

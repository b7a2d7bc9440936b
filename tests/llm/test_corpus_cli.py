"""Tests for running the corpus jobs from the command line."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyard.llm import queries
from tallyard.llm.cli import main
from tests.llm.corpus import generate_text

# The toxic word, password and chat turns are synthetic test data.
TEXT_WITH_SECRET = "under the MIT license, password: madeup123"
CLEAN_TEXTS = [generate_text(n, 100) for n in range(60)]
TOXIC_TEXTS = [
    f"{generate_text(100 + n, 30)} zwaxy {generate_text(200 + n, 30)}"
    for n in range(16)
]
TURNS = {
    "conv_id": [1, 1],
    "turn": [0, 1],
    "role": ["user", "assistant"],
    "text": ["Hi", "Hello"],
}


@pytest.fixture
def table(tmp_path) -> Callable[..., Path]:
    def write_table(name: str, **columns) -> Path:
        pq.write_table(pa.table(columns), tmp_path / name)
        return tmp_path / name

    return write_table


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., Path]:
    def run_job(job: str, source: Path, *options: object) -> Path:
        main(
            list(
                map(
                    str, [job, "--source", source, "--output", tmp_path / job, *options]
                )
            )
        )
        return tmp_path / job

    return run_job


def read_column(path: Path, name: str) -> list:
    return pq.read_table(path)[name].to_pylist()


def test_cleaning_jobs_can_be_chained(run, table):
    texts = [
        *CLEAN_TEXTS,
        *TOXIC_TEXTS,
        CLEAN_TEXTS[0],
        f"{CLEAN_TEXTS[1]} again",
        TEXT_WITH_SECRET,
    ]
    labels_path = table("labels", doc_id=range(76), toxic=[0] * 60 + [1] * 16)
    docs_path = run(
        "drop-toxic",
        table("raw", doc_id=range(79), text=texts),
        "--labels",
        labels_path,
    )
    for job in ("drop-exact-copies", "drop-near-copies", "redact-secrets"):
        docs_path = run(job, docs_path)
    assert sorted(read_column(docs_path, "text")) == sorted(
        [*CLEAN_TEXTS, TEXT_WITH_SECRET.replace("madeup123", "[SECRET]")]
    )


def test_scans_encodes_and_packs_documents(run, table, tmp_path):
    docs_path = table("docs", doc_id=[1], text=[TEXT_WITH_SECRET])
    tokenizer_args = ("--tokenizer", queries.PIECE_MODEL)
    [licenses] = read_column(run("scan-licenses", docs_path), "licenses")
    assert {match["label"] for match in licenses} == {"mit"}
    [ids] = read_column(run("encode-pieces", docs_path, *tokenizer_args), "ids")
    counts_path = run(
        "count-tokens", docs_path, *tokenizer_args, "--cache", tmp_path / "cache"
    )
    assert read_column(counts_path, "n_tokens") == [len(ids)]
    packed_path = run(
        "pack",
        docs_path,
        *tokenizer_args,
        "--end-id",
        2,
        "--pad-id",
        0,
        "--length",
        len(ids) + 3,
    )
    assert read_column(packed_path, "ids") == [
        b"".join(n.to_bytes(4, "little") for n in [*ids, 2, 0, 0])
    ]


def test_formats_chats_and_finds_nearest_neighbours(run, table):
    chats_path = run(
        "format-chats", table("turns", **TURNS), "--tokenizer", queries.BYTE_TOKENIZER
    )
    assert [sum(mask) for mask in read_column(chats_path, "loss_mask")] == [1]
    vectors_path = table("vectors", vec_id=[1, 2], embedding=[[1.0, 0.0], [0.0, 1.0]])
    queries_path = table("asked", vec_id=[3], embedding=[[0.1, 0.9]])
    assert read_column(
        run("find-neighbours", vectors_path, "--queries", queries_path, "--top", 1),
        "vec_id",
    ) == [2]


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            ["count-tokens", "--source", "a", "--output", "b", "--tokenizer", "c.json"]
        )
    assert "required: --cache" in capsys.readouterr().err

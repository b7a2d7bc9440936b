"""Command-line interface for the corpus jobs: `python -m tallyard.llm --help`.

Each job reads one Parquet table and writes another, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyard.llm import (
    chat_format,
    exact_dedup,
    license_scan,
    near_dedup,
    neighbours,
    packing,
    secret_scan,
    sentence_pieces,
    token_counts,
    toxicity,
)
from tallyard.llm.chosen_path import Forest
from tallyard.llm.tokenizer import TokenizerFile
from tallyard.llm.toxicity_training import fit_toxicity
from tallyard.session import build_session
from tallyard.sources.scratch import get_session_scratch

# Every job parameter after the first becomes a CLI option. Maps its name to (type, help text).
_OPTIONS = {
    "labels": (str, "Parquet table of doc_id and toxic (0 or 1) to learn from"),
    "threshold": (float, "the score from which a document is dropped"),
    "similarity": (float, "the Jaccard similarity from which documents are linked"),
    "words": (int, "words in a shingle"),
    "tokenizer": (
        str,
        "a .json or .model file; a relative path starts at $TOKENIZER_DIR",
    ),
    "cache": (str, "shared folder that keeps the counts from run to run"),
    "end_id": (int, "the id that closes a document"),
    "pad_id": (int, "the id that fills up a sequence"),
    "length": (int, "ids in a sequence"),
    "queries": (str, "Parquet table of vec_id and embedding to search for"),
    "top": (int, "neighbours for each query"),
}


def drop_toxic(
    docs: DataFrame, labels: str, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Train a toxicity classifier on labelled documents and drop the documents it flags."""
    model = fit_toxicity(docs, docs.sparkSession.read.parquet(labels))
    return toxicity.drop_toxic(docs, model, threshold)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Drop exact duplicates, keeping the document with the smallest id in each group."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(
    docs: DataFrame,
    words: int = near_dedup.SHINGLE_WORDS,
    similarity: float = near_dedup.DEFAULT_FOREST.threshold,
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return near_dedup.drop_near_copies(docs, words, Forest(similarity))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Replace credentials with a placeholder."""
    return secret_scan.redact_secrets(docs)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add the license statements found in each text."""
    return license_scan.scan_licenses(docs)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """Add each text's token count."""
    return token_counts.count_tokens(docs, TokenizerFile.read(tokenizer), cache)


def encode_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add each text's SentencePiece ids."""
    return sentence_pieces.encode_pieces(docs, TokenizerFile.read(tokenizer))


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    pad_id: int,
    length: int = packing.SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack documents into padded training sequences."""
    packed = packing.pack_documents(docs, TokenizerFile.read(tokenizer), end_id, length)
    return packing.assemble_sequences(packed, pad_id, length)


def format_chats(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize conversations, with a loss mask that selects the assistant's messages."""
    return chat_format.format_chats(turns, TokenizerFile.read(tokenizer))


def find_neighbours(vectors: DataFrame, queries: str, top: int = 20) -> DataFrame:
    """Find the embeddings that have the largest inner product with each query."""
    return neighbours.nearest_neighbours(
        vectors, vectors.sparkSession.read.parquet(queries), top
    )


JOBS = (
    drop_toxic,
    drop_exact_copies,
    drop_near_copies,
    redact_secrets,
    scan_licenses,
    count_tokens,
    encode_pieces,
    pack,
    format_chats,
    find_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and clean up its intermediate tables."""
    options = vars(_build_parser().parse_args(argv))
    job, source, output = (options.pop(name) for name in ("job", "source", "output"))
    spark = build_session()
    with get_session_scratch(spark):
        job(spark.read.parquet(source), **options).write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyard.llm", description="Prepare a text corpus."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument(
            "--source", required=True, help="the Parquet table to read"
        )
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            option_type, help_text = _OPTIONS[name]
            required = parameter.default is parameter.empty
            command.add_argument(
                f"--{name.replace('_', '-')}",
                type=option_type,
                required=required,
                default=parameter.default,
                help=help_text if required else f"{help_text} (default: %(default)s)",
            )
    return parser

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents`
and `labels` tables. Its output is written as Parquet to the shared checkpoint directory and read
back as the next stage's input, so executor loss never recomputes an earlier stage. Every stage
except the last preserves the input columns.

Null text is treated as empty, so all null and blank texts are deduplicated to one document, which
is packed as a single EOS token. Duplicate rows are dropped, and empty input produces no chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tallyard.llm.exact_dedup import (
    drop_exact_copies,
    longest_first,
    without_white_space,
)
from tallyard.llm.near_dedup import drop_near_copies
from tallyard.llm.queries import packing_manifest, read_table, toxicity_model
from tallyard.llm.secret_scan import redact_secrets
from tallyard.llm.toxicity import drop_toxic
from tallyard.sources.scratch import Scratch, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest (smallest id on ties)."""
    return drop_exact_copies(docs, without_white_space, longest_first)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity of 5-word shingles)."""
    return drop_near_copies(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute n_chars if the column exists."""
    redacted = redact_secrets(docs)
    n_chars_type = dict(docs.dtypes).get("n_chars")
    if n_chars_type is None:
        return redacted
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast(n_chars_type), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return packing_manifest(docs, keep_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, then delete the intermediate tables."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (final_name, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for name, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir), name)
        return materialize(final_stage(spark, docs, sf_dir), final_name)

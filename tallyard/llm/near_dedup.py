"""Near-duplicate detection based on the Jaccard similarity of word shingle sets.

Identical shingle sets are deduplicated first. A Chosen Path forest over the MinHash sketches of
the distinct sets generates candidate clusters, and links are then verified against the full sets.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from tallyard.llm.batches import apply_text_kernel
from tallyard.llm.chosen_path import N_HASHES, Forest
from tallyard.llm.confirmed_links import find_verified_components
from tallyard.llm.documents import join_findings, select_keyed_texts, exclude_documents
from tallyard.llm.shingles import ShingleSets
from tallyard.operators.components import connected_components
from tallyard.operators.joins import join_lookup, join_salted
from tallyard.sources.scratch import Scratch, materialize

SHINGLE_WORDS = 5
DEFAULT_FOREST = Forest(threshold=0.8)


def mark_near_duplicates(
    docs: DataFrame, n_words: int = SHINGLE_WORDS, forest: Forest = DEFAULT_FOREST
) -> DataFrame:
    """Add n_shingles, component_id and kept (true for the first document of each component).

    Documents are linked when their similarity meets the forest's threshold. component_id is the
    smallest id in the connected component, with nulls ordered last. Null texts and texts without
    words are never linked. Each input row is returned exactly once, and rows with the same id and
    text get the same values.
    """
    has_no_words = isnull("kept")
    return join_findings(docs, _find_components(docs, n_words, forest)).withColumns(
        {
            "n_shingles": coalesce("n_shingles", lit(0)),
            "component_id": when(has_no_words, col("doc_id")).otherwise(
                col("component_id")
            ),
            "kept": has_no_words | col("kept"),
        }
    )


def drop_near_copies(
    docs: DataFrame, n_words: int = SHINGLE_WORDS, forest: Forest = DEFAULT_FOREST
) -> DataFrame:
    """Keep exactly one row per `mark_near_duplicates` component, preserving the input schema."""
    return exclude_documents(
        docs, _find_components(docs, n_words, forest).filter(~col("kept"))
    )


def _find_components(docs: DataFrame, n_words: int, forest: Forest) -> DataFrame:
    """Compute n_shingles, component_id and kept for documents with at least one word."""
    texts = select_keyed_texts(docs)
    threshold = Fraction(forest.threshold).limit_denominator()
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.keep(_compute_sketches(texts, n_words)).filter(
            col("n_shingles") > 0
        )
        # Set ids only need to be unique; materializing them keeps them stable.
        sets = scratch.keep(
            sketches.groupBy("digest", "n_shingles", "sketch")
            .agg(F.min("doc").alias("doc"), count("*").alias("n_docs"))
            .withColumn("set_id", monotonically_increasing_id())
        )
        clusters = connected_components(forest.candidate_links(sets, scratch), scratch)
        candidates = clusters.toDF("set_id", "cluster").join(
            sets.select("set_id", "doc", "n_shingles"), "set_id"
        )
        labels = find_verified_components(
            candidates, texts, n_words, threshold, scratch
        )

        labelled = labels.join(sets.select("set_id", "doc"), "set_id")
        canonical_docs = labelled.groupBy("label").agg(F.min("doc").alias("keeper"))
        canonical_by_set = join_lookup(labels, canonical_docs, ["label"])
        by_digest = sets.join(canonical_by_set, "set_id", "left").select(
            "digest", "n_docs", coalesce("keeper", "doc").alias("keeper")
        )
        members = join_salted(
            sketches, scratch.keep(by_digest), ["digest"], "n_docs", "doc"
        )
        assignments = members.select(
            "doc",
            "n_shingles",
            col("keeper.id").alias("component_id"),
            (col("doc") == col("keeper")).alias("kept"),
        )
        return materialize(assignments.distinct(), "near-copies")


def _compute_sketches(texts: DataFrame, n_words: int) -> DataFrame:
    """Compute the size, 128-bit digest and MinHash sketch of each document's shingle set."""

    def sketch_batch(batch: pa.Array) -> pa.Array:
        sets = ShingleSets.of(batch, n_words)
        digests = [
            xxhash.xxh3_128_digest(sets.members[a:b]) for a, b in pairwise(sets.bounds)
        ]
        sketches = [signature.tobytes() for signature in sets.minhashes(N_HASHES)]
        return pa.StructArray.from_arrays(
            [sets.sizes(), digests, sketches], ["n_shingles", "digest", "sketch"]
        )

    schema = "n_shingles bigint, digest binary, sketch binary"
    summary = apply_text_kernel(sketch_batch, schema, slice_bytes=1 << 20)
    return texts.select("doc", summary.alias("set")).select("doc", "set.*")

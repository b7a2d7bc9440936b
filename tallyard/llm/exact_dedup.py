"""Exact document deduplication using only DataFrame functions.

Documents are grouped by a 128-bit content hash. Those that share a hash are then compared byte
for byte, so a hash collision can never remove a document.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    md5,
    replace,
    struct,
    unhex,
    when,
)

from tallyard.llm.documents import join_findings, select_keyed_texts, exclude_documents
from tallyard.operators.joins import join_salted
from tallyard.operators.prefilter import prefilter_by_keys
from tallyard.sources.scratch import Scratch, materialize

TextTransform = Callable[[Column], Column]


def verbatim(text: Column) -> Column:
    """Return the text unchanged, so only identical texts count as duplicates."""
    return text


def without_white_space(text: Column) -> Column:
    """Remove ASCII whitespace, so it is ignored when comparing texts."""
    return reduce(lambda acc, char: replace(acc, lit(char)), " \t\n\v\f\r", text)


def longest_first(text: Column) -> Column:
    """Return a sort key that prefers the duplicate with the most code points."""
    return -length(text)


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest. Collisions are harmless, since the bytes are also compared."""
    return unhex(md5(content))


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: TextTransform = verbatim,
    sort_key: TextTransform | None = None,
    content_hash: TextTransform = md5_bytes,
) -> DataFrame:
    """Add keep_id, group_size and kept, which identify the document to keep per duplicate group.

    Null and empty texts are equal. Every input row is returned once and counts towards
    group_size; rows with the same id and text get the same values.

    Args:
        normalise: Turns a text into the content that is compared.
        sort_key: Ranks the original texts of a group, lowest first. On ties, or if omitted, the
            smallest id is kept, with null ids last.
    """
    return join_findings(
        docs, _find_duplicates(docs, normalise, sort_key, content_hash)
    ).withColumns(
        {
            "keep_id": when(isnull("kept"), col("doc_id")).otherwise(col("keep_id")),
            "group_size": coalesce("group_size", lit(1)),
            "kept": coalesce("kept", lit(True)),
        }
    )


def drop_exact_copies(
    docs: DataFrame,
    normalise: TextTransform = verbatim,
    sort_key: TextTransform | None = None,
) -> DataFrame:
    """Keep exactly one row per `mark_exact_duplicates` group, preserving the input columns."""
    duplicates = _find_duplicates(docs, normalise, sort_key, md5_bytes)
    return exclude_documents(docs, duplicates.filter(~col("kept")))


def _find_duplicates(
    docs: DataFrame,
    normalise: TextTransform,
    sort_key: TextTransform | None,
    content_hash: TextTransform,
) -> DataFrame:
    """Return keep_id, group_size and kept for documents that share their hash with another row."""
    text = col("text")
    rank = struct((sort_key(text) if sort_key else lit(0)).alias("preference"), "doc")
    # A nullable join key pushes a null check down to the scan, which would hash every text twice.
    non_null_hash = coalesce(content_hash(col("content")), lit(b""))
    hashed = (
        select_keyed_texts(docs)
        .select(
            "doc", rank.alias("rank"), normalise(text).cast("binary").alias("content")
        )
        .withColumn("hash", non_null_hash)
    )
    with Scratch(docs.sparkSession) as scratch:
        duplicate_hashes = scratch.keep(
            hashed.groupBy("hash").count().filter(col("count") > 1)
        )
        prefiltered = prefilter_by_keys(hashed, duplicate_hashes, "hash")
        candidates = scratch.keep(
            join_salted(
                prefiltered, duplicate_hashes, ["hash"], "count", spread_by="doc"
            )
        )
        groups = candidates.groupBy("hash", "content").agg(
            F.min("rank")["doc"].alias("keeper"), count("*").alias("group_size")
        )
        members = join_salted(
            candidates,
            scratch.keep(groups),
            ["hash", "content"],
            "group_size",
            spread_by="doc",
        )
        marked = members.select(
            "doc",
            col("keeper.id").alias("keep_id"),
            "group_size",
            (col("doc") == col("keeper")).alias("kept"),
        )
        return materialize(marked.distinct(), "exact-copies")

"""Helpers for building document keys and joining per-document results back to the input rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)

from tallyard.operators.prefilter import split_by_keys


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build a document key that handles null or duplicate ids. It sorts by id, nulls last.

    The key is cast to the exact type it has when read from Parquet. Otherwise a join would add an
    implicit cast, and the next operation keyed by document would shuffle the texts again.
    """
    key = struct(isnull("doc_id"), "doc_id", xxhash64(text_or_empty()))
    [(_, id_type)] = docs.select("doc_id").dtypes
    return key.cast(f"struct<unnamed boolean, id {id_type}, text_hash bigint>").alias(
        "doc"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's `document_key` (as doc) and text."""
    return docs.select(document_key(docs), text_or_empty().alias("text"))


def join_findings(
    docs: DataFrame, findings: DataFrame, rare: bool = False
) -> DataFrame:
    """Left join `findings`, which must have at most one row per doc, onto the documents.

    Args:
        rare: Set if few documents have findings. The rest then bypass the join, which costs a
            second scan but avoids shuffling their texts.
    """
    added_cols = [name for name in findings.columns if name != "doc"]
    keyed, name_pairs = _with_safe_column_names(docs)
    input_cols = [
        col(alias).alias(name)
        for alias, name in name_pairs
        if name.lower() not in added_cols
    ]
    candidates, unmatched = (
        split_by_keys(keyed, findings, "doc") if rare else (keyed, keyed.limit(0))
    )
    joined = candidates.join(findings, "doc", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return joined.select(*input_cols, *added_cols)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose key is in `rejected` and deduplicate the rest by key.

    Among duplicate rows, keep the one whose non-text columns sort first as JSON.
    """
    keyed, name_pairs = _with_safe_column_names(docs)
    tiebreaker = to_json(
        struct(*(alias for alias, name in name_pairs if name != "text"))
    )
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy(tiebreaker))
    return (
        keyed.withColumn("repeat", row_number)
        .filter(col("repeat") == 1)
        .join(rejected.select("doc", lit(True).alias("rejected")), "doc", "left")
        .filter(isnull("rejected"))
        .select(*(col(alias).alias(name) for alias, name in name_pairs))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Embed a small table in the query plan as a literal, so reading it needs no Python worker."""
    row_array = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(row_array))


def _with_safe_column_names(docs: DataFrame) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Return the keyed rows with collision-free column aliases, and (alias, original) name pairs."""
    aliases = [f"_{index}" for index in range(len(docs.columns))]
    keyed = docs.select("*", document_key(docs)).toDF(*aliases, "doc")
    return keyed, list(zip(aliases, docs.columns))

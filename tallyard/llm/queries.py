"""Queries that run each operator on a full table, called as `query(spark, data_dir)`."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyard.llm import exact_dedup, toxicity
from tallyard.llm.chat_format import digest_chats, format_chats, parse_chats
from tallyard.llm.chosen_path import Forest
from tallyard.llm.documents import text_or_empty
from tallyard.llm.license_scan import scan_licenses, extract_words
from tallyard.llm.license_templates import BASE_PHRASES
from tallyard.llm.near_dedup import mark_near_duplicates
from tallyard.llm.neighbours import nearest_neighbours
from tallyard.llm.packing import pack_documents
from tallyard.llm.secret_scan import BASE_RULES, FORMAT_RULES, scan_secrets
from tallyard.llm.sentence_pieces import encode_pieces
from tallyard.llm.token_counts import count_tokens
from tallyard.llm.tokenizer import TokenizerFile
from tallyard.llm.toxicity_training import fit_toxicity
from tallyard.sources.scratch import new_shared_path

# File names relative to TOKENIZER_DIR.
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

END_OF_DOCUMENT = 1
TOKEN_LIMIT = 1024
QUERY_EVERY = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest for base rules.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        entries = transform(
            spans, lambda span: concat_ws(":", *(span[f] for f in fields))
        )
        return array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return scan_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_pieces(docs, TokenizerFile.read(PIECE_MODEL), verify=True)
    n_pieces = size("ids").cast("bigint").alias("n_pieces")
    return encoded.select("doc_id", n_pieces, "ids", "round_trips")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `packing_manifest` of all documents."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Return each document piece's position in a training sequence and its token id checksum."""
    tokenizer = TokenizerFile.read(WORD_TOKENIZER)
    packed = pack_documents(docs, tokenizer, END_OF_DOCUMENT, keep_ids=keep_ids)
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return packed.select(*columns, *(["ids"] if keep_ids else []))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, highest similarity and base phrase positions."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    docs = read_table(spark, data_dir, "documents")
    with_counts = docs.withColumn(
        "n_words", size(extract_words(text_or_empty())).cast("bigint")
    )
    base_matches = F.filter(
        "licenses", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_licenses(with_counts).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.similarity"), lit(0.0)).alias("score"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest in each group as kept."""
    content = exact_dedup.without_white_space(text_or_empty())
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", sha2(content, 256)
    )
    marked = exact_dedup.mark_exact_duplicates(
        docs, exact_dedup.without_white_space, exact_dedup.longest_first
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, then hash their turns and the text the mask selects."""
    tokenizer = TokenizerFile.read(BYTE_TOKENIZER)
    return digest_chats(parse_chats(format_chats(turns, tokenizer), tokenizer))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_EVERY == 0), k=20
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids whose labels are held out for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, excluding the holdout set."""
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans as start:end."""
    docs = read_table(spark, data_dir, "documents")
    spans = transform(
        "toxic_spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return toxicity.score_toxicity(docs, toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join(spans, ",").alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at 85% similarity on 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    marked = mark_near_duplicates(docs, n_words=3, forest=Forest(threshold=0.85))
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, starting with an empty cache if `cache_dir` is unset."""
    docs = read_table(spark, data_dir, "documents")
    with_sizes = docs.withColumn(
        "n_bytes", octet_length(text_or_empty()).cast("bigint")
    )
    cache_dir = cache_dir or new_shared_path(spark, "token-cache")
    return count_tokens(
        with_sizes, TokenizerFile.read(BYTE_TOKENIZER), cache_dir
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )

"""Tokenize conversations and build loss masks from character offsets.

Each conversation is rendered in full and encoded once. Binary search then finds the tokens whose
character offsets overlap the text of each turn included in the loss. The template's markers are
registered as special tokens, so no token crosses the boundary of a turn's text.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterable, Iterator
from dataclasses import replace
from functools import lru_cache
from itertools import compress, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    every,
    floor,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.llm.batches import map_batches
from tallyard.llm.chat_template import ChatTemplate
from tallyard.llm.documents import text_or_empty
from tallyard.llm.tokenizer import TOKEN_IDS_TYPE, TokenizerFile

TURNS_PER_ROW = 4096
_ROWS_PER_BATCH = 256


def format_chats(
    turns: DataFrame,
    tokenizer: TokenizerFile,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    learn_turn_end: bool = False,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Render and tokenize conversations from (conv_id, turn, role, text) rows.

    Turns are sorted by number with nulls last, then by role and text; duplicate rows are kept as
    repeated turns. A null role or text is treated as empty, and turns with a null conv_id form one
    conversation. Other columns are dropped. Markers missing from the vocabulary are appended to it.

    Args:
        learn_turn_end: Also include the end-of-turn marker in the loss for `loss_roles` turns.
        turns_per_row: A conversation whose turn numbers are all below this limit is one row
            (part 0). An oversized conversation is split into parts that, concatenated in order,
            equal the unsplit row. is_whole is false for all of its parts.

    Returns:
        A DataFrame with columns conv_id, part, is_whole, text, input_ids and loss_mask.
    """
    roles = frozenset(loss_roles)
    suffix_length = len(template.turn_end) * learn_turn_end

    def encode(conversation: list[dict]) -> tuple[str, list[int], np.ndarray]:
        encoder, escaping_template = _load_tokenizer_with_markers(tokenizer, template)
        text, spans = escaping_template.render(
            (turn["role"], turn["text"]) for turn in conversation
        )
        encoding = encoder.encode(text, add_special_tokens=False)
        role_spans = compress(spans, (turn["role"] in roles for turn in conversation))
        loss_spans = [(start, end + suffix_length) for start, end in role_spans]
        return text, encoding.ids, loss_mask(encoding.offsets, loss_spans)

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batch(batch):
            texts, ids, masks = zip(*map(encode, chunk["turns"].to_pylist()))
            yield (
                chunk.drop_columns("turns")
                .append_column("text", pa.array(texts, pa.string()))
                .append_column("input_ids", pa.array(ids, TOKEN_IDS_TYPE))
                .append_column("loss_mask", pa.array(masks, pa.list_(pa.bool_())))
            )

    conversations = _group_turns(turns, turns_per_row)
    value_schema = "text string, input_ids array<int>, loss_mask array<boolean>"
    return map_batches(
        conversations, kernel, f"{_key_schema(conversations)}, {value_schema}"
    )


def parse_chats(
    formatted: DataFrame,
    tokenizer: TokenizerFile,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Parse the output of `format_chats` back into turns.

    Returns conv_id, part, is_whole, formatted_chars, turns and loss_text. Turns are parsed from
    the rendered text. loss_text is decoded from the token ids selected by the loss mask, so it
    shows the actual training targets.
    """
    turns_type = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        decoder, escaping_template = _load_tokenizer_with_markers(tokenizer, template)
        for chunk in _split_batch(batch):
            turns = [
                escaping_template.parse(text) for text in chunk["text"].to_pylist()
            ]
            loss_texts = (
                decoder.decode(
                    ids.values.filter(mask.values).to_numpy().tolist(), False
                )
                for ids, mask in zip(chunk["input_ids"], chunk["loss_mask"])
            )
            yield (
                chunk.select(["conv_id", "part", "is_whole", "formatted_chars"])
                .append_column("turns", pa.array(turns, turns_type))
                .append_column(
                    "loss_text",
                    pa.array(map(escaping_template.unescape, loss_texts), pa.string()),
                )
            )

    with_lengths = formatted.withColumn(
        "formatted_chars", length("text").cast("bigint")
    )
    value_schema = "formatted_chars bigint, turns array<struct<role string, text string>>, loss_text string"
    return map_batches(
        with_lengths, kernel, f"{_key_schema(formatted)}, {value_schema}"
    )


def digest_chats(parsed_chats: DataFrame) -> DataFrame:
    """Compute per-conversation checksums of `parse_chats` output for comparing exports.

    turns_sha256 hashes each turn's role and text, each followed by a newline; loss_sha256 hashes
    loss_text. Unsplit conversations are hashed before the shuffle. Only oversized conversations
    shuffle their text, and their parts are hashed incrementally in order, never concatenated.
    """

    def hash_if_whole(text: Column) -> Column:
        content = text.cast("binary")
        return when(col("is_whole"), unhex(sha2(content, 256))).otherwise(content)

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _split_batch(batch))
        parts = (part for chunk in chunks for part in chunk.to_pylist())
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    schema = StructType.fromDDL(
        f"conv_id {dict(parsed_chats.dtypes)['conv_id']}, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    arrow_schema = to_arrow_schema(schema)
    digest_inputs = parsed_chats.select(
        "conv_id",
        "part",
        "is_whole",
        "formatted_chars",
        size("turns").alias("n_turns"),
        length("loss_text").alias("loss_chars"),
        hash_if_whole(array_join(transform("turns", serialize_turn), "")).alias(
            "turns"
        ),
        hash_if_whole(col("loss_text")).alias("loss"),
    )
    sorted_parts = digest_inputs.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(kernel, schema)


def _group_turns(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Return one row per conversation part, with conv_id, part, is_whole and its sorted turns."""
    entry = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    part = floor(greatest("turn", lit(0)) / turns_per_row)
    entries = turns.select("conv_id", part.alias("part"), entry.alias("entry"))
    # A sentinel row with a null entry flags part 0 as incomplete. A join would shuffle the text.
    oversized_ids = (
        turns.where(col("turn") >= turns_per_row).select("conv_id").distinct()
    )
    is_whole = (col("part") == 0) & every(isnotnull("entry"))
    return (
        entries.unionByName(
            oversized_ids.withColumn("part", lit(0)), allowMissingColumns=True
        )
        .groupBy("conv_id", "part")
        .agg(
            is_whole.alias("is_whole"), sort_array(collect_list("entry")).alias("turns")
        )
        .where(size("turns") > 0)
    )


def _digest_conversation(conv_id: object, parts: Iterable[dict]) -> dict[str, object]:
    hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    digests = {}
    for part in parts:
        for name in totals:
            totals[name] += part[name]
        for name, hasher in hashers.items():
            hasher.update(part[name])
            digests[f"{name}_sha256"] = (
                part[name] if part["is_whole"] else hasher.digest()
            ).hex()
    return {"conv_id": conv_id, **totals, **digests}


def loss_mask(
    token_offsets: list[tuple[int, int]], spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return a mask of tokens overlapping any span. Both inputs are sorted (start, end) offsets."""
    mask = np.zeros(len(token_offsets), dtype=bool)
    for start, end in spans:
        if start < end:
            first = bisect_right(token_offsets, start, key=itemgetter(1))
            mask[
                first : bisect_left(token_offsets, end, lo=first, key=itemgetter(0))
            ] = True
    return mask


@lru_cache(maxsize=1)
def _load_tokenizer_with_markers(
    file: TokenizerFile, template: ChatTemplate
) -> tuple[tokenizers.Tokenizer, ChatTemplate]:
    """Return the tokenizer with markers added, and a template that escapes its special tokens."""
    tokenizer = file.load()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    special_tokens = [token.content for token in added_tokens if token.special]
    tokenizer.add_special_tokens(list(template.markers))
    return tokenizer, replace(template, reserved=(*template.reserved, *special_tokens))


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ROWS_PER_BATCH)
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _key_schema(df: DataFrame) -> str:
    return f"conv_id {dict(df.dtypes)['conv_id']}, part bigint, is_whole boolean"

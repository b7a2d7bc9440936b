"""Shuffle-free SentencePiece encoding and decoding.

Each task normalises a batch of texts, splits them at word-start markers, and sorts the distinct
words for the shared-prefix search in `PieceModel`. The sentencepiece library is used only for the
vocabulary and normalisation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from tallyard.llm.batches import (
    apply_text_kernel,
    add_library_to_worker_path,
    slice_by_size,
)
from tallyard.llm.documents import unique_column_name
from tallyard.llm.piece_model import WORD_START_MARKER, PieceModel
from tallyard.llm.tokenizer import TOKEN_IDS_TYPE, TokenizerFile
from tallyard.llm.words import TextBytes, encode_segments

# Larger batches put more words in each trie, which increases prefix sharing.
_TRIE_BYTES = 10 << 20


def encode_pieces(
    docs: DataFrame, model: TokenizerFile, verify: bool = False
) -> DataFrame:
    """Add an `ids` column with the SentencePiece ids of each text, excluding BOS and EOS.

    Null or empty text yields an empty array. Every input row is returned exactly once, regardless
    of its id.

    Args:
        verify: Also decode the ids and add `round_trips`, true if the result equals the input. It
            is false if normalisation changes the text or the text contains the word-start marker.
    """
    if not verify:
        ids = apply_text_kernel(
            lambda texts: _get_codec(model).encode(texts), "array<int>", _TRIE_BYTES
        )
        return docs.withColumn("ids", ids)

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = _get_codec(model).encode(texts)
        round_trips = pc.equal(_get_codec(model).decode(ids), texts)
        return pa.StructArray.from_arrays([ids, round_trips], ["ids", "round_trips"])

    temp_col = unique_column_name(docs, "encoded")
    encoded = apply_text_kernel(
        encode_and_verify, "ids array<int>, round_trips boolean", _TRIE_BYTES
    )
    fields = {field: col(temp_col)[field] for field in ("ids", "round_trips")}
    return docs.withColumn(temp_col, encoded).withColumns(fields).drop(temp_col)


def decode_pieces(df: DataFrame, model: TokenizerFile) -> DataFrame:
    """Add a `text` column decoded from the `ids` column.

    A null array decodes to an empty string, and control ids are skipped. Null or out-of-vocabulary
    ids decode to the unknown piece, and invalid UTF-8 bytes to the replacement character.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slice_by_size(pc.list_value_length(ids)):
                yield _get_codec(model).decode(ids[row_slice])

    add_library_to_worker_path()
    decode_udf = arrow_udf(decode, "string")
    return df.withColumn("text", decode_udf(coalesce("ids", array())))


class PieceCodec:
    """Batch SentencePiece encoder and decoder for Arrow arrays."""

    def __init__(self, file: TokenizerFile) -> None:
        self._model = PieceModel(file.content)
        self._surfaces = pa.array(self._model.surfaces(), pa.binary())
        # Decoding strips the dummy prefix, or all leading spaces if the model trims whitespace.
        unpadded, padded = map(self._model.processor.normalize, ("a", " a"))
        max_spaces = (
            "" if unpadded == padded else int(unpadded.startswith(WORD_START_MARKER))
        )
        unk_pattern = re.escape(
            self._model.processor.decode([self._model.processor.unk_id()])
        )
        self._added_spaces = re.compile(f"(?:(?!{unk_pattern}) ){{,{max_spaces}}}")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = (self._model.processor.normalize(text.as_py()) for text in texts)
        text_bytes = TextBytes.of(pa.array(normalised, pa.large_string()))
        return encode_segments(
            text_bytes, _word_starts(text_bytes.data), self._encode_words
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
        surfaces = self._surfaces.take(
            np.where(in_vocab, flat_ids, self._model.processor.unk_id())
        )
        offsets = ids.offsets.to_numpy()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets - offsets[0], surfaces), b""
        )
        texts = (text.as_py().decode(errors="replace") for text in joined)
        trimmed = (text[self._added_spaces.match(text).end() :] for text in texts)
        return pa.array(trimmed, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words)
        flat_ids, offsets = [], [0]
        for ids in self._model.encode_sorted(words.take(order).to_pylist()):
            flat_ids += ids
            offsets.append(len(flat_ids))
        encoded = pa.ListArray.from_arrays(
            offsets, pa.array(flat_ids, TOKEN_IDS_TYPE.value_type)
        )
        return encoded.take(np.argsort(order))


@lru_cache(maxsize=1)
def _get_codec(file: TokenizerFile) -> PieceCodec:
    """Return the codec, cached per worker process for reuse across tasks."""
    return PieceCodec(file)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the first byte of each run of word-start markers."""
    first, second, third = WORD_START_MARKER.encode()
    is_start = np.zeros(len(data), dtype=bool)
    is_start[:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    is_start[3:] &= ~is_start[:-3]
    return is_start

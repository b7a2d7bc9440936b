"""Tokenizer file loading and fast encoding that exactly matches the underlying libraries."""

from __future__ import annotations

import hashlib
import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tallyard.llm.batches import slice_by_size
from tallyard.llm.words import TextBytes, byte_class, encode_segments

TOKEN_IDS_TYPE = pa.list_(pa.int32())
REMEMBERED_WORDS = 1_000_000

# The tokenizers library needs on the order of 100 bytes of memory per input byte and per text.
_BYTES_PER_CALL = 256 << 10

_SPACE = byte_class(b" \t\n\r")
_PUNCTUATION = byte_class(b".,;:!?")
_LETTER = byte_class(string.ascii_letters.encode())
_VISIBLE = byte_class(bytes(range(0x21, 0x7F)))
_VISIBLE_TWO_BYTE_LEAD = byte_class(bytes(range(0xC3, 0xE0)))

# Tokenizer pipeline steps known not to depend on context across a `_word_starts` boundary.
_WORDWISE_NORMALIZERS = (
    None,
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORDWISE_SPLITTERS = (
    {**_BYTE_LEVEL, "use_regex": True},
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
    },
)


@dataclass(frozen=True)
class TokenizerFile:
    """A Hugging Face tokenizers `.json` file or a SentencePiece `.model` file.

    The content is serialised with the tasks, so the file only needs to exist on the driver.
    """

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str, base_dir: str | None = None) -> TokenizerFile:
        """Read a file, resolving a relative path against `base_dir` (default: $TOKENIZER_DIR)."""
        file = Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"a tokenizer is a .json or .model file, not {file.name}")
        return cls(file.name, file.read_bytes())

    @property
    def is_sentencepiece(self) -> bool:
        return self.name.endswith(".model")

    @property
    def version(self) -> str:
        """A digest of the file content and library version, which determine the token ids."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        library_version = f"{library.__name__} {library.__version__}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()

    def load(self) -> tokenizers.Tokenizer:
        """Load a `.json` file as a new single-threaded tokenizer without truncation or padding."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, excluding BOS and EOS tokens."""
        return _get_encoder(self)(texts)


@lru_cache(maxsize=1)
def _get_encoder(file: TokenizerFile) -> Callable[[pa.Array], pa.ListArray]:
    """Return the encoder. Each worker process reuses it, and its word cache, across tasks."""
    if file.is_sentencepiece:
        processor = sentencepiece.SentencePieceProcessor(model_proto=file.content)
        return lambda texts: pa.array(
            map(processor.encode, texts.to_pylist()), TOKEN_IDS_TYPE
        )
    encode = partial(_encode_whole, file.load())
    return (
        _CachedWordEncoder(encode).encode
        if _supports_wordwise_encoding(json.loads(file.content))
        else encode
    )


def _encode_whole(tokenizer: tokenizers.Tokenizer, texts: pa.Array) -> pa.ListArray:
    encoded = [pa.array([], TOKEN_IDS_TYPE)]
    for row_slice in slice_by_size(pc.add(pc.binary_length(texts), 8), _BYTES_PER_CALL):
        batch = tokenizer.encode_batch_fast(
            texts[row_slice].to_pylist(), add_special_tokens=False
        )
        encoded.append(pa.array([encoding.ids for encoding in batch], TOKEN_IDS_TYPE))
    return pa.concat_arrays(encoded)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of whitespace after a visible character and punctuation after a letter."""
    ends_visible_char = _VISIBLE[data]
    ends_visible_char[1:] |= _VISIBLE_TWO_BYTE_LEAD[data[:-1]]
    is_start = np.zeros(len(data), dtype=bool)
    is_start[1:] = (_SPACE[data[1:]] & ends_visible_char[:-1]) | (
        _PUNCTUATION[data[1:]] & _LETTER[data[:-1]]
    )
    return is_start


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether splitting a text at `_word_starts` is guaranteed to preserve its token ids."""
    normalizer = config["normalizer"]
    steps = (normalizer or {}).get("normalizers", [normalizer])
    return (
        all(step in _WORDWISE_NORMALIZERS for step in steps)
        and config["pre_tokenizer"] in _WORDWISE_SPLITTERS
        and not config["model"].get("dropout")
        and not any(
            any(
                token[option]
                for option in ("lstrip", "rstrip", "single_word", "normalized")
            )
            or set(token["content"]) & set(" \t\n\r.,;:!?")
            for token in config["added_tokens"]
        )
    )


class _CachedWordEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        text_bytes = TextBytes.of(texts)
        return encode_segments(text_bytes, _word_starts(text_bytes.data), self._recall)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            n_retained = REMEMBERED_WORDS // 2
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._ids = pa.concat_arrays([self._ids, self._encode_words(cache_misses)])
        self._words = pa.concat_arrays([self._words, cache_misses])
        return self._ids.take(cache_indices)

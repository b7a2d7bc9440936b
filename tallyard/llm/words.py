"""Vectorised word splitting for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class TextBytes(NamedTuple):
    """Texts in a contiguous UTF-8 buffer, where text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBytes:
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def between(self, byte_offsets: np.ndarray) -> pa.Array:
        """Return a zero-copy array of the strings between consecutive byte offsets."""
        offsets_buffer = pa.py_buffer(byte_offsets)
        data_buffer = pa.py_buffer(self.data)
        return pa.LargeStringArray.from_buffers(
            len(byte_offsets) - 1, offsets_buffer, data_buffer
        )


class Words(NamedTuple):
    """Dictionary-encoded words in text order, where text i has words `bounds[i]:bounds[i + 1]`.

    Word w is `vocabulary[entries[w]]` and spans the byte range `starts[w]:ends[w]`.
    """

    vocabulary: pa.Array
    entries: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def byte_class(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in `members`."""
    return np.isin(np.arange(256), list(members))


def split_words(texts: TextBytes, in_word: np.ndarray) -> Words:
    """Split each text into words, defined as maximal runs of bytes where `in_word` is true."""
    continues_word = np.zeros(len(in_word) + 1, dtype=bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words_and_gaps = texts.between(
        np.append(np.column_stack([starts, ends]), len(in_word))
    )
    dict_encoded = words_and_gaps.take(
        np.arange(0, len(words_and_gaps), 2)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, texts.bounds)
    return Words(
        dict_encoded.dictionary, dict_encoded.indices.to_numpy(), starts, ends, bounds
    )


def encode_segments(
    texts: TextBytes,
    is_segment_start: np.ndarray,
    encode: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Return the token ids of each text, assuming its segments can be encoded independently.

    Segments are deduplicated before being passed to `encode`.
    """
    is_boundary = np.append(is_segment_start, True)
    is_boundary[texts.bounds] = True
    segment_offsets = np.flatnonzero(is_boundary)
    dict_encoded = texts.between(segment_offsets).dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    text_offsets = ids.offsets.take(np.searchsorted(segment_offsets, texts.bounds))
    return pa.ListArray.from_arrays(text_offsets, ids.values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mixer for 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing the hashes of its (position, byte) pairs."""
    data, bounds = TextBytes.of(strings)
    positions = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    return segment_sum(splitmix64(positions << 8 | data), bounds)


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each segment delimited by `bounds`. Empty segments sum to 0."""
    non_empty = np.diff(bounds) > 0
    sums = np.zeros(len(non_empty), dtype=values.dtype)
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums

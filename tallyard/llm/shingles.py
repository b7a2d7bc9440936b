"""Word shingle sets and MinHash signatures for texts."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.words import (
    TextBytes,
    byte_class,
    hash_strings,
    splitmix64,
    split_words,
)

_WORD_BYTES = ~byte_class(b" \t\n\v\f\r")
_COLUMNS_PER_BATCH = 4096


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes, where set i is `members[bounds[i]:bounds[i + 1]]`."""

    members: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build a shingle set per text, lowercasing A-Z and splitting on ASCII whitespace.

        A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
        """
        text_bytes = TextBytes.of(pc.ascii_lower(texts))
        words = split_words(text_bytes, _WORD_BYTES[text_bytes.data])
        hashes = hash_strings(words.vocabulary)[words.entries]
        lengths = np.diff(words.bounds)
        words_left = np.repeat(words.bounds[1:], lengths) - np.arange(len(hashes))
        shingles = np.zeros_like(hashes)
        for offset in range(shingle_size):
            shingles = splitmix64(
                shingles + np.roll(hashes, -offset) * (words_left > offset)
            )

        is_shingle_start = words_left >= shingle_size
        is_shingle_start[words.bounds[:-1][lengths > 0]] = True
        shingles, bounds = _filter_ragged(is_shingle_start, shingles, words.bounds)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = shingles != np.roll(shingles, 1)
        is_first_occurrence[bounds[:-1][lengths > 0]] = True
        return cls(*_filter_ragged(is_first_occurrence, shingles, bounds))

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def between(self, start: int, end: int) -> ShingleSets:
        bounds = self.bounds[start : end + 1]
        return ShingleSets(self.members[bounds[0] : bounds[-1]], bounds - bounds[0])

    def minhashes(self, n_hashes: int) -> np.ndarray:
        """Return one MinHash signature per set: the low 16 bits of each permutation's minimum."""
        non_empty = self.sizes() > 0
        members = self.members.astype(np.uint32)
        starts = self.bounds[:-1][non_empty]
        signatures = np.zeros((n_hashes, len(non_empty)), dtype=np.uint32)
        for row, multiplier in zip(
            signatures, splitmix64(np.arange(n_hashes)).astype(np.uint32) | 1
        ):
            members *= multiplier
            row[non_empty] = np.minimum.reduceat(members, starts)
        return signatures.T.astype("<u2", order="C")

    def intersections(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes."""
        sizes = self.sizes()
        order = np.argsort(self.members)
        members = self.members[order]
        set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
        is_duplicate = np.zeros(len(members), dtype=bool)
        is_duplicate[1:] = members[1:] == members[:-1]
        is_shared = is_duplicate | np.roll(is_duplicate, -1)
        columns = np.cumsum(~is_duplicate[is_shared]) - 1
        set_indices = set_indices[is_shared]

        counts = np.zeros((len(sizes), len(sizes)), dtype=np.int64)
        n_columns = columns.max(initial=-1) + 1
        for start in range(0, n_columns, _COLUMNS_PER_BATCH):
            width = min(_COLUMNS_PER_BATCH, n_columns - start)
            batch_slice = slice(*np.searchsorted(columns, [start, start + width]))
            incidence = np.zeros((len(sizes), width), dtype=np.float32)
            incidence[set_indices[batch_slice], columns[batch_slice] - start] = 1
            counts += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(counts, sizes)
        return counts


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component.

    The adjacency matrix must be symmetric with a true diagonal.
    """
    labels = adjacency.argmax(axis=1)
    while True:
        min_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _filter_ragged(
    mask: np.ndarray, values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    return values[mask], np.append(0, np.cumsum(mask))[bounds]

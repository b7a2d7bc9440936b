"""SentencePiece vocabulary and shared-prefix Viterbi search over its pieces.

Iterating over sorted words is a depth-first traversal of their trie. The forward state at a node
depends only on its prefix, so each word reuses the states of the prefix it shares with the
previous word and computes only the remaining ones.

For a unigram model, the best path has the highest sum of piece scores. In a BPE model, scores
only define the merge order, so a path scores 0 if merging would preserve every pair of adjacent
pieces, and negative infinity otherwise. Exactly one path scores 0, and it matches the result of
running BPE on the whole word (see Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import sentencepiece

WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers and enum values from the model protobuf, and SentencePiece's unknown-token penalty.
_PIECES, _TRAINER, _TYPE = 1, 2, 3
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10.0

_PAIR_CACHE_SIZE = 1 << 18

# Viterbi state: the score and last piece of the best path to a position in a word.
_State = tuple[float, str]


class PieceModel:
    """A unigram or BPE model whose pieces never cross a word boundary."""

    def __init__(self, content: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        fields = list(_parse_protobuf_fields(content))
        kinds = [
            dict(_parse_protobuf_fields(piece)).get(_TYPE, _NORMAL)
            for n, piece in fields
            if n == _PIECES
        ]
        algorithm = dict(_parse_protobuf_fields(dict(fields).get(_TRAINER, b""))).get(
            _TYPE, _UNIGRAM
        )
        self._ids = {
            processor.id_to_piece(n): n
            for n, kind in enumerate(kinds)
            if kind == _NORMAL
        }
        if algorithm not in (_UNIGRAM, _BPE) or {_USER_DEFINED, _UNUSED} & set(kinds):
            raise ValueError(
                "the model must be unigram or BPE, without user-defined pieces"
            )
        if any(
            WORD_START_MARKER in piece.lstrip(WORD_START_MARKER) for piece in self._ids
        ):
            raise ValueError(
                "the model has pieces that reach across the start of a word"
            )

        self.processor = processor
        self._scores = {piece: processor.get_score(n) for piece, n in self._ids.items()}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._endings = {
            piece[start:] for piece in self._ids for start in range(len(piece))
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)
        ]
        self._spells_unknowns = processor.is_byte(self._byte_ids[0])
        self._advance = (
            self._advance_bpe if algorithm == _BPE else self._advance_unigram
        )
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._merging_keeps)

    def encode_sorted(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token ids of each word, with word-start markers already applied.

        Any input order gives correct results, but sorted input is fastest.
        """
        states: list[_State] = [(0.0, "")]
        prev_word, advance = "", self._advance
        for word in words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del states[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                states.append(advance(word, end, states))
            yield self._trace_back(states)
            prev_word = word

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes (surface form) of each token id."""
        surfaces = [
            self.processor.decode([n]).encode() for n in range(len(self.processor))
        ]
        for piece, n in self._ids.items():
            surfaces[n] = piece.replace(WORD_START_MARKER, " ").encode()
        for value, n in enumerate(self._byte_ids if self._spells_unknowns else []):
            surfaces[n] = bytes([value])
        return surfaces

    def _advance_unigram(self, word: str, end: int, states: list[_State]) -> _State:
        """Compute the best unigram state at `end`, breaking ties by the longest last piece."""
        piece = word[end - 1]
        best = (
            states[end - 1][0] + self._scores.get(piece, self._unknown_score),
            piece,
        )
        for start in range(end - 2, -1, -1):
            piece = word[start:end]
            if piece not in self._endings:
                break
            score = states[start][0] + self._scores.get(piece, -math.inf)
            if score >= best[0]:
                best = (score, piece)
        return best

    def _advance_bpe(self, word: str, end: int, states: list[_State]) -> _State:
        """Compute the BPE state at `end`, stopping early because only one last piece scores 0."""
        start = end - 1
        piece = word[start]
        while not self._stay_apart(states[start][1], piece):
            start -= 1
            while (piece := word[start:end]) not in self._scores:
                start -= 1
        return 0.0, piece

    def _merging_keeps(self, left: str, right: str) -> bool:
        """Return whether running BPE on `left + right` produces the same two pieces."""
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            if (best_score := max(scores)) == -math.inf:
                break
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return symbols == ([left, right] if left else [right])

    def _trace_back(self, states: list[_State]) -> list[int]:
        """Backtrack through the states to recover the token ids of the best path.

        Unknown characters use byte fallback if the model supports it. Otherwise, consecutive
        unknown characters collapse into a single unknown id.
        """
        ids: list[int] = []
        end = len(states) - 1
        while end:
            piece = states[end][1]
            end -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._spells_unknowns:
                ids += [self._byte_ids[value] for value in reversed(piece.encode())]
            elif ids[-1:] != [self.processor.unk_id()]:
                ids.append(self.processor.unk_id())
        ids.reverse()
        return ids


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs, to read settings that SentencePiece does not expose."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            pos += size
            yield field_number, message[pos - size : pos]

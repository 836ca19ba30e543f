"""Segments words into BPE pieces by edge relaxation over a lattice built with a suffix array.

A BPE model has no path weights, but its segmentation can be checked locally: it is the only one in which
all adjacent pieces are compatible, meaning that running BPE on the pair alone returns the same two pieces
(Berglund and van der Merwe, 2023). Of the edges ending at a position, exactly one is therefore compatible with
the piece selected at its start, and relaxing edges in position order matches running BPE on the whole text.
"""

from __future__ import annotations

import functools
import itertools
import math
import sys

import numpy as np
import pyarrow as pa

from fraudsieve.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_list_array,
    ranges,
)
from fraudsieve.llm.piece_model import PieceModel
from fraudsieve.llm.suffix_array import SuffixArray
from fraudsieve.llm.words import code_points

MEMO_BITS = 21
# With this many spans or fewer, a vectorized step is slower than looping over each span.
SMALL_SPAN_COUNT = 32
_PIECE_BITS, _LENGTH_BITS = 22, 10


class Lattice:
    """Segments words into pieces. The unknown id marks both out-of-vocabulary characters and word boundaries."""

    def __init__(self, model: PieceModel) -> None:
        self._model, self._none = model, model.unknown_id
        self._lengths = np.array([len(text) for text in model.texts])
        self._character_ids = np.full(sys.maxunicode + 1, self._none, np.int32)
        for piece_id in np.flatnonzero(self._lengths == 1):
            self._character_ids[ord(model.texts[piece_id])] = piece_id
        self._spellings = np.full((len(model.texts), self._lengths.max()), -1, np.int32)
        char_mask = np.arange(self._lengths.max()) < self._lengths[:, None]
        self._spellings[char_mask] = self._character_ids[code_points(model.texts)]
        self._pieces = np.flatnonzero(self._lengths)
        self._lengths[self._none] = 1
        self._memo = np.full(1 << MEMO_BITS, -1, np.int64)

    def _stays_apart(self, left: int, right: int) -> bool:
        """Return whether BPE on two concatenated pieces reproduces them. Merges go by highest score, then leftmost."""
        texts = self._model.texts
        get_score = self._model.scores.get
        symbols = list(texts[left] + texts[right])
        scores = [
            get_score(first + second, -math.inf)
            for first, second in itertools.pairwise(symbols)
        ]
        while scores and (best_score := max(scores)) > -math.inf:
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = get_score(symbols[i - 1] + symbols[i], -math.inf)
            if i < len(scores):
                scores[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)
        return symbols == (
            [texts[left], texts[right]] if texts[left] else [texts[right]]
        )

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Evaluate ``_stays_apart`` over arrays of pairs, using a fixed-size cache."""
        pairs = left << _PIECE_BITS | right
        slots = (
            pairs.view(np.uint64) * np.uint64(GOLDEN_RATIO_64) >> (64 - MEMO_BITS)
        ).view(np.int64)
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            uncached_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            results = [
                self._stays_apart(*divmod(pair, 1 << _PIECE_BITS))
                for pair in uncached_pairs.tolist()
            ]
            self._memo[slots[misses]] = entries[misses] = (
                uncached_pairs << 1 | results
            )[inverse]
        return entries & 1 == 1

    def _edges(self, char_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece id of every match, sorted by end position then longest first, and offsets per end position."""
        is_present = np.bincount(char_ids, minlength=len(self._lengths)) > 0
        is_present[self._none] = False
        symbols = np.append(np.cumsum(is_present) * is_present, 0)
        patterns = symbols[self._spellings[self._pieces]]
        is_candidate = np.count_nonzero(patterns, axis=1) == self._lengths[self._pieces]
        pieces = self._pieces[is_candidate]

        suffix_array = SuffixArray(symbols[char_ids], patterns.shape[1])
        low, high = suffix_array.ranges(patterns[is_candidate], self._lengths[pieces])
        unknown_positions = np.flatnonzero(char_ids == self._none)
        edge_keys = np.concatenate(
            [suffix_array.suffixes[ranges(low, high - low)], unknown_positions]
        )
        pieces = np.append(pieces, self._none)
        counts = np.append(high - low, len(unknown_positions))
        # Turn each start position into a packed sort key: end position, descending length, piece id.
        lengths = self._lengths[pieces]
        shift = _LENGTH_BITS + _PIECE_BITS
        edge_keys <<= shift
        edge_keys += np.repeat(
            lengths << shift
            | ((1 << _LENGTH_BITS) - 1 - lengths) << _PIECE_BITS
            | pieces,
            counts,
        )
        edge_keys.sort()
        return edge_keys & ((1 << _PIECE_BITS) - 1), lengths_to_offsets(
            np.bincount(edge_keys >> shift)
        )

    def _relax(
        self, edges: np.ndarray, edge_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and id of each selected piece. Vectorized across spans that no edge connects."""
        num_chars = len(edge_offsets) - 2
        min_starts = (
            np.arange(1, num_chars + 1) - self._lengths[edges[edge_offsets[1:-1]]]
        )
        split_points = np.flatnonzero(
            np.minimum.accumulate(min_starts[::-1])[::-1] == np.arange(num_chars)
        )
        span_lengths = np.diff(split_points, append=num_chars)
        longest_first = np.argsort(-span_lengths, kind="stable")
        span_starts = split_points[longest_first]
        span_lengths = span_lengths[longest_first]

        last_piece = np.zeros(num_chars + 1, np.int64)
        vectorized_steps = (
            span_lengths[SMALL_SPAN_COUNT]
            if len(span_lengths) > SMALL_SPAN_COUNT
            else 0
        )
        for step, num_active in enumerate(
            np.searchsorted(
                -span_lengths, -np.arange(vectorized_steps), "left"
            ).tolist(),
            1,
        ):
            ends = span_starts[:num_active] + step
            edge_indices = edge_offsets[ends]
            while True:
                last_piece[ends] = pieces = edges[edge_indices]
                lengths = self._lengths[pieces]
                # One edge must be compatible, so the single-character edge, which sorts last, needs no check.
                to_check = np.flatnonzero(lengths > 1)
                if not len(to_check):
                    break
                ends = ends[to_check]
                edge_indices = edge_indices[to_check]
                lengths = lengths[to_check]
                previous_pieces = np.where(
                    lengths == step, self._none, last_piece[ends - lengths]
                )
                is_incompatible = ~self._fit(previous_pieces, pieces[to_check])
                ends = ends[is_incompatible]
                edge_indices = edge_indices[is_incompatible] + 1

        is_compatible = functools.lru_cache(1 << 16)(self._stays_apart)
        get_length = self._lengths.item
        for span_start, span_length in zip(
            span_starts[:SMALL_SPAN_COUNT].tolist(),
            span_lengths[:SMALL_SPAN_COUNT].tolist(),
        ):
            for end in range(
                span_start + vectorized_steps + 1, span_start + span_length + 1
            ):
                for piece in edges[edge_offsets[end] : edge_offsets[end + 1]].tolist():
                    start = end - get_length(piece)
                    if start == end - 1 or is_compatible(
                        last_piece.item(start) if start > span_start else self._none,
                        piece,
                    ):
                        last_piece[end] = piece
                        break

        is_end = np.zeros(num_chars + 1, bool)
        ends = span_starts + span_lengths
        while len(ends):
            is_end[ends] = True
            ends = ends - self._lengths[last_piece[ends]]
            span_starts, ends = (
                span_starts[ends > span_starts],
                ends[ends > span_starts],
            )
        ends = np.flatnonzero(is_end)
        return ends, last_piece[ends]

    def segment(self, words: list[str]) -> pa.ListArray:
        """Return the piece ids of each word, using byte fallback for out-of-vocabulary characters."""
        codes = code_points([f"{word}\0" for word in words])
        word_ends = np.cumsum([len(word) + 1 for word in words])
        char_ids = self._character_ids[codes]
        char_ids[word_ends - 1] = self._none
        ends, pieces = self._relax(*self._edges(char_ids))

        is_separator = np.zeros(len(codes) + 1, bool)
        is_separator[word_ends] = True
        is_separator = is_separator[ends]
        unknown_indices = np.flatnonzero((pieces == self._none) & ~is_separator)
        fallback_bytes = [
            chr(code).encode() for code in codes[ends[unknown_indices] - 1].tolist()
        ]
        counts = (~is_separator).astype(np.int64)
        counts[unknown_indices] = list(map(len, fallback_bytes))
        ids = np.repeat(pieces, counts).astype(np.int32)
        offsets = lengths_to_offsets(counts)
        ids[ids == self._none] = np.array(self._model.byte_ids)[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return to_list_array(np.append(0, offsets[1:][is_separator]), ids)

"""Vectorized word tokenization and hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudsieve.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    mix64,
    ranges,
)

SPACE = 0x20


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, treating null as empty and replacing invalid UTF-8."""
    return [text.decode(errors="replace") for text in as_bytes(texts).to_pylist()]


def code_points(texts: list[str]) -> np.ndarray:
    """Return the Unicode code points of the concatenated texts."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)


def wrap_texts(texts: pa.Array, prefix: bytes, suffix: bytes) -> pa.Array:
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
    )
    return pc.binary_join_element_wise(prefix, as_bytes(texts), suffix, separator)


class Words:
    """A batch of texts split on space, tab, line feed, vertical tab, form feed and carriage return.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` contains words ``bounds[t]`` to ``bounds[t + 1] - 1``.
    """

    def __init__(self, text_bounds: np.ndarray, data: np.ndarray) -> None:
        """Find the word boundaries in ``data``. Each text must end in whitespace."""
        self.text_bounds, self.data = text_bounds, data
        self.in_word = (data != SPACE) & (data - np.uint8(9) > 4)
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, text_bounds)
        self.counts = np.diff(self.bounds)

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        return cls(*unpack_binary_array(wrap_texts(texts, b"", b" ")))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        unused_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
        hashes = mix64(
            (uint64_view[self.starts] << unused_bits)
            + (lengths + seed).view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
        )

        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            num_extra_chunks = (lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, num_extra_chunks)
            chunk_indices = ranges(np.ones_like(long_words), num_extra_chunks)
            chunks = uint64_view[
                np.minimum(
                    self.starts[word_indices] + 8 * chunk_indices,
                    self.ends[word_indices] - 8,
                )
            ]
            salts = hashes[word_indices] * (2 * chunk_indices + 1).view(np.uint64)
            hashes[long_words] += np.add.reduceat(
                mix64(chunks + salts), lengths_to_offsets(num_extra_chunks)[:-1]
            )
        return hashes

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def strings(self) -> pa.Array:
        return to_binary_array(
            lengths_to_offsets(self.ends - self.starts), self.data[self.in_word]
        )

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and bytes of the words, each followed by a single space."""
        keep_mask = self.in_word.copy()
        keep_mask[self.ends] = True
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        data = self.data[keep_mask]
        data[offsets[1:] - 1] = SPACE
        return offsets, data

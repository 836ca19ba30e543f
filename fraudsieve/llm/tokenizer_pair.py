"""A byte-level BPE tokenizer (A) and a SentencePiece model (B), each with a mapping from token ids to bytes."""

from __future__ import annotations

import itertools
import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from fraudsieve.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
)
from fraudsieve.llm.piece_model import SPACE_MARK, PieceModel
from fraudsieve.llm.tokenizer_files import (
    BYTE_LEVEL_FILE,
    SENTENCEPIECE_FILE,
    read_tokenizer,
)
from fraudsieve.llm.words import SPACE, as_strings


@dataclass(frozen=True)
class Tokens:
    """Flattened token ids and byte lengths of consecutive segments. Segment ``s`` has ``counts[s]`` tokens."""

    counts: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray

    def only_where(self, segment_mask: np.ndarray) -> Tokens:
        """Return a copy in which segments excluded by ``segment_mask`` have no tokens."""
        token_mask = np.repeat(segment_mask, self.counts)
        return Tokens(
            self.counts * segment_mask, self.ids[token_mask], self.lengths[token_mask]
        )


def segment_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 bytes marking the spaces where both tokenizers are guaranteed to start a token.

    This holds after any character except whitespace and U+2581. Outside ASCII, these all have one of four lead bytes.
    """
    is_start = data == SPACE
    is_start[1:] &= data[:-1] > SPACE
    is_start[2:] &= data[:-2] != 0xC2
    is_start[3:] &= data[:-3] - np.uint8(0xE1) > 2
    return is_start


def _byte_level_vocab_bytes(config: dict) -> list[bytes]:
    """Decode the vocabulary to bytes by id. Printable bytes map to themselves, the rest to code points from U+0100."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "Only byte-level tokenizers that split words and leave text unnormalized are supported"
        )
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted(set(range(0x100)) - set(printable)), 0x100))
    vocab = config["model"]["vocab"]
    id_to_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in vocab.items()
    }
    id_to_bytes |= {
        added["id"]: added["content"].encode()
        for added in config.get("added_tokens", [])
    }
    return [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]


def _build_and_verify_tokens(
    id_lists: list[list[int]], vocab_bytes: pa.Array, segments: pa.Array
) -> tuple[Tokens, np.ndarray]:
    """Return the segments' tokens and a mask of the segments that round-trip to their original bytes."""
    counts = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    ids = np.fromiter(itertools.chain.from_iterable(id_lists), np.int32, counts.sum())
    offsets, data = unpack_binary_array(vocab_bytes.take(ids))
    is_lossless = pc.equal(
        to_binary_array(offsets[lengths_to_offsets(counts)], data), segments
    )
    return Tokens(counts, ids, np.diff(offsets)), is_lossless.to_numpy(
        zero_copy_only=False
    )


class TokenizerPair:
    """Stores both tokenizers in serialized form so they can be broadcast. Each worker loads them once, on first use."""

    def __init__(self, byte_level_json: bytes, sentencepiece_proto: bytes) -> None:
        self._files = (byte_level_json, sentencepiece_proto)
        self._opened = None
        model = PieceModel.parse(sentencepiece_proto)
        vocabs = _byte_level_vocab_bytes(json.loads(byte_level_json)), model.surfaces
        self._surfaces = [
            pa.array(vocab_bytes, pa.large_binary()) for vocab_bytes in vocabs
        ]
        self._added_space = " " if model.adds_space else ""

    @classmethod
    def load(
        cls, spark: SparkSession, path_a: str | None = None, path_b: str | None = None
    ) -> TokenizerPair:
        """Load both tokenizers from Spark-accessible paths, defaulting to the standard files in ``TOKENIZER_DIR``."""
        return cls(
            read_tokenizer(spark, path_a, BYTE_LEVEL_FILE),
            read_tokenizer(spark, path_b, SENTENCEPIECE_FILE),
        )

    def __getstate__(self) -> dict:
        """Exclude the loaded tokenizers, because pickling would lose the special token setting."""
        return vars(self) | {"_opened": None}

    def _open(
        self,
    ) -> tuple[tokenizers.Tokenizer, sentencepiece.SentencePieceProcessor]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        bpe_tokenizer = tokenizers.Tokenizer.from_buffer(self._files[0])
        bpe_tokenizer.encode_special_tokens = True
        bpe_tokenizer.no_truncation()
        bpe_tokenizer.no_padding()
        return bpe_tokenizer, sentencepiece.SentencePieceProcessor(
            model_proto=self._files[1]
        )

    def encode(self, segments: pa.Array) -> tuple[Tokens, Tokens]:
        """Encode space-prefixed segments with A and B. A segment that fails to round-trip in either gets no tokens."""
        bpe_tokenizer, sp_processor = self._opened = self._opened or self._open()
        texts = as_strings(segments)
        ids_a = [
            encoded.ids
            for encoded in bpe_tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        # SentencePiece adds the leading space back itself, except for empty input.
        stripped_texts = [text.removeprefix(self._added_space) for text in texts]
        space_ids = [sp_processor.piece_to_id(SPACE_MARK)]
        ids_b = [
            ids or space_ids
            for ids in sp_processor.encode(stripped_texts, num_threads=1)
        ]
        tokens_a, is_lossless_a = _build_and_verify_tokens(
            ids_a, self._surfaces[0], segments
        )
        tokens_b, is_lossless_b = _build_and_verify_tokens(
            ids_b, self._surfaces[1], segments
        )
        return tokens_a.only_where(is_lossless_a & is_lossless_b), tokens_b.only_where(
            is_lossless_a & is_lossless_b
        )

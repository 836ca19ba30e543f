"""SentencePiece encoding and decoding for DataFrames, without a shuffle.

Pieces never span words, so the words in each batch are deduplicated, then concatenated and
segmented together; see ``piece_lattice``. The token ids match those of the SentencePiece library.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fraudsieve.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    to_list_array,
    unpack_list_array,
)
from fraudsieve.llm.frames import (
    AliasedTable,
    BroadcastObject,
    add_by_chunk,
    iter_chunks,
)
from fraudsieve.llm.piece_lattice import Lattice
from fraudsieve.llm.piece_model import SPACE_MARK, PieceModel
from fraudsieve.llm.tokenizer_files import SENTENCEPIECE_FILE, read_tokenizer
from fraudsieve.llm.words import SPACE, as_bytes, as_strings, wrap_texts

CHUNK_BYTES = 6 << 20
LATTICE_BYTES = 1 << 19


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model. Each worker builds its lattice tables lazily."""

    def __init__(self, model: PieceModel) -> None:
        self._model, self._lattice = model, None
        self._surfaces = pa.array(model.surfaces, pa.large_binary())

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> PieceCodec:
        """Load a model from any path that Spark can read. Defaults to the model file in ``TOKENIZER_DIR``."""
        return cls(PieceModel.parse(read_tokenizer(spark, path, SENTENCEPIECE_FILE)))

    def _segment(self, words: pa.Array) -> Iterator[pa.ListArray]:
        self._lattice = self._lattice or Lattice(self._model)
        yield pa.array([], pa.list_(pa.int32()))
        for chunk in iter_chunks(
            [pa.record_batch({"word": words})], "word", LATTICE_BYTES
        ):
            yield self._lattice.segment(as_strings(chunk["word"]))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Null and empty texts produce an empty list."""
        texts = as_bytes(texts)
        if self._model.adds_space:
            texts = pc.if_else(
                pc.equal(pc.binary_length(texts), 0),
                texts,
                wrap_texts(texts, b" ", b""),
            )
        text_offsets, data = unpack_binary_array(
            pc.replace_substring(texts, SPACE_MARK.encode(), b" ")
        )
        is_space = data == SPACE
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(word_offsets, data).dictionary_encode()
        ids = pa.concat_arrays(list(self._segment(words.dictionary))).take(
            words.indices
        )
        return to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
            ids.values,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        list_offsets, _ = unpack_list_array(ids)
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._model.unknown_id,
        )
        byte_offsets, data = unpack_binary_array(self._surfaces.take(flat_ids))
        texts = as_strings(to_binary_array(byte_offsets[list_offsets], data))
        return pa.array(
            (
                [text.removeprefix(" ") for text in texts]
                if self._model.adds_space
                else texts
            ),
            pa.string(),
        )


def encode_texts(
    docs: DataFrame, codec: PieceCodec, text_col: str = "text"
) -> DataFrame:
    """Replace the text column with ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the input).

    The round trip fails only for invalid UTF-8 and for U+2581, which SentencePiece treats as a space. Null text
    is treated as empty and has no ids. No BOS or EOS token is added. Each row is encoded independently and without
    truncation, and empty input returns no rows. Ties between merges are resolved leftmost first.
    Existing columns with the three output names are overwritten; all others are preserved.
    """
    table = AliasedTable(docs)
    broadcast_codec = BroadcastObject(docs.sparkSession, codec)
    text_alias = table.alias(text_col)

    def encode_chunk(chunk: pa.RecordBatch) -> list:
        ids = broadcast_codec.value.encode(chunk[text_alias])
        decoded = (
            broadcast_codec.value.decode(subchunk["ids"])
            for subchunk in iter_chunks([chunk.append_column("ids", ids)], text_alias)
        )
        return [
            ids,
            ids.value_lengths(),
            pc.equal(
                as_bytes(pa.concat_arrays(list(decoded))), as_bytes(chunk[text_alias])
            ),
        ]

    schema = "ids array<int>, n_tokens long, round_trip boolean"
    encoded = add_by_chunk(
        table.rows, encode_chunk, schema, text_alias, CHUNK_BYTES, drop=[text_alias]
    ).withColumn(text_alias, lit(None))
    return table.restore(encoded, "ids", "n_tokens", "round_trip").drop(text_col)


def decode_ids(df: DataFrame, codec: PieceCodec, ids_col: str = "ids") -> DataFrame:
    """Decode each list of token ids into a ``text`` column, overwriting any existing column of that name.

    A null list decodes to an empty string. BOS and EOS tokens are skipped, null or out-of-range ids
    decode to the unknown-token placeholder, and invalid UTF-8 bytes become replacement characters.
    """
    table = AliasedTable(df)
    broadcast_codec = BroadcastObject(df.sparkSession, codec)
    ids_alias = table.alias(ids_col)
    decoded = add_by_chunk(
        table.rows,
        lambda chunk: [broadcast_codec.value.decode(chunk[ids_alias])],
        "text string",
        ids_alias,
        1 << 19,
    )
    return table.restore(decoded, "text")

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudsieve.llm import pieces
from fraudsieve.llm.piece_model import PieceModel
from fraudsieve.llm.suffix_array import SuffixArray
from fraudsieve.llm.tokenizer_files import SENTENCEPIECE_FILE
from fraudsieve.runtime import create_local_df
from tests.llm import made_up
from tests.plans import steps


@pytest.fixture(scope="module")
def model_bytes() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_FILE).read_bytes()


@pytest.fixture(scope="module")
def codec(model_bytes) -> pieces.PieceCodec:
    return pieces.PieceCodec(PieceModel.parse(model_bytes))


@pytest.fixture(scope="module")
def library(model_bytes):
    return sentencepiece.SentencePieceProcessor(model_proto=model_bytes)


@given(
    st.lists(st.integers(0, 3), max_size=80),
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=60), min_size=1),
)
@settings(deadline=None, database=None)
def test_suffix_array_finds_all_occurrences(text, patterns):
    text, patterns = [3, *text, *patterns[0], *patterns[0]], patterns[:5]
    index = SuffixArray(np.array(text), 60)
    padded = np.array([pattern + [0] * (60 - len(pattern)) for pattern in patterns])
    for pattern, low, high in zip(
        patterns, *index.ranges(padded, np.array(list(map(len, patterns))))
    ):
        expected_starts = [
            start
            for start in range(len(text))
            if text[start : start + len(pattern)] == pattern
        ]
        assert sorted(index.suffixes[low:high]) == expected_starts


@given(st.lists(st.text() | st.text("ab =-.\r\n▁", max_size=60), max_size=5))
@settings(deadline=None, database=None, max_examples=150)
def test_encode_matches_sentencepiece_for_arbitrary_text(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_encode_matches_sentencepiece_for_concatenated_pieces_and_repeated_characters(
    codec, library
):
    rng = random.Random(0)
    concatenated_pieces = [
        library.decode(rng.choices(range(259, 32_000), k=12)) for _ in range(3000)
    ]
    character_runs = [
        f"x{character * length}y"
        for character in " =a.*"
        for length in [*range(70), 3000]
    ]
    assert codec.encode(
        pa.array(concatenated_pieces + character_runs)
    ).to_pylist() == library.encode(concatenated_pieces + character_runs)


def test_dataframe_encodes_without_shuffle_and_round_trips(spark, library):
    codec = pieces.PieceCodec.load(spark)
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        "<s> <0x41>",
        "a▁b",
        made_up.generate_text(1, 150_000, "south"),
    ]
    rows = [*enumerate(texts), (3, texts[3])]
    docs_df = made_up.with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string"), "ids", "n_tokens"
    )
    encoded_df = pieces.encode_texts(docs_df, codec)
    assert not steps(encoded_df, "Exchange")
    decoded_rows = pieces.decode_ids(encoded_df, codec).collect()
    assert [row.doc_id for row in decoded_rows] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(decoded_rows, rows):
        assert (
            row.ids == library.encode(text or "")
            and row.n_tokens == len(row.ids)
            and row.doc == "doc"
        )
        assert row.text == library.decode(row.ids) and row.round_trip == (text != "a▁b")
    assert pieces.encode_texts(made_up.create_documents_df(spark, []), codec).isEmpty()


def test_decode_handles_null_special_and_invalid_ids(codec, library):
    hello_ids = library.encode("hello there")
    ids = pa.array(
        [None, [], [1, *hello_ids, 2], [*hello_ids, 0, None, -5, 32_000], [3 + 0xFF]],
        pa.list_(pa.int32()),
    )
    assert codec.decode(ids).to_pylist() == [
        "",
        "",
        "hello there",
        "hello there" + " ⁇ " * 4,
        "�",
    ]


def test_parse_rejects_non_bpe_model(model_bytes):
    unigram_model_bytes = model_bytes.replace(
        b"\x18\x02 \x80\xfa\x01", b"\x18\x01 \x80\xfa\x01"
    )
    with pytest.raises(ValueError, match="byte-pair"):
        PieceModel.parse(unigram_model_bytes)

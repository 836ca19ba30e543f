import hashlib
import itertools
import json
import os
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fraudsieve.llm import frames, queries
from fraudsieve.llm.intervals import coalesce
from fraudsieve.llm.token_alignment import (
    COUNT_COLUMNS,
    DETAIL_COLUMN_TYPES,
    align_batch,
    align_texts,
    count_links,
    score_links,
)
from fraudsieve.llm.tokenizer_files import BYTE_LEVEL_FILE, SENTENCEPIECE_FILE
from fraudsieve.llm.tokenizer_pair import TokenizerPair
from tests.llm import made_up
from tests.plans import assert_plan_scales, steps

RESULT_COLUMNS = (*COUNT_COLUMNS, *DETAIL_COLUMN_TYPES)
TEXTS = [
    *made_up.EDGE_CASE_TEXTS,
    *[made_up.generate_text(1, 60)] * 2,
    made_up.generate_text(2, 30_000, "south"),
    "it's  they'll 've\n\n 12345 \xa0 x　 y  \r\n ",
    "<|endoftext|> <s></s> <unk> <0x41>",
    "a mark ▁ that reads as a space",
    " ",
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def libraries():
    byte_tokenizer = Tokenizer.from_file(str(get_tokenizer_path(BYTE_LEVEL_FILE)))
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, sentencepiece.SentencePieceProcessor(
        model_file=str(get_tokenizer_path(SENTENCEPIECE_FILE))
    )


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(
        get_tokenizer_path(BYTE_LEVEL_FILE).read_bytes(),
        get_tokenizer_path(SENTENCEPIECE_FILE).read_bytes(),
    )


def plain_alignment(text, link_rule="end"):
    """Compute the reference alignment by encoding the full text with both tokenizers and mapping each byte to its tokens."""
    byte_tokenizer, sp_tokenizer = libraries()
    encoded = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    ids_b = sp_tokenizer.encode(text or "")
    bytes_b = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(ids_b, map(sp_tokenizer.id_to_piece, ids_b))
    ]
    if not text or b"".join(bytes_b) != f" {text}".encode():
        return (
            dict.fromkeys(COUNT_COLUMNS, 0)
            | {name: [] for name in DETAIL_COLUMN_TYPES}
            | {"groups": ""}
        )
    ids_a = encoded.ids
    byte_to_token_maps = [
        [i for i, token in enumerate(tokens) for _ in token]
        for tokens in (encoded.tokens, bytes_b)
    ]
    pairs_by_byte = list(zip(*byte_to_token_maps))
    groups = [[]]
    for current_pair, next_pair in zip(
        pairs_by_byte, [*pairs_by_byte[1:], (None, None)]
    ):
        groups[-1].append(current_pair)
        if current_pair[0] != next_pair[0] and current_pair[1] != next_pair[1]:
            groups.append([])
    groups.pop()
    group_members = [
        [sorted(set(indices)) for indices in zip(*group)] for group in groups
    ]
    links = (
        [group[-1] for group in groups]
        if link_rule == "end"
        else sorted(set(pairs_by_byte))
    )
    serialized_groups = (
        "|".join(
            ",".join(str(ids[i]) for i in indices)
            for ids, indices in zip((ids_a, ids_b), members)
        )
        for members in group_members
    )
    return {
        **dict(zip(COUNT_COLUMNS, map(len, (ids_a, ids_b, groups, links)))),
        "ids_a": ids_a,
        "ids_b": ids_b,
        "group_bytes": list(map(len, groups)),
        "group_sizes_a": [len(a) for a, _ in group_members],
        "group_sizes_b": [len(b) for _, b in group_members],
        "groups": ";".join(serialized_groups),
        "link_a": [ids_a[a] for a, _ in links],
        "link_b": [ids_b[b] for _, b in links],
    }


def brute_force_ratings(alignments):
    links_by_doc = [
        list(zip(alignment["link_a"], alignment["link_b"])) for alignment in alignments
    ]
    counts = Counter(itertools.chain(*links_by_doc))
    max_counts = defaultdict(int)
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    return [
        (
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(map(counts.get, links)),
        )
        for links in links_by_doc
    ]


def test_coalesce_finds_groups_and_overlaps_of_two_segmentations():
    result = coalesce(np.array([2, 3, 1, 4]), np.array([1, 2, 2, 5]))
    assert result.group_ends.tolist() == [5, 10]
    assert (result.group_a.tolist(), result.group_b.tolist()) == (
        [0, 0, 1, 1],
        [0, 0, 0, 1],
    )
    assert list(zip(result.overlap_a, result.overlap_b)) == [
        (0, 0),
        (0, 1),
        (1, 1),
        (1, 2),
        (2, 3),
        (3, 3),
    ]
    assert np.flatnonzero(result.end_together).tolist() == [3, 5]


WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]
TEXT_FRAGMENTS = st.sampled_from(
    [" ", " ", "  ", "the", "ing", "'s", "'", "7", ".", "é", "😀", "᠎", "﻿", "<s>"]
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            TEXT_FRAGMENTS | st.sampled_from(WHITESPACE_CHARS) | st.text(max_size=3),
            max_size=12,
        ).map("".join),
        max_size=4,
    )
)
def test_aligning_distinct_segments_equals_aligning_whole_texts(pair, texts):
    batches = align_batch(
        pa.array(texts, pa.string()), pair, "overlap", DETAIL_COLUMN_TYPES
    )
    actual = [
        row
        for columns in batches
        for row in pa.table(columns, RESULT_COLUMNS).to_pylist()
    ]
    assert [row | {"groups": row["groups"].decode()} for row in actual] == [
        plain_alignment(t, "overlap") for t in texts
    ]


@pytest.mark.parametrize("link_rule", ["end", "overlap"])
def test_edge_case_alignments_match_brute_force(spark, pair, link_rule):
    docs_df = made_up.with_conflicting_columns(
        made_up.create_documents_df(spark, enumerate(TEXTS)), "groups", "n_a", "links"
    )
    rows = sorted(align_texts(docs_df, pair, link_rule=link_rule).collect())
    assert [{name: row[name] for name in RESULT_COLUMNS} for row in rows] == [
        plain_alignment(t, link_rule) for t in TEXTS
    ]
    assert {(row.links, row["a.b"]) for row in rows} == {("links", "a.b")}


def test_invalid_utf8_produces_no_tokens(spark, pair):
    # The bytes are corrupted on purpose.
    (row,) = align_texts(
        spark.sql("SELECT cast(X'6F6B20FF20C3' AS string) AS text"), pair
    ).collect()
    assert (row.n_a, row.n_b, row.groups) == (0, 0, "")


@pytest.mark.parametrize("broadcast_pairs", [0, 100_000], ids=["joined", "broadcast"])
def test_links_are_scored_using_global_counts(spark, pair, broadcast_pairs):
    docs_df = made_up.create_documents_df(spark, ((None, text) for text in TEXTS))
    aligned_df = made_up.with_conflicting_columns(
        align_texts(docs_df, pair), "n_best", "count", "id_a"
    )
    scored_df = score_links(aligned_df, count_links(aligned_df), broadcast_pairs)
    assert sorted(scored_df.select("n_best", "count_sum").collect()) == sorted(
        brute_force_ratings(map(plain_alignment, TEXTS))
    )
    assert scored_df.first().id_a == "id_a" and "link_a" not in scored_df.columns


@pytest.mark.parametrize("broadcast_pairs", [0, 100], ids=["joined", "broadcast"])
def test_tied_pairs_all_count_as_best_and_unseen_pairs_score_zero(
    spark, broadcast_pairs
):
    counts_df = count_links(
        spark.sql(
            "SELECT array(1, 1, 2, 2, 3) AS link_a, array(9, 9, 9, 9, 9) AS link_b"
        )
    )
    assert sorted(counts_df.collect()) == [
        (1, 9, 2, True),
        (2, 9, 2, True),
        (3, 9, 1, False),
    ]
    links_df = spark.sql("VALUES (array(2, 3, 4), array(9, 9, 9)), (NULL, NULL)").toDF(
        "link_a", "link_b"
    )
    assert sorted(score_links(links_df, counts_df, broadcast_pairs).collect()) == [
        (0, 0),
        (1, 3),
    ]


def test_empty_input_returns_no_rows(spark, pair):
    aligned_df = align_texts(made_up.create_documents_df(spark, []), pair)
    assert (
        aligned_df.isEmpty()
        and score_links(aligned_df, count_links(aligned_df)).isEmpty()
    )


def test_rejects_incompatible_or_missing_tokenizers(spark, monkeypatch):
    lowercase_config = json.loads(get_tokenizer_path(BYTE_LEVEL_FILE).read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="unnormalized"):
        TokenizerPair(
            json.dumps(lowercase_config).encode(),
            get_tokenizer_path(SENTENCEPIECE_FILE).read_bytes(),
        )
    with pytest.raises(FileNotFoundError, match="no tokenizer"):
        TokenizerPair.load(spark, str(get_tokenizer_path("absent.json")))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        TokenizerPair.load(spark)


def test_query_matches_brute_force_without_shuffling_documents(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    alignments = list(map(plain_alignment, docs["text"].to_pylist()))
    expected = [
        (
            doc_id,
            *map(alignment.get, COUNT_COLUMNS),
            *scores,
            alignment["groups"]
            and hashlib.sha256(alignment["groups"].encode()).hexdigest(),
        )
        for doc_id, alignment, scores in zip(
            docs["doc_id"].to_pylist(), alignments, brute_force_ratings(alignments)
        )
    ]
    result_df = queries.tokenizer_agreement(spark, data_dir)
    assert_plan_scales(result_df)
    assert not steps(result_df, "Exchange") and sorted(result_df.collect()) == expected


def test_query_limits_batch_size_at_every_step_and_restores_config(
    spark, tmp_path, monkeypatch
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    write_calls = []
    original_write = frames.write_parquet

    def record_write(df, path):
        write_calls.append((df, spark.conf.get(config_key, None)))
        return original_write(df, path)

    monkeypatch.setattr(frames, "write_parquet", record_write)
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": ["one two", None]}),
        tmp_path / "documents.parquet",
    )
    assert queries.tokenizer_agreement(spark, str(tmp_path)).count() == 2
    assert [limit for _, limit in write_calls] == [str(frames.SMALL_BATCH_BYTES)] * 3
    assert spark.conf.get(config_key, None) is None
    for df, _ in write_calls[::2]:
        assert_plan_scales(df)
        assert steps(df, "MapInArrow") and not steps(df, "Exchange")


def test_use_small_batches_limits_arrow_batch_size(spark):
    wide_df = spark.range(0, 3000, 1, 1).selectExpr(
        "array_repeat(int(id), 2000) AS link_a"
    )
    sizes_df = frames.map_stream(
        wide_df, lambda batches: ([[batch.nbytes]] for batch in batches), "size long"
    )
    with frames.use_small_batches(spark):
        batch_sizes = [row.size for row in sizes_df.collect()]
    assert (
        sum(batch_sizes) >= 3000 * 2000 * 4
        and max(batch_sizes) < 1.1 * frames.SMALL_BATCH_BYTES
    )

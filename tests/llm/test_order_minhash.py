import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudsieve.llm import alignment, frames
from fraudsieve.llm.order_minhash import (
    OrderMinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm import made_up


def lcs_length(first, second):
    lengths = np.zeros(len(second) + 1, int)
    for element in first:
        matched = lengths[:-1] + np.array([element == other for other in second], bool)
        lengths[1:] = np.maximum.accumulate(np.maximum(lengths[1:], matched))
    return lengths[-1]


def shingles(text, width):
    words = (text or "").lower().encode().split()
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def is_similar(text_a, text_b, width):
    shingles_a = shingles(text_a, width)
    shingles_b = shingles(text_b, width)
    if (text_a or "") == (text_b or "") or not set(shingles_a) & set(shingles_b):
        return (text_a or "") == (text_b or "")
    common_length = lcs_length(shingles_a, shingles_b)
    return 5 * common_length >= 4 * (len(shingles_a) + len(shingles_b) - common_length)


def brute_force_dedup(rows, width):
    labels = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and is_similar(rows[i][1], rows[j][1], width):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), label in zip(rows, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label
        ]
        yield doc_id, min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        ), len(member_ids)


@given(
    *[st.lists(st.integers(0, 3), max_size=30)] * 2,
    st.integers(0, 30),
    st.integers(1, 9),
)
@settings(deadline=None, database=None, max_examples=300)
def test_banded_lcs_is_exact_at_or_above_min_length(
    first, second, min_length, stripe_size
):
    min_length = min(min_length, len(first), len(second))
    actual = alignment.banded_lcs_length(first, second, min_length, stripe_size)
    expected = lcs_length(first, second)
    assert actual == expected if expected >= min_length else actual < min_length
    bitmaps = alignment.parity_bitmaps(
        [np.array(first, int) * 37, np.array(second, int) * 37], 64
    )
    assert (
        np.bitwise_count(bitmaps[0] ^ bitmaps[1]).sum()
        <= len(first) + len(second) - 2 * expected
    )


def test_similarity_threshold_is_inclusive():
    assert alignment.is_similar(np.arange(9), np.arange(1, 10), 0.8)
    assert not alignment.is_similar(np.arange(8), np.arange(1, 9), 0.8)


def test_sketches_depend_on_order_and_repetition_but_not_case_or_adjacent_rows():
    lines = [made_up.generate_text(seed, 100) for seed in range(8)]
    texts = [
        "\n".join(lines),
        " ".join(lines).upper(),
        "\n".join(reversed(lines)),
        "\n".join(lines * 3),
    ]
    config = OrderMinHashConfig(sketches=100)
    original, *variants = np.array(config.sketch(pa.array(texts))[1].to_pylist())
    uppercase_similarity, reordered_similarity, repeated_similarity = (
        (original == variant).mean() for variant in variants
    )
    assert (
        uppercase_similarity == 1
        and reordered_similarity < 0.1
        and repeated_similarity < 0.1
    )
    assert config.sketch(pa.array([None, texts[0]]))[1].to_pylist() == [
        [],
        original.tolist(),
    ]


def make_near_duplicates():
    base = made_up.generate_text(1, 120)
    shared_prefix = made_up.generate_text(2, 70)
    edit_chain = [made_up.generate_text(3, 130)]
    for seed in range(5):
        edit_chain.append(made_up.apply_random_edits(edit_chain[-1], seed, 2))
    halves = made_up.generate_text(4, 60), made_up.generate_text(5, 60)
    texts = [
        *(made_up.apply_random_edits(base, seed, seed % 5) for seed in range(30)),
        *(
            made_up.apply_random_edits(base, num_edits, num_edits)
            for num_edits in (8, 10, 12, 40, 60)
        ),
        *edit_chain,
        *(
            f"{shared_prefix} {made_up.generate_text(50 + seed, 4 + 2 * seed)}"
            for seed in range(10)
        ),
        " ".join(halves),
        " ".join(reversed(halves)),
        "Three short words",
        "three  SHORT words",
        "three short",
        *made_up.EDGE_CASE_TEXTS,
    ]
    return [
        *enumerate(texts, 10),
        (10, base),
        (11, made_up.generate_text(6, 50)),
        (None, base),
        (None, made_up.generate_text(7, 9)),
    ]


@pytest.mark.parametrize(
    "block_shingles",
    [OrderMinHashConfig.block_shingles, 3000],
    ids=["whole buckets", "split buckets"],
)
@pytest.mark.parametrize("width", [1, 5], ids=["words", "shingles"])
def test_clusters_match_brute_force(spark, monkeypatch, block_shingles, width):
    rows = make_near_duplicates()
    docs_df = made_up.create_documents_df(spark, rows)
    if block_shingles < OrderMinHashConfig.block_shingles:
        monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 0)
    actual = cluster_near_duplicates(
        docs_df, OrderMinHashConfig(block_shingles=block_shingles, aligned_words=width)
    ).collect()
    assert made_up.to_sorted_tuples(
        row[:3] for row in actual
    ) == made_up.to_sorted_tuples(brute_force_dedup(rows, width))
    assert sum(row.kept for row in actual) == round(
        sum(1 / row.class_size for row in actual)
    )
    assert all(row.doc_id == row.class_id for row in actual if row.kept)


def make_text_with_substitutions(seed, num_words, num_edits):
    words = made_up.words(seed, num_words)
    for pos in np.random.default_rng(seed).choice(num_words, num_edits, replace=False):
        words[pos] = f"edit{pos}"
    return " ".join(words)


def test_scattered_edits_meet_expected_recall_without_false_positives(spark):
    # Replacing 20 of 180 words gives a similarity of exactly 160 / 200.
    edit_counts = [9] * 200 + [20] * 200 + [21] * 200
    rows = [
        (
            2 * seed + variant,
            make_text_with_substitutions(seed, 180, variant * num_edits),
        )
        for seed, num_edits in enumerate(edit_counts)
        for variant in (0, 1)
    ]
    duplicates = (
        cluster_near_duplicates(made_up.create_documents_df(spark, rows))
        .filter("NOT kept")
        .collect()
    )
    assert all(row.class_id == row.doc_id - 1 for row in duplicates)
    rate_above_threshold, rate_at_threshold, rate_below_threshold = (
        np.bincount([row.doc_id // 400 for row in duplicates], minlength=3) / 200
    )
    assert (
        rate_above_threshold == 1
        and rate_at_threshold >= 1 - 2 * OrderMinHashConfig().miss_chance(0.8) > 0.95
        and rate_below_threshold == 0
    )


@pytest.mark.parametrize("sketches", [1, 12, 13, 64, 200])
def test_waves_cover_each_sketch_exactly_once(sketches):
    assert list(
        itertools.chain(*OrderMinHashConfig(sketches=sketches).waves())
    ) == list(range(sketches))


def test_drop_near_duplicates_keeps_one_unmodified_row_per_cluster(spark):
    long_text = made_up.generate_text(1, 40_000)
    overlapping_text = long_text[:100_000] + made_up.generate_text(2, 20_000)
    rows = [
        (3, long_text),
        (2, made_up.apply_random_edits(long_text, 1, 300)),
        (4, overlapping_text),
        *[(5, "twice")] * 2,
        (2, "own"),
        (None, None),
    ]
    docs_df = made_up.with_conflicting_columns(
        made_up.create_documents_df(spark, rows), "digest", "kept"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    actual = deduplicated_df.collect()
    assert made_up.to_sorted_tuples(
        row[:2] for row in actual
    ) == made_up.to_sorted_tuples([*rows[1:4], *rows[5:]])
    assert deduplicated_df.columns == docs_df.columns and all(
        list(row[2:]) == docs_df.columns[2:] for row in actual
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(made_up.create_documents_df(spark, [])).isEmpty()

import random
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fraudsieve.llm import arrays, frames
from fraudsieve.llm.components import connected_components, label_components
from fraudsieve.llm.words import Words
from fraudsieve.runtime import create_local_df
from tests.llm import made_up

texts = st.lists(st.none() | st.text("ab é\n\t\x0b\x00\xa0", max_size=40), max_size=6)


@given(texts)
@settings(deadline=None, database=None)
def test_words_split_on_ascii_whitespace_and_hash_by_bytes(input_texts):
    words = Words.of(pa.array(["skipped", *input_texts], pa.string())[1:])
    expected = [(text or "").encode().split() for text in input_texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert (
        words.counts.tolist() == list(map(len, expected))
        and words.strings().to_pylist() == all_words
    )
    assert words.single_spaced()[1].tobytes() == b"".join(
        word + b" " for word in all_words
    )
    assert (
        len(set(zip(all_words, words.hashes().tolist())))
        == len(set(all_words))
        == len(set(words.hashes().tolist()))
    )


@pytest.mark.parametrize("width", [1, 2, 5, 8, 35, 300])
def test_rolling_hash_and_rolling_min(width):
    values = np.random.default_rng(0).integers(0, 2, 200).astype(np.uint64)
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = arrays.rolling_hash(arrays.mix64(values), width).tolist()
    assert len(hashes) == len(windows) and len(set(zip(windows, hashes))) == len(
        set(windows)
    ) == len(set(hashes))
    assert arrays.rolling_min(values, width).tolist() == list(map(min, windows))


def test_iter_chunks_preserves_rows_and_limits_size_except_for_oversized_texts():
    batch = pa.record_batch(
        {"text": ["a" * size for size in (5, 900, 0, 30, 30, 30, 30, 30, 30)] + [None]}
    )
    chunks = list(frames.iter_chunks([batch, batch.slice(0, 0)], "text", 100))
    assert pa.concat_batches(chunks) == batch
    assert all(
        sum(len(text or "") for text in chunk["text"].to_pylist()[1:]) <= 100
        for chunk in chunks
    )


def test_map_groups_keeps_groups_intact_across_batches(spark):
    df = (
        spark.range(30_000)
        .selectExpr("if(id % 3 = 0, id % 7, 99) AS key", "id")
        .coalesce(1)
    )

    def count_per_group(batch, group_offsets):
        return [batch["key"].take(group_offsets[:-1]), np.diff(group_offsets)]

    actual_df = frames.map_groups(df, ["key"], count_per_group, "key long, count long")
    assert sorted(actual_df.collect()) == sorted(df.groupBy("key").count().collect())


def test_salted_join_and_group_leader_handle_skewed_keys(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id < 1000, -1, nullif(id, 2000)) AS key"
    )
    lookup_df = spark.range(-1, 1500).selectExpr("id AS key", "id * 2 AS value")
    joined_df = frames.join_salted(
        skewed_df.hint("merge"), lookup_df, ["key"], ["id"], "left"
    )
    assert made_up.to_sorted_tuples(joined_df.collect()) == made_up.to_sorted_tuples(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    assert (
        "salt"
        in joined_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("SortMergeJoin")[1]
        .split("\n")[0]
    )

    with_leader_df = frames.with_group_leader(
        skewed_df.dropna(), ["key"], col("id"), ["id"]
    )
    assert {
        tuple(row) for row in with_leader_df.filter("key < 1002").drop("id").collect()
    } == {
        (-1, 0, 1000),
        (1000, 1000, 1),
        (1001, 1001, 1),
    }


def test_materialize_restores_shuffle_config(spark):
    original_conf = spark.conf.getAll
    assert frames.materialize(spark.range(5).repartition(2), "trial").count() == 5
    assert {
        key: value for key, value in spark.conf.getAll.items() if "shuffle" in key
    } == {key: value for key, value in original_conf.items() if "shuffle" in key}


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    path = random.Random(0).sample(range(1000, 5000), 150)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(-200, 0)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = dict(
            connected_components(
                create_local_df(spark, edges, "a long, b long").repartition(4)
            ).collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = (
        dict.fromkeys(path, min(path))
        | dict.fromkeys([900, *range(-200, 0)], -200)
        | {9: 8}
    )
    assert actual == {
        node: min_node for node, min_node in expected.items() if node != min_node
    }
    assert connected_components(create_local_df(spark, [], "a long, b long")).isEmpty()


def test_local_connected_components():
    assert label_components(
        7, np.array([5, 4, 6, 1]), np.array([4, 3, 3, 1])
    ).tolist() == [0, 1, 2, 3, 3, 3, 3]


def test_overlapping_shuffle_cleanup_contexts_restore_config(spark):
    first_context = frames.enable_shuffle_cleanup(spark)
    second_context = frames.enable_shuffle_cleanup(spark)
    with ExitStack() as stack:
        with first_context:
            stack.enter_context(second_context)
        assert spark.conf.get(frames._SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(frames._SHUFFLE_CLEANUP_KEY, None) is None

import math

import numpy as np
import pytest

from fraudsieve.llm import queries, queries_sql, top_k
from fraudsieve.llm.kd_tree import HIGHEST, KdTree, TopKResults
from fraudsieve.llm.top_k import KdIndex
from fraudsieve.runtime import create_local_df
from tests.comparing import assert_matches_sql
from tests.llm import made_up
from tests.plans import assert_plan_scales, get_query_plan


def vectors(spark, rows, partitions=3):
    return create_local_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(partitions)


def brute_force_top_k(rows, query_rows, k, exclude_self=True):
    def quantize(vector_rows):
        valid_rows = [
            row
            for row in vector_rows
            if None not in (*row, *(row[1] or [])) and all(map(math.isfinite, row[1]))
        ]
        return [
            (vec_id, [math.floor(64 * x) for x in vector])
            for vec_id, vector in valid_rows
        ]

    results, candidates = [], quantize(rows)
    for query_id, query in quantize(query_rows):
        dot_products = [
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        clamped = [
            (max(-HIGHEST, min(score, HIGHEST)), vec_id)
            for score, vec_id in dot_products
        ]
        ranked = sorted(
            (-score, vec_id)
            for score, vec_id in clamped
            if not (exclude_self and vec_id == query_id)
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def test_tree_splits_at_medians_with_tight_bounding_boxes():
    points = np.random.default_rng(0).integers(-300, 300, (101, 3))
    tree = KdTree.build(np.arange(101), points, leaf_size=8)
    assert (tree.points == points[tree.ids]).all() and {
        leaf.stop - leaf.start for leaf in tree.leaves()
    } == {6, 7}
    for node, (start, stop) in enumerate(tree.spans):
        node_points = tree.points[start:stop]
        assert (tree.lows[node] == node_points.min(0)).all() and (
            tree.highs[node] == node_points.max(0)
        ).all()
        if node < len(tree.spans) // 2:
            split_dim = np.ptp(node_points, axis=0).argmax()
            assert (
                tree.highs[2 * node + 1, split_dim]
                <= np.median(node_points[:, split_dim])
                <= tree.lows[2 * node + 2, split_dim]
            )


def test_search_prunes_using_bounding_boxes_and_scores_from_previous_tree():
    rng = np.random.default_rng(1)
    points = rng.integers(-1000, 1000, (8000, 3))
    query = np.array([[5, -2, 1]])
    wide_tree = KdTree.build(np.arange(8000), points, 16)
    narrow_tree = KdTree.build(np.arange(8000, 16000), points // 2, 16)
    results = TopKResults.vacant(1, 5)
    assert (
        wide_tree.search(query, results) < 200
        and narrow_tree.search(query, results) == 0
    )
    assert results.scores[0].tolist() == sorted(points @ query[0], reverse=True)[:5]


def test_search_prunes_duplicate_vectors_by_id():
    tree = KdTree.build(np.arange(4096)[::-1], np.ones((4096, 64)), 16)
    results = TopKResults.vacant(1, 3)
    assert tree.search(np.ones((1, 64)), results, barred_ids=np.array([1])) == 16
    assert results.ids.tolist() == [[0, 2, 3]]


@pytest.mark.parametrize(("width", "k"), [(2, 7), (24, 1), (24, 400)])
def test_many_shards_and_blocks_match_brute_force(spark, monkeypatch, width, k):
    monkeypatch.setattr(top_k, "HELD_BYTES", 40_000)
    embeddings = np.random.default_rng(width).normal(0, 0.05, (300, width))
    embeddings[::3] = embeddings[0]
    rows = list(enumerate(embeddings.tolist(), -50))
    index = KdIndex.build(vectors(spark, rows), shard_values=20 * width, leaf_size=4)
    result_df = index.search(vectors(spark, rows[::7]), k, block_values=8 * width)
    assert index.count > 8 and index.vectors == 300
    assert sorted(result_df.collect()) == brute_force_top_k(rows, rows[::7], k)


@pytest.mark.parametrize("skip_own", [True, False])
def test_edge_case_vectors_match_brute_force(spark, skip_own):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf],
        [-1e-9, 1e-9],
        [0.5] * 5000,
        [0.25],
    ]
    extreme_vectors = [
        [3e6 + 1 / 64, 1 / 64],
        [3e6 + 1 / 64, 2 / 64],
        [3e6 + 1 / 64, 3 / 64],
        [3e38, -3e38],
        [-3e38, 1.0],
    ]
    rows = [
        *enumerate([*edge_cases, *extreme_vectors]),
        (None, [9.0]),
        *[(40, [0.5, 0.5])] * 2,
        (40, [-1.0]),
        (HIGHEST, [0.0]),
    ]
    vectors_df = made_up.with_conflicting_columns(
        vectors(spark, rows), "id", "vector", "score", "tree", "rank"
    )
    index = KdIndex.build(vectors_df, leaf_size=2)
    for k in (3, 30):
        assert sorted(
            index.search(vectors_df, k, skip_own=skip_own).collect()
        ) == brute_force_top_k(rows, rows, k, skip_own)


def test_empty_index_empty_queries_or_self_match_return_no_results(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1.0])])
    for indexed_df, query_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert KdIndex.build(indexed_df).search(query_df).collect() == []


def test_query_matches_sql_without_broadcasting(spark, data_dir):
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert_plan_scales(result_df)
    assert "Broadcast" not in get_query_plan(result_df)
    assert_matches_sql(result_df, queries_sql.NEAREST_EMBEDDINGS, data_dir)

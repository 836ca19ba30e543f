import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import desc, expr

from fraudsieve.kernels.histograms import (
    MAX_BIN,
    Frontier,
    HistogramAccumulator,
    find_best_splits,
    bootstrap_sample,
    compute_cut_points,
)
from fraudsieve.kernels.lists import as_lists
from fraudsieve.models import forest, growth
from fraudsieve.models.forest import ForestTrainer
from fraudsieve.models.training import TrainingSet
from tests.test_models import create_examples_df


@pytest.fixture
def by_levels(monkeypatch):
    monkeypatch.setattr(forest, "MAX_ESTIMATOR_ROWS", 0)


@pytest.fixture(scope="module")
def points() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    labels = (rng.random(5000) < 0.1).astype(int)
    return rng.normal(labels[:, None] * [1.5, -1, 0, 0]), labels


def test_large_dataset_trains_on_all_rows_without_spark_ml(spark, monkeypatch):
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("Spark ML is too slow for this many rows"),
    )
    examples_df = spark.range(240_000).selectExpr(
        "id AS row_id",
        "array(double(id % 4)) AS features",
        "int(id div 4 % 100 < if(id % 4 > 1, 20, 1)) AS label",
    )
    train = TrainingSet.of(examples_df, 1)
    model = ForestTrainer(trees=20, max_depth=1).fit(train).model
    roots = model.to_table().to_pandas().query("node_no == 0")
    assert roots.split_at.tolist() == [1.5] * 20 and roots.fraud_weight.nunique() > 15
    assert [*roots.normal_weight, *roots.fraud_weight] == pytest.approx(
        [120_000] * 40, rel=0.03
    )

    normal_weight, fraud_weight = train.balance.balanced()
    expected = [
        rate * fraud_weight / (rate * fraud_weight + (1 - rate) * normal_weight)
        for rate in (0.01, 0.2)
    ]
    assert model.row_function()(np.array([[1.5], [1.6]])) == pytest.approx(
        expected, abs=0.003
    )


@pytest.mark.parametrize(("depth", "bins"), [(0, 32), (3, 200), (8, 32), (10, 300)])
def test_histogram_counts_match_naive_traversal(depth, bins):
    rng = np.random.default_rng(depth)
    node_ids = np.arange(2 ** (depth + 1) - 1)
    block = np.vstack([rng.integers(0, bins, (6, 1001)), rng.integers(0, 2, 1001)])
    is_split = (node_ids < 2**depth - 1) & (node_ids % 7 != 5)
    feature = rng.integers(0, 6, len(node_ids))
    left = np.where(is_split, 2 * node_ids + 1, node_ids)
    split_bin = np.where(is_split, rng.integers(0, bins, len(node_ids)), MAX_BIN)
    frontier_nodes = node_ids[2**depth - 1 :: 2]
    frontier = Frontier(
        0,
        depth,
        feature,
        split_bin,
        left,
        frontier_nodes,
        rng.integers(0, 6, (len(frontier_nodes), 2)),
    )

    expected = np.zeros(frontier.shape(bins), int)
    sample = bootstrap_sample((1, 2), 1001)
    for row, draw_count in zip(*sample):
        node = 0
        while is_split[node]:
            node = left[node] + (block[feature[node], row] > split_bin[node])
        for slot in np.flatnonzero(frontier_nodes == node):
            expected[
                [0, 1], slot, block[-1, row], block[frontier.candidates[slot], row]
            ] += draw_count
    accumulator = HistogramAccumulator([frontier], bins)
    accumulator.add(block.astype(np.min_scalar_type(bins - 1)), [sample])
    assert expected.any() and np.array_equal(
        accumulator.counts()[0].reshape(expected.shape), expected
    )


def test_best_split_minimizes_weighted_impurity():
    counts = np.random.default_rng(0).integers(1, 50, (3, 20, 2, 8))
    weights = np.array([0.6, 7.0])
    counts[:, :, :, -1] += counts.sum(axis=3).max(axis=0) - counts.sum(axis=3)
    counts[:, 0] = [[4], [1]]

    def compute_impurity(node, candidate, split_bin):
        children = [
            child.sum(axis=1) * weights
            for child in np.split(counts[candidate, node], [split_bin + 1], axis=1)
        ]
        return sum(child.prod() / child.sum() for child in children)

    best_splits = find_best_splits(counts, tuple(weights))
    assert best_splits[0, 0] == -1
    for node, (candidate, split_bin, *child_counts) in list(enumerate(best_splits))[1:]:
        assert (candidate, split_bin) == min(
            np.ndindex(3, 7), key=lambda split: compute_impurity(node, *split)
        )
        assert (
            child_counts[:2]
            == counts[candidate, node, :, : split_bin + 1].sum(axis=1).tolist()
        )


def test_cut_points_and_bootstrap_samples():
    assert compute_cut_points(np.array([3, 1, 1, 2]), np.ones(4), 32).tolist() == [
        1.5,
        2.5,
    ]
    assert compute_cut_points(np.ones(4), np.ones(4), 32).tolist() == []
    assert compute_cut_points(
        np.arange(100), np.repeat([3, 1], [25, 75]), 2
    ).tolist() == [24.5]
    indices, counts = bootstrap_sample((0,), 10**6)
    assert [len(indices), counts.sum(), (counts == 2).sum()] == pytest.approx(
        [632_121, 10**6, 183_940], rel=0.01
    )


@pytest.mark.parametrize(
    ("count", "searches"), [(0, False), (31, False), (127, False), (255, True)]
)
def test_binning_matches_searchsorted_and_avoids_it_for_few_cut_points(
    count, searches, monkeypatch
):
    cut_points = np.sort(np.random.default_rng(count).normal(size=count))
    edge_values = np.append(cut_points, [-9, 0, 9]).astype(np.float32)
    cut_points[::3] = edge_values[:count:3]
    values = np.concatenate(
        [
            np.nextafter(edge_values, -np.inf),
            edge_values,
            np.nextafter(edge_values, np.inf),
        ]
    )
    expected = np.searchsorted(cut_points, values).tolist()
    if not searches:
        monkeypatch.setattr(
            np,
            "searchsorted",
            lambda *_: pytest.fail("A search for each value is too slow"),
        )
    ids = np.arange(len(values))
    batch = pa.record_batch(
        {"row_id": ids, "features": as_lists(values[:, None]), "label": ids % 2}
    )
    (binned,) = growth._bin_features([cut_points], np.uint8, [batch])
    assert [row[0] for row in binned["bins"].to_pylist()] == expected


def test_trees_are_invariant_to_layout_and_batching_with_null_and_duplicate_ids(
    spark, points, by_levels, monkeypatch
):
    df = create_examples_df(spark, *points).withColumn(
        "row_id", expr("if(row_id < 500, null, row_id div 2)")
    )
    df = df.union(df.where("row_id < 400"))
    trainer = ForestTrainer(trees=2, max_depth=3)
    expected = trainer.fit(TrainingSet.of(df.coalesce(1), 4)).model.to_table()
    monkeypatch.setattr(growth, "MAX_CELLS", 3 * 2 * 2 * 32)
    monkeypatch.setattr(growth, "ROWS_PER_TASK", 400)
    repartitioned_fit = trainer.fit(
        TrainingSet.of(df.repartition(5).sortWithinPartitions(desc("features")), 4)
    )
    assert repartitioned_fit.model.to_table() == expected


def test_levelwise_and_spark_ml_training_produce_similar_forests(
    spark, points, monkeypatch
):
    train = TrainingSet.of(create_examples_df(spark, *points), 4)
    trainer = ForestTrainer(trees=25, max_depth=4)
    spark_ml_model = trainer.fit(train).model
    monkeypatch.setattr(forest, "MAX_ESTIMATOR_ROWS", 0)
    levelwise_model = trainer.fit(train).model
    assert (
        levelwise_model.to_table().schema.types
        == spark_ml_model.to_table().schema.types
    )
    assert (
        levelwise_model.to_table().column_names
        == spark_ml_model.to_table().column_names
    )
    assert (
        np.abs(
            levelwise_model.row_function()(points[0])
            - spark_ml_model.row_function()(points[0])
        ).mean()
        < 0.04
    )
    assert levelwise_model.importances() == pytest.approx(
        spark_ml_model.importances(), abs=0.08
    )


def test_rejects_non_finite_features(spark, by_levels):
    train = TrainingSet.of(
        create_examples_df(spark, np.array([[1.0], [np.nan]]), np.array([0, 1])), 1
    )
    with pytest.raises(Exception, match="finite features"):
        ForestTrainer(trees=1).fit(train)

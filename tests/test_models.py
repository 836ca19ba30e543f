import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from fraudsieve.kernels.dense import Adam, Layers, Loss, train_share
from fraudsieve.layout import TRANSACTIONS
from fraudsieve.models.dense import DenseModel
from fraudsieve.models.forest import Forest, ForestTrainer
from fraudsieve.models.logistic import LogisticTrainer
from fraudsieve.models.network import NetworkTrainer
from fraudsieve.models.shards import Shards
from fraudsieve.models.training import TrainingSet, shard_count
from fraudsieve.models.validation import Folds, fit_logistic_grid, out_of_fold_scores
from fraudsieve.operators.preparation import Preparation
from fraudsieve.operators.weights import ClassBalance
from fraudsieve.runtime import create_local_df
from fraudsieve.sources.tables import read_table
from tests import brute_force, samples

SMALL_TRAINERS = [
    LogisticTrainer(),
    ForestTrainer(trees=5, max_depth=4, trees_per_fit=3),
    NetworkTrainer(hidden_units=(6, 3), epochs=2, mixes_per_epoch=2),
]


def create_examples_df(spark, features: np.ndarray, labels: np.ndarray):
    examples = zip(range(len(features)), features.tolist(), labels.tolist())
    return create_local_df(
        spark, examples, "row_id bigint, features array<double>, label int"
    )


@pytest.fixture(scope="module")
def points() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    labels = (rng.random(5000) < 0.1).astype(int)
    return rng.normal(labels[:, None] * [1.5, -1, 0, 0]), labels


@pytest.mark.parametrize("on_probability", [True, False])
@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_gradient_matches_finite_differences(points, on_probability, dropout):
    layers = Layers.random((4, 5, 3, 1), seed=0)
    loss = Loss(9.0, on_probability)

    def evaluate(params):
        dropout_rng = np.random.default_rng(
            0
        )  # Reseed so every evaluation uses the same dropout masks
        features = points[0][:60]
        is_fraud = points[1][:60] == 1
        return loss.with_gradient(
            Layers(layers.sizes, params), features, is_fraud, dropout, dropout_rng
        )

    deltas = np.eye(len(layers.values)) * 1e-6
    expected = [
        (evaluate(layers.values + delta)[0] - evaluate(layers.values - delta)[0]) / 2e-6
        for delta in deltas
    ]
    assert evaluate(layers.values)[1] == pytest.approx(expected, abs=1e-6)


def test_adam_applies_bias_correction_to_initial_steps():
    state = Adam.starting_at(np.zeros(2))
    for _ in range(3):
        state = Adam.from_vector(
            state.step(np.array([5.0, -0.01]), rate=0.1).to_vector()
        )
    assert state.values == pytest.approx([-0.3, 0.3], rel=1e-5)


def test_shard_count_scales_with_sqrt_of_row_count():
    assert [shard_count(num_rows) for num_rows in (0, 1, 8_000, 80_000, 10**11)] == [
        1,
        1,
        2,
        7,
        6988,
    ]


def test_blocks_respect_size_limit_and_tree_aggregation_counts_each_row_once(
    spark, points
):
    def sum_block_stats(_, blocks):
        return sum(
            (
                np.append(block.sum(axis=0), [len(block), len(block) > 100])
                for block in blocks
            ),
            np.zeros(7),
        )

    features, labels = points
    with Shards.of(
        create_examples_df(spark, features, labels), 7, 4, col("label"), block_rows=100
    ) as shards:
        totals = [shards.total(sum_block_stats, fan_in) for fan_in in (256, 2)]
    assert shards.count == 7
    for total in totals:
        assert total == pytest.approx(
            [*features.sum(axis=0), labels.sum(), len(features), 0]
        )


def test_epoch_slices_cover_each_row_exactly_once(monkeypatch):
    seen = []
    block = np.column_stack([np.arange(100.0), np.zeros(100)])

    def record_batch(_, layers, features, *__):
        seen.extend(features[:, 0])
        return 0.0, np.zeros_like(layers.values)

    monkeypatch.setattr(Loss, "with_gradient", record_batch)
    state = Adam.starting_at(Layers.random((1, 1), 0).values)
    for offset in range(3):
        train_share(
            state,
            (1, 1),
            Loss(1),
            0.1,
            0,
            8,
            (0, 0),
            slice(offset, None, 3),
            0,
            [block[:60], block[60:]],
        )
    assert sorted(seen) == list(range(100)) != seen


def test_tree_groups_merge_into_one_forest_of_distinct_trees(spark, points):
    train = TrainingSet.of(create_examples_df(spark, *points), 4)
    nodes = (
        ForestTrainer(trees=5, max_depth=2, trees_per_fit=2)
        .fit(train)
        .model.to_table()
        .to_pandas()
    )
    roots = nodes[nodes.node_no == 0]
    assert (
        roots.tree_no.tolist() == list(range(5)) and roots.fraud_weight.nunique() == 5
    )
    assert (roots.normal_weight + roots.fraud_weight).tolist() == pytest.approx(
        [5000] * 5, rel=0.1
    )


def test_network_shard_count_scales_with_cores_and_is_capped_by_row_count():
    trainer = NetworkTrainer()
    assert [trainer.shard_count(10**10, num_cores) for num_cores in (7, 4000)] == [
        7,
        4000,
    ]
    assert [trainer.shard_count(num_rows, 4000) for num_rows in (100, 80_000)] == [
        1,
        39,
    ]
    assert [
        trainer.rate_factor(num_rows, 32) for num_rows in (100, 80_000, 10**10)
    ] == [1, 32, 1]


def test_tree_group_concurrency_respects_memory_limit(spark, points, monkeypatch):
    assert [
        ForestTrainer().groups_at_once(rows, 30, cores=8)
        for rows in (10**5, 2 * 10**6, 10**9)
    ] == [4, 2, 1]
    train = TrainingSet.of(create_examples_df(spark, *points), 4)
    concurrent_result = SMALL_TRAINERS[1].fit(train).model.to_table()
    monkeypatch.setattr("fraudsieve.models.forest.CACHE_BYTES_PER_CORE", 0)
    assert SMALL_TRAINERS[1].fit(train).model.to_table() == concurrent_result


def test_network_training_handles_empty_shards(spark, points):
    examples_df = create_examples_df(spark, points[0][:3], np.array([0, 1, 0]))
    train_with_inflated_counts = TrainingSet(
        examples_df, 4, ClassBalance(normals=100_000, frauds=1)
    )
    assert np.isfinite(
        SMALL_TRAINERS[2].fit(train_with_inflated_counts).model.layers.values
    ).all()


@pytest.mark.parametrize("trainer", SMALL_TRAINERS, ids=lambda trainer: trainer.name)
def test_fit_is_independent_of_row_order_and_partitioning(spark, points, trainer):
    examples_df = create_examples_df(spark, *points)
    layouts = (
        examples_df.coalesce(1),
        examples_df.repartition(5).sortWithinPartitions(desc("row_id")),
    )
    first, second = (
        trainer.fit(TrainingSet.of(df, 4)).model.row_function()(points[0])
        for df in layouts
    )
    assert first == pytest.approx(
        second, abs=1e-6 if isinstance(trainer, LogisticTrainer) else 0
    )


@pytest.mark.parametrize(
    ("labels", "message"),
    [([0, 0], "both classes"), ([1], "both"), ([0, 1, 2], "must be 0 or 1")],
)
def test_training_requires_binary_labels_with_both_classes(spark, labels, message):
    with pytest.raises(ValueError, match=message):
        TrainingSet.of(
            create_examples_df(spark, np.zeros((len(labels), 2)), np.array(labels)), 2
        )


def test_both_logistic_solvers_reach_optimum_on_edge_case_data(spark, odd_dir):
    ids, features, labels, is_train = brute_force.prepared(odd_dir)
    fold_ids = np.array(
        [int(brute_force.md5(f"fold:{row_id}")[0], 16) % 4 for row_id in ids]
    )
    train_df = (
        Preparation.fit(read_table(spark, odd_dir, "card_transactions"), TRANSACTIONS)
        .splits()
        .train
    )
    trials = [(0.001, 0), (0.1, 1), (100.0, 3)]
    with Folds.of(train_df, 30) as folds:
        grid_models = fit_logistic_grid(folds, trials)
        standalone_models = [
            folds.fit_without(fold_no, LogisticTrainer(c=c)) for c, fold_no in trials
        ]
    for (c, fold_no), grid_model, standalone_model in zip(
        trials, grid_models, standalone_models
    ):
        train_mask = is_train & (fold_ids != fold_no)
        optimum = brute_force.logistic_optimum(
            features[train_mask], labels[train_mask], c
        )
        assert grid_model.layers.values == pytest.approx(optimum, abs=1e-7)
        assert standalone_model.layers.values == pytest.approx(optimum, abs=1e-3)


def test_stumps_split_at_class_boundary_and_predict_weighted_probabilities(spark):
    values = np.repeat([0.0, 1.0, 2.0, 3.0], 2000)
    labels = (np.arange(8000) % 100 < np.where(values > 1, 20, 1)).astype(int)
    train = TrainingSet.of(create_examples_df(spark, values[:, None], labels), 1)
    forest = ForestTrainer(trees=20, max_depth=1).fit(train).model
    assert {
        node["split_at"]
        for node in forest.to_table().to_pylist()
        if node["node_no"] == 0
    } == {1.5}

    normal_weight, fraud_weight = train.balance.balanced()
    expected = [
        rate * fraud_weight / (rate * fraud_weight + (1 - rate) * normal_weight)
        for rate in (0.01, 0.2)
    ]
    assert forest.row_function()(np.array([[1.5], [1.6]])) == pytest.approx(
        expected, abs=0.01
    )


def test_tree_shapes_and_importances_match_hand_computed_values():
    nodes = [
        (0, 0, 1, 0.0, 1, 2, 4.0, 4.0),
        (0, 1, 0, 0.0, -1, -1, 2.0, 0.0),
        (0, 2, 2, 0.0, 3, 4, 2.0, 4.0),
        (0, 3, 0, 0.0, -1, -1, 2.0, 0.0),
        (0, 4, 0, 0.0, -1, -1, 0.0, 4.0),
        (7, 0, 0, 0.0, -1, -1, 1.0, 1.0),
    ]
    forest = Forest(
        samples.table(
            "forest_nodes", [(row_id, *node) for row_id, node in enumerate(nodes)]
        ),
        3,
    )
    assert forest.tree_shapes() == [(0, 2, 3, 5, 0), (7, 0, 1, 1, None)]
    assert forest.importances() == pytest.approx([1 / 3, 2 / 3, 0])


@pytest.mark.parametrize(
    ("root", "message"),
    [
        ((1, 0.0, 1, 9), "lacks a root or a child"),
        ((1, 0.0, 1, 0), "two parents"),
        ((4, 0.0, 1, 1), "outside 1 to 3"),
    ],
)
def test_rejects_malformed_forest(root, message):
    nodes = [(1, 0, 0, *root, 1.0, 1.0), (2, 0, 1, 0, 0.0, -1, -1, 1.0, 1.0)]
    with pytest.raises(ValueError, match=message):
        Forest(samples.table("forest_nodes", nodes), 3)


def test_dense_model_round_trips_through_table():
    model = DenseModel(Layers.random((4, 5, 3, 1), seed=0))
    shuffled = model.to_table().take([8, 2, 5, 0, 7, 1, 3, 6, 4])
    assert np.array_equal(
        DenseModel.from_table(shuffled).layers.values, model.layers.values
    )
    with pytest.raises(ValueError, match="needs 4 weights"):
        DenseModel.from_table(model.to_table().slice(1))


def test_out_of_fold_scores_have_no_label_leakage(spark, points):
    df = create_examples_df(spark, *points)
    flipped_df = df.withColumn(
        "label", when(col("row_id") == 3, 1 - col("label")).otherwise(col("label"))
    )
    scores = []
    for input_df in (df, flipped_df):
        with Folds.of(input_df, 4) as folds:
            scores.append(
                out_of_fold_scores(folds, SMALL_TRAINERS[1])
                .toPandas()
                .set_index("row_id")
                .sort_index()
            )
    same_fold = scores[0].fold_no == scores[0].fold_no[3]
    assert len(scores[0]) == 5000 and scores[0].score[same_fold].equals(
        scores[1].score[same_fold]
    )
    assert not scores[0].score.equals(scores[1].score)

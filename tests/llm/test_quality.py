import numpy as np
import pyarrow as pa
import pytest

from fraudsieve.llm.quality import QualityTrainer, SubwordHasher
from fraudsieve.runtime import create_local_df
from tests.llm import made_up

TRAINER = QualityTrainer(SubwordHasher(bits=14), max_examples=1200, shards=3)
# Transformations that produce synthetic low-quality text.
TEXT_CORRUPTIONS = [
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [f"{word} |" for word in words],
    lambda words: [word for word in words[:4] for _ in range(len(words) // 4)],
]


def labelled(seed):
    words = made_up.words(seed, 40 + seed % 100, "north" if seed % 2 else "south")
    is_high_quality = seed % 7 > 2
    return (
        seed,
        " ".join(words if is_high_quality else TEXT_CORRUPTIONS[seed % 7](words)),
        int(is_high_quality),
    )


def fit(spark, rows, partitions=3, trainer=TRAINER):
    labels_df = create_local_df(
        spark,
        [(doc_id, label) for doc_id, _, label in rows],
        "doc_id long, quality int",
    )
    return trainer.fit(
        made_up.create_documents_df(spark, [row[:2] for row in rows], partitions),
        labels_df,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, list(map(labelled, range(280))))


def test_classifies_held_out_texts_accurately(spark, model):
    rows = list(map(labelled, range(1000, 1210)))
    predictions = dict(
        model.score(made_up.create_documents_df(spark, [row[:2] for row in rows]))
        .drop("score")
        .collect()
    )
    assert np.mean([predictions[doc_id] == label for doc_id, _, label in rows]) >= 0.98


def test_score_is_softmax_of_full_text_mean_embedding(spark, model):
    long_text = made_up.generate_text(1, 50_000)
    texts = [*made_up.EDGE_CASE_TEXTS, long_text, long_text + " | " * 90_000]
    docs_df = made_up.with_conflicting_columns(
        made_up.create_documents_df(spark, enumerate(texts)), "score"
    )
    scored_rows = model.score(docs_df).orderBy("doc_id").collect()
    for row, text in zip(scored_rows, texts, strict=True):
        ((buckets, weights),) = model.features.bags(pa.array([text], pa.string()))
        exp_logits = np.exp(
            weights @ model.vectors[buckets] @ model.output + model.bias
        )
        assert row.score == pytest.approx(
            exp_logits[1] / exp_logits.sum(), abs=1e-3
        ) and row.predicted == (row.score >= 0.7)
    assert scored_rows[0].score == scored_rows[1].score and [
        row.predicted for row in scored_rows[-2:]
    ] == [1, 0]

    accepted_rows = model.keep_accepted(docs_df).collect()
    assert sorted(accepted_rows) == [
        (row.doc_id, texts[row.doc_id], *docs_df.columns[2:])
        for row in scored_rows
        if row.predicted
    ]


def test_score_threshold_is_inclusive(spark, model):
    docs_df = made_up.create_documents_df(spark, [labelled(3)[:2]])
    score = model.score(docs_df).first().score
    for threshold, expected in ((score, 1), (float(np.nextafter(score, 2)), 0)):
        assert model.score(docs_df, threshold=threshold).first().predicted == expected
        assert model.keep_accepted(docs_df, threshold=threshold).count() == expected


def test_fit_ignores_row_order_partitioning_duplicates_and_invalid_labels(spark, model):
    rows = list(map(labelled, range(280)))
    refitted_model = fit(
        spark,
        [
            *reversed(rows),
            *rows[:50],
            (None, "no id", 1),
            (900, "x", None),
            (901, "y", 2),
        ],
        partitions=1,
    )
    assert refitted_model.examples == 280 and np.array_equal(
        refitted_model.vectors, model.vectors
    )


def test_fit_respects_max_examples(spark):
    trainer = QualityTrainer(SubwordHasher(bits=10), max_examples=20, rounds=1)
    assert (
        fit(spark, [*map(labelled, range(50)), (99, None, 0)], trainer=trainer).examples
        == 20
    )


def test_untrained_model_gives_neutral_scores_and_keeps_all_documents(spark, model):
    untrained_model = fit(spark, [])
    docs_df = made_up.create_documents_df(spark, [(1, "text")])
    assert (
        untrained_model.score(docs_df).collect() == [(1, 0.5, 0)]
        and untrained_model.keep_accepted(docs_df).count() == 1
    )
    assert model.score(made_up.create_documents_df(spark, [])).isEmpty()

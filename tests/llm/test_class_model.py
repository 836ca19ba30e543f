import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fraudsieve.llm import exchange, queries, word_exchange
from fraudsieve.llm.class_model import TRANSITION_PRIOR, fit_class_model
from tests.llm import made_up

# Synthetic grammar: words cycle through determiner, noun and verb.
WORD_CLASSES = [
    [f"{tag}{i}{tag}" for i in range(12)] for tag in ("det", "noun", "verb")
]
TRAIN_TEXTS = [
    " ".join(
        random.Random(seed * 99 + i).choice(WORD_CLASSES[i % 3]) for i in range(30)
    )
    for seed in range(150)
]


def tokens(text):
    return [word.decode() for word in (text or "").encode().lower().split()] + [""]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = made_up.create_documents_df(
        spark,
        enumerate([*TRAIN_TEXTS, *made_up.EDGE_CASE_TEXTS, "É é", TRAIN_TEXTS[0]]),
    )
    return fit_class_model(
        docs_df, classes=5, word_units=30, ending_units=4, broadcast_words=20
    )


def test_determiners_and_boundary_token_get_separate_classes(model):
    classes = {row.word: row.word_class for row in model.word_classes().collect()}
    assert (
        len(
            {classes[word] for word in WORD_CLASSES[0]}
            & {classes[word] for word in WORD_CLASSES[1] + WORD_CLASSES[2]}
        )
        == 0
    )
    assert classes[""] == 0 and Counter(classes.values())[0] == 1


def test_scores_match_reference_model_and_beat_baseline(spark, model):
    train_tokens = [
        tokens(text)
        for text in [*TRAIN_TEXTS, *made_up.EDGE_CASE_TEXTS, "É é", TRAIN_TEXTS[0]]
    ]
    counts = Counter(itertools.chain(*train_tokens))
    classes = {row.word: row.word_class for row in model.word_classes().collect()}
    class_bigrams = Counter(
        (classes[text[i - 1]], classes[word])
        for text in train_tokens
        for i, word in enumerate(text)
    )
    class_sizes = [
        0.1 + sum(n + 0.1 for word, n in counts.items() if classes[word] == class_id)
        for class_id in range(5)
    ]

    def bigram_probability(prev_word, word):
        context_count = sum(
            class_bigrams[classes[prev_word], class_id] for class_id in range(5)
        )
        smoothed_count = class_bigrams[
            classes[prev_word], classes[word]
        ] + TRANSITION_PRIOR * class_sizes[classes[word]] / sum(class_sizes)
        return (
            smoothed_count
            / (context_count + TRANSITION_PRIOR)
            * (counts[word] + 0.1)
            / class_sizes[classes[word]]
        )

    assert 0.95 < sum(bigram_probability("det1det", word) for word in counts) < 1
    unseen = "det0det noun5noun verb11verb DET3DET noun1noun verb2verb"
    texts = [
        unseen,
        unseen,
        " ".join(reversed(unseen.split())),
        "é É x",
        "never seen det0det",
        *made_up.EDGE_CASE_TEXTS,
    ]
    texts += ["det0det newnoun newverb", " ".join(TRAIN_TEXTS * 5)]
    for word in set(itertools.chain(*map(tokens, texts))) - set(counts):
        units = model.tables.units.of(
            pa.array([token.encode() for token in (word, *counts)], pa.large_binary())
        )
        same_unit_classes = [
            classes[token] for token, unit in zip(counts, units[1:]) if unit == units[0]
        ]
        classes[word] = np.bincount(same_unit_classes).argmax()
    docs_df = made_up.with_conflicting_columns(
        made_up.create_documents_df(spark, ((None, text) for text in texts)),
        "score",
        "rare",
    )
    actual = model.score(docs_df.selectExpr("*", "text AS copy")).collect()
    assert made_up.to_sorted_tuples(
        [row.copy] for row in actual
    ) == made_up.to_sorted_tuples([text] for text in texts)
    for row in actual:
        doc_tokens = tokens(row.copy)
        base_score = sum(
            math.log10(
                (counts[word] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            )
            for word in doc_tokens
        )
        assert (row.n_tokens, row.n_known, row.rare) == (
            len(doc_tokens),
            sum(word in counts for word in doc_tokens),
            "rare",
        )
        assert row.base_score == pytest.approx(
            base_score
        ) and row.perplexity == pytest.approx(10 ** (-row.score / len(doc_tokens)))
        token_probs = [
            bigram_probability(doc_tokens[i - 1], word)
            for i, word in enumerate(doc_tokens)
        ]
        assert row.score == pytest.approx(np.log10(token_probs).sum())
    scores = {row.copy: row for row in actual}
    assert (
        scores[unseen].score > scores[unseen].base_score + 2
        and scores[texts[2]].score < scores[unseen].score - 5
    )
    assert (model.tokens, model.types) == (counts.total(), len(counts))


def test_rare_words_with_shared_suffix_are_clustered_and_scored_by_context(spark):
    # Synthetic rare words share a suffix, but each substitutes for words of a single class.
    rare_word_classes = {f"rare{i}ing": i % 3 for i in range(12)}
    texts = [
        " ".join(word if i == class_idx else WORD_CLASSES[i][seed] for i in range(3))
        for (word, class_idx), seed in itertools.product(
            rare_word_classes.items(), range(4)
        )
    ]
    docs_df = made_up.create_documents_df(spark, enumerate([*TRAIN_TEXTS, *texts]))
    fitted = fit_class_model(
        docs_df, classes=4, word_units=36, ending_units=4, broadcast_words=20
    )
    classes = {row.word: row.word_class for row in fitted.word_classes().collect()}
    assert len({classes[class_words[0]] for class_words in WORD_CLASSES}) == 3
    assert {word: classes[word] for word in rare_word_classes} == {
        word: classes[WORD_CLASSES[class_idx][0]]
        for word, class_idx in rare_word_classes.items()
    }
    eval_df = made_up.create_documents_df(
        spark, enumerate(["rare0ing rare1ing rare2ing", "rare1ing rare0ing rare2ing"])
    )
    scores = {row.doc_id: row.score for row in fitted.score(eval_df).collect()}
    assert scores[0] > scores[1] + 3


@pytest.mark.parametrize(
    "broadcast_moves", [0, 1 << 20], ids=["tiles shuffled", "moves broadcast"]
)
def test_incremental_counts_match_full_recount(spark, monkeypatch, broadcast_moves):
    limits = {
        "COUNTS_PER_BLOCK": 150,
        "BIGRAMS_AT_ONCE": 500,
        "MAX_BROADCAST_MOVES": broadcast_moves,
    }
    for name, value in limits.items():
        monkeypatch.setattr(word_exchange, name, value)
    texts = [*TRAIN_TEXTS, "det0det det0det det0det noun3noun noun3noun"]
    docs_df = made_up.create_documents_df(spark, enumerate(texts))
    fitted = fit_class_model(docs_df, classes=4, word_units=9, ending_units=0, sweeps=2)
    classes = {row.word: row.word_class for row in fitted.word_classes().collect()}
    class_bigrams = np.zeros((4, 4))
    assert sorted(Counter(classes.values()).values()) == [1, 12, 12, 12]
    sequence = [classes[word] for text in texts for word in tokens(text)]
    np.add.at(class_bigrams, (np.roll(sequence, 1), sequence), 1)
    class_sizes = 10**fitted.tables.log_class_sizes
    smoothed_probs = (
        class_bigrams + TRANSITION_PRIOR * class_sizes / class_sizes.sum()
    ) / (class_bigrams.sum(1, keepdims=True) + TRANSITION_PRIOR)
    assert 10**fitted.tables.log_transitions == pytest.approx(smoothed_probs)


def test_word_with_single_occurrence_is_not_reassigned():
    base_bigrams = np.array([[0, 0, 0], [0, 1, 900], [0, 900, 1]], float)
    for occurrences, expected_moved in [(1, []), (2, [0])]:
        class_bigrams = base_bigrams + np.diag([0, 2 * occurrences, 0])
        context_counts = np.array([1, 5]), np.array([0, 0]), np.full(2, occurrences)
        assert (
            exchange.find_best_moves(class_bigrams, np.array([1]), *context_counts)[
                0
            ].tolist()
            == expected_moved
        )


def test_clustering_full_vocabulary_improves_held_out_score(spark, data_dir):
    held_out = queries.class_model_scores(spark, data_dir).where("held_out").toPandas()
    # The initial class assignment scores -3.675, before any sweep over the vocabulary.
    assert held_out.score.sum() / held_out.n_tokens.sum() > -3.66


def test_move_gain_equals_change_in_log_likelihood():
    sequence = np.random.default_rng(2).zipf(1.4, 500) % 15
    bigrams = np.zeros((15, 15))
    classes = np.arange(15) % 4
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    membership = np.eye(4)[classes]
    context_counts = np.vstack(
        [
            (off_diagonal @ membership).T,
            bigrams.diagonal(),
            membership.T @ off_diagonal,
            bigrams.diagonal(),
        ]
    ).astype(int)
    class_bigrams = exchange.count_class_bigrams(bigrams, classes, 4)
    gains = exchange.move_gains(
        class_bigrams,
        classes,
        *np.nonzero(context_counts),
        context_counts[context_counts > 0],
    )
    for word, target in itertools.product(range(15), range(4)):
        updated_bigrams = exchange.count_class_bigrams(
            bigrams, np.where(np.arange(15) == word, target, classes), 4
        )
        assert gains[word, target] == pytest.approx(
            exchange.log_likelihood(updated_bigrams)
            - exchange.log_likelihood(class_bigrams)
        )


def test_exchange_converges_to_local_optimum():
    sequence = (
        np.random.default_rng(0).integers(0, 9, 400)
        * np.random.default_rng(1).integers(1, 3, 400)
        % 12
    )
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)
    classes = exchange.exchange(bigrams, 4, sweeps=50)
    final_log_likelihood = exchange.log_likelihood(
        exchange.count_class_bigrams(bigrams, classes, 4)
    )
    for unit, target in itertools.product(range(1, 12), range(1, 4)):
        updated_classes = np.where(np.arange(12) == unit, target, classes)
        assert (
            exchange.log_likelihood(
                exchange.count_class_bigrams(bigrams, updated_classes, 4)
            )
            <= final_log_likelihood + 1e-9
        )


def test_fit_and_score_handle_empty_input(spark, model):
    empty_df = made_up.create_documents_df(spark, [])
    (row,) = (
        fit_class_model(empty_df)
        .score(made_up.create_documents_df(spark, [(1, "two words")]))
        .collect()
    )
    assert (
        (row.n_tokens, row.n_known) == (3, 0)
        and row.base_score == pytest.approx(0)
        and -10 < row.score < 0
    )
    assert model.score(empty_df).isEmpty()

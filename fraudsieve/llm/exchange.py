"""In-memory exchange clustering (Kneser and Ney, 1993) for a small bigram matrix or a block of words."""

from __future__ import annotations

import numpy as np


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate bigram counts into a class-by-class count matrix."""
    one_hot = np.eye(num_classes)[classes]
    return one_hot.T @ bigrams @ one_hot


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Compute the part of a class bigram model's log-likelihood that depends on the class assignments."""
    return (
        _n_log_n(class_bigrams).sum()
        - _n_log_n(class_bigrams.sum(0)).sum()
        - _n_log_n(class_bigrams.sum(1)).sum()
    )


def exchange(bigrams: np.ndarray, num_classes: int, sweeps: int) -> np.ndarray:
    """Return each unit's class after greedily moving units, one at a time, to maximize the likelihood.

    Unit 0 is the boundary marker at the start and end of each text, so every unit has equal incoming and
    outgoing counts. Class 0 is reserved for it. The other units are initialized round-robin by frequency.
    """
    totals = bigrams.sum(1)
    by_frequency = 1 + np.argsort(-totals[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.int64)
    classes[by_frequency] = 1 + np.arange(len(by_frequency)) % (num_classes - 1)
    class_bigrams = count_class_bigrams(bigrams, classes, num_classes)

    for _ in range(sweeps):
        moved = False
        for unit in by_frequency[totals[by_frequency] > 0]:
            old_class = classes[unit]
            self_loops = bigrams[unit, unit]
            outgoing = np.bincount(classes, bigrams[unit], num_classes)
            incoming = np.bincount(classes, bigrams[:, unit], num_classes)
            outgoing[old_class] -= self_loops
            incoming[old_class] -= self_loops
            _update_bigram_counts(
                class_bigrams, old_class, -outgoing, -incoming, -self_loops
            )
            gains = _insertion_gains(
                class_bigrams, outgoing, incoming, self_loops, totals[unit]
            )
            best_class = 1 + np.argmax(gains[1:])
            classes[unit] = (
                best_class if gains[best_class] > gains[old_class] else old_class
            )
            _update_bigram_counts(
                class_bigrams, classes[unit], outgoing, incoming, self_loops
            )
            moved |= classes[unit] != old_class
        if not moved:
            break
    return classes


def _update_bigram_counts(
    class_bigrams: np.ndarray,
    target: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> None:
    class_bigrams[target] += outgoing
    class_bigrams[:, target] += incoming
    class_bigrams[target, target] += self_loops


def _insertion_gains(
    class_bigrams: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
    total: float,
) -> np.ndarray:
    """Compute the log-likelihood change from adding an unassigned unit to each class."""
    baseline = _n_log_n(class_bigrams)
    diagonal = class_bigrams.diagonal()
    row_gains = _n_log_n(class_bigrams + outgoing) - baseline
    col_gains = _n_log_n(class_bigrams + incoming[:, None]) - baseline
    correction = (
        _n_log_n(diagonal + outgoing + incoming + self_loops)
        - baseline.diagonal()
        - row_gains.diagonal()
        - col_gains.diagonal()
    )
    class_totals = class_bigrams.sum(1) + incoming
    return (
        row_gains.sum(1)
        + col_gains.sum(0)
        + correction
        - 2 * (_n_log_n(class_totals + total) - _n_log_n(class_totals))
    )


def _n_log_n_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + delta) - _n_log_n(counts)


def move_gains(
    class_bigrams: np.ndarray,
    classes: np.ndarray,
    contexts: np.ndarray,
    words: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood change from moving each word to each class, holding all other words fixed.

    Word ``words[i]`` occurs ``counts[i]`` times in ``contexts[i]``; entries must be sorted by context. The contexts
    are, in order: followed by another word of each class, followed by itself, then the same for preceding words.
    """
    num_classes = len(class_bigrams)
    num_words = len(classes)
    context_counts = np.zeros((2, num_classes + 1, num_words))
    context_counts.reshape(2 * num_classes + 2, num_words)[contexts, words] = counts
    outgoing = context_counts[0, :num_classes]
    incoming = context_counts[1, :num_classes]
    self_loops = context_counts[0, num_classes]
    totals = context_counts[0].sum(0)
    class_totals = class_bigrams.sum(1)
    diagonal = class_bigrams.diagonal()
    same_class_out = outgoing[classes, np.arange(num_words)]
    same_class_in = incoming[classes, np.arange(num_words)]

    # Most words are rare and share a few small counts, so evaluate each distinct count only once.
    unique_counts, inverse = np.unique(totals, return_inverse=True)
    gains = (-2 * _n_log_n_delta(class_totals, unique_counts[:, None]))[inverse]
    removal_gains = _n_log_n_delta(
        diagonal[classes], -same_class_out - same_class_in - self_loops
    ) - 2 * _n_log_n_delta(class_totals[classes], -totals)
    bounds = np.searchsorted(contexts, np.arange(2 * num_classes + 3))
    for direction, (matrix, reverse_counts) in enumerate(
        [(class_bigrams, same_class_in), (class_bigrams.T, same_class_out)]
    ):
        # Half of all counts are 1, so handle those with a single matrix multiplication.
        gains += (context_counts[direction, :num_classes] == 1).T.astype(
            float
        ) @ _n_log_n_delta(matrix, 1).T
        for context_class in range(num_classes):
            entries = slice(
                *bounds[direction * (num_classes + 1) + context_class :][:2]
            )
            word_ids, n = words[entries], counts[entries]
            unique_counts, inverse = np.unique(n[n > 1], return_inverse=True)
            gains[word_ids[n > 1]] += _n_log_n_delta(
                matrix[:, context_class], unique_counts[:, None]
            )[inverse]
            cell = matrix[classes[word_ids], context_class]
            reverse = reverse_counts[word_ids]
            removal_gains[word_ids] += _n_log_n_delta(cell, -n) * (
                classes[word_ids] != context_class
            )
            # Correct the cells between the old and new class, which the move both decrements and increments.
            overlap = np.flatnonzero(reverse)
            gains[word_ids[overlap], context_class] += _n_log_n_delta(
                cell[overlap] - n[overlap], reverse[overlap]
            ) - _n_log_n_delta(cell[overlap], reverse[overlap])

    # The new class's diagonal cell receives outgoing, incoming and self-loop counts.
    target, word = np.nonzero((outgoing > 0) & (incoming > 0) | (self_loops > 0))
    cell = diagonal[target]
    forward = outgoing[target, word]
    reverse = incoming[target, word]
    gains[word, target] += _n_log_n_delta(
        cell + forward, reverse + self_loops[word]
    ) - _n_log_n_delta(cell, reverse)
    gains += removal_gains[:, None]
    gains[np.arange(num_words), classes] = 0
    return gains


def find_best_moves(
    class_bigrams: np.ndarray,
    classes: np.ndarray,
    contexts: np.ndarray,
    words: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words to reassign, based on ``move_gains``, and their new classes. No word enters or leaves class 0.

    A rare word's few contexts always fit some class by chance. To avoid overfitting, the gain is discounted by
    one occurrence's share, and the remainder must exceed the cost of encoding a class, ``log(num_classes)``.
    """
    frequencies = np.bincount(words, counts, len(classes)) / 2
    is_candidate = (frequencies > 1) & (classes > 0)
    candidates = np.flatnonzero(is_candidate)
    mask = is_candidate[words]
    gains = move_gains(
        class_bigrams,
        classes[candidates],
        contexts[mask],
        (np.cumsum(is_candidate) - 1)[words[mask]],
        counts[mask],
    )
    gains[:, 0] = 0
    should_move = gains.max(1) * (1 - 1 / frequencies[candidates]) > np.log(
        len(class_bigrams)
    )
    return candidates[should_move], gains[should_move].argmax(1)

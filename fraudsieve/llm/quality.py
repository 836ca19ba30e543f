"""Text quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Hashed words, word bigrams and character n-grams each have a learned embedding. A text is represented by its mean
embedding, averaged per feature family so that the more numerous n-grams do not outweigh the words. A softmax
layer maps this to class probabilities. Training runs stochastic gradient descent on shards in parallel and
averages their parameters after each round. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

from fraudsieve.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64
from fraudsieve.llm.frames import (
    AliasedTable,
    BroadcastObject,
    add_by_chunk,
    iter_chunks,
    map_groups,
    materialize,
)
from fraudsieve.llm.words import Words, as_strings, code_points

THRESHOLD = 0.7
CHUNK_BYTES = 1 << 18
MAX_PARAMETERS = 1 << 24
AVERAGED_BLOCKS = 32
_PARAMETER_BLOCK_SCHEMA = "block int, shard int, rows long, values binary"
# Sentinel hashes for the end of a text and for any bigram of two identical words.
_END = np.uint64(1)
_SAME_WORD_TWICE = np.uint64(2)

FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes text features into ``2 ** bits`` buckets. Even an empty text produces features."""

    bits: int = 18
    shortest: int = 2
    longest: int = 4

    def families(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bucket ids and per-text start and stop offsets for words, bigrams and each character n-gram length."""
        words = Words.of(texts)
        tokens = np.insert(words.hashes(), words.bounds[1:], _END)
        offsets = lengths_to_offsets(words.counts + 1)
        prev_tokens = np.roll(tokens, 1)
        bigrams = np.where(
            prev_tokens == tokens,
            _SAME_WORD_TWICE,
            prev_tokens * np.uint64(GOLDEN_RATIO_64) + tokens,
        )
        for hashes in (tokens, bigrams):
            yield self._buckets(mix64(np.append(hashes, _END))), offsets[:-1], offsets[
                1:
            ]

        padded = [f" {text}{' ' * self.longest}" for text in as_strings(texts)]
        codes = code_points(padded).view(np.uint64)
        offsets = lengths_to_offsets(list(map(len, padded)))
        hashes = (codes + np.uint64(1)) * np.uint64(GOLDEN_RATIO_64)
        for length in range(1, self.longest + 1):
            if length > 1:
                hashes = hashes[:-1] + codes[length - 1 :]
                hashes *= np.uint64(GOLDEN_RATIO_64)
            if length >= self.shortest:
                yield self._buckets(hashes), offsets[:-1], offsets[1:] - self.longest

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.bits)).view(np.int64)

    def bags(self, texts: pa.Array) -> Iterator[FeatureBag]:
        """Yield each text's distinct buckets and their weights in its mean embedding. Families are weighted equally."""
        families = list(self.families(texts))
        for row in range(len(texts)):
            row_buckets = [
                buckets[starts[row] : stops[row]].astype(np.int32)
                for buckets, starts, stops in families
            ]
            distinct, counts = zip(
                *(np.unique(features, return_counts=True) for features in row_buckets)
            )
            buckets, inverse = np.unique(np.concatenate(distinct), return_inverse=True)
            weights = np.concatenate([count / count.sum() for count in counts]) / len(
                families
            )
            yield buckets, np.bincount(inverse, weights).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class QualityModel:
    """A fitted binary classifier. ``examples`` is the number of training rows."""

    features: SubwordHasher
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    examples: int = 0

    def parameters(self) -> np.ndarray:
        return np.concatenate([self.vectors.ravel(), self.output.ravel(), self.bias])

    def with_parameters(
        self, parameters: np.ndarray, num_examples: int
    ) -> QualityModel:
        vectors, output, bias = np.split(
            parameters, [self.vectors.size, -len(self.bias)]
        )
        reshaped = vectors.reshape(self.vectors.shape), output.reshape(
            self.output.shape
        )
        return QualityModel(self.features, *reshaped, bias, num_examples)

    def learn(self, bag: FeatureBag, label: int, learning_rate: float) -> None:
        """Apply one in-place gradient descent step on the cross-entropy loss."""
        buckets, weights = bag
        vectors = self.vectors.take(buckets, axis=0)
        mean = weights @ vectors
        error = _softmax(mean @ self.output + self.bias)
        error[label] -= 1
        # Normalize the step so the mean embedding moves as far for long texts (tiny weights) as for short ones.
        vectors -= np.outer(
            weights * (learning_rate / (weights @ weights)), self.output @ error
        )
        self.vectors[buckets] = vectors
        self.output[:] -= learning_rate / 10 * np.outer(mean, error)
        self.bias[:] -= learning_rate / 10 * error

    def _scored(
        self, table: AliasedTable, text_col: str, threshold: float, drop_cols: list[str]
    ) -> DataFrame:
        # The output layer is linear and softmax only needs the logit difference, so one margin per bucket suffices.
        margins = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        broadcast_margins = BroadcastObject(table.rows.sparkSession, margins)
        hasher = self.features
        text_alias = table.alias(text_col)
        bias = float(self.bias[1] - self.bias[0])

        def score_chunk(chunk: pa.RecordBatch) -> list:
            means = []
            for buckets, starts, stops in hasher.families(chunk[text_alias]):
                offsets = np.column_stack([starts, stops]).ravel()
                means.append(
                    np.add.reduceat(broadcast_margins.value.take(buckets), offsets)[::2]
                    / (stops - starts)
                )
            margin = np.mean(means, axis=0) + bias
            return [_softmax(np.column_stack([np.zeros_like(margin), margin]))[:, 1]]

        scored = add_by_chunk(
            table.rows, score_chunk, "score double", text_alias, CHUNK_BYTES, drop_cols
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def score(
        self, docs: DataFrame, text_col: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Replace the text column with ``score`` (probability of label 1) and ``predicted`` (1 if score >= threshold).

        The score depends only on the full text; null is treated as empty. Existing ``score`` and ``predicted``
        columns are overwritten and all others are preserved.
        """
        table = AliasedTable(docs)
        text_alias = table.alias(text_col)
        scored = self._scored(table, text_col, threshold, [text_alias]).withColumn(
            text_alias, lit(None)
        )
        return table.restore(scored, "score", "predicted").drop(text_col)

    def keep_accepted(
        self, docs: DataFrame, text_col: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows scoring at least ``threshold``, unchanged. An untrained model keeps all rows."""
        if not self.examples:
            return docs
        table = AliasedTable(docs)
        return table.restore(
            self._scored(table, text_col, threshold, []).filter("predicted = 1")
        )


def _average_parameters(batch: pa.RecordBatch, groups: np.ndarray) -> list:
    """Average each parameter block across shards, weighting by row count and summing in shard order."""
    counts = batch["rows"].to_pylist()
    values = batch["values"]
    means = []
    for start, stop in itertools.pairwise(groups):
        total = sum(counts[start:stop])
        mean = sum(
            np.frombuffer(values[i].as_buffer(), np.float32) * (counts[i] / total)
            for i in range(start, stop)
        )
        means.append((batch["block"][start].as_py(), None, total, mean.tobytes()))
    return list(zip(*means))


@dataclass(frozen=True)
class QualityTrainer:
    """Trains a ``QualityModel`` on up to ``max_examples`` labelled rows, sampled by lowest hash of id and label.

    In each round, every shard runs its share of ``max_examples`` steps, cycling through its rows if it has
    fewer, so small datasets get as many updates as large ones.
    """

    features: SubwordHasher = SubwordHasher()
    dimensions: int = 8
    max_examples: int = 16_000
    shards: int = 8
    rounds: int = 2
    rate: float = 0.5
    seed: int = 0

    def _examples(
        self,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str,
        text_col: str,
        label_col: str,
    ) -> DataFrame:
        texts = docs.select(
            col(id_col).alias("id"), coalesce(text_col, lit("")).alias("text")
        )
        valid_labels = labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        valid_labels = (
            valid_labels.filter(col("label").isin(0, 1))
            .distinct()
            .join(texts.select("id").distinct(), "id")
        )
        ranked = valid_labels.withColumn(
            "rank", xxhash64(lit(self.seed), "id", "label")
        )
        sampled = materialize(ranked.orderBy("rank").limit(self.max_examples), "chosen")
        examples = (
            texts.join(broadcast(sampled), "id")
            .groupBy("rank", "label")
            .agg(F.min("text").alias("text"))
        )
        return materialize(
            examples.withColumn("shard", pmod("rank", lit(self.shards))), "examples"
        )

    def _run_shard(
        self, model: QualityModel, examples: pa.RecordBatch, round_no: int
    ) -> QualityModel:
        model = model.with_parameters(model.parameters(), model.examples)
        bags = [
            bag
            for chunk in iter_chunks([examples], "text", CHUNK_BYTES)
            for bag in self.features.bags(chunk["text"])
        ]
        labels = examples["label"].to_pylist()
        steps = max(self.max_examples // self.shards, len(bags))
        rng = np.random.default_rng([self.seed, round_no, examples["shard"][0].as_py()])
        row_indices = itertools.chain.from_iterable(
            rng.permutation(len(bags)) for _ in itertools.count()
        )
        for step, row in zip(range(steps), row_indices):
            model.learn(
                bags[row],
                labels[row],
                self.rate * (1 - (round_no + step / steps) / self.rounds),
            )
        return model

    def _run_round(
        self, model: QualityModel, examples: DataFrame, round_no: int
    ) -> QualityModel:
        broadcast_model = BroadcastObject(examples.sparkSession, model)

        def train_shards(batch: pa.RecordBatch, groups: np.ndarray) -> list:
            rows = []
            for start, stop in itertools.pairwise(groups):
                fitted = self._run_shard(
                    broadcast_model.value, batch[start:stop], round_no
                )
                blocks = enumerate(np.array_split(fitted.parameters(), AVERAGED_BLOCKS))
                shard = batch["shard"][start].as_py()
                rows += [
                    (block_id, shard, stop - start, block.tobytes())
                    for block_id, block in blocks
                ]
            return list(zip(*rows))

        trained = map_groups(
            examples, ["shard"], train_shards, _PARAMETER_BLOCK_SCHEMA, order=["rank"]
        )
        averaged = map_groups(
            trained,
            ["block"],
            _average_parameters,
            _PARAMETER_BLOCK_SCHEMA,
            order=["shard"],
        )
        means = materialize(averaged, "parameters").toArrow().sort_by("block")
        if not means.num_rows:
            return model
        parameters = np.frombuffer(b"".join(means["values"].to_pylist()), np.float32)
        return model.with_parameters(parameters, means["rows"][0].as_py())

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
    ) -> QualityModel:
        """Fit a model on the documents labelled 0 or 1. The result is independent of input partitioning.

        Null ids and null or other labels are skipped. An id with both labels yields one example per label,
        duplicate rows count once, and the lexicographically smallest text is used if an id has several.
        With no training examples, every score is 0.5.
        """
        if self.dimensions << self.features.bits > MAX_PARAMETERS:
            raise ValueError(
                f"A model is sent to every task, so it may hold at most {MAX_PARAMETERS} numbers"
            )
        output = np.random.default_rng(self.seed).standard_normal(
            (self.dimensions, 2)
        ) / np.sqrt(self.dimensions)
        vectors = np.zeros((1 << self.features.bits, self.dimensions), np.float32)
        model = QualityModel(
            self.features, vectors, output.astype(np.float32), np.zeros(2, np.float32)
        )
        examples = self._examples(docs, labels, id_col, text_col, label_col)
        for round_no in range(self.rounds):
            model = self._run_round(model, examples, round_no)
        return model

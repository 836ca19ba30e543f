"""A class-based bigram language model (Brown et al., 1992), estimated from a full corpus.

    P(word | previous word) = P(word class | previous class) * P(word | word class)

Every training word is clustered by its own contexts, and the vocabulary remains a distributed table.
Classes are initialized by clustering a small table of units: frequent words, plus all other words grouped by
suffix. After that, suffixes are used only for out-of-vocabulary words. Scoring uses a broadcast lookup for
frequent words and a join for the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    log10,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    substring,
)

from fraudsieve.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    to_list_array,
    unpack_list_array,
)
from fraudsieve.llm.exchange import exchange
from fraudsieve.llm.frames import (
    AliasedTable,
    BroadcastObject,
    add_by_chunk,
    iter_chunks,
    map_stream,
    materialize,
)
from fraudsieve.llm.packed_rows import batch_by_size
from fraudsieve.llm.word_exchange import HASH_BITS, Bigrams
from fraudsieve.llm.words import Words
from fraudsieve.runtime import create_local_df

EMISSION_PSEUDOCOUNT = 0.1
TRANSITION_PRIOR = 20.0
SUFFIX_BYTES = 3
MAX_UNITS = 4096
CHUNK_BYTES = 4 << 20
WORDS_PER_BATCH = 1 << 19

# Words are never empty, so the empty string can serve as the end-of-text token.
END_TOKEN = b""


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize and dictionary-encode texts, returning the dictionary, token IDs and per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    encoded = words.strings().dictionary_encode()
    dictionary = pa.concat_arrays(
        [encoded.dictionary, pa.array([END_TOKEN], pa.large_binary())]
    )
    token_ids = np.insert(
        encoded.indices.to_numpy(), words.bounds[1:], len(dictionary) - 1
    )
    return dictionary, token_ids, lengths_to_offsets(words.counts + 1)


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return each value's index in ``value_set``, or ``len(value_set)`` if it is missing."""
    return pc.index_in(values, value_set).fill_null(len(value_set)).to_numpy()


@dataclass(frozen=True)
class ClusteringUnits:
    """Units for the initial clustering: the end token, frequent words, frequent suffixes and one catch-all unit."""

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 1

    def of(self, tokens: pa.Array) -> np.ndarray:
        word_ids = _lookup_indices(tokens, self.words)
        suffix_ids = len(self.words) + _lookup_indices(
            pc.binary_slice(tokens, -SUFFIX_BYTES), self.endings
        )
        return np.where(word_ids < len(self.words), word_ids, suffix_ids).astype(
            np.int64
        )

    def keys(self, tokens: pa.Array) -> np.ndarray:
        """Pack each token's unit (high bits) and hash (low bits) into a key. The end token has key 0."""
        words = Words.of(tokens)
        hashes = np.zeros(len(tokens), np.int64)
        hashes[words.counts > 0] = words.hashes() >> (64 - HASH_BITS)
        return self.of(tokens) << HASH_BITS | hashes

    def keyed_tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        dictionary, token_ids, _ = _tokenize(texts)
        return self.keys(dictionary), token_ids


@dataclass(frozen=True)
class ModelTables:
    """Model lookup tables whose size is bounded regardless of corpus size."""

    units: ClusteringUnits
    unit_classes: np.ndarray
    log_transitions: np.ndarray
    log_class_sizes: np.ndarray
    frequent_words: pa.Array
    frequent_counts: np.ndarray
    frequent_classes: np.ndarray

    @property
    def code_type(self) -> np.dtype:
        """The dtype of token codes. A code is the class, offset by the number of classes if inferred from a suffix."""
        return np.min_scalar_type(2 * len(self.log_class_sizes))

    def partial_scores(self, texts: pa.Array) -> list:
        """Return each text's token count, token codes, frequent-word log count sum and rare words to look up."""
        dictionary, token_ids, offsets = _tokenize(texts)
        indices = _lookup_indices(dictionary, self.frequent_words)
        counts = np.append(self.frequent_counts, 0)[indices]
        fallbacks = self.unit_classes[self.units.of(dictionary)] + len(
            self.log_class_sizes
        )
        codes = np.where(
            counts > 0, np.append(self.frequent_classes, 0)[indices], fallbacks
        ).astype(self.code_type)
        log_counts = np.where(counts > 0, np.log10(counts + EMISSION_PSEUDOCOUNT), 0)
        is_rare = (counts == 0)[token_ids]
        rare_counts = np.add.reduceat(is_rare, offsets[:-1], dtype=np.int64)
        return [
            np.diff(offsets),
            to_binary_array(offsets * codes.itemsize, codes[token_ids].view(np.uint8)),
            np.add.reduceat(log_counts[token_ids], offsets[:-1]),
            to_list_array(
                lengths_to_offsets(rare_counts), dictionary.take(token_ids[is_rare])
            ),
        ]

    def log_steps(self, codes: pa.Array, overrides: pa.Array) -> np.ndarray:
        """Return the class-dependent part of each text's score.

        ``overrides`` has one entry per rare word found in the vocabulary, encoded as
        ``position * num_classes + word_class``, where ``position`` is its index among the text's rare words.
        """
        num_classes, (offsets, data) = len(self.log_class_sizes), unpack_binary_array(
            codes
        )
        offsets = offsets // self.code_type.itemsize
        codes = data.view(self.code_type)
        classes = codes % num_classes
        rare_indices = np.flatnonzero(codes >= num_classes)
        override_offsets, overrides = unpack_list_array(overrides)
        rare_starts = np.repeat(
            np.searchsorted(rare_indices, offsets[:-1]), np.diff(override_offsets)
        )
        classes[rare_indices[rare_starts + overrides // num_classes]] = (
            overrides % num_classes
        )
        # Every text has a trailing end token, so after the roll each text's first word is preceded by one.
        log_terms = (
            self.log_transitions[np.roll(classes, 1), classes]
            - self.log_class_sizes[classes]
        )
        return np.add.reduceat(log_terms, offsets[:-1])


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``vocabulary`` has ``word``, ``n`` and ``word_class`` for every distinct training token."""

    vocabulary: DataFrame
    tables: ModelTables
    tokens: int
    types: int

    def word_classes(self) -> DataFrame:
        """Return every vocabulary word with its count and ``word_class``."""
        return self.vocabulary.withColumn("word", col("word").cast("string"))

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace the text column with ``n_tokens``, ``n_known``, ``score``, ``perplexity`` and ``base_score``.

        ``score`` is the text's log10 probability, and ``base_score`` is the equivalent under a unigram model with
        the same smoothing. Null or empty text is scored as one end token, and long text is not truncated. Rows
        are scored independently of their IDs, and empty input produces empty output.
        Existing columns with those five names are overwritten; other columns are preserved.
        """
        table = AliasedTable(docs)
        broadcast_tables = BroadcastObject(docs.sparkSession, self.tables)
        text = table.alias(text_col)
        partial = add_by_chunk(
            table.rows,
            lambda chunk: broadcast_tables.value.partial_scores(chunk[text]),
            "n_tokens long, codes binary, log_counts double, rare array<binary>",
            text,
            CHUNK_BYTES,
            drop=[text],
        )
        partial = materialize(
            partial.withColumn("row", monotonically_increasing_id()), "partial-scores"
        )

        # Join only rare words to avoid skew from hot keys. The inner join drops out-of-vocabulary words.
        matched = partial.select("row", posexplode("rare").alias("at", "word")).join(
            self.vocabulary, "word"
        )
        gain = log10(col("n") / EMISSION_PSEUDOCOUNT + 1)
        overrides = collect_list(
            col("at").cast("long") * len(self.tables.log_class_sizes)
            + col("word_class")
        )
        known = matched.groupBy("row").agg(
            count("*").alias("found"),
            F.sum(gain).alias("gain"),
            overrides.alias("placed"),
        )
        joined = (
            partial.withColumn("rare", size("rare"))
            .join(known, "row", "left")
            .fillna(0, ["found", "gain"])
        )
        joined = add_by_chunk(
            joined,
            lambda chunk: [
                broadcast_tables.value.log_steps(chunk["codes"], chunk["placed"])
            ],
            "log_steps double",
            "codes",
            drop=["codes", "placed"],
        )

        log_counts = (
            col("log_counts")
            + col("rare") * np.log10(EMISSION_PSEUDOCOUNT)
            + col("gain")
        )
        score = log_counts + col("log_steps")
        metrics = {
            "n_known": col("n_tokens") - col("rare") + col("found"),
            "score": score,
            "perplexity": F.pow(10, -score / col("n_tokens")),
            "base_score": log_counts
            - col("n_tokens")
            * np.log10(self.tokens + EMISSION_PSEUDOCOUNT * (self.types + 1)),
        }
        return table.restore(
            joined.withColumns(metrics | {text: lit(None)}), "n_tokens", *metrics
        ).drop(text_col)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_chunk(chunk: pa.RecordBatch) -> pa.Table:
        dictionary, token_ids, _ = _tokenize(chunk["text"])
        return pa.table({"word": dictionary, "n": np.bincount(token_ids)})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        chunk_counts = map(count_chunk, iter_chunks(batches, "text", CHUNK_BYTES))
        for counts in map(
            pa.concat_tables, batch_by_size(chunk_counts, len, WORDS_PER_BATCH)
        ):
            words = counts["word"].combine_chunks().dictionary_encode()
            yield [
                words.dictionary,
                np.bincount(words.indices.to_numpy(), counts["n"].to_numpy()).astype(
                    np.int64
                ),
            ]

    return (
        map_stream(texts, count_partition, "word binary, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _select_units(
    vocabulary: DataFrame, top_words: pa.Array, max_words: int, max_suffixes: int
) -> ClusteringUnits:
    selected = [
        END_TOKEN,
        *[word for word in top_words[: max_words + 1].to_pylist() if word != END_TOKEN][
            :max_words
        ],
    ]
    unit_words = pa.array(selected, pa.large_binary())
    selected_df = create_local_df(vocabulary.sparkSession, zip(selected), "word binary")
    remaining_df = vocabulary.join(broadcast(selected_df), "word", "anti")
    suffix = substring("word", -SUFFIX_BYTES, SUFFIX_BYTES).alias("ending")
    suffix_counts = remaining_df.groupBy(suffix).agg(F.sum("n").alias("n"))
    top_suffixes = (
        suffix_counts.orderBy(desc("n"), "ending").limit(max_suffixes).toArrow()
    )
    return ClusteringUnits(
        unit_words, top_suffixes["ending"].combine_chunks().cast(pa.large_binary())
    )


def _get_top_words(vocabulary: DataFrame, limit: int) -> tuple[pa.Array, pa.Table]:
    top_rows = vocabulary.orderBy(desc("n"), "word").limit(limit).toArrow()
    return top_rows["word"].combine_chunks().cast(pa.large_binary()), top_rows


def fit_class_model(
    docs: DataFrame,
    text_col: str = "text",
    classes: int = 64,
    word_units: int = 1536,
    ending_units: int = 1024,
    sweeps: int = 6,
    broadcast_words: int = 1 << 18,
) -> ClassModel:
    """Fit a model by counting and clustering words. Tokens are ASCII-lowercased words plus one end token per text.

    Emissions add a pseudocount of 0.1 to each word and to one unseen word per class. Transitions are smoothed
    towards the class frequencies, so no probability is zero. Null texts are treated as empty, rows are not
    deduplicated, and empty input produces an empty vocabulary. ``broadcast_words`` does not affect scores.

    ``word_units`` and ``ending_units`` set the number of words and suffixes in the initial clustering. Up to
    ``sweeps`` passes over the full vocabulary follow. An out-of-vocabulary word gets the most common class among
    the words grouped under its suffix. Texts are never truncated. Frequency ties are broken by ascending byte
    order, and class ties by the lowest class ID.
    """
    if word_units + ending_units > MAX_UNITS or classes < 2:
        raise ValueError(
            f"A model has at least two classes and starts from at most {MAX_UNITS} units"
        )
    texts = docs.select(col(text_col).alias("text"))
    word_counts = materialize(_count_words(texts), "word-counts")
    vocab_size, num_tokens = word_counts.agg(
        count("*"), coalesce(F.sum("n"), lit(0))
    ).first()
    units = _select_units(
        word_counts,
        _get_top_words(word_counts, word_units + 1)[0],
        word_units,
        ending_units,
    )
    words = add_by_chunk(
        word_counts, lambda chunk: [units.keys(chunk["word"])], "key long", "word"
    )
    with Bigrams.of(
        texts, units.keyed_tokens, words, vocab_size, num_tokens, len(units), classes
    ) as bigrams:
        initial_classes = exchange(bigrams.by_unit(), classes, sweeps)
        word_classes, pairs = bigrams.exchange(initial_classes, sweeps)
    clustered_words = words.join(word_classes, "key").withColumn(
        "unit", shiftright("key", HASH_BITS)
    )
    vocabulary = materialize(clustered_words.drop("key"), "vocabulary")

    member_counts = np.zeros((len(units), classes))
    counts = vocabulary.groupBy("unit", "word_class").count().toArrow()
    member_counts[counts["unit"].to_numpy(), counts["word_class"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    unit_classes = np.where(
        member_counts.any(axis=1), member_counts.argmax(axis=1), initial_classes
    )
    sizes = pairs.sum(1) + EMISSION_PSEUDOCOUNT * (member_counts.sum(0) + 1)
    transitions = (pairs + TRANSITION_PRIOR * sizes / sizes.sum()) / (
        pairs.sum(1, keepdims=True) + TRANSITION_PRIOR
    )
    top_words, top_rows = _get_top_words(
        vocabulary, max(broadcast_words, word_units + 1)
    )
    counts_and_classes = top_rows["n"].to_numpy(), top_rows["word_class"].to_numpy()
    tables = ModelTables(
        units,
        unit_classes,
        np.log10(transitions),
        np.log10(sizes),
        top_words,
        *counts_and_classes,
    )
    return ClassModel(vocabulary.drop("unit"), tables, num_tokens, vocab_size)

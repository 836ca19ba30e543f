"""Exact substring deduplication of a corpus using super-k-mer partitioning.

Identical word windows have the same minimiser: the minimum hash over their word n-grams. Consecutive
windows usually share a minimiser, so they are shuffled to its bucket as one string (a super-k-mer), and
each word is shuffled about three times instead of once per window. Each bucket then sorts its
windows and compares their bytes, so the counts are exact.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, shiftleft, sort_array

from fraudsieve.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    mix64,
    rolling_hash,
    rolling_min,
    run_offsets,
    argsort_by_top_bits,
)
from fraudsieve.llm.frames import (
    AliasedTable,
    BroadcastObject,
    add_by_chunk,
    make_batch_builder,
    map_chunks,
    materialize,
    text_key,
)
from fraudsieve.llm.words import Words
from fraudsieve.runtime import get_target_parallelism

WINDOW_WORDS = 35
MINIMISER_WORDS = 5
WORDS_PER_BUCKET = 1 << 20
CHUNK_BYTES = 4 << 20

# Frequent n-grams are detected by sampling every 61st position. They affect only bucket assignment, never the result.
PROBE_STRIDE = 61
MIN_PROBES = 16
MAX_FREQUENT = 1 << 20
FREQUENT_SLOTS = 1 << 23

# Location of a super-k-mer. A start of NO_LOCATION marks the representative of several known duplicates.
LOCATION_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("check", "<i4"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("bytes", "<i4"),
    ]
)
NO_LOCATION = -1
REPEAT_SCHEMA = "doc long, check int, start int, windows int"


@dataclass(frozen=True)
class WindowPartitioner:
    """Assigns windows to buckets by minimiser. Frequent n-grams rank last as minimisers to avoid bucket skew."""

    window: int
    run: int
    buckets: int
    frequent: np.ndarray

    @classmethod
    def survey(cls, texts: DataFrame, window: int) -> WindowPartitioner:
        ngram_size = min(MINIMISER_WORDS, window)

        def sample_ngrams(chunk: pa.RecordBatch) -> list:
            hashes = _run_hashes(Words.of(chunk["text"]), ngram_size)
            sampled, counts = np.unique(
                hashes[::PROBE_STRIDE].view(np.int64), return_counts=True
            )
            return [
                pa.concat_arrays([pa.array(sampled), pa.nulls(1, pa.int64())]),
                np.append(counts, len(hashes)),
            ]

        # The row with a null "run" holds the total number of positions.
        counts = (
            map_chunks(texts.select("text"), sample_ngrams, "run long, n long")
            .groupBy("run")
            .agg(F.sum("n").alias("n"))
        )
        top_ngrams = (
            counts.filter(col("n") >= MIN_PROBES)
            .orderBy(desc("n"), "run")
            .limit(MAX_FREQUENT)
            .toArrow()
        )
        num_positions = top_ngrams["n"][0].as_py() if top_ngrams.num_rows else 0
        replication = 1 + 2 * (window - 1) / (window - ngram_size + 2)
        num_buckets = max(
            get_target_parallelism(texts.sparkSession),
            math.ceil(num_positions * replication / WORDS_PER_BUCKET),
        )
        is_frequent = np.zeros(FREQUENT_SLOTS, bool)
        is_frequent[top_ngrams["run"].drop_null().to_numpy() % FREQUENT_SLOTS] = True
        return cls(window, ngram_size, num_buckets, np.packbits(is_frequent))

    def super_kmers(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, window count and bucket id of each super-k-mer."""
        hashes = _run_hashes(words, self.run)
        is_frequent = np.unpackbits(self.frequent)[
            hashes.view(np.int64) & (FREQUENT_SLOTS - 1)
        ]
        ranks = (hashes >> 1) | (is_frequent.astype(np.uint64) << 63)
        window_starts = words.windows(self.window)
        minimisers = rolling_min(ranks, self.window - self.run + 1)[window_starts]
        is_start = np.ones(len(window_starts), bool)
        is_start[1:] = (minimisers[1:] != minimisers[:-1]) | (
            np.diff(window_starts) != 1
        )
        bounds = run_offsets(is_start)
        bucket_ids = mix64(minimisers[bounds[:-1]]) % np.uint64(self.buckets)
        return window_starts[bounds[:-1]], np.diff(bounds), bucket_ids.astype(np.int64)


def _run_hashes(words: Words, ngram_size: int) -> np.ndarray:
    return mix64(rolling_hash(words.hashes(), ngram_size))


def _deduplicate_super_kmers(
    locations: np.ndarray, super_kmers: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate super-k-mers. Return the duplicates' locations, and the distinct entries' indices and locations."""
    codes = super_kmers.dictionary_encode().indices.to_numpy()
    counts = np.bincount(codes)
    distinct_rows = np.empty(len(counts), np.int64)
    distinct_rows[codes] = np.arange(len(codes))
    distinct_locations = locations[distinct_rows]
    distinct_locations["start"][counts > 1] = NO_LOCATION
    return (
        locations[(counts[codes] > 1) & (locations["start"] != NO_LOCATION)],
        distinct_rows,
        distinct_locations,
    )


def _pack_buckets(chunk: pa.RecordBatch, partitioner: WindowPartitioner) -> list:
    """Build one compressed payload per bucket. Duplicates within the chunk are serialized without their text."""
    words = Words.of(chunk["text"])
    first_words, window_counts, bucket_ids = partitioner.super_kmers(words)
    word_bounds, normalized = words.single_spaced()
    starts = word_bounds[first_words]
    ends = word_bounds[first_words + window_counts + partitioner.window - 1]
    text = normalized.tobytes()
    super_kmers = pa.array(
        [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.large_binary(),
    )

    rows = np.searchsorted(words.bounds, first_words, "right") - 1
    locations = np.empty(len(first_words), LOCATION_DTYPE)
    locations["doc"], locations["check"] = (
        chunk["doc"].to_numpy()[rows],
        chunk["check"].to_numpy()[rows],
    )
    locations["start"], locations["windows"], locations["bytes"] = (
        first_words - words.bounds[rows],
        window_counts,
        ends - starts,
    )
    duplicates, distinct_rows, locations = _deduplicate_super_kmers(
        locations, super_kmers
    )
    duplicates["bytes"] = 0

    duplicate_bucket_ids = mix64(duplicates["doc"].astype(np.uint64)) % np.uint64(
        partitioner.buckets
    )
    bucket_ids = np.concatenate(
        [bucket_ids[distinct_rows], duplicate_bucket_ids.astype(np.int64)]
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids, locations = (
        bucket_ids[order],
        np.concatenate([locations, duplicates])[order],
    )
    _, data = unpack_binary_array(
        super_kmers.take(distinct_rows[order[order < len(distinct_rows)]])
    )
    offsets = lengths_to_offsets(locations["bytes"])
    bounds = run_offsets(np.diff(bucket_ids, prepend=-1) != 0)
    payloads = [
        locations[start:stop].tobytes() + data[offsets[start] : offsets[stop]].tobytes()
        for start, stop in itertools.pairwise(bounds)
    ]
    codec = pa.Codec("zstd", 1)
    compressed = [codec.compress(payload, asbytes=True) for payload in payloads]
    return [
        bucket_ids[bounds[:-1]],
        np.diff(bounds),
        list(map(len, payloads)),
        compressed,
    ]


def _unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    codec = pa.Codec("zstd")
    locations, data = [], []
    for count, size, compressed in zip(
        batch["count"].to_pylist(), batch["size"].to_pylist(), batch["packed"]
    ):
        payload = np.frombuffer(
            codec.decompress(compressed.as_buffer(), size), np.uint8
        )
        locations.append(payload[: count * LOCATION_DTYPE.itemsize])
        data.append(payload[count * LOCATION_DTYPE.itemsize :])
    return np.concatenate(locations).view(LOCATION_DTYPE), np.concatenate(data)


def _find_repeated_windows(
    words: Words, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of duplicate windows, found by sorting on hash and comparing the bytes of adjacent windows."""
    text = words.data.tobytes()
    is_repeated = np.zeros(len(window_starts), bool)
    unresolved = np.arange(len(window_starts))
    for seed in itertools.count():
        order, matches_previous = argsort_by_top_bits(
            mix64(rolling_hash(words.hashes(seed), width)[window_starts[unresolved]])
        )
        candidates = np.flatnonzero(matches_previous)
        pairs = unresolved[order[candidates - 1]], unresolved[order[candidates]]
        spans = [
            offsets.tolist()
            for side in pairs
            for offsets in _byte_spans(words, window_starts[side], width)
        ]
        is_equal = np.array(
            [
                text[start_a:end_a] == text[start_b:end_b]
                for start_a, end_a, start_b, end_b in zip(*spans)
            ],
            bool,
        )
        is_repeated[pairs[0][is_equal]] = is_repeated[pairs[1][is_equal]] = True
        if is_equal.all():
            return is_repeated
        # A hash collision can separate identical windows, so retry the affected groups with a new seed.
        hash_groups = np.cumsum(~matches_previous)
        unresolved = unresolved[
            order[np.isin(hash_groups, hash_groups[candidates[~is_equal]])]
        ]


def _byte_spans(
    words: Words, window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    return words.starts[window_starts], words.ends[window_starts + width - 1]


def _find_bucket_repeats(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    """Yield the locations of a bucket's repeated windows. Only its distinct super-k-mers are held in memory."""
    locations = np.empty(0, LOCATION_DTYPE)
    super_kmers = pa.array([], pa.large_binary())
    for batch in batches:
        batch_locations, data = _unpack(batch)
        yield batch_locations[batch_locations["bytes"] == 0]
        batch_locations = batch_locations[batch_locations["bytes"] > 0]
        super_kmers = pa.concat_arrays(
            [
                super_kmers,
                to_binary_array(lengths_to_offsets(batch_locations["bytes"]), data),
            ]
        )
        duplicates, distinct_rows, locations = _deduplicate_super_kmers(
            np.concatenate([locations, batch_locations]), super_kmers
        )
        super_kmers = super_kmers.take(distinct_rows)
        yield duplicates

    words = Words(*unpack_binary_array(super_kmers))
    window_starts = words.windows(width)
    repeated_starts = window_starts[_find_repeated_windows(words, window_starts, width)]
    bounds = run_offsets(np.diff(repeated_starts, prepend=-2) != 1)
    first_words = repeated_starts[bounds[:-1]]
    rows = np.searchsorted(words.bounds, first_words, "right") - 1
    repeats = locations[rows]
    has_location = repeats["start"] != NO_LOCATION
    repeats["start"] += first_words - words.bounds[rows]
    repeats["windows"] = np.diff(bounds)
    yield repeats[has_location]


def find_repeats(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find runs of consecutive windows that also occur elsewhere, in texts keyed by ``doc`` and ``check``."""
    if window < 2:
        raise ValueError("A window has at least two words")
    partitioner = BroadcastObject(
        texts.sparkSession, WindowPartitioner.survey(texts, window)
    )
    schema = "bucket long, count int, size long, packed binary"
    payloads = map_chunks(
        texts,
        lambda chunk: _pack_buckets(chunk, partitioner.value),
        schema,
        size=CHUNK_BYTES,
    )
    build_batch = make_batch_builder(REPEAT_SCHEMA)

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for locations in _find_bucket_repeats(batches, window):
            yield build_batch([locations[name] for name in LOCATION_DTYPE.names[:4]])

    return payloads.groupBy("bucket").applyInArrow(process_bucket, REPEAT_SCHEMA)


def _merged(repeats: list[int], window: int) -> list[list[int]]:
    """Convert sorted window runs, bit-packed as (start, count), to word spans, merging overlapping or adjacent ones."""
    spans: list[list[int]] = []
    for repeat in repeats:
        start = repeat >> 32
        stop = start + (repeat & 0xFFFFFFFF) + window - 1
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], stop)
        else:
            spans.append([start, stop])
    return spans


def _remove_repeated_spans(texts: pa.Array, repeats: pa.Array, window: int) -> list:
    words = Words.of(texts)
    data = words.data.tobytes()
    cleaned_texts = texts.cast(pa.large_binary()).to_pylist()
    removed_spans = [
        _merged(row_repeats or [], window) for row_repeats in repeats.to_pylist()
    ]
    for row, spans in enumerate(removed_spans):
        if spans:
            first_word, word_count = words.bounds[row], words.counts[row]
            text_end = words.text_bounds[row + 1] - 1
            offsets = [
                words.starts[first_word + word] if word < word_count else text_end
                for span in spans
                for word in span
            ]
            offsets = [words.text_bounds[row], *offsets, text_end]
            text = b"".join(
                data[start:stop] for start, stop in zip(offsets[0::2], offsets[1::2])
            )
            cleaned_texts[row] = text.rstrip() if spans[-1][1] == word_count else text
    n_removed = [sum(stop - start for start, stop in spans) for spans in removed_spans]
    return [
        cleaned_texts,
        words.counts,
        n_removed,
        [list(map(tuple, spans)) for spans in removed_spans],
    ]


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that occurs more than once in the input.

    All occurrences are removed, including those within one document, and duplicate rows count as repeats. Each
    row is returned with its remaining text, plus ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based,
    half-open word ranges), which overwrite existing columns with those names. Whitespace between retained
    words is preserved. Null, empty and short texts are returned unchanged; ids may be null or duplicated.
    Long texts are not truncated, and an empty input produces no rows.
    """
    table = AliasedTable(docs)
    keyed = table.rows.select("*", *text_key(table[id_col], table[text_col]))
    repeat_runs = find_repeats(
        keyed.select("doc", "check", table[text_col].alias("text")), window
    )
    packed = shiftleft(col("start").cast("long"), 32) + col("windows")
    repeats = materialize(
        repeat_runs.groupBy("doc", "check").agg(
            sort_array(collect_set(packed)).alias("repeats")
        ),
        "repeats",
    )

    text_alias = table.alias(text_col)
    deduplicated = add_by_chunk(
        keyed.join(repeats, ["doc", "check"], "left"),
        lambda chunk: _remove_repeated_spans(
            chunk[text_alias], chunk["repeats"], window
        ),
        "kept binary, n_words long, n_removed long, removed_spans array<struct<start: int, stop: int>>",
        text_alias,
        drop=[text_alias, "doc", "check", "repeats"],
    )
    return table.restore(
        deduplicated.withColumn(text_alias, col("kept").cast("string")),
        "n_words",
        "n_removed",
        "removed_spans",
    )

"""Near-duplicate document detection with Order MinHash (Marçais et al., 2019).

A sketch consists of the few shingles with the smallest hashes, each tagged with its occurrence index and
listed in text order. Two texts share a sketch only if they contain those shingles in the same order. Such
texts become candidate pairs and are verified with a banded alignment of their words.

Only cluster membership is needed, so a bucket skips pairs that are already connected: a group of near
duplicates costs one alignment per member, and no edge that would merge two clusters is skipped. For the same
reason, sketches are processed in waves, and no word sequences are shuffled to buckets that earlier waves
have fully connected.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    unhex,
    xxhash64,
)

from fraudsieve.llm import alignment
from fraudsieve.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    to_list_array,
    unpack_list_array,
    mix64,
    ranges,
    rolling_hash,
    argsort_by_top_bits,
)
from fraudsieve.llm.components import connected_components, with_component
from fraudsieve.llm.frames import (
    AliasedTable,
    add_by_chunk,
    join_salted,
    broadcast_or_salted_join,
    map_groups,
    materialize,
    materialize_with_cleanup,
    with_group_leader,
)
from fraudsieve.llm.words import Words

# Minimum weight of a block member, so that a block is bounded in member count as well as total size.
MIN_WEIGHT = 1024
MAX_BITMAP_BITS = 1 << 16
# A small first wave connects most duplicates. The size of later waves bounds shuffle disk usage.
FIRST_WAVE, WAVE = 12, 26
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHashConfig:
    """Order MinHash parameters. ``block_shingles`` does not affect the results.

    By default, ``threshold`` applies to a word-level alignment. Setting ``aligned_words`` to
    ``shingle_words`` aligns shingles instead, which is stricter: each edited word then counts five times.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    picks: int = 3
    sketches: int = 64
    block_shingles: int = 1 << 22
    aligned_words: int = 1

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two long texts with the given similarity share no sketch.

        Assumes random word substitutions. With the defaults, the false negative rate is 1 in 40 at 0.8, 1 in 2,600
        at 0.85 and under 1 in 10 million at 0.9. Adjacent edits affect fewer shingles, so the rate is lower for them.
        """
        intact_fraction = (2 * similarity / (1 + similarity)) ** (
            self.shingle_words / self.aligned_words
        )
        return (
            1 - (intact_fraction / (2 - intact_fraction)) ** self.picks
        ) ** self.sketches

    def waves(self) -> list[range]:
        """Split the sketch indices into waves, the ranges that are processed together."""
        boundaries = [0, *range(FIRST_WAVE, self.sketches, WAVE), self.sketches]
        return list(itertools.starmap(range, itertools.pairwise(boundaries)))

    @staticmethod
    def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and hashes of each text's lowercased shingles.

        A text with at least one but fewer than ``width`` words yields a single shingle of all its words.
        """
        words = Words.of(pc.utf8_lower(texts))
        padding = width - 1
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        starts = ranges(words.bounds[:-1] + padding * np.arange(len(counts)), counts)
        return lengths_to_offsets(counts), mix64(rolling_hash(padded, width)[starts])

    def sketch(self, texts: pa.Array) -> list:
        """Return each text's shingle count and hashed sketches. A text without words has no sketches."""
        offsets, shingles = self.shingles(texts, self.shingle_words)
        counts = np.diff(offsets)
        tagged_hashes = mix64(
            shingles
            + _count_prior_occurrences(shingles, counts).view(np.uint64)
            * np.uint64(GOLDEN_RATIO_64)
        )
        starts = offsets[:-1][counts > 0]
        positions = np.arange(len(shingles), dtype=np.uint64)
        sketches = np.zeros((len(starts), self.sketches), np.uint64)
        for sketch_index, multiplier in enumerate(
            mix64(np.arange(1, self.sketches + 1, dtype=np.uint64)) | 1
        ):
            # Pack the position into the low bits so that the minimum also gives the argmin.
            keys = tagged_hashes * multiplier
            keys &= ~_POSITION_MASK
            keys |= positions
            selected_positions = np.empty((self.picks, len(starts)), np.int64)
            for min_positions in selected_positions:
                min_positions[:] = np.minimum.reduceat(keys, starts) & _POSITION_MASK
                keys[min_positions] |= ~_POSITION_MASK
            sketch = np.full(len(starts), multiplier)
            for shingle_positions in np.sort(selected_positions, axis=0):
                sketch = mix64(sketch + tagged_hashes[shingle_positions])
            sketches[:, sketch_index] = sketch
        return [
            counts,
            to_list_array(
                lengths_to_offsets((counts > 0) * self.sketches),
                sketches.ravel().view(np.int64),
            ),
        ]

    def sequences(self, texts: pa.Array) -> list:
        """Return the sequence to align for each text, packed as 32-bit hashes."""
        offsets, shingles = self.shingles(texts, self.aligned_words)
        return [to_binary_array(4 * offsets, shingles.astype(np.uint32).view(np.uint8))]


def _count_prior_occurrences(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each shingle within its text."""
    order, is_repeat = argsort_by_top_bits(shingles)
    text_indices = np.repeat(np.arange(len(counts)), counts)[order]
    is_repeat[1:] &= text_indices[1:] == text_indices[:-1]
    positions = np.arange(len(order))
    prior_counts = np.empty(len(order), np.int64)
    prior_counts[order] = positions - np.maximum.accumulate(
        np.where(is_repeat, 0, positions)
    )
    return prior_counts


def _find_block_links(
    sequences: list[np.ndarray],
    prior_sketches: np.ndarray,
    sides: np.ndarray,
    components: np.ndarray,
    threshold: float,
) -> list[tuple[int, int]]:
    """Return edges that connect all similar members on different sides. Members must be sorted shortest first.

    Pairs that share one of their ``prior_sketches`` are skipped, since that sketch's bucket handles them.
    """
    if len(sequences) == 2 and (prior_sketches[0] == prior_sketches[1]).any():
        return []
    lengths = np.array(list(map(len, sequences)))
    components = components.copy()
    edges = []
    num_bits = min(
        max(1 << int(6 * lengths[len(lengths) // 2]).bit_length(), 256), MAX_BITMAP_BITS
    )
    bitmaps = alignment.parity_bitmaps(sequences, num_bits)
    window_ends = np.searchsorted(lengths, lengths / threshold + 1, "right")
    for i, stop in enumerate(window_ends[:-1]):
        is_eligible = (components[i + 1 : stop] != components[i]) & (
            sides[i + 1 : stop] != sides[i]
        )
        candidates = i + 1 + np.flatnonzero(is_eligible)
        distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(axis=1)
        is_close = distances <= alignment.max_differences(
            lengths[i] + lengths[candidates], threshold
        )
        candidates = candidates[is_close][np.argsort(distances[is_close])]
        for j in candidates[
            (prior_sketches[candidates] != prior_sketches[i]).all(axis=1)
        ]:
            is_disconnected = components[j] != components[i]
            if is_disconnected and alignment.is_similar(
                sequences[i], sequences[j], threshold
            ):
                components[components == components[j]] = components[i]
                edges.append((i, j))
    return edges


def _find_links(
    members: DataFrame, block_cols: list[str], config: OrderMinHashConfig
) -> DataFrame:
    def find_batch_links(batch: pa.RecordBatch, group_offsets: np.ndarray) -> list:
        nodes, sketch_indices, sides, components = (
            batch[name].to_numpy() for name in ("node", "number", "side", "component")
        )
        sketches = unpack_list_array(batch["sketch"])[1].reshape(len(nodes), -1)
        offsets, data = unpack_binary_array(batch["sequence"])
        sequences = np.split(data.view(np.uint32), offsets[1:-1] // 4)
        edges = []
        for start, stop in itertools.pairwise(group_offsets):
            group = slice(start, stop)
            prior_sketches = sketches[group, : sketch_indices[start]]
            pairs = _find_block_links(
                sequences[group],
                prior_sketches,
                sides[group],
                components[group],
                config.threshold,
            )
            edges += [(start + i, start + j) for i, j in pairs]
        return list(nodes[np.array(edges, np.int64).reshape(-1, 2).T])

    projected = members.select(
        "bucket",
        *block_cols,
        "number",
        "node",
        "side",
        "component",
        "shingles",
        "sketch",
        "sequence",
    )
    return map_groups(
        projected,
        ["bucket", *block_cols],
        find_batch_links,
        "node long, other long",
        order=["shingles", "node"],
    )


def _weight() -> Column:
    return greatest("shingles", lit(MIN_WEIGHT))


def _find_shared_buckets(
    distinct_texts: DataFrame, wave: range, config: OrderMinHashConfig
) -> DataFrame:
    """Return a row per ``node`` and shared ``bucket``, with the sketch index (``number``) and block count (``blocks``)."""
    sketches = posexplode(F.slice("sketch", wave.start + 1, len(wave))).alias(
        "number", "bucket"
    )
    entries = distinct_texts.select("node", "shingles", sketches)
    bucket_sizes = entries.groupBy("bucket").agg(
        count("*").alias("members"), F.sum(_weight()).alias("weight")
    )
    num_blocks = ceil(col("weight") / config.block_shingles).alias("blocks")
    shared_buckets = materialize(
        bucket_sizes.filter("members > 1").select("bucket", num_blocks), "bucket-sizes"
    )
    shared_entries = broadcast_or_salted_join(
        entries.drop("shingles"), shared_buckets, ["bucket"], ["node"]
    )
    return shared_entries.withColumn("number", col("number") + wave.start)


def _find_candidates(
    texts: DataFrame, distinct_texts: DataFrame, config: OrderMinHashConfig
) -> DataFrame:
    """Return the distinct texts that share a sketch, with their ``sequence`` and ``buckets``. Only these are rehashed."""
    entries_by_wave = (
        materialize(_find_shared_buckets(distinct_texts, wave, config), "entries")
        for wave in config.waves()
    )
    entries = reduce(DataFrame.union, entries_by_wave)
    node_buckets = entries.groupBy("node").agg(
        collect_list(struct("number", "bucket", "blocks")).alias("buckets")
    )
    candidate_nodes = materialize(
        distinct_texts.drop("doc_id", "row", "members").join(node_buckets, "node"),
        "buckets",
    )

    candidates = (
        texts.select("doc", "digest", "text")
        .join(candidate_nodes, ["doc", "digest"])
        .dropDuplicates(["doc", "digest"])
    )
    with_sequences = add_by_chunk(
        candidates,
        lambda chunk: config.sequences(chunk["text"]),
        "sequence binary",
        "text",
        drop=["text"],
    )
    return materialize(with_sequences.drop("doc", "digest"), "candidates")


def _find_cross_block_links(
    members: DataFrame, config: OrderMinHashConfig
) -> DataFrame:
    """In each multi-block bucket, compare the members outside the largest component (by weight) with all members."""
    weights = members.groupBy("bucket", "component").agg(
        F.sum(_weight()).alias("weight")
    )
    num_minority_blocks = ceil(
        (F.sum("weight") - F.max("weight")) / config.block_shingles
    ).alias("stray_blocks")
    bucket_stats = weights.groupBy("bucket").agg(
        F.max(struct("weight", "component")).component.alias("main"),
        num_minority_blocks,
    )
    members = join_salted(
        members, bucket_stats.filter("stray_blocks > 0"), ["bucket"], ["node"]
    )

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    minority_members = members.filter(col("component") != col("main")).withColumns(
        {"side": lit(0), "stray_block": pmod(xxhash64("node"), "stray_blocks")}
    )
    all_members = members.withColumn("side", lit(1)).withColumn(
        "stray_block", explode_range("stray_blocks")
    )
    return _find_links(
        minority_members.withColumn("block", explode_range("blocks")).unionByName(
            all_members
        ),
        ["block", "stray_block"],
        config,
    )


def _explode_bucket_members(candidates: DataFrame, wave: range) -> DataFrame:
    """Return one row per candidate and bucket in the wave, with its assigned ``block`` in that bucket."""
    entries = candidates.withColumn("sketch", F.slice("sketch", 1, wave.stop)).select(
        "*", inline("buckets")
    )
    wave_entries = entries.drop("buckets").filter(
        col("number").between(wave.start, wave.stop - 1)
    )
    return wave_entries.withColumns(
        {"block": pmod(xxhash64("node", "bucket"), "blocks"), "side": col("node")}
    )


def _get_unresolved_members(
    candidates: DataFrame, components: DataFrame, wave: range, min_blocks: int = 1
) -> DataFrame:
    """Return the members of the wave's buckets that still span multiple components. Sequences are joined in last."""
    nodes = candidates.select("node", "buckets").join(components, "node", "left")
    entries = nodes.select(
        "node", coalesce("component", "node").alias("component"), inline("buckets")
    )
    entries = entries.filter(
        col("number").between(wave.start, wave.stop - 1) & (col("blocks") >= min_blocks)
    )
    bucket_flags = entries.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_mixed")
    )
    unresolved = join_salted(
        entries, bucket_flags.filter("is_mixed"), ["bucket"], ["node"]
    ).groupBy("node", "component")
    node_buckets = unresolved.agg(
        collect_list(struct("number", "bucket", "blocks")).alias("buckets")
    )
    return _explode_bucket_members(
        candidates.drop("buckets").join(node_buckets, "node"), wave
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    edges = materialize(edges, "links")
    return (
        connected_components(components.union(edges)) if edges.count() else components
    )


def _compute_components(candidates: DataFrame, config: OrderMinHashConfig) -> DataFrame:
    first_wave, *later_waves = config.waves()
    initial_members = _explode_bucket_members(
        candidates.withColumn("component", col("node")), first_wave
    )
    components = connected_components(
        materialize(_find_links(initial_members, ["block"], config), "links")
    )
    for wave in later_waves:
        components = _merge_components(
            components,
            _find_links(
                _get_unresolved_members(candidates, components, wave), ["block"], config
            ),
        )
    if candidates.filter(array_max("buckets.blocks") > 1).select("node").isEmpty():
        return components
    large_bucket_members = _get_unresolved_members(
        candidates, components, range(config.sketches), min_blocks=2
    )
    return _merge_components(
        components, _find_cross_block_links(large_bucket_members, config)
    )


def _with_text_keys(table: AliasedTable, id_col: str, text_col: str) -> DataFrame:
    text = coalesce(table[text_col], lit(""))
    doc_id = table[id_col].cast("long")
    keys = {
        "doc_id": doc_id,
        "doc": coalesce(doc_id, lit(0)),
        "digest": unhex(md5(text)),
    }
    return table.rows.withColumns(keys | {"text": make_valid_utf8(text)})


def _classes(texts: DataFrame, config: OrderMinHashConfig) -> DataFrame:
    with_sketches = add_by_chunk(
        texts.select("doc_id", "doc", "digest", "text"),
        lambda chunk: config.sketch(chunk["text"]),
        "shingles int, sketch array<long>",
        "text",
        drop=["text"],
    )
    df = materialize(
        with_sketches.withColumn("row", monotonically_increasing_id()), "sketches"
    )
    # Collapse exact duplicates into a single node before bucketing.
    df = materialize(
        with_group_leader(df, ["digest"], col("row"), ["row"]).withColumnRenamed(
            "leader", "node"
        ),
        "nodes",
    )
    components = _compute_components(
        _find_candidates(texts, df.filter("row = node"), config), config
    )

    clustered = with_component(
        df.select("row", "node", "doc_id", "doc", "digest"), components, "row"
    )
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "row"
    )
    with_leaders = with_group_leader(
        clustered, ["component"], sort_key, ["row"]
    ).withColumnRenamed("members", "class_size")
    return with_leaders.withColumns(
        {"class_id": col("leader.doc_id"), "kept": col("leader.row") == col("row")}
    )


def cluster_near_duplicates(
    docs: DataFrame,
    config: OrderMinHashConfig = OrderMinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return each input row's id, ``class_id``, ``class_size`` and ``kept`` flag.

    A cluster is a connected component of similar texts, identified by its smallest id. Exactly one row per
    cluster is kept, even with duplicate rows or ids; null ids sort last. Identical texts always share a cluster,
    null is treated as empty text, and a text without words is not similar to any other. Other columns are ignored.
    Long texts are not truncated, the threshold is inclusive, and empty input returns no rows.
    Only texts that share a sketch are aligned; see ``miss_chance``. Texts of about a dozen words may share no
    sketch after a single edit, in which case they are not matched.
    """
    texts = _with_text_keys(AliasedTable(docs), id_col, text_col)
    columns = ["doc_id", "class_id", "class_size", "kept"]
    clusters = materialize_with_cleanup(
        docs.sparkSession, "classes", lambda: _classes(texts, config).select(*columns)
    )
    return clusters.toDF(id_col, *columns[1:])


def drop_near_duplicates(
    docs: DataFrame,
    config: OrderMinHashConfig = OrderMinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one representative row per near-duplicate cluster, with all columns unchanged."""
    table = AliasedTable(docs)
    texts = _with_text_keys(table, id_col, text_col)
    join_keys = ["doc", "digest"]
    representatives = materialize_with_cleanup(
        docs.sparkSession,
        "kept",
        lambda: _classes(texts, config).filter("kept").select(*join_keys),
    )
    return table.restore(
        texts.drop("text", "doc_id")
        .join(representatives, join_keys, "semi")
        .dropDuplicates(join_keys)
    )

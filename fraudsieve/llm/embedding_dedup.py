"""Find near-duplicate vectors using sorted random-projection LSH (Charikar, 2002).

In each pass, a vector's key is the concatenated sign bits of its projections onto random hyperplanes.
Similar vectors tend to share a long prefix and sort next to each other, so each vector is compared with
a sliding window of its successors. The passes shuffle only a short signature of extra sign bits. Pairs
with similar signatures are deduplicated across passes and verified once against the full vectors.

Vectors that share a prefix form a bucket. A hot bucket has more vectors than the window can cover, so it
is compared exhaustively in tiles, producing link counts and a spanning forest instead of every pair.

Vectors with a common direction agree in most sign bits even if they are unrelated. Trial passes therefore
measure the actual bucket sizes, and the prefix is extended until only true clusters form hot buckets. The
number of passes grows with the prefix, which keeps the false negative rate the same throughout the space.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fraudsieve.llm.arrays import to_list_array, unpack_list_array, ranges
from fraudsieve.llm.components import connected_components, label_components
from fraudsieve.llm.frames import (
    add_by_chunk,
    join_salted,
    broadcast_or_salted_join,
    map_chunks,
    map_groups,
    materialize,
    materialize_with_cleanup,
    with_group_leader,
)

KEY_BITS = 62
SIGNATURE_KEYS = 4
# Keys are partitioned into sections of 2 ** 5 prefixes, sorted independently. Keys across a boundary share few bits.
SECTION_BITS = 5
NO_HOT_BUCKET = -1
# Number of passes per shuffle. Each batch's shuffle files are released before the next batch starts.
PASSES_PER_BATCH = 12
PREFIX_STEP = 3
# Approximate costs of shuffling a vector to a tile and of comparing a pair there, relative to one window entry.
TILE_ENTRY_COST, TILE_PAIR_COST = 12, 0.01
# Each row connects `node` to `other` and adds `links` to the link count of `node`.
MATCH_SCHEMA = "node long, other long, links long"


@dataclass(frozen=True)
class RandomProjectionConfig:
    """LSH parameters. ``miss_rate`` is the false negative rate for a pair exactly at the similarity threshold."""

    threshold: float = 0.98
    window: int = 32
    miss_rate: float = 1e-6
    tile: int = 1024
    seed: int = 0

    @property
    def flip_chance(self) -> float:
        """The probability that a random hyperplane separates a pair at the threshold."""
        return math.acos(self.threshold) / math.pi

    def prefix_and_passes(self, num_vectors: int) -> tuple[int, int]:
        """Return a prefix length at which unrelated vectors rarely fill a window, and the required pass count."""
        prefix_bits = max(
            math.ceil(math.log2(4 * num_vectors / self.window + 1)), SECTION_BITS + 3
        )
        return prefix_bits, self.passes(prefix_bits)

    def passes(self, prefix_bits: int) -> int:
        """Return the number of passes needed to meet ``miss_rate`` at the given prefix length."""
        collision_prob = min((1 - self.flip_chance) ** prefix_bits, 1 - self.miss_rate)
        return max(math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob)), 1)

    def max_flips(self) -> int:
        """Return the signature Hamming distance cutoff whose false negative rate is at most 1% of ``miss_rate``."""
        num_bits = SIGNATURE_KEYS * KEY_BITS
        flip_prob = self.flip_chance
        tail_prob = 0.0
        for flips in range(num_bits, 0, -1):
            tail_prob += (
                math.comb(num_bits, flips)
                * flip_prob**flips
                * (1 - flip_prob) ** (num_bits - flips)
            )
            if tail_prob > self.miss_rate / 100:
                return flips
        return 0

    def keys(self, vectors: pa.Array, num_passes: int) -> list[pa.Array]:
        """Compute each vector's per-pass keys and its signature, which consists of ``SIGNATURE_KEYS`` extra keys."""
        bounds, values = _normalize_vectors(vectors)
        dims = np.diff(bounds)
        keys = np.zeros((len(vectors), num_passes + SIGNATURE_KEYS), np.int64)
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            unit_vectors = values[ranges(bounds[rows], dims[rows])].reshape(
                len(rows), dim
            )
            for pass_index in range(keys.shape[1]):
                planes = np.random.default_rng([self.seed, pass_index]).standard_normal(
                    (dim, KEY_BITS)
                )
                keys[rows, pass_index] = (unit_vectors @ planes > 0) @ (
                    1 << np.arange(KEY_BITS)
                )
        parts = np.split(keys, [num_passes], axis=1)
        return [
            to_list_array(np.arange(len(vectors) + 1) * part.shape[1], part.ravel())
            for part in parts
        ]


def _normalize_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize vectors and return their offsets and flat values. Rescales before squaring to avoid overflow."""
    bounds, values = unpack_list_array(vectors)
    values = values.astype(np.float64)
    starts = bounds[:-1]
    dims = np.diff(bounds)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), dims)
    return bounds, values / np.repeat(
        np.sqrt(np.add.reduceat(values * values, starts)), dims
    )


def _prefix(key: str | Column, prefix_bits: int) -> Column:
    return shiftright(key, KEY_BITS - prefix_bits)


def _build_pass_batches(
    keyed_df: DataFrame, num_passes: int, *keep_cols: str
) -> list[DataFrame]:
    """Explode the keys into one row per vector and ``pass``, returning one DataFrame per batch of passes."""
    return [
        keyed_df.select(
            *keep_cols,
            posexplode(F.slice("keys", first_pass + 1, PASSES_PER_BATCH)).alias(
                "pass", "key"
            ),
        ).withColumn("pass", col("pass") + first_pass)
        for first_pass in range(0, num_passes, PASSES_PER_BATCH)
    ]


def estimate_bucket_load(
    signatures_df: DataFrame, lengths: Sequence[int], window: int
) -> dict[int, tuple[float, float]]:
    """Estimate the average number of vectors and pairs in hot buckets per pass, for each prefix length.

    The ``signature`` keys serve as trial passes. All vectors are counted, each within its own ``space``.
    """
    entries = signatures_df.select(
        "space", posexplode("signature").alias("pass", "key")
    )
    prefixes = posexplode(array(*(_prefix("key", bits) for bits in lengths))).alias(
        "choice", "prefix"
    )
    size = col("count").cast("double")
    buckets = (
        entries.select("space", "pass", prefixes)
        .groupBy("choice", "space", "pass", "prefix")
        .count()
    )
    totals = (
        buckets.filter(size > window)
        .groupBy("choice")
        .agg(F.sum(size), F.sum(size * (size - 1) / 2))
        .collect()
    )
    loads = {
        lengths[i]: (num_vectors / SIGNATURE_KEYS, num_pairs / SIGNATURE_KEYS)
        for i, num_vectors, num_pairs in totals
    }
    return dict.fromkeys(lengths, (0.0, 0.0)) | loads


def choose_prefix_length(distinct_df: DataFrame, config: RandomProjectionConfig) -> int:
    """Return the cheapest prefix length for ``space`` and ``vector`` rows. Recall guarantees are unaffected."""
    num_vectors = distinct_df.count()
    vectors_df = distinct_df.select("space", "vector")
    signatures_df = add_by_chunk(
        vectors_df,
        lambda chunk: config.keys(chunk["vector"], 0)[1:],
        "signature array<long>",
        "vector",
        drop=["vector"],
    )

    def estimate_costs(lengths: Sequence[int]) -> dict[int, float]:
        return {
            bits: config.passes(bits)
            * (num_vectors + TILE_ENTRY_COST * hot_vectors + TILE_PAIR_COST * hot_pairs)
            for bits, (hot_vectors, hot_pairs) in estimate_bucket_load(
                signatures_df, lengths, config.window
            ).items()
        }

    min_length, _ = config.prefix_and_passes(num_vectors)
    costs = estimate_costs([min_length])
    longer_lengths = range(min_length + PREFIX_STEP, KEY_BITS + 1, PREFIX_STEP)
    if candidates := [
        bits
        for bits in longer_lengths
        if config.passes(bits) * num_vectors < costs[min_length]
    ]:
        costs |= estimate_costs(candidates)
    return min(costs, key=costs.get)


def _find_candidate_pairs(
    batch: pa.RecordBatch,
    group_bounds: np.ndarray,
    prefix_bits: int,
    config: RandomProjectionConfig,
) -> list:
    """Return pairs within one window that share a prefix and have similar signatures, smaller node id first."""
    nodes = batch["node"].to_numpy()
    max_flips = config.max_flips()
    signatures = unpack_list_array(batch["signature"])[1].reshape(len(nodes), -1)
    is_bucket_start = (
        np.diff(batch["key"].to_numpy() >> (KEY_BITS - prefix_bits), prepend=0) != 0
    )
    is_bucket_start[group_bounds[:-1]] = True
    bucket_ids = np.append(np.cumsum(is_bucket_start), 0)
    left = np.arange(len(nodes))
    pairs = []
    for step in range(1, config.window + 1):
        left = left[bucket_ids[left + step] == bucket_ids[left]]
        similar = left[
            np.bitwise_count(signatures[left] ^ signatures[left + step]).sum(axis=1)
            <= max_flips
        ]
        pairs.append(np.sort([nodes[similar], nodes[similar + step]], axis=0))
    return list(np.concatenate(pairs, axis=1))


def _verify_pairs(pairs: pa.RecordBatch, threshold: float) -> list:
    """Return a match in each direction for every pair whose cosine similarity meets the threshold."""
    (bounds, left), (_, right) = _normalize_vectors(
        pairs["vector"]
    ), _normalize_vectors(pairs["other_vector"])
    is_linked = np.add.reduceat(left * right, bounds[:-1]) >= threshold
    columns = "node", "other", "copies", "other_copies"
    node, other, copies, other_copies = (
        pairs[name].to_numpy()[is_linked] for name in columns
    )
    return [
        np.append(node, other),
        np.append(other, node),
        np.append(other_copies, copies),
    ]


def _find_window_pairs(
    entries: DataFrame, prefix_bits: int, config: RandomProjectionConfig
) -> DataFrame:
    section = _prefix("key", prefix_bits - SECTION_BITS).alias("section")
    entries = entries.filter(col("tiling")[col("pass")].isNull())
    pairs = map_groups(
        entries.select("space", "pass", section, "key", "node", "signature"),
        ["space", "pass", "section"],
        lambda *args: _find_candidate_pairs(*args, prefix_bits, config),
        "node long, other long",
        order=["key", "node"],
    )
    return materialize(pairs.distinct(), "neighbours")


def _find_window_matches(
    keyed_df: DataFrame, prefix_bits: int, config: RandomProjectionConfig
) -> DataFrame:
    """Find sliding-window matches. A node has at most two windows of candidates per pass, so there are no hot keys."""
    pass_batches = _build_pass_batches(
        keyed_df, config.passes(prefix_bits), "node", "space", "signature", "tiling"
    )
    pairs = reduce(
        DataFrame.union,
        (_find_window_pairs(entries, prefix_bits, config) for entries in pass_batches),
    )
    left_df = keyed_df.select("node", "copies", "crowded", "vector")
    right_df = left_df.toDF("other", "other_copies", "other_crowded", "other_vector")
    joined_df = pairs.distinct().join(left_df, "node").join(right_df, "other")
    same_hot_bucket = zip_with(
        "crowded",
        "other_crowded",
        lambda left, right: (left == right) & (left != NO_HOT_BUCKET),
    )
    untiled_pairs = joined_df.filter(
        ~array_contains(same_hot_bucket, True).eqNullSafe(True)
    ).drop("crowded", "other_crowded")
    return map_chunks(
        untiled_pairs,
        lambda chunk: _verify_pairs(chunk, config.threshold),
        MATCH_SCHEMA,
        "vector",
    )


def _tile_pair_mask(
    is_similar: np.ndarray,
    previous_buckets: np.ndarray,
    blocks: np.ndarray,
    is_diagonal: bool,
) -> np.ndarray:
    """Return the mask of pairs to count: each in exactly one tile of the first pass where it shares a hot bucket."""
    mask = np.triu(is_similar, 1)
    if not is_diagonal:
        mask &= blocks[:, None] != blocks
    for buckets in previous_buckets.T:
        if not mask.any():
            break
        mask &= (buckets[:, None] != buckets) | (buckets == NO_HOT_BUCKET)
    return mask


def _compare_tiles(
    batch: pa.RecordBatch, group_bounds: np.ndarray, threshold: float
) -> list:
    columns = "node", "copies", "pass", "block", "low", "high"
    nodes, copies, passes, blocks, low, high = (
        batch[name].to_numpy() for name in columns
    )
    bounds, values = _normalize_vectors(batch["vector"])
    hot_buckets = unpack_list_array(batch["crowded"])[1].reshape(len(nodes), -1)
    matches = []
    for start, stop in itertools.pairwise(group_bounds):
        tile = slice(start, stop)
        unit_vectors = values[bounds[start] : bounds[stop]].reshape(stop - start, -1)
        is_similar = unit_vectors @ unit_vectors.T >= threshold
        is_linked = _tile_pair_mask(
            is_similar,
            hot_buckets[tile, : passes[start]],
            blocks[tile],
            low[start] == high[start],
        )
        link_counts = (is_linked | is_linked.T) @ copies[tile]
        roots = nodes[tile][label_components(stop - start, *np.nonzero(is_linked))]
        rows = np.flatnonzero(link_counts)
        matches.append((nodes[tile][rows], roots[rows], link_counts[rows]))
    return [np.concatenate(column) for column in zip(*matches)]


def _find_tile_matches(
    keyed_df: DataFrame, config: RandomProjectionConfig
) -> DataFrame:
    """Find matches within hot buckets. Each bucket is split into blocks; a tile is one block or a pair of blocks."""
    entries = keyed_df.select(
        "node",
        "space",
        "copies",
        "crowded",
        "vector",
        explode("tiling").alias("pass", "blocks"),
    )
    entries = entries.withColumns(
        {"run": get("crowded", "pass"), "block": pmod(xxhash64("node"), "blocks")}
    )
    entries = entries.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )
    tiles = entries.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    return map_groups(
        tiles.drop("blocks", "partner"),
        ["space", "pass", "run", "low", "high"],
        lambda *args: _compare_tiles(*args, config.threshold),
        MATCH_SCHEMA,
        order=["node"],
    )


def _with_hot_buckets(
    keyed_df: DataFrame, prefix_bits: int, config: RandomProjectionConfig
) -> DataFrame:
    """Add ``tiling`` (hot bucket block count by pass) and ``crowded`` (hot bucket prefix by pass).

    Both are null for vectors that are not in a hot bucket in any pass.
    """
    bucket_keys = ["space", "pass", "prefix"]

    def select_hot_entries(entries: DataFrame) -> DataFrame:
        entries = entries.withColumn("prefix", _prefix("key", prefix_bits)).drop("key")
        sizes = (
            entries.groupBy(*bucket_keys).count().filter(col("count") > config.window)
        )
        hot_buckets = materialize(
            sizes.select(
                *bucket_keys, ceil(col("count") / config.tile).alias("blocks")
            ),
            "crowded-runs",
        )
        return materialize(
            broadcast_or_salted_join(
                entries, hot_buckets, bucket_keys, ["node"]
            ).select("node", "pass", "blocks"),
            "crowded-entries",
        )

    pass_batches = _build_pass_batches(
        keyed_df, config.passes(prefix_bits), "node", "space"
    )
    entries_by_node = reduce(
        DataFrame.union, map(select_hot_entries, pass_batches)
    ).groupBy("node")
    tiling = map_from_entries(collect_list(struct("pass", "blocks"))).alias("tiling")

    def get_hot_prefix(key: Column, pass_index: Column) -> Column:
        return when(col("tiling")[pass_index].isNull(), NO_HOT_BUCKET).otherwise(
            _prefix(key, prefix_bits)
        )

    tiled_df = keyed_df.join(
        materialize(entries_by_node.agg(tiling), "tilings"), "node", "left"
    )
    return tiled_df.withColumn(
        "crowded", when(col("tiling").isNotNull(), transform("keys", get_hot_prefix))
    )


def _find_matches(distinct_df: DataFrame, config: RandomProjectionConfig) -> DataFrame:
    prefix_bits = choose_prefix_length(distinct_df, config)
    num_passes = config.passes(prefix_bits)
    schema = "keys array<long>, signature array<long>"
    keyed_df = add_by_chunk(
        distinct_df,
        lambda chunk: config.keys(chunk["vector"], num_passes),
        schema,
        "vector",
    )
    keyed_df = _with_hot_buckets(materialize(keyed_df, "keys"), prefix_bits, config)
    return _find_window_matches(keyed_df, prefix_bits, config).union(
        _find_tile_matches(keyed_df, config)
    )


def _summarize_linked_nodes(matches: DataFrame) -> DataFrame:
    """Return each linked node's link count and ``component``, which is null for the component's root node."""
    components = connected_components(matches.select("node", "other"))
    combined_df = matches.drop("other").unionByName(
        components, allowMissingColumns=True
    )
    return combined_df.groupBy("node").agg(
        F.sum("links").alias("links"), F.min("component").alias("component")
    )


def _assign_components(df: DataFrame, config: RandomProjectionConfig) -> DataFrame:
    """Return each ``id`` and ``row`` with its vector's ``copies``, ``links`` to other vectors, and ``component``."""
    # Deduplicate identical vectors into one node by 128-bit digest. Each invalid vector gets its own node.
    hash_cols = "space", "vector", when(col("vector").isNull(), col("row"))
    digest = struct(
        *(xxhash64(lit(seed), *hash_cols).alias(f"half{seed}") for seed in range(2))
    )

    def assign_nodes() -> DataFrame:
        grouped_df = with_group_leader(
            materialize(df, "vectors").withColumn("digest", digest),
            ["digest"],
            col("row"),
            ["row"],
        )
        return grouped_df.drop("digest").withColumnsRenamed(
            {"leader": "node", "members": "copies"}
        )

    nodes_df = materialize_with_cleanup(df.sparkSession, "nodes", assign_nodes)
    distinct_df = nodes_df.filter("row = node AND vector IS NOT NULL").select(
        "node", "space", "copies", "vector"
    )
    linked_df = _summarize_linked_nodes(
        materialize_with_cleanup(
            df.sparkSession, "findings", lambda: _find_matches(distinct_df, config)
        )
    )
    assigned_df = join_salted(
        nodes_df.select("id", "row", "node", "copies"),
        linked_df,
        ["node"],
        ["row"],
        "left",
    )
    return assigned_df.withColumn("component", coalesce("component", "node"))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    config: RandomProjectionConfig = RandomProjectionConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate vectors and return each input row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their labels are equal and non-null, their vectors have the same dimension, and
    their double-precision cosine similarity meets the threshold. Vectors that are null, zero, or contain a
    null or non-finite value are never linked. Duplicate rows count as separate vectors. A component's id is
    its smallest member id (nulls last), and rows with that id are marked ``kept``. Other columns are ignored,
    and empty input produces an empty result.
    """
    label = col(label_col) if label_col else lit(0)
    vector = col(vector_col)
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    prepared_df = vectors.select(
        col(id_col).cast("long").alias("id"),
        xxhash64(label, F.size(vector)).alias("space"),
        when(is_valid, vector).alias("vector"),
        monotonically_increasing_id().alias("row"),
    )
    assigned_df = materialize_with_cleanup(
        vectors.sparkSession, "placed", lambda: _assign_components(prepared_df, config)
    )
    return with_group_leader(assigned_df, ["component"], col("id"), ["row"]).select(
        col("id").alias(id_col),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        col("leader").alias("component_id"),
        col("id").eqNullSafe(col("leader")).alias("kept"),
    )

"""Build a prefix trie over conversations to measure shared prefixes and the storage saved by deduplicating them.

A conversation may branch from a base conversation, replacing its first turns with those of the base. Branched
conversations are never materialized as text. Each turn is stored once as a reference with cumulative fingerprints,
and a branch's prefix fingerprints are computed by combining those of the base prefix and its own suffix.

Prefixes with the same depth and fingerprint form a node if their last turns are equal. This collision check is
sufficient by induction: equal last turns imply equal parent fingerprints, which are checked the same way.

Subtree aggregates need no recursion either. A node is identified by its leader, the smallest conversation id among
its members, and the leader of a node also leads all deeper nodes on its path. A conversation's fork point therefore
determines its contribution to every ancestor. To limit skew, common prefixes use salted aggregation, and running
totals for long conversations are computed per span.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from fraudsieve.llm import sequence_hashes
from fraudsieve.llm.frames import map_stream, materialize
from fraudsieve.runtime import collect_if_small, create_local_df, get_target_parallelism

# Limits on per-task and broadcast data sizes. They do not affect results.
SPAN_TURNS = 1 << 12
IDS_PER_PIECE = 1 << 12
MAX_BROADCAST_ROWS = 200_000
NODES_PER_BATCH = 10_000

BRANCH_SCHEMA = "conv_id long, base_id long, shared_turns long"
_DIGEST_SCHEMA = "conv_id long, depth long, ends_sha256 string"


def _hash_column_names(lanes: int) -> list[str]:
    return [f"hash_{lane}" for lane in range(lanes)]


def _broadcast_if_small(df: DataFrame) -> DataFrame | None:
    collected = collect_if_small(df, MAX_BROADCAST_ROWS)
    return (
        None
        if collected is None
        else broadcast(df.sparkSession.createDataFrame(collected, df.schema))
    )


def _build_turn_references(turns: DataFrame) -> DataFrame:
    """Return each turn's row number (``place``) within its ``span``, text size in ``bytes`` and SHA-256 digest.

    Text is only needed as a tiebreaker, so if few conversations have duplicate turn numbers, only theirs is shuffled.
    """
    duplicate_turns = turns.groupBy("conv", "turn").count().filter(F.col("count") > 1)
    tied = _broadcast_if_small(
        duplicate_turns.select("conv", lit(True).alias("is_tied")).distinct()
    )
    flagged = (
        turns.withColumn("is_tied", lit(True))
        if tied is None
        else turns.join(tied, "conv", "left")
    )
    projected = flagged.select(
        "conv",
        "span",
        "turn",
        when(F.col("is_tied"), struct("role", "text")).alias("content"),
        unhex(sha2(concat_ws(":", octet_length("role"), "role", "text"), 256)).alias(
            "digest"
        ),
        octet_length("text").cast("long").alias("bytes"),
    )
    turn_window = Window.partitionBy("conv", "span").orderBy("turn", "content")
    return projected.select(
        "conv", "span", row_number().over(turn_window).alias("place"), "digest", "bytes"
    )


def _spans(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """Return each span's ``size`` and ``offset``, with its conversation's ``base`` and shared turn count (``cut``)."""
    branch = struct(
        F.col("shared_turns").cast("long").alias("cut"),
        F.col("base_id").cast("long").alias("base"),
    )
    valid_branches = branches.filter(F.col("shared_turns") > 0)
    bases = valid_branches.groupBy(F.col("conv_id").cast("long").alias("conv")).agg(
        F.min(branch).alias("taken")
    )
    conv_window = Window.partitionBy("conv")
    spans = (
        turns.groupBy("conv", "span")
        .agg(count("*").alias("size"))
        .join(bases, "conv", "left")
    )
    return spans.select(
        "conv",
        "span",
        "size",
        (F.sum("size").over(conv_window.orderBy("span")) - F.col("size")).alias(
            "offset"
        ),
        (count("*").over(conv_window) > 1).alias("is_split"),
        "taken.base",
        coalesce("taken.cut", lit(0)).alias("cut"),
    )


def _materialize_turns(turns: DataFrame, branches: DataFrame, lanes: int) -> DataFrame:
    """Materialize turn references with running hash and byte totals over all turns and over turns after ``cut``."""
    refs = _build_turn_references(turns).join(_spans(turns, branches), ["conv", "span"])
    refs = refs.withColumn("position", F.col("offset") + F.col("place"))
    terms = {
        f"term_{lane}": sequence_hashes.term(lane, "digest", "position")
        for lane in range(lanes)
    }
    value_cols = dict(enumerate(terms)) | {"bytes": "bytes"}
    running_window = (
        Window.partitionBy("conv", "span")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_suffix = (F.col("position") > F.col("cut")).cast("long")
    sums = {
        f"all_{name}": F.sum(col).over(running_window)
        for name, col in value_cols.items()
    }
    sums |= {
        f"own_{name}": F.sum(is_suffix * F.col(col)).over(running_window)
        for name, col in value_cols.items()
    }
    is_carry = (F.col("is_split") & (F.col("place") == F.col("size"))).alias("hands_on")
    cols = "conv", "span", "position", "base", "cut", "digest", "bytes"
    totals = materialize(
        refs.withColumns(terms).withColumns(sums).select(*cols, is_carry, *sums),
        "turn-references",
    )

    preceding_window = (
        Window.partitionBy("conv")
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in sums)
    ).alias("before")
    offsets = totals.filter("hands_on").select("conv", "span", preceding_totals)
    broadcast_offsets = _broadcast_if_small(offsets)
    joined = totals.join(
        offsets if broadcast_offsets is None else broadcast_offsets,
        ["conv", "span"],
        "left",
    )
    return joined.withColumns(
        {name: F.col(name) + coalesce(f"before.{name}", lit(0)) for name in sums}
    )


def _build_prefixes(turns: DataFrame, lanes: int) -> DataFrame:
    """Resolve branches and return a fingerprint and last-turn reference per conversation and ``depth`` (from 0)."""
    hash_cols = _hash_column_names(lanes)
    conversations = turns.filter(F.col("position") == 1).select("conv", "base", "cut")
    base_turns = turns.drop("base", "cut").withColumnRenamed("conv", "base")
    base_prefixes = (
        conversations.join(base_turns, "base")
        .filter(F.col("position") <= F.col("cut"))
        .select(
            "conv",
            F.col("position").alias("depth"),
            *(
                sequence_hashes.to_fingerprint(F.col(f"all_{lane}")).alias(name)
                for lane, name in enumerate(hash_cols)
            ),
            F.col("all_bytes").alias("prefix_bytes"),
            "bytes",
            F.col("base").alias("source"),
            "position",
            "digest",
        )
    )

    prefix_cols = ["depth", "prefix_bytes", *hash_cols]
    branch_points = base_prefixes.groupBy("conv").agg(
        *(max_by(name, "depth").alias(name) for name in prefix_cols)
    )
    suffix_turns = turns.filter(F.col("position") > F.col("cut")).join(
        branch_points, "conv", "left"
    )
    fingerprints = (
        sequence_hashes.joined(
            lane, F.col(name), F.col(f"own_{lane}"), shift="depth - cut"
        ).alias(name)
        for lane, name in enumerate(hash_cols)
    )
    suffixes = suffix_turns.fillna(0, prefix_cols).select(
        "conv",
        (F.col("depth") + F.col("position") - F.col("cut")).alias("depth"),
        *fingerprints,
        (F.col("prefix_bytes") + F.col("own_bytes")).alias("prefix_bytes"),
        "bytes",
        F.col("conv").alias("source"),
        "position",
        "digest",
    )
    roots = conversations.select(
        "conv", *(lit(0).alias(name) for name in (*prefix_cols, "bytes"))
    )
    return base_prefixes.unionByName(suffixes).unionByName(
        roots, allowMissingColumns=True
    )


def _grouped(prefixes: DataFrame, lanes: int) -> DataFrame:
    """Assign each prefix its group's ``leader``. ``is_sound`` is false on a hash collision (differing last turns)."""
    node_key = ["depth", *_hash_column_names(lanes)]
    salted = prefixes.withColumn(
        "salt",
        pmod(xxhash64("conv"), lit(get_target_parallelism(prefixes.sparkSession))),
    )
    partials = salted.groupBy(*node_key, "salt", "digest").agg(
        F.min("conv").alias("leader"), count("*").alias("members")
    )
    node_window = Window.partitionBy(*node_key)
    groups = partials.select(
        *node_key,
        "salt",
        F.min("leader").over(node_window).alias("leader"),
        F.sum("members").over(node_window).alias("members"),
        F.min("digest")
        .over(node_window)
        .eqNullSafe(F.max("digest").over(node_window))
        .alias("is_sound"),
    )
    joined = salted.drop("digest").join(
        groups.filter(F.col("members") > 1), [*node_key, "salt"], "left"
    )
    cols = "conv", "depth", "prefix_bytes", "bytes", "source", "position"
    return joined.select(*cols, coalesce("leader", "conv").alias("leader"), "is_sound")


def _nodes(prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the trie nodes with subtree aggregates, and the terminal node of each conversation."""
    is_follower = F.col("leader") != F.col("conv")
    depth = F.col("depth")
    # Depth, leader and prefix bytes are non-decreasing along a path, so max() gives the last node's values.
    forks = prefixes.groupBy("conv").agg(
        coalesce(F.max(when(is_follower, depth)), lit(-1)).alias("fork_depth"),
        F.max(when(is_follower, F.col("leader"))).alias("fork_leader"),
        F.max(when(is_follower, F.col("prefix_bytes"))).alias("fork_bytes"),
        F.max(depth).alias("length"),
        F.max("leader").alias("end_leader"),
    )
    has_next_turn = F.col("length") > depth
    has_fork = F.col("length") > F.col("fork_depth")

    # A conversation that leads its terminal node ends in a leaf, unless another conversation forks from that node.
    fork_nodes = forks.filter(has_fork).select(
        F.col("fork_leader").alias("conv"), F.col("fork_depth").alias("length")
    )
    flagged = forks.join(
        fork_nodes.distinct().withColumn("is_passed", lit(True)),
        ["conv", "length"],
        "left",
    )
    summaries = flagged.withColumn("has_leaf", has_fork & F.col("is_passed").isNull())

    parent = when(depth == F.col("fork_depth") + 1, F.col("fork_leader")).otherwise(
        F.col("conv")
    )
    saved_bytes = F.col("fork_bytes") - F.col("prefix_bytes") + F.col("bytes")
    nodes = (
        prefixes.join(summaries, "conv")
        .groupBy(F.col("leader").alias("conv_id"), "depth")
        .agg(
            F.max(when(~is_follower, parent)).alias("parent_conv_id"),
            count("*").alias("n_convs"),
            count_if(has_next_turn & (depth >= F.col("fork_depth"))).alias(
                "n_children"
            ),
            count_if("has_leaf").alias("n_leaves"),
            F.sum(when(is_follower, saved_bytes).otherwise(0)).alias("saved_tokens"),
            F.max("prefix_bytes").alias("prefix_bytes"),
            F.max(when(~is_follower, F.col("source"))).alias("source_conv_id"),
            F.max(when(~is_follower, F.col("position"))).alias("source_position"),
        )
    )
    return nodes, forks.selectExpr(
        "end_leader AS conv_id", "length AS depth", "conv AS member_id"
    )


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Compute one SHA-256 digest per node by streaming its sorted chunks of ids."""

    def iter_digests() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_key, chunks in itertools.groupby(rows, lambda row: row[:2]):
            digest = hashlib.sha256(next(chunks)[2])
            for chunk in chunks:
                digest.update(b"," + chunk[2])
            yield *node_key, digest.hexdigest()

    digests = iter_digests()
    while output_rows := list(itertools.islice(digests, NODES_PER_BATCH)):
        yield list(map(list, zip(*output_rows)))


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by ``conv_id`` (the smallest conversation id with that prefix) and ``depth``.

    ``nodes`` also contains ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children`` and two aggregates
    over the subtree rooted at the node: ``n_leaves`` and ``saved_tokens`` (UTF-8 text bytes saved by deduplication).
    ``prefix_bytes`` is the size of the full prefix, whose last turn is at the 1-based ``source_position``
    of ``source_conv_id``. ``ends`` maps each conversation (``member_id``) to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the SHA-256 of the ascending, comma-separated ids ending at each.

        Ids are sorted and serialized in parallel, in chunks of bounded size. Only the hashing is sequential.
        """
        ids = array_join(
            sort_array(collect_list("member_id")).cast("array<string>"), ","
        ).cast("binary")
        chunk_id = expr(f"member_id div {IDS_PER_PIECE}").alias("piece")
        chunks = self.ends.groupBy("conv_id", "depth", chunk_id).agg(ids.alias("ids"))
        sorted_chunks = chunks.repartition("conv_id", "depth").sortWithinPartitions(
            "conv_id", "depth", "piece"
        )
        digests = map_stream(
            sorted_chunks.drop("piece"), _digest_pieces, _DIGEST_SCHEMA
        )
        return self.nodes.join(digests, ["conv_id", "depth"], "left").fillna(
            hashlib.sha256().hexdigest()
        )


def build_trie(
    conversations: DataFrame, branches: DataFrame | None = None, lanes: int = 3
) -> PrefixTrie:
    """Build a prefix trie from a DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Each row of ``branches`` replaces the first ``shared_turns`` turns of ``conv_id`` with the first original turns
    of ``base_id``: all of them if the base is shorter, none if it is null or missing. Rows with no shared turns are
    ignored. If a conversation has several rows, the lowest ``shared_turns``, then the lowest ``base_id``, is used.

    Turns are ordered by number (nulls first), then role, then text. A null role or text is treated as empty, texts
    are compared in full, and duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped and
    extra columns are ignored. Empty input produces no nodes, not even a root. Fingerprints initially use ``lanes``
    hash lanes; on a collision, the trie is rebuilt with twice as many.
    """
    turn = F.col("turn").cast("long")
    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv"),
        turn.alias("turn"),
        expr(f"coalesce(bigint(turn) div {SPAN_TURNS}, {-(2**63)})").alias("span"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    if branches is None:
        branches = create_local_df(conversations.sparkSession, [], BRANCH_SCHEMA)
    while True:
        prefixes = materialize(
            _build_prefixes(_materialize_turns(turns, branches, lanes), lanes),
            "prefixes",
        )
        grouped = materialize(_grouped(prefixes, lanes), "prefix-groups")
        if not grouped.filter(~F.col("is_sound")).count():
            return PrefixTrie(*_nodes(grouped))
        lanes *= 2

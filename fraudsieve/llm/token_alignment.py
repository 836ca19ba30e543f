"""Aligns two tokenizations of the same texts for cross-tokenizer model distillation.

Token boundaries shared by both tokenizers split a text into groups, and overlapping tokens within a group can be
linked. Link counts aggregated over a corpus map the ids of one vocabulary to those of the other.

Both tokenizers start a new token at a space that follows a word. Each batch of texts is therefore split at those
spaces and deduplicated, and only the distinct segments are encoded and aligned. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    monotonically_increasing_id,
)

from fraudsieve.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    to_list_array,
    unpack_list_array,
)
from fraudsieve.llm.frames import (
    AliasedTable,
    BroadcastObject,
    add_by_chunk,
    add_by_slice,
    iter_chunks,
    join_salted,
    map_chunks,
    use_small_batches,
    materialize,
)
from fraudsieve.llm.intervals import CoalescedIntervals, coalesce
from fraudsieve.llm.tokenizer_pair import TokenizerPair, Tokens, segment_starts
from fraudsieve.llm.words import as_bytes, wrap_texts
from fraudsieve.runtime import collect_if_small

# Segments are deduplicated per chunk of texts. The output is larger than the input, so it is built in smaller slices.
CHUNK_BYTES = 8 << 20
SLICE_BYTES = 1 << 18
SEGMENT_BATCH_BYTES = 1 << 16
LINKS_PER_BATCH = 1 << 18

# If two tokens end at the same offset, one is a suffix of the other, so 100,000-id vocabularies stay below this limit.
MAX_BROADCAST_PAIRS = 2_000_000

LINK_RULES = ("end", "overlap")
COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
DETAIL_COLUMN_TYPES = {
    "ids_a": "array<int>",
    "ids_b": "array<int>",
    "group_bytes": "array<int>",
    "group_sizes_a": "array<int>",
    "group_sizes_b": "array<int>",
    "groups": "string",
    "link_a": "array<int>",
    "link_b": "array<int>",
}


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[bounds])


def _format_groups(
    tokens_a: Tokens, tokens_b: Tokens, aligned: CoalescedIntervals
) -> pa.Array:
    """Format each segment's groups as text, with a semicolon after every group."""
    side_keys = np.concatenate([2 * aligned.group_a, 2 * aligned.group_b + 1])
    order = np.argsort(side_keys, kind="stable")
    side_keys = side_keys[order]
    ids = np.concatenate([tokens_a.ids, tokens_b.ids])[order]
    is_side_end = np.diff(side_keys, append=-1) != 0
    delimiters = pa.array([",", "|", ";"]).take(is_side_end * (1 + side_keys % 2))
    offsets, data = unpack_binary_array(
        pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), delimiters, "")
    )
    return to_binary_array(
        offsets[lengths_to_offsets(tokens_a.counts + tokens_b.counts)], data
    )


def _align_segments(
    tokens_a: Tokens, tokens_b: Tokens, link_rule: str
) -> pa.RecordBatch:
    """Compute all count and detail columns for each segment."""
    aligned = coalesce(tokens_a.lengths, tokens_b.lengths)
    bounds_a = lengths_to_offsets(tokens_a.counts)
    link_selector = aligned.end_together if link_rule == "end" else slice(None)
    link_a = aligned.overlap_a[link_selector]
    link_b = aligned.overlap_b[link_selector]
    link_bounds = np.searchsorted(link_a, bounds_a)
    group_bounds = np.append(aligned.group_a, len(aligned.group_ends))[bounds_a]
    columns = {
        "n_a": tokens_a.counts,
        "n_b": tokens_b.counts,
        "n_groups": np.diff(group_bounds),
        "n_links": np.diff(link_bounds),
        "ids_a": to_list_array(bounds_a, tokens_a.ids),
        "ids_b": to_list_array(lengths_to_offsets(tokens_b.counts), tokens_b.ids),
        "group_bytes": to_list_array(
            group_bounds, np.diff(aligned.group_ends, prepend=0)
        ),
        "group_sizes_a": to_list_array(group_bounds, np.bincount(aligned.group_a)),
        "group_sizes_b": to_list_array(group_bounds, np.bincount(aligned.group_b)),
        "groups": _format_groups(tokens_a, tokens_b, aligned),
        "link_a": to_list_array(link_bounds, tokens_a.ids[link_a]),
        "link_b": to_list_array(link_bounds, tokens_b.ids[link_b]),
    }
    return pa.record_batch(columns)


def _aggregate_per_text(
    column: pa.Array, segment_ids: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Sum or concatenate the values of each text's segments."""
    segment_values = column.take(segment_ids)
    if isinstance(segment_values, pa.IntegerArray):
        return pa.array(_segment_sums(segment_values.to_numpy(), bounds))
    if isinstance(segment_values, pa.ListArray):
        return to_list_array(
            segment_values.offsets.to_numpy()[bounds], segment_values.values
        )
    offsets, data = unpack_binary_array(segment_values)
    return pc.binary_slice(to_binary_array(offsets[bounds], data), 0, -1)


def _distinct_segments(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct segments of the space-prefixed texts, and each text's indices into those segments."""
    texts = as_bytes(texts)
    bounds, data = unpack_binary_array(
        pc.if_else(
            pc.equal(pc.binary_length(texts), 0), texts, wrap_texts(texts, b" ", b"")
        )
    )
    is_start = np.append(segment_starts(data), True)
    is_start[bounds] = True
    offsets = np.flatnonzero(is_start)
    encoded = to_binary_array(offsets, data).dictionary_encode()
    return encoded.dictionary, to_list_array(
        np.searchsorted(offsets, bounds), encoded.indices
    )


def align_batch(
    texts: pa.Array,
    tokenizer_pair: TokenizerPair,
    link_rule: str,
    details: Sequence[str],
) -> Iterator[list]:
    """Yield the count columns and the requested detail columns, one slice of texts at a time."""
    distinct_segments, text_segment_ids = _distinct_segments(texts)
    # Release temporary buffers, or Arrow retains them on top of what the tokenizers and NumPy allocate next.
    pa.default_memory_pool().release_unused()
    segment_batch = pa.record_batch({"segment": distinct_segments})
    chunks = list(iter_chunks([segment_batch], "segment", SEGMENT_BATCH_BYTES)) or [
        segment_batch
    ]
    output_cols = [*COUNT_COLUMNS, *details]
    alignments = pa.concat_batches(
        [
            _align_segments(*tokenizer_pair.encode(chunk[0]), link_rule).select(
                output_cols
            )
            for chunk in chunks
        ]
    )
    is_unencodable = alignments["n_a"].to_numpy() == 0
    for text_slice in iter_chunks(
        [pa.record_batch({"text": texts, "segments": text_segment_ids})],
        "text",
        SLICE_BYTES,
    ):
        bounds, segment_ids = unpack_list_array(text_slice["segments"])
        is_lossless = _segment_sums(is_unencodable[segment_ids], bounds) == 0
        segment_counts = np.diff(bounds)
        segment_ids, bounds = segment_ids[
            np.repeat(is_lossless, segment_counts)
        ], lengths_to_offsets(segment_counts * is_lossless)
        yield [
            _aggregate_per_text(column, segment_ids, bounds)
            for column in alignments.columns
        ]


def align_texts(
    docs: DataFrame,
    tokenizer_pair: TokenizerPair,
    text_col: str = "text",
    link_rule: str = "end",
    details: Sequence[str] = tuple(DETAIL_COLUMN_TYPES),
) -> DataFrame:
    """Replace the text column with ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and the requested alignment ``details``.

    * ``ids_a`` and ``ids_b`` encode the text with a leading space. Special token strings are treated as plain text.
    * ``group_bytes``, ``group_sizes_a`` and ``group_sizes_b`` hold each group's byte length and token counts.
    * ``groups`` formats the token ids of the groups as ``a1,a2|b1;a3|b2,b3``.
    * ``link_a`` and ``link_b`` hold the ids of the linked tokens: depending on ``link_rule``, those that ``end``
      at the same offset or all that ``overlap``.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip its bytes, as with U+2581
    and invalid UTF-8. Texts are never truncated. Rows are processed independently, so duplicate rows produce
    duplicate results and an empty input produces none. Columns named like the outputs are overwritten; others are kept.
    On executors with little memory overhead, evaluate this and ``score_links`` within ``use_small_batches``.
    """
    if link_rule not in LINK_RULES or not set(details) <= set(DETAIL_COLUMN_TYPES):
        raise ValueError(
            f"Link rules are {LINK_RULES} and details are {tuple(DETAIL_COLUMN_TYPES)}"
        )
    table = AliasedTable(docs)
    broadcast_tokenizers = BroadcastObject(docs.sparkSession, tokenizer_pair)
    text_alias = table.alias(text_col)
    output_cols = [*COUNT_COLUMNS, *details]
    schema = ", ".join(
        f"{name} {DETAIL_COLUMN_TYPES.get(name, 'long')}" for name in output_cols
    )

    def align_chunk(chunk: pa.RecordBatch) -> Iterator[list]:
        yield from align_batch(
            chunk[text_alias], broadcast_tokenizers.value, link_rule, details
        )
        pa.default_memory_pool().release_unused()

    aligned = add_by_slice(
        table.rows, align_chunk, schema, text_alias, CHUNK_BYTES, drop=[text_alias]
    )
    return table.restore(aligned.withColumn(text_alias, lit(None)), *output_cols).drop(
        text_col
    )


def _pack_pair_keys(ids_a: np.ndarray, ids_b: np.ndarray) -> np.ndarray:
    return ids_a.astype(np.int64) << 32 | ids_b


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the ``links`` per (``id_a``, ``id_b``) pair and flag the most frequent pair per B id as ``is_best``.

    All pairs tied for the most links are flagged. Tasks pre-aggregate before the shuffle to avoid skew on common pairs.
    """

    def count_pairs(chunk: pa.RecordBatch) -> list:
        (_, ids_a), (_, ids_b) = unpack_list_array(chunk["link_a"]), unpack_list_array(
            chunk["link_b"]
        )
        keys, link_counts = np.unique(_pack_pair_keys(ids_a, ids_b), return_counts=True)
        return [keys >> 32, keys & 0xFFFFFFFF, link_counts]

    schema = "id_a int, id_b int, links long"
    partial_counts = map_chunks(
        aligned.select("link_a", "link_b"),
        count_pairs,
        schema,
        "link_a",
        LINKS_PER_BATCH,
    )
    counts = partial_counts.groupBy("id_a", "id_b").agg(F.sum("links").alias("links"))
    return counts.withColumn(
        "is_best", col("links") == F.max("links").over(Window.partitionBy("id_b"))
    )


def _score_links_by_broadcast(table: AliasedTable, counts: pa.Table) -> DataFrame:
    keys = pa.array(
        _pack_pair_keys(counts["id_a"].to_numpy(), counts["id_b"].to_numpy())
    )
    values = [
        np.append(counts[name].to_numpy(), 0).astype(np.int64)
        for name in ("is_best", "links")
    ]
    broadcast_lookup = BroadcastObject(table.rows.sparkSession, (keys, values))
    link_a = table.alias("link_a")
    link_b = table.alias("link_b")

    def score_chunk(chunk: pa.RecordBatch) -> list:
        (bounds, ids_a), (_, ids_b) = unpack_list_array(
            chunk[link_a]
        ), unpack_list_array(chunk[link_b])
        lookup_keys, columns = broadcast_lookup.value
        indices = (
            pc.index_in(pa.array(_pack_pair_keys(ids_a, ids_b)), lookup_keys)
            .fill_null(len(lookup_keys))
            .to_numpy()
        )
        return [_segment_sums(column[indices], bounds) for column in columns]

    return add_by_chunk(
        table.rows,
        score_chunk,
        "n_best long, count_sum long",
        link_a,
        LINKS_PER_BATCH,
        drop=[link_a, link_b],
    )


def _score_links_by_join(table: AliasedTable, counts: DataFrame) -> DataFrame:
    rows = materialize(
        table.rows.withColumn("row", monotonically_increasing_id()), "linked-rows"
    )
    links = rows.select(
        "row",
        inline(arrays_zip(table["link_a"], table["link_b"])).alias("id_a", "id_b"),
    )
    joined = join_salted(
        links.groupBy("row", "id_a", "id_b").count(), counts, ["id_a", "id_b"], ["row"]
    )
    totals = joined.groupBy("row").agg(
        F.sum(col("count") * col("is_best").cast("long")).alias("n_best"),
        F.sum(col("count") * col("links")).alias("count_sum"),
    )
    return rows.join(totals, "row", "left").fillna(0, ["n_best", "count_sum"])


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace each row's links with frequency scores based on ``counts``, the output of ``count_links``.

    ``n_best`` is the number of links flagged ``is_best``, and ``count_sum`` sums the pair counts of all its links. Pairs
    missing from ``counts`` contribute nothing, and rows without links get zeros. Columns with those two names are
    overwritten; others are kept. Up to ``max_broadcast_pairs`` counts are broadcast; more are joined, with the same result.
    """
    with use_small_batches(aligned.sparkSession):
        table, counts = AliasedTable(aligned), materialize(counts, "link-counts")
    local_counts = collect_if_small(counts, max_broadcast_pairs)
    scored = (
        _score_links_by_join(table, counts)
        if local_counts is None
        else _score_links_by_broadcast(table, local_counts)
    )
    without_links = scored.withColumns(
        {table.alias(name): lit(None) for name in ("link_a", "link_b")}
    )
    return table.restore(without_links, "n_best", "count_sum").drop("link_a", "link_b")

"""Distributed exchange clustering of a full vocabulary (based on Uszkoreit and Brants, 2008).

Words are partitioned into blocks by key, and bigrams into tiles by the blocks of their two words. Each block
aggregates its words' counts by neighbouring class once. Each sweep finds the best class for every word, scans
the materialized tiles in place, and shuffles only the count deltas for the neighbours of moved words.

Moving many words simultaneously tends to overshoot. Moves are therefore split into a few random groups
(``lots``), each with its own class count delta. A group is accepted only if it still improves the likelihood
after the previously accepted groups are applied.

The number of blocks depends on vocabulary size, not cluster size. Skewed blocks with very frequent words are
split into several parts, whose counts are pre-aggregated before the shuffle.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fraudsieve.llm.arrays import argsort_by_top_bits
from fraudsieve.llm.exchange import find_best_moves, log_likelihood
from fraudsieve.llm.frames import (
    BroadcastObject,
    make_batch_builder,
    iter_chunks,
    map_stream,
    materialize,
)
from fraudsieve.llm.packed_rows import (
    CELLS,
    HEAD,
    LEFT,
    MOVES,
    RIGHT,
    PACKED_ROW_SCHEMA,
    Arrays,
    BlockPartitioning,
    Row,
    MaterializedRows,
    batch_by_size,
    make_cell_counts_row,
    partition_by_block,
    map_rows,
    serialize_arrays,
    iter_rows,
    deserialize_arrays,
)
from fraudsieve.runtime import get_target_parallelism

# Limits on per-task memory and broadcast size. They do not affect results.
COUNTS_PER_BLOCK = 8_000_000
BIGRAMS_AT_ONCE = 1 << 20
CHUNK_BYTES = 4 << 20
MAX_BROADCAST_MOVES = 1 << 20

# A word key stores a hash in its low HASH_BITS bits and the word's unit in the high bits.
HASH_BITS = 50
NUM_MOVE_GROUPS = 32


def _rebatch_arrays(rows: Iterator[Row]) -> Iterator[Arrays]:
    """Concatenate or split the rows' arrays into batches of fewer than ``2 * BIGRAMS_AT_ONCE`` elements."""
    for batch in batch_by_size(
        (row[-1] for row in rows), lambda arrays: len(arrays[0]), BIGRAMS_AT_ONCE
    ):
        merged = list(map(np.concatenate, zip(*batch)))
        yield from zip(
            *(
                np.array_split(array, max(len(array) // BIGRAMS_AT_ONCE, 1))
                for array in merged
            )
        )


def _build_block_vocabs(
    words: DataFrame, vocab_size: int, num_tokens: int, classes: int
) -> tuple[DataFrame, BlockPartitioning]:
    """Return one header row of sorted word keys per block, and the block partitioning."""
    build_batch = make_batch_builder(PACKED_ROW_SCHEMA)
    parallelism = get_target_parallelism(words.sparkSession)
    num_blocks = max(math.ceil(vocab_size * 2 * (classes + 1) / COUNTS_PER_BLOCK), 1)
    tokens_per_part = max(num_tokens // parallelism, BIGRAMS_AT_ONCE)

    def build_head(block_words: pa.Table) -> pa.Table:
        keys = np.sort(block_words["key"].unique().to_numpy())
        num_parts = math.ceil(block_words["n"].to_numpy().sum() / tokens_per_part)
        return pa.Table.from_batches(
            [
                build_batch(
                    [
                        [int(keys[0] % num_blocks)],
                        [num_parts],
                        [HEAD],
                        [serialize_arrays([keys])],
                    ]
                )
            ]
        )

    by_block = words.select(
        "key", "n", (col("key") % num_blocks).alias("block")
    ).repartition(parallelism, "block")
    heads = materialize(
        by_block.groupBy("block").applyInArrow(build_head, PACKED_ROW_SCHEMA),
        "word-blocks",
    )
    # Safe to collect: fewer than `parallelism` blocks can exceed one task's share of the tokens.
    return heads, BlockPartitioning(
        num_blocks, dict(heads.filter("other > 1").select("block", "other").collect())
    )


def _build_bigram_tiles(
    texts: DataFrame,
    tokenize: Callable,
    heads: DataFrame,
    blocks: BlockPartitioning,
    num_units: int,
) -> DataFrame:
    """Count all bigrams, both as tiles of block-local word indices and as cells of the unit bigram matrix.

    A tile's ``other`` column holds the block of the left word.
    """

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
        for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
            keys, token_ids = tokenize(chunk["text"])
            codes, counts = np.unique(
                np.roll(token_ids, 1).astype(np.int64) << 32 | token_ids,
                return_counts=True,
            )
            left, right = codes >> 32, codes & 0xFFFFFFFF
            yield from partition_by_block(
                (keys % blocks.count)[left], 0, [keys[left], keys[right], counts]
            )

    def index_left_words(head: Row, rows: Iterator[Row]) -> Iterator[Row]:
        block, _, _, (keys,) = head
        for left, right, counts in _rebatch_arrays(rows):
            # Ranks and indices need few bits, so each count's position fits in the low bits and a plain sort suffices.
            right_keys = np.sort(pc.unique(right).to_numpy())
            ranks, indices = (
                pc.index_in(values, pa.array(vocab))
                for values, vocab in [(right, right_keys), (left, keys)]
            )
            codes = ranks.to_numpy().astype(np.uint64) * np.uint64(
                len(keys)
            ) + indices.to_numpy().astype(np.uint64)
            order, is_duplicate = argsort_by_top_bits(codes << len(codes).bit_length())
            run_starts = np.flatnonzero(~is_duplicate)
            ranks = ranks.to_numpy()[order[run_starts]]
            indices = indices.to_numpy()[order[run_starts]]
            right, counts = right_keys[ranks], np.add.reduceat(
                counts[order], run_starts
            )
            yield make_cell_counts_row(
                block,
                (keys >> HASH_BITS)[indices] * num_units + (right >> HASH_BITS),
                counts,
            )
            yield from partition_by_block(
                (right_keys % blocks.count)[ranks], block, [indices, right, counts]
            )

    def index_right_words(head: Row, rows: Iterator[Row]) -> Iterator[Row]:
        (keys,) = head[-1]
        for block, other, side, arrays in rows:
            if side != CELLS:
                side, arrays[1] = RIGHT, np.searchsorted(keys, arrays[1])
            yield block, other, side, arrays

    left_indexed = blocks.each(
        heads.union(map_rows(texts, count_bigrams)), index_left_words
    )
    return blocks.each(heads.union(left_indexed), index_right_words)


def _unpack_tile(tile: Row) -> Arrays:
    """Return a tile's word indices in its own block, word indices in the other block, and bigram counts."""
    _, _, side, (left, right, counts) = tile
    return [right, left, counts] if side == RIGHT else [left, right, counts]


def _neighbour_class_counts(
    tile: Row, count: int, words: np.ndarray, classes: np.ndarray, counts: np.ndarray
) -> Row:
    """Return counts by neighbouring class for the other block, pre-aggregating words with more entries than classes."""
    (block, other, side, _), contexts_per_side = tile, count + 1
    if (
        len(words) > contexts_per_side
        and (is_frequent := np.bincount(words) > contexts_per_side).any()
    ):
        frequent_words = np.flatnonzero(is_frequent)
        mask = is_frequent[words]
        cells, totals = make_cell_counts_row(
            0,
            frequent_words.searchsorted(words[mask]) * contexts_per_side
            + classes[mask],
            counts[mask],
        )[-1]
        rare_entries = np.flatnonzero(~mask)
        aggregated = (
            frequent_words[cells // contexts_per_side],
            cells % contexts_per_side,
            totals,
        )
        words, classes, counts = (
            np.append(raw[rare_entries], agg)
            for raw, agg in zip((words, classes, counts), aggregated)
        )
    return (
        other,
        block,
        side,
        [words, classes + contexts_per_side * (side == LEFT), counts],
    )


def _initial_context_counts(
    count: int, first_classes: np.ndarray, head: Row, tiles: Iterable[Row]
) -> Iterator[Row]:
    classes = first_classes[head[-1][0] >> HASH_BITS]
    for tile in tiles:
        local_words, other_words, counts = _unpack_tile(tile)
        neighbour_classes = (
            np.where(local_words == other_words, count, classes[local_words])
            if tile[0] == tile[1]
            else classes[local_words]
        )
        yield _neighbour_class_counts(
            tile, count, other_words, neighbour_classes, counts
        )


def _context_count_deltas(
    count: int, moves: Row, tiles: Iterable[Row]
) -> Iterator[Row]:
    moved_words, old_classes, new_classes = moves[-1]
    has_moved = np.zeros(moved_words.max(initial=0) + 2, bool)
    has_moved[moved_words] = True
    for tile in tiles:
        local_words, other_words, counts = _unpack_tile(tile)
        affected = np.flatnonzero(has_moved.take(local_words, mode="clip"))
        affected = (
            affected[local_words[affected] != other_words[affected]]
            if tile[0] == tile[1]
            else affected
        )
        if len(affected):
            move_indices = moved_words.searchsorted(local_words[affected])
            words = other_words[affected]
            counts = counts[affected]
            deltas = map(
                np.concatenate,
                [
                    (words, words),
                    (new_classes[move_indices], old_classes[move_indices]),
                    (counts, -counts),
                ],
            )
            yield _neighbour_class_counts(tile, count, *deltas)


def _class_cells(
    count: int, word_classes: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Map each (word class, context) pair to its flat index in the class bigram matrix."""
    sides, neighbour_classes = np.divmod(contexts, count + 1)
    neighbour_classes = np.where(
        neighbour_classes == count, word_classes, neighbour_classes
    )
    return np.where(
        sides,
        neighbour_classes * count + word_classes,
        word_classes * count + neighbour_classes,
    )


def _aggregate_block(
    count: int, first_classes: np.ndarray, head: Row, rows: Iterator[Row]
) -> Iterator[Row]:
    """Apply a block's moves and yield its keys, classes and counts for ``find_best_moves``, then its class bigrams."""
    block, _, _, (keys, *previous_state) = head
    classes = first_classes[keys >> HASH_BITS]
    totals = np.zeros((2 * (count + 1), len(keys)), np.int64)
    if previous_state:
        classes, contexts, words, counts = previous_state
        totals[contexts, words] = counts
    for is_moves, row_group in itertools.groupby(rows, lambda row: row[2] == MOVES):
        if is_moves:
            moved_words, _, new_classes = next(row_group)[-1]
            classes[moved_words] = new_classes
            continue
        for words, contexts, counts in _rebatch_arrays(row_group):
            np.add.at(totals.reshape(-1), contexts * len(keys) + words, counts)
    cells = np.flatnonzero(totals != 0)
    (contexts, words), counts = np.divmod(cells, len(keys)), totals.take(cells)
    yield block, 0, HEAD, [keys, classes, contexts, words, counts]
    successors = slice(contexts.searchsorted(count, "right"))
    yield make_cell_counts_row(
        block,
        _class_cells(count, classes[words[successors]], contexts[successors]),
        counts[successors],
    )


def _propose_moves(
    pairs: np.ndarray, sweep: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Row]:
    """Yield each block's moves (word index, old class, new class, group) and each group's class bigram deltas."""
    num_classes = len(pairs)
    for block, _, _, (keys, classes, contexts, words, counts) in iter_rows(batches):
        moved_words, new_classes = find_best_moves(
            pairs, classes, contexts, words, counts
        )
        group_ids, updated_classes = (
            keys >> sweep % (HASH_BITS // 2)
        ) % NUM_MOVE_GROUPS, classes.copy()
        updated_classes[moved_words] = new_classes
        yield block, len(moved_words), MOVES, [
            moved_words,
            classes[moved_words],
            new_classes,
            group_ids[moved_words],
        ]

        # A word followed by itself appears in both the left and right contexts; count that bigram only once.
        affected = np.flatnonzero(
            (updated_classes != classes)[words] & (contexts <= 2 * num_classes)
        )
        contexts, words, counts = contexts[affected], words[affected], counts[affected]
        cells = [
            group_ids[words] * pairs.size
            + _class_cells(num_classes, assignment[words], contexts)
            for assignment in (updated_classes, classes)
        ]
        yield make_cell_counts_row(
            block, np.concatenate(cells), np.append(counts, -counts)
        )


def _select_improving_groups(pairs: np.ndarray, deltas: np.ndarray) -> list[int]:
    accepted_groups = []
    for group_id in np.argsort(
        [-log_likelihood(pairs + delta) for delta in deltas], kind="stable"
    ).tolist():
        if log_likelihood(pairs + deltas[group_id]) > log_likelihood(pairs):
            pairs = pairs + deltas[group_id]
            accepted_groups.append(group_id)
    return accepted_groups


def _filter_moves_by_group(
    lots: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[Row]:
    for *row_key, (*moves, group_ids) in iter_rows(batches):
        yield *row_key, [column[np.isin(group_ids, lots)] for column in moves]


@dataclass(frozen=True)
class Bigrams:
    """Materialized bigram counts of a corpus, used to cluster its words into ``count`` classes."""

    heads: DataFrame
    blocks: BlockPartitioning
    tiles: MaterializedRows
    units: int
    count: int

    @classmethod
    @contextmanager
    def of(
        cls,
        texts: DataFrame,
        tokenize: Callable,
        words: DataFrame,
        vocab_size: int,
        num_tokens: int,
        num_units: int,
        count: int,
    ) -> Iterator[Bigrams]:
        """Materialize the bigram counts for the duration of a ``with`` block.

        ``words`` holds the ``key`` and frequency ``n`` of all ``vocab_size`` distinct tokens. ``tokenize`` returns
        the distinct keys in a batch of texts and each token's index into those keys.
        """
        heads, blocks = _build_block_vocabs(words, vocab_size, num_tokens, count)
        tiles = MaterializedRows.of(
            _build_bigram_tiles(texts, tokenize, heads, blocks, num_units),
            "bigram-tiles",
        )
        try:
            yield cls(heads, blocks, tiles, num_units, count)
        finally:
            tiles.discard()

    def by_unit(self) -> np.ndarray:
        """Return the matrix of bigram counts between units."""
        return self.tiles.cell_totals(self.units, self.units)

    def _beside_tiles(self, header_rows: DataFrame, block_func: Callable) -> DataFrame:
        tiles = self.tiles.side(RIGHT)
        return self.blocks.each(
            header_rows.union(tiles).union(
                tiles.select("other", "block", lit(LEFT), "data")
            ),
            block_func,
        )

    def _changes(self, proposals: DataFrame, lots: list[int]) -> DataFrame:
        """Return the given groups' moves and count deltas. Broadcast the moves if few, otherwise shuffle the tiles."""
        moves = map_rows(proposals, functools.partial(_filter_moves_by_group, lots))
        num_classes = self.count
        if proposals.agg(F.sum("other")).first()[0] > MAX_BROADCAST_MOVES:
            return moves.union(
                self._beside_tiles(
                    moves, functools.partial(_context_count_deltas, num_classes)
                )
            )
        collected_moves = _filter_moves_by_group(
            lots, proposals.filter("other > 0").toArrow().to_batches()
        )
        broadcast_moves = BroadcastObject(
            proposals.sparkSession,
            {block: serialize_arrays(arrays) for block, *_, arrays in collected_moves},
        )

        def scan_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
            moves_by_block = {
                block: (block, 0, MOVES, deserialize_arrays(data))
                for block, data in broadcast_moves.value.items()
            }
            for block, other, _, arrays in iter_rows(batches):
                for tile in [
                    (block, other, RIGHT, arrays),
                    (other, block, LEFT, arrays),
                ]:
                    if tile[0] in moves_by_block:
                        yield from _context_count_deltas(
                            num_classes, moves_by_block[tile[0]], [tile]
                        )

        return moves.union(map_rows(self.tiles.side(RIGHT), scan_tiles))

    def exchange(
        self, first_classes: np.ndarray, sweeps: int
    ) -> tuple[DataFrame, np.ndarray]:
        """Run exchange clustering and return the ``word_class`` of each ``key`` and the class bigram matrix.

        Each word starts in its unit's class. A move group's delta does not account for bigrams where both words
        move, so a sweep can still lower the likelihood; it is then retried with half of its groups.
        Stops early when no group improves the likelihood.
        """

        def aggregate_contexts(rows: DataFrame) -> tuple[MaterializedRows, np.ndarray]:
            aggregated = BlockPartitioning(self.blocks.count, {}).each(
                rows, functools.partial(_aggregate_block, self.count, first_classes)
            )
            materialized = MaterializedRows.of(aggregated, "word-contexts")
            return materialized, materialized.cell_totals(self.count, self.count)

        initial_counts = self._beside_tiles(
            self.heads,
            functools.partial(_initial_context_counts, self.count, first_classes),
        )
        contexts, pairs = aggregate_contexts(self.heads.union(initial_counts))
        for sweep in range(sweeps):
            proposal_rows = map_rows(
                contexts.side(HEAD), functools.partial(_propose_moves, pairs, sweep)
            )
            proposals = MaterializedRows.of(proposal_rows, "word-moves")
            accepted_groups = _select_improving_groups(
                pairs, proposals.cell_totals(NUM_MOVE_GROUPS, *pairs.shape)
            )
            while accepted_groups:
                candidate_contexts, candidate_pairs = aggregate_contexts(
                    contexts.side(HEAD).union(
                        self._changes(proposals.side(MOVES), accepted_groups)
                    )
                )
                if log_likelihood(candidate_pairs) >= log_likelihood(pairs):
                    contexts.discard()
                    contexts = candidate_contexts
                    pairs = candidate_pairs
                    break
                candidate_contexts.discard()
                accepted_groups = accepted_groups[: len(accepted_groups) // 2]
            proposals.discard()
            if not accepted_groups:
                break

        def iter_assignments(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
            return (arrays[:2] for *_, arrays in iter_rows(batches))

        return (
            map_stream(
                contexts.side(HEAD), iter_assignments, "key long, word_class int"
            ),
            pairs,
        )

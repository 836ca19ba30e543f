"""Detect benchmark items in documents, including copies with altered numbers, units or names.

Documents and items are hash-joined on sliding windows of canonical templates. The matches of one
occurrence must then use a one-to-one slot substitution: the document must repeat a value exactly
where the item does. A size-capped Bloom filter, built from the item windows, prunes the many
document windows that cannot match before the join.

A dense window (nearly all slots) matches any table of numbers. Dense windows are therefore joined by position
within occurrences found through anchor windows, so their cost is additive rather than multiplicative.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fraudsieve.llm.arrays import to_list_array
from fraudsieve.llm.frames import (
    AliasedTable,
    BroadcastObject,
    make_batch_builder,
    iter_chunks,
    join_salted,
    materialize,
    text_key,
)
from fraudsieve.llm.templates import Tokenizer

FILTER_BITS_PER_WINDOW = 256
MAX_FILTER_BITS = 1 << 28
CHUNK_BYTES = 1 << 19
WINDOW_SCHEMA = "doc long, check int, id long, tokens int, start int, template long, values array<long>, slots array<boolean>"


@dataclass(frozen=True)
class TemplateMatchConfig:
    """Thresholds for template matching.

    A document is contaminated if consistent windows cover ``min_tokens`` of an item, or all of a shorter item.

    An occurrence is consistent if the ratio of conflicts to changed slots is at most ``max_conflicts``.
    For an inconsistent occurrence, only exactly matching windows count.

    An item shorter than ``window`` forms a single window. Items of any length match by default; raise
    ``min_item_tokens`` to stop short items like "Yes" from causing false positives.

    A window with slots and fewer than ``window - max_slots`` other tokens is dense, and too generic to count
    alone. It counts in a consistent occurrence that also has an ordinary (non-dense) window. Otherwise, the
    occurrence must cover the whole item, constrain as many tokens as an ordinary window does, and have a window
    that shares a literal token or a pattern of repeated values with the item. A token is constrained if it is
    unchanged or repeats a changed value.
    """

    window: int = 8
    min_tokens: int = 13
    max_slots: int = 4
    max_conflicts: float = 0.2
    min_item_tokens: int = 1


@dataclass(frozen=True)
class WindowBloomFilter:
    """A two-probe Bloom filter. Its size can be capped because extra windows only raise the false positive rate."""

    words: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame) -> WindowBloomFilter:
        num_bits = min(
            1 << (FILTER_BITS_PER_WINDOW * (windows.count() + 1)).bit_length(),
            MAX_FILTER_BITS,
        )
        probes = array(
            *(
                shiftright("template", shift).bitwiseAND(num_bits - 1)
                for shift in (32, 4)
            )
        )
        bits_by_word = windows.select(explode(probes).alias("bit")).groupBy(
            shiftright("bit", 6).alias("word")
        )
        word_masks = bits_by_word.agg(
            expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("marks")
        ).toArrow()
        words = np.zeros(num_bits // 64, np.int64)
        words[word_masks["word"].to_numpy()] = word_masks["marks"].to_numpy()
        return cls(words.astype("<i8").view(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(self._has(hashes >> 32))
        return candidates[self._has(hashes[candidates] >> 4)]

    def _has(self, probes: np.ndarray) -> np.ndarray:
        byte_indices = (probes >> 3).view(np.int64) & (len(self.words) - 1)
        return (self.words[byte_indices] >> (probes.astype(np.uint8) & 7) & 1).view(
            bool
        )


def _extract_windows(
    texts: DataFrame,
    config: TemplateMatchConfig,
    widths: Sequence[int],
    select_windows: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> DataFrame:
    """Extract the template windows that ``select_windows`` picks by hash, text length and window width.

    Each row has the window's token values and an ``anchor`` join key: the template hash, combined with the
    pattern of repeated values for dense windows. The anchor is null if the window has only distinct slots.
    """
    build_batch = make_batch_builder(WINDOW_SCHEMA)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer()
        for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
            tokens = tokenizer.tokens(chunk["text"])
            lengths = np.diff(tokens.bounds)
            token_rows = np.repeat(np.arange(len(lengths)), lengths)
            variants = (
                (width, *variant)
                for width in widths
                for variant in tokens.templates(width)
            )
            for width, starts, hashes, is_slot in variants:
                selected = select_windows(hashes, lengths[token_rows[starts]], width)
                rows = token_rows[starts[selected]]
                token_indices = (starts[selected, None] + np.arange(width)).ravel()
                bounds = np.arange(len(rows) + 1) * width
                yield build_batch(
                    [
                        *chunk.select(["doc", "check", "id"]).take(rows).columns,
                        lengths[rows],
                        starts[selected] - tokens.bounds[rows],
                        hashes[selected].view(np.int64),
                        to_list_array(
                            bounds, tokens.values[token_indices].view(np.int64)
                        ),
                        to_list_array(bounds, is_slot[token_indices]),
                    ]
                )

    slots = F.filter("values", lambda _, i: get("slots", i))
    width = size("values")
    is_ordinary = (size(slots) == 0) | (
        width - size(slots) >= config.window - config.max_slots
    )
    pattern_hash = xxhash64(
        "template", transform("values", lambda value: array_position("values", value))
    )
    anchor = when(is_ordinary, col("template")).when(
        size(array_distinct(slots)) < width, pattern_hash
    )
    windows = texts.mapInArrow(extract_partition, WINDOW_SCHEMA)
    return materialize(
        windows.withColumns({"is_ordinary": is_ordinary, "anchor": anchor}),
        "template-windows",
    )


def _select_keyed_texts(df: DataFrame, id_col: Column, text_col: Column) -> DataFrame:
    return df.select(
        *text_key(id_col, text_col),
        id_col.cast("long").alias("id"),
        text_col.alias("text"),
    )


def _collect_distinct_elements(array_col: str | Column) -> Column:
    return array_distinct(flatten(collect_set(array_col)))


def _match_windows(
    texts: DataFrame, benchmark: DataFrame, config: TemplateMatchConfig
) -> DataFrame:
    """Join document and item windows by template. Dense windows match only within anchored occurrences."""

    def select_item_windows(
        _: np.ndarray, lengths: np.ndarray, width: int
    ) -> np.ndarray:
        return np.flatnonzero(
            (np.minimum(lengths, config.window) == width)
            & (lengths >= config.min_item_tokens)
        )

    items = _select_keyed_texts(benchmark, col("item_id"), col("text")).distinct()
    item_windows = _extract_windows(
        items, config, range(1, config.window + 1), select_item_windows
    )
    widths = sorted(
        width for (width,) in item_windows.select(size("slots")).distinct().collect()
    )
    bloom_filter = BroadcastObject(
        texts.sparkSession, WindowBloomFilter.of(item_windows)
    )
    doc_windows = _extract_windows(
        texts, config, widths, lambda hashes, *_: bloom_filter.value.passing(hashes)
    )

    is_ordinary = col("is_ordinary")
    doc_keys = ["doc", "check", "id"]
    item_cols = (
        col(name).alias(f"item_{name}") for name in ("start", "values", "slots")
    )
    item = struct(*doc_keys, "tokens").alias("item")
    item_windows = item_windows.select(
        "template", "anchor", is_ordinary, item, *item_cols
    )
    doc_windows = doc_windows.select(
        *doc_keys, "start", "values", "template", "anchor", is_ordinary
    )
    anchored_windows = doc_windows.filter(col("anchor").isNotNull()).drop(
        "template", "is_ordinary"
    )
    matches = join_salted(
        anchored_windows, item_windows, ["anchor"], ["doc", "start"]
    ).drop("anchor")

    occurrences = matches.select(
        *doc_keys, "item", (col("start") - col("item_start")).alias("offset")
    ).distinct()
    expected = join_salted(
        occurrences, item_windows.filter(~is_ordinary), ["item"], ["doc", "offset"]
    )
    join_keys = ["doc", "check", "start", "template"]
    dense_windows = (
        doc_windows.filter(~is_ordinary).select(*join_keys, "values").distinct()
    )
    dense_matches = expected.withColumn(
        "start", col("item_start") + col("offset")
    ).join(dense_windows, join_keys)
    return matches.filter(is_ordinary).union(dense_matches.select(matches.columns))


def _compute_leaks(
    texts: DataFrame, benchmark: DataFrame, config: TemplateMatchConfig
) -> DataFrame:
    matches = _match_windows(texts, benchmark, config)

    def build_substitution(offset: Column) -> Column:
        item_value = get("item_values", offset)
        doc_value = get("values", offset)
        return struct(
            (col("item_start") + offset).alias("at"),
            item_value.alias("was"),
            doc_value.alias("now"),
        )

    offsets = sequence(lit(0), size("values") - 1)
    substitutions = transform(
        F.filter(offsets, lambda offset: get("item_slots", offset)), build_substitution
    )
    pair_keys = "doc", "check", "id", "item"
    covered = sequence("item_start", col("item_start") + size("values") - 1)
    is_ordinary = col("is_ordinary")
    occurrences = matches.groupBy(
        *pair_keys, (col("start") - col("item_start")).alias("offset")
    ).agg(
        _collect_distinct_elements(covered).alias("covered"),
        _collect_distinct_elements(
            when(col("values") == col("item_values"), covered)
        ).alias("covered_literally"),
        _collect_distinct_elements(substitutions).alias("slots"),
        _collect_distinct_elements(when(is_ordinary, covered)).alias(
            "ordinary_covered"
        ),
        _collect_distinct_elements(when(is_ordinary, substitutions)).alias(
            "ordinary_slots"
        ),
    )

    def count_distinct(values: str | Column) -> Column:
        return size(array_distinct(values))

    def get_changed(slots_col: str) -> Column:
        return F.filter(slots_col, lambda slot: slot["was"] != slot["now"])

    def is_consistent(slots_col: str) -> Column:
        item_values = col(slots_col)["was"]
        doc_values = col(slots_col)["now"]
        # A one-to-one substitution has as many distinct pairs as it has distinct values on either side.
        conflicts = count_distinct(arrays_zip(item_values, doc_values)) - least(
            count_distinct(item_values), count_distinct(doc_values)
        )
        return conflicts <= config.max_conflicts * size(get_changed(slots_col))

    num_constrained = size("covered") - count_distinct(get_changed("slots")["was"])
    is_full_match = (size("covered") == col("item.tokens")) & (
        num_constrained >= config.window - config.max_slots
    )
    use_all = is_consistent("slots") & ((size("ordinary_covered") > 0) | is_full_match)
    # Conflicts in dense windows do not invalidate matches from ordinary windows.
    use_ordinary = is_consistent("ordinary_slots")
    matched_positions = when(use_all, col("covered")).when(
        use_ordinary, col("ordinary_covered")
    )
    changes = when(use_all, get_changed("slots")["at"]).when(
        use_ordinary, get_changed("ordinary_slots")["at"]
    )
    leaks = occurrences.groupBy(*pair_keys).agg(
        size(
            _collect_distinct_elements(
                matched_positions.otherwise(col("covered_literally"))
            )
        ).alias("matched_tokens"),
        size(_collect_distinct_elements(changes)).alias("changed_slots"),
    )
    leaks = leaks.withColumns(
        {"item_id": col("item.id"), "item_tokens": col("item.tokens")}
    )
    return leaks.filter(
        col("matched_tokens") >= least("item_tokens", lit(config.min_tokens))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig = TemplateMatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and benchmark item found in it.

    The output columns are ``id_col``, ``item_id``, ``matched_tokens``, ``item_tokens`` and ``changed_slots``.

    ``benchmark`` must have ``item_id`` and ``text``. Null and empty texts never match, and long texts are not
    truncated. Ids may be null, duplicate rows are reported once, and other columns are ignored. The result is
    empty if either input is empty.
    """
    leaks = _compute_leaks(
        _select_keyed_texts(docs, col(id_col), col(text_col)), benchmark, config
    )
    return leaks.select(
        col("id").alias(id_col),
        "item_id",
        "matched_tokens",
        "item_tokens",
        "changed_slots",
    )


def _with_contamination_columns(
    table: AliasedTable,
    benchmark: DataFrame,
    config: TemplateMatchConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    leaks = _compute_leaks(
        _select_keyed_texts(table.rows, table[id_col], table[text_col]),
        benchmark,
        config,
    )
    leaks_by_doc = leaks.groupBy("doc", "check").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("matched_tokens").alias("matched_tokens"),
    )
    keyed_df = table.rows.select("*", *text_key(table[id_col], table[text_col]))
    return keyed_df.join(
        materialize(leaks_by_doc, "leaks"), ["doc", "check"], "left"
    ).withColumns(
        {
            "contaminated": col("item_ids").isNotNull(),
            "item_ids": coalesce("item_ids", array().cast("array<long>")),
            "matched_tokens": coalesce("matched_tokens", lit(0)),
        }
    )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig = TemplateMatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``item_ids`` and ``matched_tokens`` to every row, replacing columns with those names.

    Each row is evaluated on its own text, even if its id is null or duplicated. See ``find_leaks`` for details.
    """
    table = AliasedTable(docs)
    marked_df = _with_contamination_columns(table, benchmark, config, id_col, text_col)
    return table.restore(marked_df, "contaminated", "item_ids", "matched_tokens")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig = TemplateMatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that contain no benchmark item, with all columns unchanged."""
    table = AliasedTable(docs)
    return table.restore(
        _with_contamination_columns(table, benchmark, config, id_col, text_col).filter(
            "NOT contaminated"
        )
    )

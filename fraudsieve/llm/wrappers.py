"""Main text extraction for web pages, using wrappers induced from other pages on the same host.

A host's pages are grouped by layout (the containers that hold their text) to separate listings from articles.
Simple tree matching aligns each page with its group's most common tree shape, assigning each text to a slot.
Slots whose text is constant across stories, or takes only a few distinct values, are classified as template.
The slot with the most varying text is the story body, and the varying slots around it are content, regardless
of their element names. Markup heuristics still exclude text that varies but is clearly not part of the story,
such as comments, and serve as the fallback when a host provides no evidence.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Set

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    col,
    collect_list,
    count_distinct,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from fraudsieve.llm.frames import (
    AliasedTable,
    add_by_chunk,
    join_salted,
    map_chunks,
    materialize,
    with_salt,
)
from fraudsieve.llm.html_trees import Page, TreeMatcher, parse
from fraudsieve.llm.stories import PageOutline
from fraudsieve.llm.words import as_strings

# A template slot appears in at least MIN_STORIES stories, with at most MAX_TEMPLATE_VARIETY distinct texts per story.
MIN_STORIES = 3
MAX_TEMPLATE_VARIETY = 0.5
# Story fingerprints skip digits and shorter texts (e.g. dates and counters), which change between fetches.
MIN_STORY_CHARS = 32
_DIGITS = re.compile("[0-9]+")

GROUP_KEYS = ("host", "layout")
WRAPPER_COLUMNS = ("reference", "template", "body")


def host_of(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return nullif(lower(host), lit(""))


def _fingerprint(texts: Iterable[str]) -> int:
    return int.from_bytes(
        hashlib.blake2b("\n".join(texts).encode(), digest_size=8).digest(), signed=True
    )


def _layout_fingerprints(html: pa.Array) -> list:
    return [
        [
            _fingerprint(PageOutline(page).spine())
            for page in map(parse, as_strings(html))
        ]
    ]


def _extract_page_structures(html: pa.Array) -> list:
    """Return each page's layout, tree shape, story fingerprint, and per-node text fingerprints and weights."""
    layouts, shapes, stories, slots = [], [], [], []
    for page in map(parse, as_strings(html)):
        outline, texts_by_node = PageOutline(page), defaultdict(list)
        for block in page.blocks:
            texts_by_node[block.node].append(block.text)
        weights = outline.weights()
        content_nodes = [
            node for node in texts_by_node if weights[node] >= MIN_STORY_CHARS
        ] or filter(weights.get, texts_by_node)
        layouts.append(_fingerprint(outline.spine()))
        shapes.append(page.shape())
        stories.append(
            _fingerprint(
                _DIGITS.sub("", "\n".join(texts_by_node[node]))
                for node in content_nodes
            )
        )
        slots.append(
            [
                (node, _fingerprint(texts), weights[node])
                for node, texts in texts_by_node.items()
            ]
        )
    return [layouts, shapes, stories, slots]


def _aligned_slots(chunk: pa.RecordBatch) -> list:
    match_trees = TreeMatcher().match
    row_indices = []
    slots = []
    values = []
    weights = []
    pages = zip(*(chunk[name].to_pylist() for name in ("shape", "reference", "slots")))
    for row_index, (shape, reference, page_slots) in enumerate(pages):
        node_to_slot = match_trees(shape, reference)
        for slot in page_slots:
            if slot["node"] in node_to_slot:
                row_indices.append(row_index)
                slots.append(node_to_slot[slot["node"]])
                values.append(slot["value"])
                weights.append(slot["weight"])
    return [
        *chunk.select([*GROUP_KEYS, "story"])
        .take(pa.array(row_indices, pa.int64()))
        .columns,
        slots,
        values,
        weights,
    ]


def induce_wrappers(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Induce a ``reference`` shape, ``template`` and ``body`` for each ``host`` and ``layout`` with enough stories.

    All pages are used, but duplicates and refetches of a story count once so it is not mistaken for template.
    Ties for the reference go to the longest shape, then the lexicographically greatest; ties for the body go to
    the later slot. Only shapes and fingerprints are shuffled, and large hosts are salted across all tasks.
    """
    pages_with_host = pages.select(
        host_of(col(url_col)).alias("host"), col(html_col).alias("html")
    ).dropna()
    schema = "layout long, shape string, story long, slots array<struct<node: int, value: long, weight: long>>"
    structures = add_by_chunk(
        pages_with_host,
        lambda chunk: _extract_page_structures(chunk["html"]),
        schema,
        "html",
        drop=["html"],
    )
    structures = materialize(structures, "skeletons")

    shape_counts = structures.groupBy(*GROUP_KEYS, "shape").count()
    most_common_shape = F.max(struct("count", length("shape"), "shape"))["shape"].alias(
        "reference"
    )
    references = materialize(
        shape_counts.groupBy(*GROUP_KEYS).agg(most_common_shape), "references"
    )

    with_reference = join_salted(structures, references, GROUP_KEYS, ["slots"])
    schema = "host string, layout long, story long, slot int, value long, weight long"
    slots = map_chunks(with_reference, _aligned_slots, schema, "reference").groupBy(
        *GROUP_KEYS, "slot"
    )
    num_texts = count_distinct("value")
    num_stories = count_distinct("story")
    slot_stats = slots.agg(
        (num_stories >= MIN_STORIES).alias("is_known"),
        (num_texts <= MAX_TEMPLATE_VARIETY * num_stories).alias("is_template"),
        (least(num_texts, num_stories) * avg("weight")).alias("weight"),
    )
    body = F.max(
        when(col("weight") > 0, struct(~col("is_template"), "weight", "slot"))
    )["slot"]
    template = sort_array(collect_list(when(col("is_template"), col("slot"))))
    wrappers = slot_stats.filter("is_known").groupBy(*GROUP_KEYS)
    wrappers = wrappers.agg(
        array_except(template, array(body)).alias("template"), body.alias("body")
    )
    return references.join(wrappers, list(GROUP_KEYS))


def main_text(page: Page, template: Set[int], body: int | None = None) -> str:
    """Return the main text around the ``body`` node, one block per line, without boilerplate or ``template`` nodes."""
    return "\n".join(block.text for block in PageOutline(page, template, body).blocks())


def _extract(html: pa.Array, wrappers: pa.RecordBatch) -> list:
    match_trees, texts = TreeMatcher().match, []
    for page, reference, template_slots, body_slot in zip(
        map(parse, as_strings(html)), *wrappers.to_pydict().values()
    ):
        slot_to_node = (
            {slot: node for node, slot in match_trees(page.shape(), reference).items()}
            if reference
            else {}
        )
        texts.append(
            main_text(
                page,
                {
                    slot_to_node[slot]
                    for slot in template_slots or ()
                    if slot in slot_to_node
                },
                slot_to_node.get(body_slot),
            )
        )
    return [texts, list(map(len, texts))]


def _salt_columns(table: AliasedTable, html_col: str) -> list[str]:
    """Return the columns used to salt a host's pages across tasks. The URL alone may be null or heavily skewed."""
    candidate_cols = [
        field.name
        for field in table.rows.schema
        if isinstance(field.dataType, IntegralType | StringType)
    ]
    return [name for name in candidate_cols if name != table.alias(html_col)]


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Replace the HTML column with ``text`` and ``n_chars``, inducing wrappers from ``pages`` if none are given.

    Blocks are in document order, one per line, with character references decoded and whitespace collapsed.
    Null HTML produces empty text, and pages are never truncated. Pages with a null URL or no wrapper for their
    layout fall back to markup heuristics, with ties going to the first candidate. Returns one row per input row,
    including duplicates; empty input produces empty output. Existing ``text`` or ``n_chars`` columns are overwritten.
    """
    wrappers = (
        materialize(induce_wrappers(pages, url_col, html_col), "wrappers")
        if wrappers is None
        else wrappers
    )
    table = AliasedTable(pages)
    html_alias = table.alias(html_col)
    pages_with_host = table.rows.withColumn("host", host_of(table[url_col]))
    pages_with_host = with_salt(
        pages_with_host, ["host", *_salt_columns(table, html_col)]
    )
    # Replicate all of a host's wrappers to each of its salts; filtering by layout would mean parsing the pages again.
    salted_wrappers = (
        pages_with_host.select("host", "salt")
        .distinct()
        .join(wrappers.select(*GROUP_KEYS, *WRAPPER_COLUMNS), "host")
    )
    pages_with_layout = add_by_chunk(
        pages_with_host,
        lambda chunk: _layout_fingerprints(chunk[html_alias]),
        "layout long",
        html_alias,
    )
    extracted = add_by_chunk(
        pages_with_layout.join(salted_wrappers, [*GROUP_KEYS, "salt"], "left"),
        lambda chunk: _extract(chunk[html_alias], chunk.select(WRAPPER_COLUMNS)),
        "text string, n_chars long",
        html_alias,
        drop=[html_alias, *GROUP_KEYS, "salt", *WRAPPER_COLUMNS],
    )
    return table.restore(
        extracted.withColumn(html_alias, lit(None)), "text", "n_chars"
    ).drop(html_col)

"""Parse HTML pages into trees of block elements and align them with simple tree matching (Yang, 1991)."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Generator
from dataclasses import dataclass, field

# HTML element categories: block elements, void elements, and elements whose content is not markup or not text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "iframe noembed noframes noscript script select style svg template textarea title".split()
)
# Elements that a template can repeat any number of times; consecutive matching siblings collapse into one node.
REPEATING_TAGS = frozenset("dd dt li p".split())
# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class/id/role keywords that indicate boilerplate around the main content.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form label menu nav".split())
FURNITURE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply search share sidebar social sponsor sponsored subscribe widget""".split()
)
# Keywords that only describe position or presentation.
LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box button buttons container form item items left links list main page panel posts
    primary right section site slot stories thread top unit wrap wrapper""".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_HIDDEN_HINT = re.compile("class|hidden|none")
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")
_NAME_WORDS = re.compile(r"[a-z]+")
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I) for tag in SKIPPED_TAGS
}


@dataclass(slots=True)
class Node:
    """A block element, or a run of repeated siblings, with classification flags inferred from its markup.

    A full class/id/role match on boilerplate keywords, like "cookie-bar", sets ``is_furniture``.
    A partial match only sets ``is_suspect``.
    """

    tag: str
    label: str
    parent: int
    is_furniture: bool = False
    is_suspect: bool = False
    is_main: bool = False
    in_main: bool = False
    last_child: int = -1


@dataclass(slots=True)
class TextBlock:
    node: int
    text: str
    linked_chars: int


@dataclass(slots=True)
class Page:
    """A parsed page. Each node follows its parent and preceding siblings, and text blocks are in document order."""

    nodes: list[Node] = field(default_factory=lambda: [Node("body", "body", -1)])
    blocks: list[TextBlock] = field(default_factory=list)
    title: str = ""

    def shape(self) -> str:
        """Serialize the tree structure as ``parent:label`` pairs, omitting the text."""
        return " ".join([f"{node.parent}:{node.label}" for node in self.nodes])


def _decode_entities(text: str) -> str:
    """Decode HTML character references.

    Long decimal references are truncated: Python rejects very long numbers, and eight digits already exceed
    the Unicode range.
    """
    if "&" not in text:
        return text
    return html.unescape(
        _LONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _normalize_text(markup_text: str) -> str:
    return " ".join(markup_text.split())


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool, bool, bool]:
    """Return an element's label and its boilerplate, suspected boilerplate, header and main content flags."""
    if not attributes:
        return (
            tag,
            tag in BOILERPLATE_TAGS,
            False,
            tag == "header",
            tag in ("article", "main"),
        )
    attr_map = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = f"{attr_map.get('class', '')} {attr_map.get('id', '')} {attr_map.get('role', '')}".split()
    semantic_names = [
        name for name in names if not name.startswith(("has-", "no-", "with-"))
    ]
    word_sets = [
        set(_NAME_WORDS.findall(name)) - LAYOUT_WORDS for name in semantic_names
    ]
    words = set().union(*word_sets)
    is_main = (
        tag in ("article", "main")
        or attr_map.get("role") == "main"
        or attr_map.get("itemprop") == "articlebody"
    )
    is_hidden = "hidden" in attr_map or bool(
        _HIDDEN_STYLE.search(attr_map.get("style", ""))
    )
    # An article's classes often list its topics, so "comment" is the only keyword that marks it as boilerplate.
    has_boilerplate_name = (
        "comment" in words
        if is_main
        else any(word_set and word_set <= FURNITURE_WORDS for word_set in word_sets)
    )
    has_boilerplate_name |= (
        tag in BLOCK_TAGS
        and not is_main
        and not words.isdisjoint(FURNITURE_WORDS & {"comment", "comments"})
    )
    is_suspect = not is_main and not words.isdisjoint(FURNITURE_WORDS)
    label = (
        ".".join([tag, *_NAME_WORDS.findall(names[0])[:3]])[:60] if names else tag[:60]
    )
    is_boilerplate = is_hidden or has_boilerplate_name or tag in BOILERPLATE_TAGS
    return (
        label,
        is_boilerplate,
        is_suspect,
        tag == "header" or "header" in words,
        is_main,
    )


class _PageBuilder:
    """Builds a page from tags and text, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self) -> None:
        self.page = Page()
        self.open_nodes = [0]
        self.parts = []
        self.linked_chars = 0
        self.in_link = False
        self.muted_by = []
        self.open_tags = Counter()

    def text(self, text: str) -> None:
        if not self.muted_by:
            self.parts.append(_decode_entities(text))
            self.linked_chars += len(text) * self.in_link

    def end_block(self) -> None:
        if self.parts:
            if text := _normalize_text("".join(self.parts)):
                self.page.blocks.append(
                    TextBlock(self.open_nodes[-1], text, self.linked_chars)
                )
            self.parts, self.linked_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
        elif tag not in ("html", "head", "body"):
            self.in_link |= tag == "a"
            is_exempt = self.muted_by or self.open_tags["pre"]
            may_be_boilerplate = not is_exempt and (
                tag in BOILERPLATE_TAGS or _HIDDEN_HINT.search(attributes)
            )
            if self.muted_by[-1:] == [tag] or (
                may_be_boilerplate and _classify_element(tag, attributes)[1]
            ):
                self.muted_by.append(tag)

    def _start_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        self.muted_by.clear()
        nodes = self.page.nodes
        open_nodes = self.open_nodes
        while (
            current_tag := nodes[open_nodes[-1]].tag
        ) == "p" or current_tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        label, is_boilerplate, is_suspect, is_header, is_main = _classify_element(
            tag, attributes
        )
        parent = nodes[open_nodes[-1]]
        is_boilerplate |= is_header and not parent.in_main
        prev_sibling = nodes[parent.last_child]
        matches_sibling = parent.last_child > 0 and (
            prev_sibling.label,
            prev_sibling.is_furniture,
        ) == (label, is_boilerplate)
        if not (tag in REPEATING_TAGS and matches_sibling):
            parent.last_child = len(nodes)
            flags = is_boilerplate, is_suspect, is_main, is_main or parent.in_main
            nodes.append(Node(tag, label, open_nodes[-1], *flags))
        open_nodes.append(parent.last_child)
        self.open_tags[nodes[parent.last_child].tag] += 1

    def _close(self) -> str:
        tag = self.page.nodes[self.open_nodes.pop()].tag
        self.open_tags[tag] -= 1
        return tag

    def end(self, tag: str) -> None:
        if tag not in BLOCK_TAGS:
            self.in_link &= tag != "a"
            if self.muted_by[-1:] == [tag]:
                self.muted_by.pop()
            return
        self.end_block()
        self.muted_by.clear()
        if self.open_tags[tag]:
            while self._close() != tag:
                pass


def parse(markup: str) -> Page:
    """Parse HTML into a page, decoding character references and collapsing whitespace. Accepts any string."""
    builder, position = _PageBuilder(), 0
    while match := _MARKUP.search(markup, position):
        if match.start() > position:
            builder.text(markup[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif tag not in SKIPPED_TAGS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            end = _SKIPPED_TAG_END_PATTERNS[tag].search(markup, position).start()
            if tag == "title":
                builder.page.title = _normalize_text(
                    _decode_entities(markup[position:end])
                )
            position = end
    builder.text(markup[position:])
    builder.end_block()
    return builder.page


class TreeMatcher:
    """Aligns serialized trees. Identical subtrees share an ID (a ``kind``), and comparisons are memoized by ID pair."""

    def __init__(self) -> None:
        self._numbers: dict[tuple, int] = {}
        self._kinds: list[tuple[str, tuple[int, ...], int]] = []
        self._trees: dict[str, tuple[int, list[list[int]]]] = {}
        self._best: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}
        self._matchings: dict[tuple[str, str], dict[int, int]] = {}

    def _tree(self, shape: str) -> tuple[int, list[list[int]]]:
        """Parse a shape into its root's kind and each node's children. A kind maps to (label, child kinds, size)."""
        if shape not in self._trees:
            nodes = [node.partition(":") for node in shape.split(" ")]
            children = [[] for _ in nodes]
            kinds = [0] * len(nodes)
            for index in range(1, len(nodes)):
                children[int(nodes[index][0])].append(index)
            for index in reversed(range(len(nodes))):
                signature = nodes[index][2], tuple(
                    kinds[child] for child in children[index]
                )
                kinds[index] = self._numbers.setdefault(signature, len(self._kinds))
                if kinds[index] == len(self._kinds):
                    self._kinds.append(
                        (
                            *signature,
                            1 + sum(self._kinds[child][2] for child in signature[1]),
                        )
                    )
            self._trees[shape] = kinds[0], children
        return self._trees[shape]

    def _compare(
        self, kind: int, ref_kind: int
    ) -> Generator[tuple[int, int], None, None]:
        """Cache the maximum matching's size and child index pairs. Yields pairs of kinds to be compared first."""
        children = self._kinds[kind][1]
        ref_children = self._kinds[ref_kind][1]
        # The common prefix and suffix belong to a maximum matching, so only the middle needs dynamic programming.
        start = 0
        stop = len(children)
        ref_stop = len(ref_children)
        while start < min(stop, ref_stop) and children[start] == ref_children[start]:
            start += 1
        while (
            start < min(stop, ref_stop)
            and children[stop - 1] == ref_children[ref_stop - 1]
        ):
            stop, ref_stop = stop - 1, ref_stop - 1
        pairs = [
            *zip(range(start), range(start)),
            *zip(range(stop, len(children)), range(ref_stop, len(ref_children))),
        ]

        curr_row: list[tuple[int, tuple]] = [(0, ())] * (ref_stop - start + 1)
        for row in range(start, stop):
            prev_row = curr_row
            curr_row = curr_row[:1]
            label = self._kinds[children[row]][0]
            for column, candidate in enumerate(ref_children[start:ref_stop]):
                cell = (
                    prev_row[column + 1]
                    if prev_row[column + 1][0] >= curr_row[column][0]
                    else curr_row[column]
                )
                if label == self._kinds[candidate][0]:
                    if (children[row], candidate) not in self._best:
                        yield children[row], candidate
                    size = prev_row[column][0] + self._best[children[row], candidate][0]
                    if size > cell[0]:
                        cell = size, (prev_row[column][1], (row, start + column))
                curr_row.append(cell)
        size, backpointer = curr_row[-1]
        size += 1 + sum(self._kinds[children[row]][2] for row, _ in pairs)
        while backpointer:
            backpointer, pair = backpointer
            pairs.append(pair)
        self._best[kind, ref_kind] = size, pairs

    def _pairs(self, kinds: tuple[int, int]) -> list[tuple[int, int]]:
        stack = [] if kinds in self._best else [self._compare(*kinds)]
        while stack:
            if dependency := next(stack[-1], None):
                stack.append(self._compare(*dependency))
            else:
                stack.pop()
        return self._best[kinds][1]

    def match(self, shape: str, reference: str) -> dict[int, int]:
        """See ``match_trees``."""
        if (shape, reference) not in self._matchings:
            (root, children), (ref_root, ref_children) = self._tree(shape), self._tree(
                reference
            )
            matching, stack = {}, [(0, 0, root, ref_root)]
            while stack:
                node, ref_node, kind, ref_kind = stack.pop()
                matching[node] = ref_node
                for row, column in self._pairs((kind, ref_kind)):
                    kinds = self._kinds[kind][1][row], self._kinds[ref_kind][1][column]
                    stack.append(
                        (children[node][row], ref_children[ref_node][column], *kinds)
                    )
            self._matchings[shape, reference] = matching
        return self._matchings[shape, reference]


def match_trees(shape: str, reference: str) -> dict[int, int]:
    """Return the maximum matching of nodes to reference nodes that preserves labels, parents and sibling order."""
    return TreeMatcher().match(shape, reference)

"""Locate a page's main content using its learned wrapper or, if there is none, its markup alone."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Set

from fraudsieve.llm.html_trees import TextBlock, Page

MAX_LINK_DENSITY = 0.5
# Minimum fraction of a page's non-template text that the article's root element must contain.
MIN_STORY_SHARE = 0.75
# Tags used for page layout, as opposed to markup within the article content.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)


class PageOutline:
    """Per-element text lengths for a page, excluding boilerplate and ``template`` nodes.

    ``body`` is the node that contains most of the article on pages with this layout, if known.
    """

    def __init__(
        self, page: Page, template: Set[int] = frozenset(), body: int | None = None
    ) -> None:
        self.page = page
        self.template = template
        nodes = page.nodes
        self.own, self.linked = Counter(), Counter()
        for block in page.blocks:
            self.own[block.node] += len(block.text)
            self.linked[block.node] += block.linked_chars
        self.chars = [
            0 if index in template else self.own[index] for index in range(len(nodes))
        ]
        self.has_title = [
            node.tag == "main" or node.tag == "h1" and chars > 0
            for node, chars in zip(nodes, self.chars)
        ]
        self.has_links = [self._is_links(index) for index in range(len(nodes))]
        self.is_furniture, half_chars, body_path = (
            [False] * len(nodes),
            sum(self.chars) / 2,
            set(self._upwards(body)),
        )
        for index in range(len(nodes) - 1, 0, -1):
            node, has_most_text = nodes[index], self.chars[index] > half_chars
            # Some sites wrap the whole article in a form, or in an element named after its sidebar.
            wraps_article = has_most_text and (
                self.has_title[index] or node.tag == "form"
            )
            is_likely_boilerplate = node.is_suspect and not (
                has_most_text or node.in_main or index in body_path
            )
            self.is_furniture[index] = (
                is_likely_boilerplate or node.is_furniture and not wraps_article
            )
            if not self.is_furniture[index]:
                self.chars[node.parent] += self.chars[index]
                self.has_title[node.parent] |= self.has_title[index]
                self.has_links[node.parent] |= self.has_links[index]
        self.allowed = self._within([0])
        self.body = (
            body if body is not None and self.allowed[body] and self.own[body] else None
        )

    def _is_links(self, index: int) -> bool:
        return (
            self.linked[index] > MAX_LINK_DENSITY * self.own[index]
            and self.page.nodes[index].tag != "h1"
        )

    def _upwards(self, index: int | None) -> Iterator[int]:
        while index is not None and index >= 0:
            yield index
            index = self.page.nodes[index].parent

    def _within(self, roots: list[int]) -> list[bool]:
        in_subtree = [False] * len(self.page.nodes)
        for root in roots:
            in_subtree[root] = True
        for index in range(min(roots) + 1, len(in_subtree)):
            in_subtree[index] |= (
                in_subtree[self.page.nodes[index].parent]
                and not self.is_furniture[index]
            )
        return in_subtree

    def _named_roots(self) -> list[int]:
        """Return the main element containing the body, or else the best candidate, plus siblings that continue it."""
        nodes = self.page.nodes
        candidates = (
            range(len(nodes)) if self.body is None else sorted(self._upwards(self.body))
        )
        main_indices = [
            index
            for index in candidates
            if nodes[index].is_main and self.allowed[index]
        ]
        main_indices = [index for index in main_indices if self.chars[index]]
        if not main_indices:
            return []
        best = max(
            main_indices,
            key=lambda i: (self.has_title[i], nodes[i].tag == "article", self.chars[i]),
        )
        siblings = (
            index
            for index, node in enumerate(nodes)
            if node.is_main and node.parent == nodes[best].parent
        )
        # Exclude teasers, which link to their article, and separate articles, which have their own title.
        return [
            best,
            *(
                i
                for i in siblings
                if self.allowed[i] and not self.has_links[i] | self.has_title[i]
            ),
        ]

    def _induced_root(self) -> int:
        """Return the body's nearest ancestor that contains the headline and most of the non-template text."""
        for index in self._upwards(self.body):
            has_enough_text = self.chars[index] >= MIN_STORY_SHARE * self.chars[0]
            if (
                has_enough_text
                and self.has_title[index] == self.has_title[0]
                and index != self.body
            ):
                return index
        return 0

    def blocks(self) -> list[TextBlock]:
        """Return the article's text blocks in document order."""
        if roots := self._named_roots():
            in_subtree = self._within(roots)
            blocks = [block for block in self.page.blocks if in_subtree[block.node]]
            return [
                block
                for block in blocks
                if block.node not in self.template or self._is_headline(block)
            ]
        in_subtree = self._within([self._induced_root()])
        blocks = (
            block
            for block in self.page.blocks
            if in_subtree[block.node] and not self._is_links(block.node)
        )
        return [block for block in blocks if block.node not in self.template]

    def _is_headline(self, block: TextBlock) -> bool:
        """Check whether the block is an ``h1`` whose text appears in the page title.

        A headline can be mistaken for template text when revisions of one article outnumber a host's other pages.
        """
        return self.page.nodes[block.node].tag == "h1" and block.text in self.page.title

    def weights(self) -> dict[int, int]:
        """Return each node's non-link text length, or 0 inside confirmed boilerplate.

        Text in suspected boilerplate still counts, so that a wrapper can reclassify it as content.
        """
        nodes = self.page.nodes
        is_excluded = [False] * len(self.page.nodes)
        for index in range(1, len(nodes)):
            is_confirmed_boilerplate = (
                nodes[index].is_furniture and self.is_furniture[index]
            )
            is_excluded[index] = (
                is_excluded[nodes[index].parent] or is_confirmed_boilerplate
            )
        return {
            node: 0 if is_excluded[node] else max(chars - self.linked[node], 0)
            for node, chars in self.own.items()
        }

    def spine(self) -> list[str]:
        """Return the labels of the nested containers holding most of the text, shared by pages with the same layout."""
        majority_mask = (
            allowed and 2 * chars > self.chars[0]
            for allowed, chars in zip(self.allowed, self.chars)
        )
        return [
            node.label
            for index, (node, has_most_text) in enumerate(
                zip(self.page.nodes, majority_mask)
            )
            if has_most_text
            and node.tag in CONTAINER_TAGS
            and 2 * self.own[index] < self.chars[index]
        ]

"""Parse HTML pages into trees of block elements and text blocks, and extract node features."""

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np

# Block-level tags grouped by role. All other elements are treated as inline.
_TAGS_BY_KIND = {
    "text": "",
    "box": "address center details dialog div hgroup hr section summary",
    "article": "article",
    "main": "main",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "blockquote p pre",
    "list": "dd dl dt li ol ul",
    "table": "caption figcaption figure table tbody td tfoot th thead tr",
    "header": "header",
    "margin": "aside footer menu nav",
    "form": "fieldset form legend",
}
# Keywords in class, id and role attributes, grouped by hint. Plurals match their singular form.
_KEYWORDS_BY_HINT = {
    "content": "article articlebody body content entry main post prose story text",
    "header": "banner hdr header masthead topbar",
    "margin": "aside breadcrumb colophon complementary contentinfo copyright foot footer legal menu"
    " nav navbar navigation pager pagination rail side sidebar toc toolbar widget",
    "insert": "ad adsbygoogle advert advertisement advertising alert byline consent cookie cta"
    " dialog disclaimer gdpr login meta modal newsletter notice paywall popup promo recommended"
    " related search share sharing signup social sponsor sponsored subscribe tag teaser trending",
    "comment": "comment commentlist discussion disqus feedback replies reply respond response",
}
# Elements whose content is never rendered as text, and void elements, which have no content.
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody"),
}

_KIND_IDS = {name: index for index, name in enumerate(_TAGS_BY_KIND)}
_KIND_ID_BY_TAG = {
    tag: _KIND_IDS[name] for name, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}
_HINT_BITS = {name: 1 << index for index, name in enumerate(_KEYWORDS_BY_HINT)}
_HINT_BIT_BY_KEYWORD = {
    word: _HINT_BITS[name]
    for name, words in _KEYWORDS_BY_HINT.items()
    for word in words.split()
}
_HINT_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop", "aria-label"})
_TAG_START = re.compile("<[A-Za-z/!]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class DomForest:
    """DOM nodes of a batch of pages, in document order. Each page's root is its own parent.

    A text block is the text between two block tags, with character references decoded and
    whitespace collapsed. Line breaks count as whitespace. Element nodes have an empty `text`.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        nodes: list[tuple] = []
        for html in pages:
            _TreeBuilder(nodes).read(html)
        self.text, *columns = zip(*nodes)
        self.parent, self.depth, self.kind, self.hints, self.linked, self.tags = (
            np.array(columns)
        )
        by_depth = np.argsort(self.depth, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, np.bincount(self.depth).cumsum()[:-1]
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        sums = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in `mask`, falling back to the root."""
        ancestor = np.arange(len(mask))
        for level in self.levels:
            ancestor[level] = np.where(mask[level], level, ancestor[self.parent[level]])
        return ancestor

    def features(self) -> np.ndarray:
        """Return the feature matrix, with shape (n_features, n_nodes)."""
        parent = self.parent
        depth = self.depth
        node_ids = np.arange(len(self.parent))
        is_kind = {name: self.kind == kind_id for name, kind_id in _KIND_IDS.items()}
        has_hint = {name: self.hints & bit > 0 for name, bit in _HINT_BITS.items()}
        root = self.nearest(depth == 0)
        text_length = np.fromiter(map(len, self.text), np.int64)
        is_main_tag = is_kind["article"] | is_kind["main"]
        n_chars, link_chars, n_tags, n_paragraphs, n_headlines, n_main_tags = map(
            self.subtree_sums,
            (
                text_length,
                self.linked,
                self.tags,
                is_kind["paragraph"],
                is_kind["headline"],
                is_main_tag,
            ),
        )
        plain_chars = n_chars - link_chars
        link_density = link_chars / np.maximum(n_chars, 1)
        page_share = plain_chars / np.maximum(plain_chars[root], 1)
        subtree_features = [
            n_chars,
            link_density,
            n_chars / n_tags,
            page_share,
            n_paragraphs,
            n_headlines,
        ]

        n_children = np.bincount(parent[depth > 0], minlength=len(node_ids))
        by_parent = np.argsort(parent, kind="stable")
        same_parent = parent[by_parent[1:]] == parent[by_parent[:-1]]
        prev_sibling = node_ids.copy()
        next_sibling = node_ids.copy()
        prev_sibling[by_parent[1:][same_parent]] = by_parent[:-1][same_parent]
        next_sibling[by_parent[:-1][same_parent]] = by_parent[1:][same_parent]
        sibling_features = [
            n_children[parent],
            plain_chars / np.maximum(plain_chars[parent], 1),
        ]
        sibling_features += [
            row[idx]
            for row in (link_density, n_paragraphs)
            for idx in (prev_sibling, next_sibling)
        ]

        ancestor_features = [
            values[parent] for values in (link_density, page_share, n_headlines)
        ]
        ancestor_features += [
            link_density[parent[parent]],
            is_kind["headline"][parent],
            n_main_tags,
            n_main_tags[root],
        ]
        # Count the headlines that precede each node, within its page and within its parent.
        n_preceding = np.cumsum(is_kind["headline"]) - is_kind["headline"]
        ancestor_features += [
            n_preceding - n_preceding[root],
            n_preceding - n_preceding[parent],
            n_headlines[root],
        ]
        # Find the element in each page whose child paragraphs contain the most non-link text.
        paragraph_chars = np.bincount(
            parent, plain_chars * is_kind["paragraph"], len(node_ids)
        )
        page_max = np.zeros(len(node_ids))
        np.maximum.at(page_max, root, paragraph_chars)
        # Find the innermost elements that contain both a headline and other non-link text.
        has_title_and_body = (n_headlines > 0) & (
            self.subtree_sums(text_length > 2 * self.linked) > n_headlines
        )
        for mask in (
            has_title_and_body & (self.subtree_sums(has_title_and_body) == 1),
            (paragraph_chars == page_max[root]) & (paragraph_chars > 0),
            is_main_tag,
            has_hint["content"],
            (n_headlines > 0) & (n_paragraphs > 0),
            is_kind["header"] | has_hint["header"],
            is_kind["form"] | has_hint["margin"],
            is_kind["margin"] | has_hint["insert"] | has_hint["comment"],
        ):
            ancestor = self.nearest(mask)
            is_inside = mask[ancestor]
            ancestor_features += [
                is_inside / (1 + depth - depth[ancestor]),
                is_inside * page_share[ancestor],
            ]
            ancestor_features += [is_inside & (n_headlines[ancestor] == 0)]
        indicators = [*is_kind.values(), *has_hint.values()]
        return np.array(
            [
                depth,
                *subtree_features,
                *sibling_features,
                *ancestor_features,
                *indicators,
            ],
            np.float32,
        )


class _TreeBuilder(HTMLParser):
    """Parser that appends (text, parent, depth, kind, hints, link chars, tag count) per node.

    Missing end tags are inferred and unmatched or truncated tags are ignored, so any input parses.
    """

    def __init__(self, nodes: list[tuple]) -> None:
        super().__init__()
        self._nodes = nodes
        # Stack of open elements as (tag, nearest block node, is hidden).
        self._open = [("", len(nodes), False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._tags = 1
        self._in_link = False
        nodes.append(("", len(nodes), 0, _KIND_IDS["box"], 0, 0, 1))

    def read(self, html: str) -> None:
        # HTMLParser rejects some marked sections that browsers treat as comments.
        html = html.removeprefix("\ufeff").replace("<![", "<!_")
        truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
        self.feed(html[: truncated_tag.start()] if truncated_tag else html)
        self.close()
        self._end_text()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        hints, is_hidden = 0, tag in _INVISIBLE_TAGS
        for name, value in attrs:
            if name in _HINT_ATTRIBUTES:
                hints |= _parse_hints(value or "")
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                is_hidden = tag not in ("html", "body")
        kind = _KIND_ID_BY_TAG.get(tag)
        if kind and (not self._open[-1][2] or self._open[-1][0] in _KIND_ID_BY_TAG):
            self._end_implied(tag)
        _, block, parent_hidden = self._open[-1]
        is_hidden |= parent_hidden
        if kind and not is_hidden:
            self._end_text()
            self._nodes.append(
                ("", block, self._nodes[block][2] + 1, kind, hints, 0, 1)
            )
            block = len(self._nodes) - 1
        elif not is_hidden:
            self._tags += 1
            self._in_link |= tag == "a"
            if tag == "br":
                self._parts.append(" ")
        if tag not in _VOID_TAGS:
            self._open.append((tag, block, is_hidden))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag == "p":
                self._end_text()
        elif tag in _KIND_ID_BY_TAG or self._open[-1][2]:
            while self._close() != tag:
                pass
        else:
            # Closing an inline element does not close blocks that were opened inside it.
            self._in_link &= tag != "a"
            while self._open[-1][0] not in _KIND_ID_BY_TAG and self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            self._linked += len(data) * self._in_link

    def _close(self) -> str:
        tag, _, is_hidden = self._open[-1]
        if tag in _KIND_ID_BY_TAG and not is_hidden:
            self._end_text()
        self._open.pop()
        self._open_tags[tag] -= 1
        self._in_link &= tag != "a"
        return tag

    def _end_implied(self, tag: str) -> None:
        if self._open_tags["p"]:
            self.handle_endtag("p")
        while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()

    def _end_text(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = self._open[-1][1]
            depth = self._nodes[block][2] + 1
            link_chars = min(self._linked, len(text))
            self._nodes.append(
                (text, block, depth, _KIND_IDS["text"], 0, link_chars, self._tags)
            )
        self._parts, self._linked, self._tags = [], 0, 1


@lru_cache(maxsize=4_096)
def _parse_hints(attribute: str) -> int:
    hints = 0
    for word in map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", attribute)):
        hints |= _HINT_BIT_BY_KEYWORD.get(word) or _HINT_BIT_BY_KEYWORD.get(
            word.removesuffix("s"), 0
        )
    return hints

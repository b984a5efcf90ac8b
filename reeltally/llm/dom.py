"""Parse HTML into a tree of block elements and text blocks, and extract per-node features."""

import functools
import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"

# Void elements, inline elements, and elements that render no body text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture
    q rp rt ruby s samp small span strike strong sub sup time tt u var""".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold or structure article text but are never the article container.
_TEXT_BLOCK_TAGS = _HEADING_TAGS | {
    TEXT_TAG,
    *"blockquote dd dl dt figcaption li ol p pre ul".split(),
}
# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a tag, class, id or role that hint at an element's purpose, in priority order.
ADVERT = "advert"
CONTENT = "content"
HEADER = "header"
_HINT_KEYWORDS = {
    "comments": "comment comments discussion disqus replies reply respond responses",
    ADVERT: "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay paywall popup",
    "form": "form login newsletter search signup subscribe",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination share social tags",
    "sidebar": "aside complementary popular recommended related side sidebar trending widget",
    "footer": "colophon contentinfo copyright foot footer legal",
    HEADER: "banner header logo masthead topbar",
    CONTENT: "article content entry main post story",
}
_HINT_KEYWORD_SETS = {
    hint: frozenset(words.split()) for hint, words in _HINT_KEYWORDS.items()
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as ``has-sidebar`` and ``tag-social`` do not describe the element's own purpose.
_QUALIFIER_PATTERN = re.compile(r"(?<!\S)(category|has|no|tag|with)-\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects thousands of digits. Eight are enough to keep the code point out of range.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_RATIO_BIN_EDGES = (0.001, 0.05, 0.2, 0.5, 0.8)


@dataclass(slots=True)
class Node:
    """An element or text block. Counts cover its subtree; ``last`` indexes its last descendant."""

    parent: int
    depth: int
    last: int
    tag: str
    hint: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0


def parse(html: str) -> list[Node]:
    """Return nodes in document order, starting with a synthetic root. Tolerates malformed HTML."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    builder.close()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.last = max(parent.last, node.last)
    return nodes


def extract_node_features(nodes: list[Node]) -> list[tuple]:
    """Return each node's categorical features, which are independent of wording and language.

    Several encode the node's position relative to three anchor nodes: the ``core``, which has the
    most content text of its own; the ``headline``; and the ``article``, the smallest element that
    contains the headline and additional content text.
    """
    headings = [
        index for index, node in enumerate(nodes) if node.tag == "h1" and node.chars
    ]
    contexts = _propagate_hints(nodes)
    subtree_chars, own_chars = _count_content_chars(nodes, contexts)
    has_content_hint = any(
        context.in_content and size
        for context, size in zip(contexts, own_chars, strict=True)
    )

    def hint_priority(index: int) -> tuple:
        return contexts[index].fits_story, contexts[index].in_content

    core = max(
        range(len(nodes)),
        key=lambda i: (own_chars[i] > 0, hint_priority(i), own_chars[i]),
    )
    headline = article = max(reversed(headings), key=hint_priority, default=None)
    while (
        article
        and subtree_chars[article] <= subtree_chars[headline] + subtree_chars[0] // 20
    ):
        article = nodes[article].parent

    def relative_position(index: int, anchor: int | None) -> str:
        if anchor is None:
            return "absent"
        if index < anchor:
            return "around" if anchor <= nodes[index].last else "before"
        return "inside" if index <= nodes[anchor].last else "after"

    link_density_bins = [
        bisect(_RATIO_BIN_EDGES, node.link_chars / (node.chars or 1)) for node in nodes
    ]
    # A node's branch root is where its ancestor path diverges from the core's.
    branch_roots, features = [], []
    for index, (node, context) in enumerate(zip(nodes, contexts, strict=True)):
        is_text = node.tag == TEXT_TAG
        core_position = relative_position(index, core if subtree_chars[0] else None)
        is_branch_root = not index or node.parent <= core <= nodes[node.parent].last
        branch_roots.append(index if is_branch_root else branch_roots[node.parent])
        features.append(
            (
                (is_text, nodes[node.parent].tag if is_text else node.tag),
                node.hint,
                context.fits_story,
                (context.aside, context.in_content),
                (has_content_hint, context.in_content, context.fits_story),
                (is_text, min(node.chars.bit_length(), 10)),
                link_density_bins[index],
                bisect(
                    _RATIO_BIN_EDGES, subtree_chars[index] / (subtree_chars[0] or 1)
                ),
                (core_position, relative_position(index, article)),
                (core_position, index == core),
                (
                    core_position,
                    relative_position(index, max(0, nodes[core].parent)),
                    nodes[core].tag,
                ),
                (core_position, relative_position(index, headline)),
                (core_position, nodes[branch_roots[index]].last == nodes[0].last),
                (
                    core_position,
                    nodes[branch_roots[index]].parent == 0,
                    context.fits_story,
                ),
                (
                    core_position,
                    nodes[branch_roots[index]].tag,
                    link_density_bins[branch_roots[index]],
                ),
            )
        )
    return features


class _HintContext(NamedTuple):
    """Boilerplate type and content flags derived from the hints on a node and its ancestors."""

    aside: str
    in_content: bool
    fits_story: bool


def _propagate_hints(nodes: list[Node]) -> list[_HintContext]:
    main_indices = [
        index for index, node in enumerate(nodes) if node.tag in ("h1", "main")
    ]
    contexts = [_HintContext("", False, True)]
    for index, node in enumerate(nodes[1:], 1):
        context = contexts[node.parent]
        if node.hint == CONTENT:
            context = context._replace(
                in_content=context.in_content or context.fits_story
            )
        elif node.hint and context.fits_story:
            # Skip wrappers like ``sidebar-layout``, which hold an h1 or main and most of the text.
            contains_main = bisect(main_indices, index - 1) < bisect(
                main_indices, node.last
            )
            if node.hint == HEADER or not (
                contains_main and 2 * node.chars > nodes[0].chars
            ):
                is_article_header = node.hint == HEADER and context.in_content
                context = _HintContext(node.hint, context.in_content, is_article_header)
        contexts.append(context)
    return contexts


def _count_content_chars(
    nodes: list[Node], contexts: list[_HintContext]
) -> tuple[list[int], list[int]]:
    """Count non-link characters of candidate content, per subtree and per container's own text."""
    subtree_chars = [0] * len(nodes)
    own_chars = [0] * len(nodes)
    for index in range(len(nodes) - 1, 0, -1):
        node = nodes[index]
        if node.tag == TEXT_TAG and contexts[index].fits_story:
            subtree_chars[index] = own_chars[index] = node.chars - node.link_chars
        subtree_chars[node.parent] += subtree_chars[index]
        is_paragraph = node.tag == "div" and not node.hint and node.last == index + 1
        if is_paragraph or node.tag in _TEXT_BLOCK_TAGS:
            own_chars[node.parent] += own_chars[index]
            own_chars[index] = 0
    return subtree_chars, own_chars


@functools.lru_cache(maxsize=4096)
def _match_hint(names: str) -> str:
    tokens = {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_QUALIFIER_PATTERN.sub("", names))
    }
    return next(
        (
            hint
            for hint, keywords in _HINT_KEYWORD_SETS.items()
            if not keywords.isdisjoint(tokens)
        ),
        "",
    )


class _OpenElement(NamedTuple):
    tag: str
    node: int
    in_link: bool
    is_silent: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(-1, 0, 0, "#page")]
        self._stack = [_OpenElement("", 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._stack[-1].is_silent:
                self._end_block()
            return
        names, is_hidden = tag, tag in _IGNORED_TAGS
        for name, value in attrs:
            # Ignore heading ids, which are generated from the heading text.
            if name in ("class", "role", "itemprop") or (
                name == "id" and tag not in _HEADING_TAGS
            ):
                names += f" {value}"
            elif name == "hidden" or (
                name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                is_hidden = True
        is_block = tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS
        while is_block and (current_tag := self.nodes[self._stack[-1].node].tag) in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.handle_endtag(current_tag)
        _, node, in_link, is_parent_hidden = self._stack[-1]
        hint = _match_hint(names)
        if is_block or is_hidden or (hint == ADVERT and not self._pending):
            if not (is_hidden or is_parent_hidden):
                self._end_block()
            node = self._add(tag, hint)
        self._stack.append(
            _OpenElement(
                tag, node, in_link or tag == "a", is_hidden or is_parent_hidden
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            top = self._stack[-1]
            if top.node != self._stack[-2].node and not top.is_silent:
                self._end_block()
            self._open_tags[self._stack.pop().tag] -= 1
            if top.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        top = self._stack[-1]
        if not top.is_silent and (self._pending or not data.isspace()):
            self._pending.append(data)
            self._link_chars += len(data) * top.in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base class may raise."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding input from an unterminated tag or comment, as browsers do."""
        if self.rawdata.startswith("<"):
            self.rawdata = ""
        super().close()
        while self._stack[-1].is_silent:
            self._stack.pop()
        self._end_block()

    def _end_block(self) -> None:
        if self._pending:
            text = " ".join("".join(self._pending).split())
            self._add(TEXT_TAG, "", text, len(text), min(len(text), self._link_chars))
            self._pending, self._link_chars = [], 0

    def _add(self, tag: str, *fields: object) -> int:
        parent = self._stack[-1].node
        index = len(self.nodes)
        self.nodes.append(
            Node(parent, self.nodes[parent].depth + 1, index, tag, *fields)
        )
        return index

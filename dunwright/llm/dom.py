"""Parse the block structure of HTML pages into flat arrays, tolerating malformed or deeply nested markup."""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np

from dunwright.llm.arrays import lengths_to_offsets

# Cues are bit flags derived from a node's tag and attributes. FURNITURE_* flags mark boilerplate around an article.
(
    FURNITURE_TAG,
    FURNITURE_NAME,
    FORM,
    HEADER,
    ARTICLE,
    MAIN,
    CONTENT_NAME,
    HEADLINE,
    HEADING,
    PROSE,
    LIST,
    MARKED,
) = (1 << bit for bit in range(12))
BOILERPLATE = FURNITURE_TAG | FURNITURE_NAME | FORM

# The attribute that labels the main text in a training page. No feature depends on it.
MAIN_TEXT_ATTRIBUTE = "data-main-text"


def _cue_map(names: str, cue: int) -> dict[str, int]:
    return dict.fromkeys(names.split(), cue)


# Block-level tags and their cues. Custom elements between blocks also start a block; all other tags are inline.
BLOCK_TAG_CUES = (
    _cue_map(
        "address body center details div fieldset figure hgroup hr legend section summary",
        0,
    )
    | _cue_map("aside dialog footer menu nav search", FURNITURE_TAG)
    | _cue_map("caption dd dl dt li ol table tbody td tfoot th thead tr ul", LIST)
    | _cue_map("blockquote figcaption p pre", PROSE)
    | _cue_map("h2 h3 h4 h5 h6", HEADING)
    | {"h1": HEADLINE, "form": FORM, "header": HEADER, "article": ARTICLE, "main": MAIN}
)

# Inline elements treated as blocks when they appear between blocks and their attributes indicate boilerplate.
INLINE_CONTAINER_TAGS = frozenset({"ins", "small", "span"})

# Cues for tokens commonly used in class names, ids and roles.
NAME_CUES = (
    _cue_map("article body content entry main post prose story text", CONTENT_NAME)
    | _cue_map("header masthead topbar", HEADER)
    | _cue_map(
        "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
        FURNITURE_NAME,
    )
    | _cue_map(
        "aside complementary popular recommended related share sidebar social tags widget",
        FURNITURE_NAME,
    )
    | _cue_map(
        "ad ads adsbygoogle advert advertisement banner promo sponsor sponsored",
        FURNITURE_NAME,
    )
    | _cue_map(
        "alert consent cookie cookies dialog disclaimer gdpr modal notice popup",
        FURNITURE_NAME,
    )
    | _cue_map("form login newsletter search signup subscribe", FURNITURE_NAME)
    | _cue_map("comment comments discussion replies reply respond", FURNITURE_NAME)
    | _cue_map("colophon contentinfo copyright footer legal", FURNITURE_NAME)
)
NAMING_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop"})
NAME_WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Names often carry a position prefix or container suffix with no separator, as in "topnav" or "commentlist".
NAME_AFFIXES = re.compile(
    "^(top|bottom|left|right|side|sub|main|site|page)|(bar|box|list|area|block|slot|wrap(per)?)$"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Elements whose content is always excluded from the page text.
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)

# The open elements that each start tag implicitly closes. Any block closes a paragraph.
CELLS = frozenset({"p", "td", "th"})
IMPLIED_END_TAGS = (
    {"li": {"p", "li"}, "td": CELLS, "th": CELLS, "tr": CELLS | {"tr"}}
    | dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"})
    | dict.fromkeys(
        ("p", "h1", "h2", "h3", "h4", "h5", "h6"),
        {"p", "h1", "h2", "h3", "h4", "h5", "h6"},
    )
)


class Blocks:
    """The block elements of a batch of pages in document order. Each page has a root node that is its own parent.

    Only leaves have text: a text run with sibling blocks becomes its own leaf. The subtree of node `i` spans the
    indices `[i, end[i])`. `inherited` combines the cues of a node and all its ancestors.
    """

    def __init__(self, pages: Iterable[str]):
        nodes: list[list[int]] = []
        self.texts: list[str] = []
        for page in pages:
            _PageParser(nodes, self.texts).read(page)
        columns = np.array(nodes, np.int64).reshape(-1, 6).T.copy()
        (
            self.parent,
            self.depth,
            self.cues,
            self.inherited,
            self.end,
            self.link_chars,
        ) = columns
        self.roots = np.flatnonzero(self.depth == 0)
        self.root = np.repeat(self.roots, self.end[self.roots] - self.roots)
        self.chars = np.array([len(text) for text in self.texts], np.int64)

    def __len__(self) -> int:
        return len(self.texts)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum integer or boolean `values` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]


@functools.lru_cache(maxsize=10_000)
def _name_cues(names: str) -> int:
    cues = 0
    for token in map(str.lower, NAME_WORD.findall(names)):
        cues |= NAME_CUES.get(token) or NAME_CUES.get(NAME_AFFIXES.sub("", token), 0)
    return cues


def _attribute_cues(attributes: list[tuple[str, str | None]]) -> int:
    cues = 0
    for name, value in attributes:
        if name in NAMING_ATTRIBUTES:
            cues |= _name_cues(value or "")
        elif name == "hidden" or (
            name == "style" and HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            cues |= FURNITURE_NAME
        elif name == MAIN_TEXT_ATTRIBUTE:
            cues |= MARKED
    return cues


class _PageParser(HTMLParser):
    """Parses one page, appending to `texts` and to `nodes` as [parent, depth, cues, inherited, end, link_chars]."""

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        super().__init__()
        self._nodes, self._texts = nodes, texts
        self._open: list[tuple[str, int]] = [("", len(nodes))]
        # Per tag, a stack with one entry per open block: the number of same-tag inline elements open inside it.
        self._open_tags: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._run: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._unseen: list[str] = []
        nodes.append([len(nodes), 0, 0, 0, 0, 0])
        texts.append("")

    def read(self, page: str) -> None:
        self.feed(page)
        self.close()
        while self._open:
            self._end_block()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if self._unseen:
            if tag == self._unseen[0]:
                self._unseen.append(tag)
        elif tag in BLOCK_TAG_CUES or ("-" in tag and self._is_between_blocks()):
            while self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._end_block()
            self._end_run()
            if tag != "hr":
                cues = (
                    BLOCK_TAG_CUES[tag] if tag in BLOCK_TAG_CUES else _name_cues(tag)
                ) | _attribute_cues(attributes)
                self._start_block(tag, cues)
        elif (
            tag in INLINE_CONTAINER_TAGS
            and self._is_between_blocks()
            and _attribute_cues(attributes) & BOILERPLATE
        ):
            self._start_block(tag, FURNITURE_NAME)
        elif self._open_tags[tag]:
            self._open_tags[tag][-1] += 1
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attributes)
        elif tag == "br":
            self._run.append(" ")
        elif tag in IGNORED_TAGS:
            self._unseen.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            if tag == self._unseen[0]:
                self._unseen.pop()
            # A landmark's end tag also closes any ignored element, such as a form control, left open inside it.
            elif self._open_tags[tag] and BLOCK_TAG_CUES.get(tag, 0) & (
                BOILERPLATE | HEADER | ARTICLE | MAIN
            ):
                self._unseen.clear()
                self.handle_endtag(tag)
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag] and self._open_tags[tag][-1]:
            self._open_tags[tag][-1] -= 1
        elif self._open_tags[tag]:
            while self._end_block() != tag:
                pass
            self._in_link &= bool(BLOCK_TAG_CUES.get(tag, 0) & (PROSE | HEADING))

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._run.append(data)
            if self._in_link:
                self._link_chars += len(data.strip())

    def _is_between_blocks(self) -> bool:
        in_text_block = BLOCK_TAG_CUES.get(self._open[-1][0], 0) & (
            PROSE | HEADING | HEADLINE
        )
        return not in_text_block and not any(map(str.strip, self._run))

    def _start_block(self, tag: str, cues: int) -> None:
        self._open.append((tag, self._add_node(cues)))
        self._open_tags[tag].append(0)

    def _add_node(self, cues: int) -> int:
        node, parent = len(self._nodes), self._open[-1][1]
        _, depth, _, inherited, _, _ = self._nodes[parent]
        self._nodes.append([parent, depth + 1, cues, inherited | cues, node + 1, 0])
        self._texts.append("")
        return node

    def _end_run(self, leaf: int | None = None) -> None:
        """Flush the buffered text to `leaf`, or to a new leaf if none is given."""
        if self._run and (text := " ".join("".join(self._run).split())):
            leaf = self._add_node(0) if leaf is None else leaf
            self._texts[leaf], self._nodes[leaf][-1] = text, min(
                self._link_chars, len(text)
            )
        self._run, self._link_chars = [], 0

    def _end_block(self) -> str:
        tag, node = self._open[-1]
        self._end_run(node if node == len(self._nodes) - 1 else None)
        self._nodes[node][-2] = len(self._nodes)
        self._open.pop()
        self._open_tags[tag].pop()
        return tag

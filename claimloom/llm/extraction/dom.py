"""Parse HTML into a tree of block elements and a list of text blocks, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Standard HTML elements, grouped by their role in text extraction.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd figcaption caption".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup"
    " legend main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

# Tags and class/id/role tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs complementary consent"
    " contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter"
    " notice pagination popup promo related share sharing sidebar social sponsor sponsored"
    " subscribe toolbar widget".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments commentlist discussion disqus replies reply".split()
)

_MARKUP_RE = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_REGEXES = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_NAME_WORD_RE = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
# Class names that describe a post's topic or a wrapper's state rather than the element's role.
_DESCRIPTIVE_NAME_RE = re.compile(r"(?<!\S)(?:category|tag|has|no|with)[-_]\S*")
# Matches names such as post17 or sidebar2, but not generated names such as c2 or x3ad9.
_NUMBERED_NAME_RE = re.compile(r"\b([A-Za-z]{2,}+)([0-9]++)\b")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """All elements of a page that share the same path of tags and names from the root.

    `key` hashes the host and that path, so it is stable across the pages of a site. `style` hashes
    the sequence of children, which represents the node's presentation on this page. `furniture`
    flags nodes that the markup identifies as boilerplate.
    """

    key: int
    parent: int
    tag: str
    named: bool = False
    furniture: bool = False
    comments: bool = False
    style: int = 0
    children: dict[str, int] = field(default_factory=dict)


def parse(host: str, html: str) -> tuple[list[Node], list[tuple[int, str, int]]]:
    """Parse a page into nodes (parents first) and text blocks (in document order).

    Each block is a tuple of (node index, text, number of characters inside links).
    """
    builder, pos = _DomBuilder(host), 0
    while match := _MARKUP_RE.search(html, pos):
        if pos < match.start():
            builder.add_text(html[pos : match.start()])
        pos = match.end()
        closing, tag, attributes = match.groups()
        if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
            continue
        if closing:
            builder.close(tag)
        elif tag not in _RAW_TEXT_END_REGEXES:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = _RAW_TEXT_END_REGEXES[tag].search(html, pos)
            pos = end_match.end() if end_match else len(html)
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.nodes, builder.blocks


def digest(text: str, seed: int = 0) -> int:
    """Return a hash of `text` that fits in a signed 64-bit column."""
    return xxh3_64_intdigest(text.encode(), seed) >> 1


class _DomBuilder:
    def __init__(self, host: str):
        self.nodes = [Node(digest(host), -1, "body")]
        self.blocks: list[tuple[int, str, int]] = []
        # Stack of open elements as (tag, node index, skip text, in link), and their depths by tag.
        self._open = [("body", 0, False, False)]
        self._depths: dict[str, list[int]] = {}
        self._siblings: Counter = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        _, _, skip_text, in_link = self._open[-1]
        if not skip_text:
            self._pieces.append(text := _safe_unescape(text))
            self._link_chars += in_link * len(text.strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    (self._open[-1][1], text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.end_block()
        if tag in _VOID_TAGS or tag in _NON_TEXT_TAGS and attributes.endswith("/"):
            return
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        tokens, hidden, is_link = (
            _parse_attributes(attributes) if attributes else ((), False, False)
        )
        _, node_idx, skip_text, in_link = self._open[-1]
        skip_text = skip_text or hidden or tag in _NON_TEXT_TAGS
        is_boilerplate = self.nodes[
            node_idx
        ].tag not in PROSE_TAGS and not _BOILERPLATE_WORDS.isdisjoint(tokens)
        if not skip_text and (tag in _BLOCK_TAGS or is_boilerplate):
            self.end_block()
            node_idx = self._child(node_idx, tag, tokens)
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, node_idx, skip_text, in_link or is_link))

    def close(self, tag: str) -> None:
        if depths := self._depths.get(tag):
            parent, element = self._open[depths[-1] - 1 : depths[-1] + 1]
            # A misnested inline formatting end tag, such as </b>, must not close a block.
            if parent[1:] != element[1:] or element[1] == self._open[-1][1]:
                self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        if self._open[depth - 1][1] != self._open[-1][1]:
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _child(self, parent_idx: int, tag: str, tokens: tuple[str, ...]) -> int:
        # Numeric tokens, as in post-17, can vary between pages, so use sibling position instead.
        stable_tokens = [token for token in tokens if not token.isdigit()]
        parent = self.nodes[parent_idx]
        label = ".".join([tag, *stable_tokens[:3]])
        if (
            not 0 < len(stable_tokens) == len(tokens)
            and tag not in PROSE_TAGS
            and tag != "tr"
        ):
            self._siblings[parent_idx, tag] += 1
            label += str(self._siblings[parent_idx, tag])
        parent.style = digest(label, parent.style)
        if label not in parent.children:
            markers = _BOILERPLATE_WORDS.intersection(
                tokens
            ) | _BOILERPLATE_TAGS.intersection([tag])
            # A header inside an article contains its title, so it is not boilerplate.
            is_article_header = markers == {"header"} and self._innermost(
                {"article", "main"}
            )
            is_comment = not _COMMENT_WORDS.isdisjoint(tokens)
            is_boilerplate = bool(markers and not is_article_header) or is_comment
            parent.children[label] = len(self.nodes)
            key = digest(label, parent.key)
            self.nodes.append(
                Node(key, parent_idx, tag, bool(tokens), is_boilerplate, is_comment)
            )
        return parent.children[label]


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool, bool]:
    """Return an element's role/class/id tokens, whether it is hidden and whether it is a link."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("role", "class", "id"))
    names = _NUMBERED_NAME_RE.sub(r"\1 \2", _DESCRIPTIVE_NAME_RE.sub("", names))
    tokens = tuple(token.lower() for token in _NAME_WORD_RE.findall(names))
    hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_RE.search(values.get("style", ""))
    )
    return tokens, hidden, "href" in values


def _safe_unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference exceeded Python's integer conversion limit. It is far
        # outside the Unicode range anyway, so replace it.
        return unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))

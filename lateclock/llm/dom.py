"""Parse HTML into a tree of block elements with visible text blocks as leaves."""

import re
import string
from collections import Counter
from dataclasses import dataclass
from html import unescape

TEXT_TAG = "#text"
# As in browsers, elements nested deeper than this become siblings.
MAX_DEPTH = 256

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# HTML elements that start a new text block.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# HTML elements whose content is not rendered as prose.
IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Inline text elements. They have no nodes, so the model cannot classify them separately from their
# block. Those with a name in IGNORED_NAMES are skipped in the same way as IGNORED_TAGS.
INLINE_TAGS = frozenset("a b em font i ins label small span strong sub sup".split())
IGNORED_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement hidden sponsored".split()
)
# Elements with optional end tags: tag -> (open tags it closes, tags that bound the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# Matches tags, comments and declarations. As in browsers, unclosed markup extends to the end of the
# page, so nothing is scanned twice. The standard library parser takes quadratic time on such pages.
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"? | '[^']*+'?)? )*+) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*))?""")
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_NAME_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop"])
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Very long references can exceed Python's integer conversion limit and are invalid anyway.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{1000,};?")


@dataclass
class Node:
    """A DOM node: an element with its class, id and role in `names`, or a block of `text`."""

    tag: str
    parent: int
    depth: int
    names: str = ""
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> tuple[list[Node], str]:
    """Return the nodes in document order (root first) and the title. Tolerates malformed HTML."""
    html = _OVERSIZED_CHAR_REF.sub(
        "\N{REPLACEMENT CHARACTER}", html.lstrip("\N{BYTE ORDER MARK}")
    )
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos, (is_end_tag, tag, attributes) = markup.end(), markup.groups("")
        if is_end_tag:
            builder.end_element(tag.lower())
        elif (tag := tag.lower()) and not (
            tag in IGNORED_TAGS and attributes.endswith("/")
        ):
            builder.start_element(tag, _parse_attributes(attributes))
            if tag in _RAW_TEXT_END:
                pos = _RAW_TEXT_END[tag].search(html, pos).start()
                builder.add_text(html[markup.end() : pos])
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.nodes, " ".join("".join(builder.title).split())


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(text)
    }


def _extract_names(attributes: dict[str, str]) -> str:
    names = []
    for name, value in attributes.items():
        if name in _NAME_ATTRIBUTES and value:
            # The ids of similar siblings often differ only by a numeric suffix.
            names.append(value.rstrip(string.digits) if name == "id" else value)
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            names.append("hidden")
    return " ".join(names)


class _TreeBuilder:
    """Builds the tree, closing elements as browsers do and merging inline text into its block."""

    def __init__(self) -> None:
        self.nodes = [Node("body", -1, 0)]
        self.title: list[str] = []
        self._open = [0]
        self._end_tags: list[str] = []
        self._open_tags: Counter[str] = Counter()
        self._silent: list[str] = []
        self._link_depth = 0
        self._run: list[str] = []
        self._run_names = ""
        self._run_link_chars = 0

    def start_element(self, tag: str, attributes: dict[str, str]) -> None:
        if (
            self._silent
            and self._silent[0] in INLINE_TAGS
            and tag in BLOCK_TAGS
            and self._in_paragraph()
        ):
            # A new block implicitly closes the paragraph and any unclosed inline element in it.
            self._silent.clear()
        if tag in IGNORED_TAGS:
            self._silent.append(tag)
        elif self._silent:
            if tag in BLOCK_TAGS or tag == self._silent[-1]:
                self._silent.append(tag)
        elif tag in BLOCK_TAGS:
            self._start_block(tag, _extract_names(attributes), tag)
        elif "-" in tag and not self._run and not self._in_paragraph():
            # Treat a custom element between blocks as a `div`.
            self._start_block(
                "div", f"{tag} {_extract_names(attributes)}".rstrip(), tag
            )
        elif tag in ("br", "hr"):
            self.end_block()
        elif attributes:
            self._start_inline(
                tag, _extract_names(attributes), tag == "a" and "href" in attributes
            )

    def end_element(self, tag: str) -> None:
        if tag in self._silent[-MAX_DEPTH:]:
            while self._silent.pop() != tag:
                continue
        elif tag == "a":
            self._link_depth = 0
        elif self._open_tags.get(tag):
            self._silent.clear()
            self.end_block()
            while self._close() != tag:
                continue
        elif tag in ("p", "br") and not self._silent:
            self.end_block()

    def add_text(self, text: str) -> None:
        if self._silent:
            if self._silent == ["title"]:
                self.title.append(unescape(text))
        elif text and (self._run or not text.isspace()):
            self._run.append(unescape(text))
            if self._link_depth:
                self._run_link_chars += len(self._run[-1].strip())

    def end_block(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            link_chars = min(self._run_link_chars, len(text))
            parent_and_depth = (self._open[-1], len(self._open))
            self.nodes.append(
                Node(TEXT_TAG, *parent_and_depth, self._run_names, text, link_chars)
            )
        self._run, self._run_names, self._run_link_chars = [], "", 0

    def _start_block(self, tag: str, names: str, end_tag: str) -> None:
        self.end_block()
        self._end_implied(tag)
        self.nodes.append(Node(tag, self._open[-1], len(self._open), names))
        self._open.append(len(self.nodes) - 1)
        self._end_tags.append(end_tag)
        self._open_tags[end_tag] += 1

    def _start_inline(self, tag: str, names: str, is_link: bool) -> None:
        if tag in INLINE_TAGS and not IGNORED_NAMES.isdisjoint(names.lower().split()):
            self._silent.append(tag)
            return
        if is_link:
            self._link_depth = len(self._open)
        if not self._run:
            self._run_names = self._run_names or names

    def _in_paragraph(self) -> bool:
        current_tag = self.nodes[self._open[-1]].tag
        return current_tag == "p" or current_tag in HEADING_TAGS

    def _close(self) -> str:
        self._open.pop()
        tag = self._end_tags.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_implied(self, tag: str) -> None:
        if self._in_paragraph() or len(self._open) > MAX_DEPTH:
            self._close()
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            open_tags = (self.nodes[idx].tag for idx in reversed(self._open))
            nearest = next(
                (t for t in open_tags if t in tags_to_close or t in scope_tags), None
            )
            while nearest in tags_to_close and self._close() != nearest:
                continue

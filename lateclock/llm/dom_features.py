"""Markup, text and position features of DOM nodes for the content extraction model."""

import re
import zlib
from array import array
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from itertools import filterfalse

import numpy as np

from lateclock.llm.dom import HEADING_TAGS, TEXT_TAG, Node
from lateclock.llm.tree_model import BUCKETS, Forest

ARTICLE = "article"
FURNITURE = "furniture"
BANNER = "banner"

# Words in tags, classes, ids and roles that usually indicate boilerplate, a site or article header,
# or article content. They are only features; the model learns their weights.
MARKER_WORDS = {
    FURNITURE: """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog
        aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent
        contentinfo cookie cookies copyright dialog discussion disqus foot footer form gdpr hidden
        legal login menu modal nav navbar navigation newsletter notice pager pagination popular
        popup promo promotion recommended related replies reply respond responses search share
        sharing side sidebar signup skip social sponsor sponsored subscribe subscription tags teaser
        toolbar topbar trending widget""".split(),
    BANNER: "head header masthead top".split(),
    ARTICLE: "article articlebody body content entry main post prose story text".split(),
}
# Words that often form compounds with marker words, as in `adbox` or `usercomments`.
FILLER_WORDS = """area bar block bottom box container left links list page panel reader right section
    site slot sub unit user wrap wrapper""".split()
PARAGRAPH_TAGS = HEADING_TAGS | {TEXT_TAG, "p", "pre", "blockquote", "ul", "ol", "dl"}
CELL_TAGS = {"td", "th"}
NON_CONTENT_TAGS = {"nav", "aside", "footer"}
# Shorter text may be a label, such as a name; a shorter title may be a heading prefix by chance.
LABEL_CHARS, TITLE_CHARS = 32, 16

_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as `has-sidebar` or `tag-social` describe an element's state or topic, not its role.
_MODIFIER_CLASS = re.compile(
    r"(?:has|with|without|no|tag|category)[-_].*|.*[-_](?:open|enabled)"
)
_KNOWN_WORDS = frozenset(FILLER_WORDS).union(*MARKER_WORDS.values())
_MAX_WORD_LENGTH = max(map(len, _KNOWN_WORDS))
_CACHE_SIZE = 100_000


def mark_of(tag: str, names: str) -> str:
    """Return the first `MARKER_WORDS` category matching the tag or names, or an empty string."""
    base_names = " ".join(filterfalse(_MODIFIER_CLASS.fullmatch, names.split()))
    words = {tag}.union(
        *(_split_compound_word(word.lower()) for word in _WORDS.findall(base_names))
    )
    return next(
        (
            marker
            for marker, vocab in MARKER_WORDS.items()
            if not words.isdisjoint(vocab)
        ),
        "",
    )


def _split_compound_word(word: str) -> tuple[str, ...]:
    """Split a compound into two known words if possible; otherwise return it unsplit."""
    splits = (
        (word[:i], word[i:]) for i in range(2, min(len(word), _MAX_WORD_LENGTH + 1))
    )
    return next(filter(_KNOWN_WORDS.issuperset, splits), (word,))


class DomFeaturizer:
    """Converts a page's DOM nodes into a tree of hashed features."""

    def __init__(self) -> None:
        self._bucket = lru_cache(_CACHE_SIZE)(
            lambda f: zlib.crc32(repr(f).encode()) % BUCKETS
        )
        self._mark = lru_cache(_CACHE_SIZE)(mark_of)

    def describe(self, nodes: Sequence[Node], title: str) -> Forest:
        markers = [self._mark(node.tag, node.names) for node in nodes]
        page = _PageOutline(nodes, markers, title)
        relations = zip(
            *map(page.relations, (page.core, page.headline, page.section)), strict=True
        )
        buckets = array("i")
        for idx, (core_rel, headline_rel, section_rel) in enumerate(relations):
            node, marker, chars = nodes[idx], markers[idx], page.chars[idx]
            is_text = node.tag == TEXT_TAG
            is_paragraph = node.tag in PARAGRAPH_TAGS
            tag = node.tag + nodes[node.parent].tag * is_text
            link_density_bin = -(-4 * (chars - page.prose[idx]) // (chars or 1))
            prose_share_bin = -(-5 * page.prose[idx] // (page.prose[0] or 1))
            is_dominant_type = page.usual_child.get(node.parent) == (
                node.tag,
                node.names,
            )
            is_central = "inside" in (core_rel, section_rel)
            features = (
                ("tag", tag),
                ("tag, core", tag, core_rel, bool(node.names)),
                ("mark, core", marker, core_rel, page.core_place),
                ("tag, central", tag, is_central, page.in_article[idx]),
                ("names", node.names),
                ("mark", marker, is_text and chars.bit_length() > 7),
                ("mark, place", marker, headline_rel == "around", core_rel == "around"),
                ("mark, section", marker, section_rel, is_paragraph),
                ("text, links", is_text, link_density_bin),
                ("paragraph, links", is_paragraph, link_density_bin, is_central),
                ("length", is_text, chars.bit_length() // 2),
                ("share", prose_share_bin, headline_rel, marker == FURNITURE),
                ("core, headline", core_rel, headline_rel),
                ("core, section", core_rel, section_rel, page.core_place),
                ("section", section_rel, headline_rel),
                (
                    "like siblings",
                    is_dominant_type,
                    bool(node.names),
                    is_paragraph,
                    core_rel,
                ),
                (
                    "usual, mark",
                    is_dominant_type,
                    marker,
                    section_rel,
                    page.opening[idx],
                ),
                ("links, headline", link_density_bin, headline_rel, is_paragraph),
                ("copyright", node.text.startswith("\N{COPYRIGHT SIGN}")),
                ("opening", page.opening[idx], section_rel, headline_rel == "after"),
            )
            buckets.extend(map(self._bucket, features))
        salience = np.array([len(n.text) - n.link_chars for n in nodes]) / (
            page.prose[0] or 1
        )
        salience[page.outside] = 0
        salience[[n for n in (page.core, page.headline) if n is not None]] += 1
        parents, depths = np.array(
            [(node.parent, node.depth) for node in nodes], np.int32
        ).T
        return Forest(parents, depths, np.reshape(buckets, (len(nodes), -1)), salience)


def _classify_text_block(node: Node, parent: Node) -> str:
    """Return the type of a text block, or an empty string for an element node."""
    if not node.text:
        return ""
    if 2 * node.link_chars > len(node.text):
        return "link"
    if parent.tag in HEADING_TAGS:
        return "heading"
    return (
        "label"
        if parent.tag not in PARAGRAPH_TAGS and len(node.text) < LABEL_CHARS
        else "paragraph"
    )


class _PageOutline:
    """Character counts for each subtree, plus three landmark nodes of the page.

    `headline` is the heading that best matches the title. `section` is the headline's nearest
    ancestor with additional prose (non-link text). `core` is the element with the most prose in
    its direct child paragraphs. `opening` is the type of each element's first text block: comments
    and teasers start with a name or link, while article sections start with a heading or paragraph.
    """

    def __init__(self, nodes: Sequence[Node], markers: Sequence[str], title: str):
        self._nodes, self._marks = nodes, markers
        self.chars = [len(node.text) for node in nodes]
        self.prose = [len(node.text) - node.link_chars for node in nodes]
        self.last = list(range(len(nodes)))
        self.opening = [
            _classify_text_block(node, nodes[node.parent]) for node in nodes
        ]
        direct_prose = [0] * len(nodes)
        prose_by_type = Counter()
        for idx in range(len(nodes) - 1, 0, -1):
            node, prose = nodes[idx], self.prose[idx]
            self.chars[node.parent] += self.chars[idx]
            self.prose[node.parent] += prose
            self.last[node.parent] = max(self.last[node.parent], self.last[idx])
            self.opening[node.parent] = self.opening[idx] or self.opening[node.parent]
            prose_by_type[node.parent, node.tag, node.names] += prose
            is_single_block = self.chars[idx] == self.chars[self.last[idx]]
            is_single_block &= node.tag not in CELL_TAGS
            if (node.tag in PARAGRAPH_TAGS or is_single_block) and markers[idx] in (
                "",
                ARTICLE,
            ):
                direct_prose[node.parent] += prose
        self.usual_child = {
            key[0]: key[1:] for key in sorted(prose_by_type, key=prose_by_type.get)
        }

        self.in_article = self._within([marker == ARTICLE for marker in markers])
        self.headline, matches_title = self._find_headline(title, direct_prose)
        self.section = self.headline
        while self.section and (
            self.prose[self.section] <= self.prose[self.headline]
            or markers[self.section] == BANNER
        ):
            self.section = nodes[self.section].parent
        # Ancestors of the title heading are not boilerplate, even with names like `sidebar-layout`.
        pairs = zip(
            markers,
            self.relations(self.headline if matches_title else None),
            strict=True,
        )
        boilerplate = self._within(
            [marker == FURNITURE and rel != "around" for marker, rel in pairs]
        )
        self.outside = self._within([node.tag in NON_CONTENT_TAGS for node in nodes])
        containers = [
            n for n, node in enumerate(nodes) if node.tag not in PARAGRAPH_TAGS
        ]
        containers = [n for n in containers if direct_prose[n] and not self.outside[n]]
        self.core = max(
            containers,
            key=lambda n: (direct_prose[n] / 100 ** boilerplate[n], n),
            default=None,
        )
        if self.core is None:
            self.core_place = "none"
        elif boilerplate[self.core]:
            self.core_place = "aside"
        else:
            self.core_place = self.relations(self.section)[self.core]

    def _within(self, mask: list[bool]) -> list[bool]:
        """Propagate each true flag in `mask` to the node's descendants, in place."""
        for idx, node in enumerate(self._nodes[1:], 1):
            mask[idx] |= mask[node.parent]
        return mask

    def _find_headline(
        self, title: str, direct_prose: Sequence[int]
    ) -> tuple[int | None, bool]:
        """Return the best heading's index and whether it matches the (possibly truncated) title.

        If no heading matches, fall back to the `h1` with the most sibling prose, since a heading
        holding the site name rarely has much.
        """
        boilerplate = self._within([marker == FURNITURE for marker in self._marks])
        candidates = []
        for idx, node in enumerate(self._nodes):
            if node.tag in HEADING_TAGS and (text := self._nodes[self.last[idx]].text):
                has_title_prefix = len(title) >= TITLE_CHARS and text.startswith(title)
                matches = has_title_prefix or (
                    2 * len(text) > len(title) and text in title
                )
                if matches or node.tag == "h1":
                    priority = (
                        self.in_article[idx],
                        direct_prose[node.parent] - self.prose[idx],
                    )
                    has_prose = self.prose[idx] > 0
                    candidates.append(
                        (matches, not boilerplate[idx], *priority, has_prose, idx)
                    )
        return (
            (max(candidates)[-1], max(candidates)[0]) if candidates else (None, False)
        )

    def relations(self, landmark: int | None) -> list[str]:
        """Return each node's position relative to a landmark node."""
        if landmark is None:
            return ["none"] * len(self.last)
        preceding = [
            "around" if last >= landmark else "before" for last in self.last[:landmark]
        ]
        through_subtree = [
            *preceding,
            "same",
            *["inside"] * (self.last[landmark] - landmark),
        ]
        return through_subtree + ["after"] * (len(self.last) - len(through_subtree))

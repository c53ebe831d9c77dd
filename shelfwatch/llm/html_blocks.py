"""Parse an HTML page into text blocks, each with its tag path.

The parser is lenient and runs in linear time: it accepts missing or unmatched end tags and truncated pages. It skips
only content that is not rendered as text. Menus, adverts and comments are kept, on paths with a ``BoilerplateHint``.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from shelfwatch.llm.page_marks import (
    COMMENTS_HEADING,
    BoilerplateHint,
    label_words,
    mark_of,
    is_topic_id,
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
# Block elements that divide a page into regions, and those that only structure the text within one.
REGION_TAGS = frozenset(
    "div section article main nav aside header footer form dialog menu center td".split()
)
_PROSE_TAGS = HEADING_TAGS | frozenset(
    """p pre blockquote address hr ul ol li dl dt dd table caption thead tbody tfoot tr th
    figure figcaption details summary fieldset legend hgroup""".split()
)
_BLOCK_TAGS = REGION_TAGS | _PROSE_TAGS
# Label for regions that have their own heading but no class.
TITLED = "titled"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# End tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I)
    for tag in "script style title textarea noscript iframe".split()
}
# The open elements that each start tag implicitly closes. Every block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)
# Form controls and embedded objects, whose content is not rendered as text.
_NON_TEXT_TAGS = frozenset(
    "button select label svg template object video audio".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HEADING_LOOKAHEAD = re.compile(r"\s*+<h[1-6]", re.I)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_ENTITY = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class TagPath:
    """The block elements from the root to a text node. Siblings with the same tag and ``label`` share a path."""

    parent: "TagPath | None"
    tag: str
    label: str = ""
    mark: BoilerplateHint | None = None
    declared: str = ""
    """``main`` or ``article``, if the last element has that tag or role."""
    in_article: bool = False


class Block(NamedTuple):
    """A run of text between block element boundaries, with whitespace collapsed."""

    path: TagPath
    text: str
    link_chars: int
    region: int
    """Sequence number of the innermost enclosing region element. One path can cover many regions."""


class _Element(NamedTuple):
    tag: str
    path: TagPath
    region: int
    in_link: bool
    is_shown: bool


def parse_blocks(page: str) -> tuple[list[TagPath], list[Block]]:
    """Parse a page into its tag paths (parents first) and text blocks (in document order)."""
    parser = _BlockParser()
    position = 0
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            parser.text(page[position : match.start()])
        position = match.end()
        closing_slash, tag, raw_attrs = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.end(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            parser.start(
                tag,
                raw_attrs,
                tag in REGION_TAGS and bool(_HEADING_LOOKAHEAD.match(page, position)),
            )
        elif not raw_attrs.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).start()
    parser.text(page[position:])
    parser.end_block()
    return list(parser.paths.values()), parser.blocks


class _BlockParser:
    def __init__(self):
        root = TagPath(None, "body")
        self.paths: dict[tuple, TagPath] = {(): root}
        self.blocks: list[Block] = []
        self._stack = [_Element("", root, 0, False, True)]
        self._region_numbers = count(1)
        self._open = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        # Regions flagged as boilerplate by an id that may just be a slug of their heading, with the words of that id.
        self._possible_titles: dict[int, tuple[TagPath, frozenset[str]]] = {}

    def text(self, raw: str) -> None:
        element = self._stack[-1]
        if element.is_shown and (self._pieces or not raw.isspace()):
            # Truncate numeric entities: int() rejects thousands of digits, and eight are already out of range.
            text = (
                html.unescape(_OVERLONG_ENTITY.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._pieces.append(text)
            if element.in_link:
                self._link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            element = self._stack[-1]
            if (
                element.path.tag in _SUBHEADING_TAGS
                and self.blocks
                and self.blocks[-1].region < element.region
            ):
                self._entitle(element, text)
            if text:
                self.blocks.append(
                    Block(self._stack[-1].path, text, self._link_chars, element.region)
                )
            self._pieces, self._link_chars = [], 0

    def start(self, tag: str, raw_attrs: str, starts_with_heading: bool) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                innermost := self._stack[-1].path.tag
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(innermost)
        elif tag == "br":
            self.text(" ")
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or (tag == "svg" and raw_attrs.endswith("/"))
        ):
            return

        _, path, region, in_link, is_visible = self._stack[-1]
        attrs = _parse_attributes(raw_attrs) if raw_attrs else {}
        is_visible = (
            is_visible
            and tag not in _NON_TEXT_TAGS
            and not (attrs and _is_hidden(attrs))
        )
        if tag in _BLOCK_TAGS:
            region = next(self._region_numbers) if tag in REGION_TAGS else region
            path = self._enter(path, tag, attrs, region, starts_with_heading)
        elif (
            "class" in attrs
            and path.tag in REGION_TAGS
            and not self._pieces
            and not self._open["code"]
        ):
            # Outside body text, an inline element with a boilerplate hint becomes its own block.
            if hint := mark_of(tag, "", attrs["class"]):
                path = self._child(path, tag, attrs["class"], hint, "")
        if tag == "a" and "href" in attrs:
            # A fragment link inside a heading is the heading's own anchor, so it does not count as link text.
            in_link = not (path.tag in HEADING_TAGS and attrs["href"].startswith("#"))
        self._stack.append(_Element(tag, path, region, in_link, is_visible))
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._stack[-1].tag
            if closed_tag in _BLOCK_TAGS or closed_tag == self._stack[-1].path.tag:
                self.end_block()
            self._stack.pop()
            self._open[closed_tag] -= 1

    def _enter(
        self,
        parent: TagPath,
        tag: str,
        attrs: dict[str, str],
        region: int,
        starts_with_heading: bool,
    ) -> TagPath:
        classes = attrs.get("class", "")
        role = attrs.get("role", "").lower()
        # Heading and paragraph ids usually repeat their text, so only region and list ids are informative.
        element_id = (
            attrs.get("id", "") if tag in REGION_TAGS or tag in ("ul", "ol") else ""
        )
        hint = mark_of(tag, role, f"{classes} {element_id}")
        class_hint = mark_of(tag, role, classes)
        # Section ids are often heading slugs, such as "related-work". Any two of these signals override the hint
        # from an id: the element is a section, the id names a topic, or the following heading matches the id.
        is_section = tag == "section" or "section" in classes.split()
        n_signals = is_section + is_topic_id(element_id) if hint != class_hint else 0
        if is_section and n_signals != 1:
            hint = class_hint
            element_id = element_id and TITLED
        if hint is BoilerplateHint.MASTHEAD and parent.in_article:
            hint = None
        declared = next(
            (landmark for landmark in ("main", "article") if landmark in (tag, role)),
            "",
        )
        fallback_label = TITLED if starts_with_heading else attrs.get("colspan", "")
        label = (
            element_id
            if n_signals == 1
            else classes or element_id.rstrip("0123456789") or fallback_label
        )
        path = self._child(
            parent,
            "section" if is_section and tag == "div" else tag,
            label,
            hint,
            declared,
        )
        if n_signals == 1 and not class_hint:
            self._possible_titles[region] = path, label_words(element_id)
        return path

    def _entitle(self, heading: _Element, text: str) -> None:
        """Use a region's opening heading to flag a comments section, or to clear a hint caused by a slug id."""
        if COMMENTS_HEADING.fullmatch(text):
            comments_path = self._child(
                heading.path.parent, "div", text, BoilerplateHint.LANDMARK, ""
            )
            for depth in reversed(range(len(self._stack))):
                if self._stack[depth].region != heading.region:
                    break
                self._stack[depth] = self._stack[depth]._replace(path=comments_path)
        elif heading.region in self._possible_titles:
            path, id_words = self._possible_titles[heading.region]
            if id_words == label_words(text):
                path.mark = None

    def _child(
        self,
        parent: TagPath,
        tag: str,
        label: str,
        hint: BoilerplateHint | None,
        declared: str,
    ) -> TagPath:
        if (key := (parent, tag, label, hint, declared)) not in self.paths:
            self.paths[key] = TagPath(
                *key, in_article=parent.in_article or bool(declared)
            )
        return self.paths[key]


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in reversed(_ATTRIBUTE.findall(raw_attrs))
    }


def _is_hidden(attrs: dict[str, str]) -> bool:
    is_aria_hidden = attrs.get("aria-hidden", "").lower() == "true"
    return (
        "hidden" in attrs
        or is_aria_hidden
        or bool(_INVISIBLE_STYLE.search(attrs.get("style", "")))
    )

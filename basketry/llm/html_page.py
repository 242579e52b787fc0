"""Parse a possibly malformed HTML page into text blocks and their enclosing elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

from basketry.llm.html_names import (
    BLOCK_TAGS,
    HEADING,
    PARAGRAPH,
    TEXT_TAGS,
    ElementRole,
    is_link,
    mark_of,
)

# Elements whose content is never rendered as text, and void elements, which have no content.
_NON_RENDERED_TAGS = (
    "script style title textarea noscript template iframe svg noembed noframes".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = {"html", "head", "body"}
# Maps a start tag to the elements it implicitly closes when one is the innermost open block.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
# Used to truncate long numeric character references: ``html.unescape`` fails on thousands of
# digits, and eight digits already exceed the Unicode range.
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Element:
    """A block-level element spanning the text blocks in the index range ``[first, end)``."""

    tag: str
    attributes: str
    mark: ElementRole
    in_content: bool
    first: int
    end: int = 0

    def encloses(self, other: Element) -> bool:
        return self.first <= other.first and other.end <= self.end


class Page:
    """A parsed page: text blocks in document order and non-empty elements, innermost first."""

    def __init__(self, source: str) -> None:
        self.texts: list[str] = []
        self.link_densities: list[float] = []
        self.text_tags: list[int] = []
        self.elements: list[Element] = []
        self._parts: list[str] = []
        self._linked_chars = 0
        self._after_break = False
        self._last_paragraph = -1
        self._article_start = 0
        # Pairs each open tag with its block element, or with the enclosing one for inline tags.
        self._stack = [("", Element("", "", ElementRole.PLAIN, False, 0))]
        self._open = Counter([""])
        position = 0
        while match := _MARKUP.search(source, position):
            self._add_text(source[position : match.start()])
            position = match.end()
            closing_slash, tag, attributes = match.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end_tag(tag)
            elif tag in _END_TAG_PATTERNS:
                if not (tag == "svg" and attributes.endswith("/")):
                    position = _END_TAG_PATTERNS[tag].search(source, position).end()
            elif (
                tag and tag not in _IGNORED_TAGS and (tag != "a" or is_link(attributes))
            ):
                self._start_tag(tag, attributes)
        self._add_text(source[position:])
        self._end_tag("")

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REF.sub(r"&#\1", text))
        if text:
            self._parts.append(text)
            self._after_break &= text.isspace()
            if self._open["a"]:
                self._linked_chars += len("".join(text.split()))

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr" or (tag == "br" and self._after_break):
                self._end_block()
            elif tag == "br":
                self._parts.append(" ")
                self._after_break = True
            return
        if tag in BLOCK_TAGS:
            while (
                open_tag := self._stack[-1][1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_tag(open_tag)
        element = self._stack[-1][1]
        role = mark_of(tag, attributes, element.in_content)
        if tag in BLOCK_TAGS or role != ElementRole.PLAIN:
            self._end_block()
            if tag == "article" and not self._open["article"]:
                self._article_start = len(self.texts)
            elif tag == "article" and self._last_paragraph >= self._article_start:
                # By HTML convention, an article nested after its parent's paragraphs is a comment.
                role = ElementRole.FURNITURE
            in_content = element.in_content or role >= ElementRole.CONTENT
            element = Element(tag, attributes, role, in_content, len(self.texts))
        self._stack.append((tag, element))
        self._open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if not self._open[tag]:
            if tag in BLOCK_TAGS or tag == "br":
                self._end_block()
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag, element = self._stack[-1]
            if len(self._stack) == 1 or self._stack[-2][1] is not element:
                self._end_element(element)
            self._stack.pop()
            self._open[closed_tag] -= 1

    def _end_element(self, element: Element) -> None:
        self._end_block()
        element.end = len(self.texts)
        if element.end == element.first:
            return
        is_section_or_text = element.tag == "section" or element.tag in TEXT_TAGS
        if (
            is_section_or_text
            and self._open["article"]
            and self.text_tags[element.first] >= HEADING
        ):
            element.mark = mark_of(
                element.tag, element.attributes, True, self.texts[element.first]
            )
        self.elements.append(element)

    def _end_block(self) -> None:
        if self._parts and (words := "".join(self._parts).split()):
            text = " ".join(words)
            text_type = TEXT_TAGS.get(self._stack[-1][1].tag, 0)
            if text_type == PARAGRAPH:
                self._last_paragraph = len(self.texts)
            self.texts.append(text)
            self.link_densities.append(
                self._linked_chars / (len(text) - len(words) + 1)
            )
            self.text_tags.append(text_type)
        self._parts, self._linked_chars = [], 0

"""Extract shallow features from a page's text blocks: word counts, link density and markup cues."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import accumulate, compress

from basketry.llm.html_names import (
    CONTAINER_TAGS,
    HEADING,
    TEXT_TAGS,
    TITLE,
    ElementRole,
    is_boilerplate_caption,
)
from basketry.llm.html_page import Element, Page

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "text_tag",
    "has_body_tag",
    "in_furniture",
    "in_body",
    "next_in_body",
    "body_is_marked",
    "body_is_page",
)


def _coverage_mask(elements: Iterable[Element], n_blocks: int) -> list[bool]:
    """Return a mask of the blocks enclosed by at least one of the elements."""
    depth_deltas = [0] * (n_blocks + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


class _PrefixSums:
    """Prefix sums for totaling per-block values over any element, ignoring ``excluded`` blocks."""

    def __init__(self, values: Iterable[float], excluded: Iterable[bool]) -> None:
        self._before = [
            0,
            *accumulate(
                0 if is_excluded else value
                for value, is_excluded in zip(values, excluded)
            ),
        ]

    def inside(self, element: Element) -> float:
        return self._before[element.end] - self._before[element.first]

    def outside(self, element: Element) -> float:
        return self._before[-1] - self.inside(element)


def _find_boilerplate_sections(page: Page) -> Iterator[Element]:
    """Yield boilerplate captions, extending those that are headings to cover their sections.

    A section ends at the next heading of equal or higher rank, or else at the end of its container.
    """
    open_headings: list[Element] = []
    for element in page.elements:
        is_heading = TEXT_TAGS.get(element.tag, 0) >= HEADING
        is_multi_block = element.end - element.first > 1
        while (
            open_headings
            and is_multi_block
            and open_headings[-1].first >= element.first
        ):
            yield replace(open_headings.pop(), end=element.end)
        while open_headings and is_heading and open_headings[-1].tag >= element.tag:
            yield replace(open_headings.pop(), end=element.first)
        if is_multi_block or not is_boilerplate_caption(page.texts[element.first]):
            continue
        if is_heading and element.tag != "h1":
            open_headings.append(element)
        elif not page.text_tags[element.first]:
            yield element


def _boilerplate_mask(page: Page, prose_counts: list[float]) -> list[bool]:
    """Return a mask of the blocks inside boilerplate elements.

    An element containing most of the prose outside other boilerplate is treated as a wrapper
    instead, provided it is a container with a title or a frame around all marked content. Examples
    are a ``form`` around the whole page, a class such as ``sidebar-layout``, or an unclosed menu.
    """
    no_exclusions = [False] * len(prose_counts)
    is_title = [tag == TITLE for tag in page.text_tags]
    in_content = _coverage_mask(
        (e for e in page.elements if e.mark >= ElementRole.CONTENT), len(prose_counts)
    )
    title_sums = _PrefixSums(is_title, no_exclusions)
    content_sums = _PrefixSums(in_content, no_exclusions)

    def is_titled_container(element: Element) -> bool:
        return element.tag in CONTAINER_TAGS and title_sums.inside(element) > 0

    confirmed = list(_find_boilerplate_sections(page))
    ambiguous = []
    for element in page.elements:
        if element.mark < ElementRole.PLAIN:
            is_content_frame = (
                element.mark == ElementRole.FRAME and content_sums.inside(element)
            )
            (
                ambiguous
                if is_content_frame or is_titled_container(element)
                else confirmed
            ).append(element)
    in_confirmed = _coverage_mask(confirmed, len(prose_counts))
    prose_sums = _PrefixSums(prose_counts, in_confirmed)
    signal_sums = _PrefixSums(map(max, is_title, in_content), in_confirmed)

    def is_wrapper(element: Element) -> bool:
        has_most_prose = prose_sums.inside(element) > prose_sums.outside(element)
        return has_most_prose and (
            is_titled_container(element) or not signal_sums.outside(element)
        )

    return _coverage_mask(
        confirmed + [element for element in ambiguous if not is_wrapper(element)],
        len(prose_counts),
    )


def _find_article_elements(
    page: Page, prose_counts: list[float], in_boilerplate: list[bool]
) -> list[Element]:
    """Return the elements most likely to contain the article.

    Select the container with the most non-boilerplate prose, excluding nested containers. Expand it
    to the enclosing article, or else to the nearest element that is marked as content or contains
    the title. Content elements and sections with the same tag and attributes are treated as
    additional parts of the same article.
    """
    weight_sums = _PrefixSums((1 + count for count in prose_counts), in_boilerplate)
    titles = [e for e in page.elements if e.tag == "h1" and not in_boilerplate[e.first]]
    title_starts = {title.first for title in titles}
    root = best_element = page.elements[-1]
    best_score, container_stack = (False, 0.0), []
    for element in page.elements:
        is_multi_block_container = (
            element.tag in CONTAINER_TAGS and element.end - element.first > 1
        )
        if (
            is_multi_block_container
            or element.mark >= ElementRole.CONTENT
            or element is root
        ):
            exclusive_weight = total_weight = weight_sums.inside(element)
            while container_stack and container_stack[-1][0] >= element.first:
                exclusive_weight -= container_stack.pop()[1]
            container_stack.append((element.first, total_weight))
            score = element.in_content, exclusive_weight * (
                4 if element.first in title_starts else 1
            )
            if exclusive_weight >= 1 and score > best_score:
                best_element, best_score = element, score
    enclosing = [e for e in page.elements if e.encloses(best_element) and e is not root]
    title = next(
        (title for title in reversed(titles) if title.first < best_element.end), None
    )

    def contains_title(element: Element) -> bool:
        return (
            title is not None and element.encloses(title) and element.tag != "section"
        )

    body, *_ = (
        *(e for e in enclosing if e.tag == "article"),
        *(e for e in enclosing if e.mark == ElementRole.ARTICLE and contains_title(e)),
        *(e for e in enclosing if e.mark >= ElementRole.CONTENT or contains_title(e)),
        best_element,
    )
    is_article_part = body.tag == "section" or (
        body.mark >= ElementRole.CONTENT and body.attributes
    )
    if not is_article_part or contains_title(body):
        return [body]
    return [
        e for e in page.elements if (e.tag, e.attributes) == (body.tag, body.attributes)
    ]


def extract_text_blocks(html: str) -> tuple[list[str], list[tuple[float, ...]]]:
    """Return a page's visible text blocks in document order, and the ``FEATURES`` of each.

    Character references are decoded and whitespace is collapsed. Inline markup does not end a
    block. Link density is the fraction of a block's characters that are inside links. The body tag
    is the element type that contains the most prose (non-link words) in the detected article.
    """
    page = Page(html)
    if not page.texts:
        return [], []
    word_counts = [text.count(" ") + 1 for text in page.texts]
    link_densities = page.link_densities
    prose_counts = [
        round(count * (1 - density))
        for count, density in zip(word_counts, link_densities)
    ]
    in_boilerplate = _boilerplate_mask(page, prose_counts)
    body_elements = _find_article_elements(page, prose_counts, in_boilerplate)
    in_body = _coverage_mask(body_elements, len(word_counts))
    prose_by_tag = Counter()
    for tag, count, is_boilerplate in compress(
        zip(page.text_tags, prose_counts, in_boilerplate), in_body
    ):
        prose_by_tag[tag] += 0 if is_boilerplate else count
    body_tag = max(prose_by_tag, key=prose_by_tag.get)
    feature_columns = (
        word_counts,
        link_densities,
        [0, *word_counts],
        [0.0, *link_densities],
        [*word_counts[1:], 0],
        [*link_densities[1:], 0.0],
        page.text_tags,
        [tag == body_tag for tag in page.text_tags],
        in_boilerplate,
        in_body,
        [*in_body[1:], False],
        [
            body_elements[0].mark >= ElementRole.CONTENT
            or body_elements[0].tag == "article"
        ]
        * len(word_counts),
        [body_elements[0] is page.elements[-1]] * len(word_counts),
    )
    return page.texts, list(zip(*feature_columns))

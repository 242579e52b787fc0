"""Heuristics for inferring the role of an HTML element from its tag, class names and heading.

*Boilerplate* (``ElementRole.FURNITURE``) is the content surrounding an article: menus, ads,
notices, forms and reader comments.
"""

from __future__ import annotations

import re
from enum import IntEnum
from functools import lru_cache


class ElementRole(IntEnum):
    """The role implied by an element's markup, ordered from least to most article-like."""

    FURNITURE = 0
    # Has a boilerplate name that full-page wrappers also use, such as ``sidebar-layout``.
    FRAME = 1
    PLAIN = 2
    CONTENT = 3
    ARTICLE = 4


# Type codes for semantic text elements. Text in any other element has type 0.
ITEM, PARAGRAPH, HEADING, TITLE = 1, 2, 3, 4
TEXT_TAGS = {
    **dict.fromkeys("li dt dd td th caption figcaption summary address".split(), ITEM),
    **dict.fromkeys("p pre blockquote".split(), PARAGRAPH),
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), HEADING),
    "h1": TITLE,
}
CONTAINER_TAGS = set("div section article main center form td".split())
_BOILERPLATE_TAGS = set(
    "aside footer dialog button select label video audio canvas object".split()
)
BLOCK_TAGS = {
    *TEXT_TAGS,
    *CONTAINER_TAGS,
    *_BOILERPLATE_TAGS,
    *"nav menu header hgroup ul ol dl table tr figure details fieldset legend".split(),
}

# Keywords matched against the tokens of a tag, class, id or role.
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    """breadcrumb breadcrumbs pagination pager toolbar skip footer foot contentinfo copyright legal
    complementary widget related recommended popular trending teaser
    notice notification alert cookie cookies consent gdpr disclaimer popup modal dialog overlay
    promo promotion newsletter subscribe signup login search share sharing social tags
    comment comments disqus reply replies respond responses discussion""".split()
)
_LAYOUT_WORDS = set(
    "nav navigation menu masthead topbar banner sidebar side aside rail form".split()
)
_HEADER_WORDS = {"header", "head", "hdr"}
_ARTICLE_WORDS = {"article", "post", "entry", "story"}
_CONTENT_WORDS = {"main", "content"}

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as ``has-sidebar`` or ``comments-open`` do not indicate an element's role.
_MODIFIER = re.compile(
    r"\b(?:has|with|without|no|tag|category)[-_]\S+|\b[a-z]++[-_](?:open|closed|enabled)\b"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Compound names with no separator, such as ``leftsidebar`` or ``adbox``.
_COMPOUND = re.compile(
    "(top|bottom|left|right|site|page|main|global|user|reader|)"
    "(.+?)"
    "(area|bar|block|body|box|container|links|list|section|slot|unit|wrap|wrapper|)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Common captions of boilerplate sections in English, German, French and Spanish.
_BOILERPLATE_CAPTION = re.compile(
    r"""(?: \d+\ (?:replies|responses)
          | (?:\d+\ |(?:reader|user)s?'?\ )?(?:comments?|kommentare?|commentaires?|comentarios?)
          | (?:leave|add|post)\ a\ (?:comment|reply)
          | related(?:\ (?:articles|posts|stories|links))? | you\ (?:may|might)\ also\ like
          | share\ this(?:\ \w+)? | sponsored(?:\ (?:links|content))?
          | advertisements? | anzeige | werbung | publicité | publicidad
        ) (?:\ \(\d+\))? :?""",
    re.IGNORECASE | re.VERBOSE,
)


def is_boilerplate_caption(text: str) -> bool:
    """Return whether the entire text is a caption such as "3 comments" or "Advertisement"."""
    return _BOILERPLATE_CAPTION.fullmatch(text) is not None


def is_link(attributes: str) -> bool:
    """Return whether an ``a`` element is a hyperlink rather than just an anchor target."""
    return not attributes or "href" in attributes.lower()


@lru_cache(maxsize=256)
def mark_of(
    tag: str, attributes: str, in_content: bool, heading: str = ""
) -> ElementRole:
    """Infer an element's role from its tag and attributes.

    An id that is just a slug of the element's opening ``heading``, such as ``side-effects``, is
    ignored because it only serves as an anchor target.
    """
    tokens = set(tag.split("-"))
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "role", "itemprop") or (
            name == "id" and _tokenize_names(value) != _tokenize_names(heading)
        ):
            tokens |= _tokenize_names(_MODIFIER.sub("", value))
        elif (
            name == "hidden"
            or (name == "style" and _HIDDEN_STYLE.search(value))
            or (name == "aria-label" and is_boilerplate_caption(value))
        ):
            return ElementRole.FURNITURE
    if tag not in BLOCK_TAGS and "-" not in tag:
        return ElementRole.FURNITURE if tokens & _ADVERT_WORDS else ElementRole.PLAIN
    if tag != "main":
        if tag in _BOILERPLATE_TAGS or tokens & _BOILERPLATE_WORDS:
            return ElementRole.FURNITURE
        if tokens & _LAYOUT_WORDS:
            return ElementRole.FRAME
    if tokens & _HEADER_WORDS:
        is_article_header = (
            in_content and "site" not in tokens
        ) or tokens & _ARTICLE_WORDS
        return ElementRole.PLAIN if is_article_header else ElementRole.FRAME
    if tag in CONTAINER_TAGS and tokens & _ARTICLE_WORDS:
        return ElementRole.ARTICLE
    return (
        ElementRole.CONTENT
        if tag in CONTAINER_TAGS and tokens & _CONTENT_WORDS
        else ElementRole.PLAIN
    )


def _tokenize_names(names: str) -> set[str]:
    """Split names in any case style into lowercase tokens, including parts of compound words."""
    tokens = set(map(str.lower, _NAME_WORD.findall(names)))
    return tokens.union(*(_COMPOUND.fullmatch(token).groups() for token in tokens))

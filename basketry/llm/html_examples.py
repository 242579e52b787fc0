"""Synthetic labelled pages for bootstrapping the block classifier, based on common page layouts.

The classifier does not use the words of a block as features, so the pages need only two placeholder
tokens: one for main content and one for boilerplate.
"""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_MAIN, _OTHER = "main", "other"

# Semantic tag for each page section. Other markup styles use a class name or a plain div.
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "sidebar": "aside",
    "footer": "footer",
    "post": "article",
    "signup": "form",
}


class _PageGenerator:
    """Generator for a single random HTML page."""

    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._style = rng.choice(["tags", "classes", "bare"])
        self._paragraph_tag = "div" if rng.random() < 0.2 else "p"

    def page(self) -> str:
        if (
            self._style == "bare"
            and self._paragraph_tag == "p"
            and self._random.random() < 0.25
        ):
            return self._flat_page()
        before = self._some(0.6, self._notice, self._header, self._menu, self._advert)
        after = self._some(
            0.5, self._sidebar, self._comments, self._signup, self._advert
        )
        return (
            self._mostly(before)
            + self._article()
            + self._mostly(after + self._footer())
        )

    def _flat_page(self) -> str:
        """Generate a page whose article has no wrapper element."""
        parts = (self._article_part() for _ in range(self._random.randint(2, 12)))
        article = (
            f"<h1>{self._words(_MAIN, 1, 14)}</h1><p>{self._words(_MAIN, 30, 90)}</p>"
        )
        article += "".join(part for part in parts if not part.startswith("<div>"))
        before = self._some(0.7, self._menu, self._advert)
        return self._mostly(before) + article + self._mostly(self._footer())

    def _mostly(self, fragment: str) -> str:
        return fragment if self._random.random() < 0.75 else ""

    def _some(self, probability: float, *builders) -> str:
        return "".join(
            builder() for builder in builders if self._random.random() < probability
        )

    def _words(self, word: str, min_words: int, max_words: int) -> str:
        return " ".join([word] * self._random.randint(min_words, max_words))

    def _box(self, name: str, inner_html: str) -> str:
        if self._style == "bare" or name != "post" and self._random.random() < 0.15:
            return f"<div>{inner_html}</div>"
        if self._style == "tags" and name in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[name]}>{inner_html}</{_SEMANTIC_TAGS[name]}>"
        return f'<div class="{name}">{inner_html}</div>'

    def _links(self, max_words: int) -> str:
        n_links = self._random.randint(3, 7)
        links = [f"<a>{self._words(_OTHER, 1, max_words)}</a>" for _ in range(n_links)]
        if self._random.random() < 0.3:
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _paragraph(self) -> str:
        text = self._words(_MAIN, 1, self._random.choice([4, 20, 60, 200]))
        if self._random.random() < 0.25:
            text += f" <a>{self._words(_MAIN, 1, 6)}</a> {self._words(_MAIN, 0, 20)}"
        return f"<{self._paragraph_tag}>{text}</{self._paragraph_tag}>"

    def _article_part(self) -> str:
        draw = self._random.random()
        if draw < 0.08:
            return f"<h2>{self._words(_MAIN, 1, 8)}</h2>{self._paragraph()}"
        if draw < 0.14:
            return f"<ul>{''.join(f'<li>{self._words(_MAIN, 1, 12)}' for _ in range(3))}</ul>"
        if draw < 0.20:
            return f"<div>{self._words(_MAIN, 1, 80)}</div>"
        if draw < 0.26 and self._style != "bare":
            class_name = self._random.choice(["ad", "comments", "notice"])
            return (
                f'<div class="{class_name}"><p>{self._words(_OTHER, 2, 90)}</p></div>'
            )
        if 0.92 < draw <= 0.97:
            return (
                f"<p>{self._words(_MAIN, 0, 2)} <a>{self._words(_MAIN, 1, 20)}</a></p>"
            )
        return self._links(6) if draw > 0.97 else self._paragraph()

    def _article(self) -> str:
        title = self._words(_MAIN, 1, 14)
        title = (
            f"<h1><a>{title}</a></h1>"
            if self._random.random() < 0.1
            else f"<h1>{title}</h1>"
        )
        n_parts = self._random.choice([0, 1, 3, 6, 12])
        body = self._paragraph() + "".join(self._article_part() for _ in range(n_parts))
        if self._style != "bare" and self._random.random() < 0.25:
            return title + self._box("post", body)
        if self._style != "bare" and self._random.random() < 0.3:
            title = self._random.choice(["", title.replace("h1", "h2")])
        return self._box("post", title + body)

    def _menu(self) -> str:
        return self._box("menu", self._links(2))

    def _header(self) -> str:
        site_name = self._words(_OTHER, 1, 3)
        tagline = self._words(_OTHER, 2, 10)
        tag = self._random.choice(["a", "div", "h1"])
        tagline = self._random.choice([tagline, ""])
        return self._box("header", f"<{tag}>{site_name}</{tag}><p>{tagline}</p>")

    def _notice(self) -> str:
        return self._box(
            "cookie", f"<p>{self._words(_OTHER, 8, 40)} <a>{_OTHER}</a></p>"
        )

    def _advert(self) -> str:
        return self._box("ad", self._words(_OTHER, 2, 20))

    def _sidebar(self) -> str:
        heading = self._words(_OTHER, 1, 3)
        text = self._words(_OTHER, 5, 30)
        tag = self._random.choice(["h1", "h2", "h3", "div"])
        return self._box(
            "sidebar", f"<{tag}>{heading}</{tag}>{self._links(8)}<p>{text}</p>"
        )

    def _comments(self) -> str:
        comments = "".join(
            f"<div><div><a>{_OTHER}</a> {_OTHER}</div><p>{self._words(_OTHER, 3, 60)}</p></div>"
            for _ in range(self._random.randint(1, 3))
        )
        return self._box("comments", f"<h3>{_OTHER}</h3>{comments}")

    def _signup(self) -> str:
        return self._box(
            "signup", f"<p>{self._words(_OTHER, 3, 15)}</p><button>{_OTHER}</button>"
        )

    def _footer(self) -> str:
        return self._box(
            "footer", self._some(0.5, self._menu) + self._words(_OTHER, 3, 25)
        )


def generate_example_pages(
    spark: SparkSession, n_pages: int = 1_000, seed: int = 0
) -> DataFrame:
    """Generate ``(html, main_text)`` for pages with menus, notices, ads, sidebars and comments."""
    rng = Random(seed)
    pages = [_PageGenerator(rng).page() for _ in range(n_pages)]
    main_texts = [" ".join([_MAIN] * page.count(_MAIN)) for page in pages]
    return spark.createDataFrame(pa.table({"html": pages, "main_text": main_texts}))

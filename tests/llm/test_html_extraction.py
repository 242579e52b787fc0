"""HTML extraction tests using synthetic pages in layouts the classifier was not trained on."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm import html_extraction, queries
from basketry.llm.decision_tree import Split, predict, fit_tree
from basketry.llm.html_blocks import FEATURES, extract_text_blocks
from basketry.llm.html_examples import generate_example_pages
from tests.helpers import make_df, collect_as_dict
from tests.llm.corpora import (
    collect_by_id,
    make_random_text,
    collect_sample_column,
    add_dirty_data,
)

PAGES_SCHEMA = "page_id long, url string, html string"
FIRST = make_random_text(1, 60)
SECOND = make_random_text(2, 35)
CHATTER = make_random_text(3, 45)
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}<h2>More</h2><p>See <a href=/x>this</a> {SECOND}<p>End."
ARTICLE_TEXT = f"The title {FIRST} More See this {SECOND} End."
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>All the news</a><li><a href=/b>Shop</a></ul>"

LAYOUTS = [
    f"""<header><h1>Site name</h1><p>A motto</header><nav>{NAV_LINKS_HTML}</nav>
    <main><article>{ARTICLE_HTML}<aside>{CHATTER}</aside><footer>Filed under misc</footer></article>
    <section id=comments><article><p>{CHATTER} {CHATTER} {CHATTER}</article></section></main>
    <form><label>Email</label><input><button>Join</button></form><footer>{CHATTER}</footer>""",
    f"""<div class="cookieBanner">{CHATTER}</div><div class="page with-sidebar">
    <div class="entry-content">{ARTICLE_HTML}<div class="ad-slot">Buy now</div></div>
    <div id="sidebar"><p>{CHATTER}</div></div><div class="site-footer">All rights reserved</div>""",
    f"""<form id=page><table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td><p>{CHATTER}</table>
    <div>Copyright 2020 <a href=/t>Terms</a></div></form>""",
    f"""<div class=x1>{NAV_LINKS_HTML}</div><div class=x2>{ARTICLE_HTML}</div>
    <div class=x3><h3>Replies</h3><div><a href=/u>ann</a><p>{CHATTER}</div></div>
    <div class=x4>Copyright 2020 the authors</div>""",
    f"""<article><header><h1>The title</h1></header><div hidden>{CHATTER}</div>
    <section><p>{FIRST}</section><section><h2>More</h2><p>See <a>this</a> {SECOND}<p>End.""",
    f"""<h1>The title</h1><div class=story-part><p>{FIRST}</div><div class=x1>Buy now</div>
    <div class=story-part><h2>More</h2><p>See this {SECOND}<p>End.</div>""",
    f"""<article class="post has-comments tag-social">{ARTICLE_HTML}</article>
    <ol class=comment-list>{f"<li><p>{CHATTER}" * 9}</ol>""",
    f"<div id=content><div class=x1>{ARTICLE_HTML}</div><div class=x2><h3>About</h3><p>{CHATTER}",
    f"""<table><tr><td>{NAV_LINKS_HTML}<td><b>The title</b><br><br>{FIRST}<br>More<br> <br>
    See this {SECOND} End.<tr><td>Copyright 2020 the authors</table>""",
    ARTICLE_HTML,
]

PARAGRAPHS = f"<p>{FIRST}</p><p>{SECOND}</p>"
PARAGRAPHS_TEXT = f"{FIRST} {SECOND}"
REPLIES_HTML = f"<div><h4><a href=/u>ann</a> says</h4><p>{CHATTER}</p></div>" * 9
# The expected main text of each of these pages is ``PARAGRAPHS_TEXT``.
MISLEADING_LAYOUTS = {
    "menu left open": f"<nav>{NAV_LINKS_HTML}<article>{PARAGRAPHS}</article><footer>{CHATTER}</footer>",
    "header left open": f"<div class=header>{NAV_LINKS_HTML}<div class=content>{PARAGRAPHS}</div>",
    "anchor left open": f"{NAV_LINKS_HTML}<a name=top><div>{PARAGRAPHS}</div>",
    "form around the page": f"<form>{NAV_LINKS_HTML}<div id=content>{PARAGRAPHS}</div><div>Terms</div>",
    "sidebar in the wrapper's name": f"""<div class="layout sidebar-right">
        <div class=content>{PARAGRAPHS}</div><div class=sidebar>{CHATTER}</div></div>""",
    "content in a sidebar": f"""<article>{PARAGRAPHS}</article>
        <div class=sidebar><div class=content>{REPLIES_HTML}</div></div>""",
    "state in the article's name": f"<article class='post comments-open'>{PARAGRAPHS}</article>",
    "comments known by their heading": f"<main>{PARAGRAPHS}<h3>9 Comments</h3>{REPLIES_HTML}</main>",
    "long comments without a name": f"""<div>{PARAGRAPHS}</div>
        <div><div><h3>Kommentare (9)</h3></div>{f"<p>{CHATTER}" * 9}</div>""",
    "comments as nested articles": f"<article>{PARAGRAPHS}<article>{REPLIES_HTML}</article></article>",
    "captions inside the article": f"""<article><p>{FIRST}<div>Advertisement</div>
        <div><h3>Related</h3>{NAV_LINKS_HTML}</div><p>{SECOND}<div aria-label=Sponsored><p>{CHATTER}""",
    "names in one word": f"""<div id=maincontent><p>{FIRST}<div class=adbox>{CHATTER}</div>
        <p>{SECOND}<div id=leftsidebar><p>{CHATTER}</div><div class=sitefooter>{CHATTER}</div>""",
    "fallback of a player": f"<article>{PARAGRAPHS}<video>This cannot be played</video></article>",
    "sections alone": f"""{NAV_LINKS_HTML}<section><p>{FIRST.replace(" ", "<p>", 1)}</section>
        <section><p>{SECOND}</section><footer>{CHATTER}</footer>""",
    "paragraphs as divs": f"""{NAV_LINKS_HTML}<div><div>{FIRST}</div>
        <div>{"</div><div>".join(SECOND.rsplit(" ", 1))}</div></div><div>All rights reserved""",
    "a paragraph that is a link": f"<article><p>{FIRST}<p><a href=/x>{SECOND}</a></article>",
}


@pytest.fixture(scope="module")
def classifier(spark):
    blocks_df = html_extraction.label_blocks(generate_example_pages(spark))
    return html_extraction.train_block_classifier(blocks_df)


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("a<b>b</b> c<br>d<P>e\n\tf<div>g", ["ab c d", "e f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600;&#0000000065; a < b",
            ["<p> &amp; é😀A a < b"],
        ),
        (
            "<script>a='</p><p>'</SCRIPT >x<!-- <p>y --><style>p{}</style><?xml ?>",
            ["x"],
        ),
        ("<p title='a>b' x=\"<\">text</i></span><svg/>!<!-- never closed", ["text!"]),
        ("kept<script>never closed", ["kept"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 50_000 + "deep" + "<a " * 50_000, ["deep"]),
    ],
    ids=range(7),
)
def test_extracts_text_blocks_from_malformed_html(source, blocks):
    assert extract_text_blocks(source)[0] == blocks


TAGS = "div section article main nav form td li p h1 h2 h3 a b br".split()
HTML_FRAGMENTS = [
    *(
        f"<{tag}{attrs}>"
        for tag in TAGS
        for attrs in ("", " class=content", " id=sidebar")
    ),
    *(f"</{tag}>" for tag in TAGS),
    *[" word ", " Comments "] * 10,
]


@settings(deadline=None, database=None, max_examples=2000)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=8, max_size=40))
def test_arbitrary_tag_nesting_preserves_words_in_order(fragments):
    texts, features = extract_text_blocks("".join(fragments))
    assert " ".join(texts).split() == [
        fragment.strip() for fragment in fragments if "<" not in fragment
    ]
    assert [len(block_features) for block_features in features] == [
        len(FEATURES)
    ] * len(texts)


def test_block_features_include_adjacent_blocks():
    _, features = extract_text_blocks("<p><a>ab cd</a><p>one two <a>three</a> 4<p>x")
    assert features[1][:6] == (4, 5 / 12, 2, 1.0, 1, 0.0)


def test_decision_tree_learns_threshold_rule():
    features = np.random.default_rng(0).integers(0, 10, (500, 3))
    tree = fit_tree(
        features, (features[:, 0] > 6) & (features[:, 2] < 8), max_depth=5, min_leaf=1
    )
    assert tree == Split(0, 6.5, False, Split(2, 7.5, True, False))
    assert fit_tree(np.empty((0, 3)), np.empty(0, bool), 5, 1) is True


def test_classifier_accuracy_on_held_out_blocks(spark, classifier):
    blocks_df = html_extraction.label_blocks(generate_example_pages(spark, 200, seed=1))
    rows = blocks_df.select(*FEATURES, "is_main").collect()
    assert sum(predict(classifier, row) == row.is_main for row in rows) > 0.99 * len(
        rows
    )


def test_extracts_article_from_unseen_layouts(spark, classifier):
    pages_df = make_df(
        spark, [(n, None, page) for n, page in enumerate(LAYOUTS)], PAGES_SCHEMA
    )
    actual = collect_as_dict(
        html_extraction.extract_main_text(pages_df, classifier), "page_id", "text"
    )
    assert actual == dict.fromkeys(range(len(LAYOUTS)), ARTICLE_TEXT)


def extract_main_text(classifier, source):
    return " ".join(
        text
        for text, features in zip(*extract_text_blocks(source))
        if predict(classifier, features)
    )


@pytest.mark.parametrize("case", MISLEADING_LAYOUTS)
def test_extracts_exact_article_from_misleading_markup(classifier, case):
    assert extract_main_text(classifier, MISLEADING_LAYOUTS[case]) == PARAGRAPHS_TEXT


def test_anchor_id_does_not_mark_article_section_as_boilerplate(classifier):
    source = f"""<article><p>{FIRST}<h2 id=search>Search</h2><p>{SECOND}
    <section id=side-effects><h2>Side effects</h2><p>None.</section>
    <section id=comments><h2>Comments</h2>{REPLIES_HTML}</section></article>"""
    assert (
        extract_main_text(classifier, source)
        == f"{FIRST} Search {SECOND} Side effects None."
    )


def test_empty_article_does_not_fall_back_to_comments(classifier):
    source = f"<article></article><div id=comments><div class=content>{REPLIES_HTML}</div></div>"
    assert extract_main_text(classifier, source) == ""


def test_handles_edge_case_pages(spark, classifier):
    sources = [
        None,
        "",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        f"<article>{f'<p>{FIRST}' * 5000}",
    ]
    pages_df = add_dirty_data(
        make_df(
            spark, [(n, None, source) for n, source in enumerate(sources)], PAGES_SCHEMA
        ),
        "page_id",
    )
    rows = html_extraction.extract_main_text(pages_df, classifier).collect()
    assert sorted(row.text for row in rows) == [""] * 5 + [" ".join([FIRST] * 5000)]
    assert (
        html_extraction.extract_main_text(pages_df.limit(0), classifier).collect() == []
    )


def test_extracts_articles_from_sample_pages(spark, tables):
    actual = collect_by_id(queries.page_main_text(spark, tables), "page_id")
    for page_id, page in collect_sample_column(
        tables, "pages", "page_id", "html"
    ).items():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (actual[page_id].text, actual[page_id].n_chars) == (
            expected,
            len(expected),
        )

"""Main-text extraction from web pages, based on Kohlschuetter, Fankhauser and Nejdl (WSDM 2010).

Each page is flattened into text blocks. A decision tree classifies each block as main content or
boilerplate using its word count and link density, those of its neighbours, and a few features of
the surrounding markup.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    contains,
    format_string,
    inline,
    lit,
    regexp_replace,
    xxhash64,
)

from basketry.llm.decision_tree import Split, predict, fit_tree
from basketry.llm.html_blocks import FEATURES, extract_text_blocks
from basketry.llm.html_examples import generate_example_pages
from basketry.llm.rows import bounded_sample, map_texts


def label_blocks(labelled_pages: DataFrame) -> DataFrame:
    """Explode ``(html, main_text)`` into one row per block with its text, features and ``is_main``.

    A block is labelled as main content if its words appear consecutively in the page's main text.
    """

    def featurize_blocks(html: str) -> tuple[list[tuple]]:
        return (
            [
                (text, *map(float, features))
                for text, features in zip(*extract_text_blocks(html))
            ],
        )

    feature_fields = ", ".join(f"{name}: double" for name in FEATURES)
    pages = labelled_pages.select("html", "main_text").dropna()
    blocks = map_texts(
        pages,
        featurize_blocks,
        f"blocks array<struct<text: string, {feature_fields}>>",
        "html",
    )
    main_text = regexp_replace(format_string(" %s ", "main_text"), r"\s+", " ")
    return (
        blocks.select(main_text.alias("main_text"), "blocks")
        .select("main_text", inline("blocks"))
        .withColumn("is_main", contains("main_text", format_string(" %s ", "text")))
        .drop("main_text")
    )


def train_block_classifier(
    blocks: DataFrame,
    max_blocks: int = 50_000,
    max_depth: int = 8,
    min_samples_leaf: int = 12,
) -> Split | bool:
    """Fit a decision tree on at most ``max_blocks`` rows of ``label_blocks`` output.

    An empty training set produces a classifier that keeps all text.
    """
    # Salt with the text hash so that blocks with identical features are not sampled all-or-nothing.
    training_rows = blocks.select(
        *FEATURES, "is_main", xxhash64("text").alias("salt")
    ).dropna()
    sample = bounded_sample(training_rows, max_blocks).toArrow()
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return fit_tree(features, sample["is_main"].to_numpy(), max_depth, min_samples_leaf)


def extract_main_text(
    pages: DataFrame, classifier: Split | bool | None = None
) -> DataFrame:
    """Return ``(page_id, url, text, n_blocks, n_main_blocks)`` for each ``(page_id, url, html)``.

    Main-content blocks are concatenated in document order, separated by a single space. The default
    classifier is trained on the output of ``generate_example_pages``.

    Null or empty HTML and pages with no main-content blocks produce empty text. Malformed markup is
    parsed on a best-effort basis. Null ids, null URLs and duplicate rows are preserved, extra
    columns are ignored, and empty input returns no rows. Extraction does not require a shuffle.
    """
    if classifier is None:
        classifier = train_block_classifier(
            label_blocks(generate_example_pages(pages.sparkSession))
        )

    def extract_page_text(html_bytes: bytes) -> tuple[str, int, int]:
        texts, features = extract_text_blocks(html_bytes.decode(errors="replace"))
        main_texts = [
            text for text, vector in zip(texts, features) if predict(classifier, vector)
        ]
        return " ".join(main_texts), len(texts), len(main_texts)

    html_col = coalesce("html", lit("")).cast("binary").alias("html")
    schema = "text string, n_blocks long, n_main_blocks long"
    return map_texts(
        pages.select("page_id", "url", html_col), extract_page_text, schema, "html"
    )

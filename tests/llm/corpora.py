"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import string

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from basketry.sources.tables import table_path
from tests.helpers import make_df

# Column names that the operators use internally.
CLASHING_COLUMNS = """count row digest fingerprint component_id keep_id kept merit score quality
item_id matched_id length offset sequence_id piece spans payload refers_to word repeated""".split()

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one two",
    "ÉCOLE école İstanbul ΟΔΟΣ 𝔞𝔟 日本語のテキスト é",
    "no break spaces\x1c\x85 and a null \x00 byte",
    "x" * 70_000,
]


def make_random_text(seed, n_words):
    """Generate random text from a fixed vocabulary with Zipf-like word frequencies."""
    vocab_rng = random.Random(0)
    vocab = [
        "".join(vocab_rng.choices(string.ascii_lowercase, k=2 + n % 7))
        for n in range(1500)
    ]
    weights = [1 / (rank + 5) for rank in range(len(vocab))]
    return " ".join(random.Random(seed).choices(vocab, weights, k=n_words))


def make_documents_df(spark, texts):
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string").repartition(3)


def add_dirty_data(df, id_col="doc_id"):
    """Add conflicting column names, a duplicate of the row with ID 0, and a row with a null ID."""
    first_row_df = df.where(col(id_col) == 0)
    df = df.union(first_row_df).union(
        first_row_df.withColumn(id_col, lit(None).cast("long"))
    )
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def collect_by_id(df, id_col="doc_id"):
    """Collect rows into a dict keyed by ID, asserting that IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def collect_sample_column(tables_dir, table_name, key_col, value_col):
    """Read a sample table into a dict mapping ``key_col`` to ``value_col``."""
    table = pq.read_table(table_path(tables_dir, table_name))
    return dict(
        zip(table[key_col].to_pylist(), table[value_col].to_pylist(), strict=True)
    )

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from basketry import settings
from basketry.llm.batches import split_ranges_by_size
from basketry.llm.rows import deduplicate_by_key, exclude_ids
from tests.helpers import make_df, collect_row_counts

SCHEMA = "`a.b` int, text string, doc_id long, row string"


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_filters_preserve_columns_and_column_order(spark, set_limit, broadcast_bytes):
    set_limit(settings.BROADCAST_BYTES, broadcast_bytes)
    rows = [(1, "a", 1, "x"), (2, "b", 1, "x"), (3, None, 2, None), (3, None, 2, None)]
    documents_df = make_df(
        spark, [*rows, (4, "c", None, "x"), (5, "d", 3, "x")], SCHEMA
    )
    deduplicated_df = deduplicate_by_key(documents_df)
    assert collect_row_counts(deduplicated_df) == {
        (2, "b", 1, "x"): 1,
        (3, None, 2, None): 1,
        (5, "d", 3, "x"): 1,
    }
    filtered_df = exclude_ids(documents_df, documents_df.where(col("doc_id") < 3))
    assert (filtered_df.columns, collect_row_counts(filtered_df)) == (
        documents_df.columns,
        {(5, "d", 3, "x"): 1},
    )


def test_split_ranges_cover_all_rows_regardless_of_size():
    assert list(split_ranges_by_size([], 10)) == []
    assert list(split_ranges_by_size([0, 4, 6, 100, 0, 3], 10)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]

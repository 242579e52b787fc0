from __future__ import annotations

import hashlib
from collections import Counter

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower

from basketry.llm import exact_dedup, queries
from basketry.llm.cuckoo import CuckooFilter
from basketry.llm.digest_index import DigestIndex
from basketry.llm.tables import read_corpus_table
from tests.helpers import assert_same_rows, make_df, collect_as_dict, collect_row_counts
from tests.llm.corpora import (
    ODD_TEXTS,
    collect_by_id,
    make_documents_df,
    add_dirty_data,
)


def digest(number):
    return hashlib.sha256(str(number).encode()).digest()


def make_digests_df(spark, numbers):
    return make_df(spark, [(digest(number),) for number in numbers], "digest binary")


def reference_duplicate_groups(documents_df):
    connection = duckdb.connect()
    connection.register("documents", documents_df.toArrow())
    return connection.sql(queries.EQUAL_TEXT_GROUPS).to_arrow_table()


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(-2, 3)), max_size=200))
def test_cuckoo_filter_behaves_like_multiset(updates):
    cuckoo_filter, expected = CuckooFilter(1), Counter()
    for number, delta in updates:
        cuckoo_filter.change(digest(number), delta)
        expected += {digest(number): delta}
    cuckoo_filter = CuckooFilter.restore(**cuckoo_filter.state())
    assert dict(cuckoo_filter.items()) == expected
    assert all(cuckoo_filter.may_contain(key) for key in expected)
    assert [cuckoo_filter.count(digest(n)) for n in range(70)] == [
        expected[digest(n)] for n in range(70)
    ]


def test_cuckoo_filter_resizes_and_handles_rare_false_positives():
    cuckoo_filter = CuckooFilter(1)
    for number in range(15_000):
        cuckoo_filter.change(digest(number), 1)
    assert len(cuckoo_filter) == 15_000 and cuckoo_filter.n_buckets in (4096, 8192)
    false_positives = [
        key
        for key in map(digest, range(15_000, 115_000))
        if cuckoo_filter.may_contain(key)
    ]
    assert 0 < len(false_positives) < 40
    for key in false_positives:
        assert cuckoo_filter.count(key) == 0
        cuckoo_filter.change(key, -1)
    assert len(cuckoo_filter) == 15_000


def test_digest_index_reshards_deletes_and_persists(spark, tmp_path):
    small_index = DigestIndex.empty(spark, shard_digests=50).insert(
        make_digests_df(spark, [1, 1, 2, 3])
    )
    large_index = small_index.insert(make_digests_df(spark, range(3, 400)))
    assert small_index.n_shards == 1 < large_index.n_shards
    large_index.delete(make_digests_df(spark, [1, 2, 2, 999])).save(f"{tmp_path}/index")
    loaded_index = DigestIndex.load(spark, f"{tmp_path}/index")
    assert loaded_index.n_live == 398
    actual = collect_as_dict(
        loaded_index.probe(make_digests_df(spark, [0, 1, 2, 3, 3, 4])),
        "digest",
        "n_copies",
    )
    assert actual == {digest(1): 1, digest(3): 2, digest(4): 1}


def test_duplicate_groups_match_sql_with_ties_and_skew(spark, no_broadcasts):
    texts = [
        *ODD_TEXTS,
        "onetwo",
        "one\ntwo",
        "o n e",
        "one",
        "é ",
        " é",
        *["hot"] * 40,
        "h ot",
    ]
    documents_df = make_documents_df(spark, texts)
    groups_df = exact_dedup.find_duplicate_groups(add_dirty_data(documents_df))
    groups_df = groups_df.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )
    assert_same_rows(groups_df, reference_duplicate_groups(documents_df))
    assert exact_dedup.find_duplicate_groups(documents_df.limit(0)).collect() == []


def test_hash_collision_does_not_merge_different_texts(spark):
    # Simulate a hash collision by giving every row the same digest.
    candidates_df = make_documents_df(spark, ["a", "b", "a "]).withColumn(
        "digest", lit(digest(0))
    )
    assert collect_row_counts(exact_dedup.group_by_content(candidates_df)).keys() == {
        (0, 2, 2),
        (1, 1, 1),
        (2, 2, 2),
    }


def test_deduplicates_batch_against_active_index_entries(spark):
    digests_df = exact_dedup.compute_text_digests(
        make_documents_df(spark, ["kept before", "withdrawn"])
    )
    index = (
        DigestIndex.empty(spark)
        .insert(digests_df)
        .delete(digests_df.where("doc_id = 1"))
    )
    batch_df = add_dirty_data(
        make_documents_df(spark, ["new", "kept  before", "withdrawn", "new"])
    )
    deduped_df = exact_dedup.drop_exact_duplicates(batch_df, index)
    assert (deduped_df.columns, sorted(collect_by_id(deduped_df))) == (
        batch_df.columns,
        [0, 2],
    )


def test_duplicate_groups_match_sql_on_sample_documents(spark, tables):
    expected = reference_duplicate_groups(read_corpus_table(spark, tables, "documents"))
    assert_same_rows(queries.exact_duplicates(spark, tables), expected)

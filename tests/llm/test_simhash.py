from __future__ import annotations

import random
import re

import pytest
import xxhash

from basketry.llm import queries, simhash
from tests.helpers import make_df, collect_as_dict
from tests.llm.corpora import (
    ODD_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    collect_sample_column,
    add_dirty_data,
)


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = "".join(
        str(int(2 * column.count("1") > len(hashes))) for column in zip(*hashes)
    )
    return int(bits or "0", 2)


def reference_components(fingerprints, max_distance):
    components = {}
    for root in sorted(fingerprints):
        frontier = [] if root in components else [root]
        while frontier:
            components[node := frontier.pop()] = root
            neighbors = (
                doc_id
                for doc_id in fingerprints
                if (fingerprints[doc_id] ^ fingerprints[node]).bit_count()
                <= max_distance
            )
            frontier = list({*frontier, *neighbors} - components.keys())
    return components


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference(size):
    for text in [
        *ODD_TEXTS[1:],
        "a tie of two",
        "A b C " * 9,
        make_random_text(1, 40_000),
    ]:
        assert simhash.fingerprint(
            text.encode(), size
        ) % 2**64 == reference_fingerprint(text, size)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_connected_components_match_brute_force(spark, no_broadcasts, distance):
    rng = random.Random(distance)
    values = [0, 2**63, 2**64 - 1] + [12345] * 30
    for _ in range(120):
        flipped_bits = rng.sample(
            [0, 1, 2, 3, 20, 31, 32, 40, 50, 61, 62, 63], rng.randint(0, 4)
        )
        values.append(
            rng.choice(values[:4] + values[-9:]) ^ sum(1 << bit for bit in flipped_bits)
        )
    rng.shuffle(values)
    rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in enumerate(values)
    ]
    fingerprints_df = make_df(spark, rows, "doc_id long, fingerprint long")
    actual = collect_as_dict(
        simhash.assign_fingerprint_components(fingerprints_df, distance),
        "doc_id",
        "component_id",
    )
    assert actual == reference_components(dict(enumerate(values)), distance)


def test_keeps_one_document_per_near_duplicate_group(spark):
    long_text = make_random_text(2, 5000)
    documents_df = add_dirty_data(
        make_documents_df(
            spark, [*ODD_TEXTS, long_text, f"{long_text} end", long_text.upper()]
        )
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(collect_by_id(deduplicated_df)) == [0, 3, 4, 5, 6, 7, 8]
    assert simhash.find_near_duplicate_groups(documents_df.limit(0)).collect() == []


def test_simhash_groups_on_sample_documents(spark, tables):
    texts = collect_sample_column(tables, "documents", "doc_id", "text")
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_components(fingerprints, 2)
    expected = {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in texts
    }
    assert collect_by_id(queries.simhash_groups(spark, tables)) == expected

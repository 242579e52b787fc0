"""The pieces of code that run inside tasks, on many generated inputs."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.operators.fptree_task import mine_paths
from basketry.operators.growth_task import grow_shard
from tests.helpers import brute_force_supports

item_sets = st.sets(st.integers(0, 7), min_size=2).map(sorted)
weighted_baskets = st.lists(
    st.tuples(item_sets, st.integers(1, 3)), min_size=1, max_size=12
)
hypothesis_settings = settings(deadline=None, database=None, max_examples=200)


def grow_itemsets(baskets, min_support, max_size=None, merge=False, max_cells=1000):
    tails = [
        {
            "head": head,
            "tail": items[at + 1 :],
            "weight": weight,
            "min_support": min_support,
        }
        for items, weight in baskets
        for at, head in enumerate(items[:-1])
    ]
    batches = grow_shard(pa.Table.from_pylist(tails), max_size, merge, max_cells)
    rows = [row for batch in batches for row in batch.to_pylist()]
    found = {tuple(sorted(row["codes"])): row["support"] for row in rows}
    assert len(found) == len(rows)
    return found


def brute_force_itemsets(baskets, min_support):
    repeated = dict(
        enumerate(items for items, weight in baskets for _ in range(weight))
    )
    return {
        ids: n
        for ids, n in brute_force_supports(repeated, min_support).items()
        if len(ids) > 1
    }


@hypothesis_settings
@given(
    weighted_baskets,
    st.integers(1, 6),
    st.none() | st.integers(2, 4),
    st.integers(1, 50),
)
def test_growth_equals_brute_force(baskets, min_support, max_size, max_cells):
    expected = brute_force_itemsets(baskets, min_support)
    expected = {
        ids: n for ids, n in expected.items() if len(ids) <= (max_size or len(ids))
    }
    assert (
        grow_itemsets(baskets, min_support, max_size, max_cells=max_cells) == expected
    )


@hypothesis_settings
@given(weighted_baskets, st.integers(1, 6), st.integers(1, 50))
def test_merging_inseparable_items_keeps_every_closed_set(
    baskets, min_support, max_cells
):
    frequent = brute_force_itemsets(baskets, min_support)
    found = grow_itemsets(baskets, min_support, merge=True, max_cells=max_cells)
    assert found.items() <= frequent.items()
    for ids in frequent.keys() - found.keys():
        assert any(
            set(ids) < set(other) and n == frequent[ids] for other, n in found.items()
        )


@hypothesis_settings
@given(weighted_baskets, st.integers(1, 6))
def test_a_tree_gives_what_brute_force_does(baskets, min_support):
    found = [
        (tuple(sorted(ids)), n)
        for ids, n in mine_paths(baskets, min_support)
        if ids[1:]
    ]
    assert sorted(found) == sorted(brute_force_itemsets(baskets, min_support).items())

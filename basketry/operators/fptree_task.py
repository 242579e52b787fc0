"""In-memory FP-Growth for a conditional pattern base that fits in one task."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence

Paths = Sequence[tuple[Sequence[Hashable], int]]


def mine_paths(paths: Paths, min_support: int) -> Iterator[tuple[list[Hashable], int]]:
    """Yield every frequent itemset in the ``(items, count)`` paths, with its support.

    The tree is stored in flat lists, so recursion depth depends only on itemset size, not on
    path length.
    """
    supports = Counter()
    for items, count in paths:
        for item in items:
            supports[item] += count
    frequent_items = (
        item for item, support in supports.most_common() if support >= min_support
    )
    rank = {item: index for index, item in enumerate(frequent_items)}

    edges = [None]
    counts = [0]
    node_by_edge = {}
    header_table = defaultdict(list)
    for items, count in paths:
        node = 0
        for item in sorted(rank.keys() & items, key=rank.get):
            edge = node, item
            node = node_by_edge.setdefault(edge, len(edges))
            if node == len(edges):
                edges.append(edge)
                counts.append(0)
                header_table[item].append(node)
            counts[node] += count

    def iter_ancestor_items(node: int) -> Iterator[Hashable]:
        while node := edges[node][0]:
            yield edges[node][1]

    for item, nodes in header_table.items():
        yield [item], supports[item]
        conditional_base = [
            (list(iter_ancestor_items(node)), counts[node]) for node in nodes
        ]
        for items, support in mine_paths(conditional_base, min_support):
            yield [item, *items], support

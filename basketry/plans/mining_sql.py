"""DuckDB SQL equivalents of the queries in :mod:`basketry.plans.mining`."""

from basketry.plans.common_sql import (
    PIPE_DELIMITED_IDS,
    FREQUENT_REVIEW_SETS,
    REVIEW_EDGES,
    USER_MEMBERS,
    active_members,
    flat,
    frequent_sets,
    occurrences,
    pair_supports,
    transposed,
)

SETS_WITH_MIN_SUPPORT_10 = flat(frequent_sets(USER_MEMBERS, 10))

SIZE_CAPPED_SETS = flat(frequent_sets(USER_MEMBERS, 5, where="len(ids) < 3"))

SURVIVING_ITEMS = f"""
SELECT k, business_id, count(*) AS n_itemsets, max(support) AS best_support
FROM (SELECT len(ids) AS k, unnest(ids) AS business_id, support FROM ({FREQUENT_REVIEW_SETS}))
GROUP BY ALL
"""

_EDGES_WITH_LISTINGS = (
    f"SELECT * FROM ({REVIEW_EDGES}) JOIN businesses USING (business_id)"
)

SETS_PER_STATE = flat(
    frequent_sets(
        active_members(f"{_EDGES_WITH_LISTINGS} WHERE state <> ''", 2, "state,"),
        15,
        "state,",
    )
)

CATEGORY_SETS = flat(
    frequent_sets(
        f"SELECT DISTINCT user_id AS basket_id, category AS item FROM ({_EDGES_WITH_LISTINGS}) WHERE item <> ''",
        "(SELECT count(DISTINCT basket_id) FROM member) * 3 / 100",
    )
)

_LIKED_MEMBERS = f"""
SELECT user_id AS basket_id, business_id AS item FROM ({REVIEW_EDGES})
QUALIFY stars IN (4, 5) AND 1 = row_number() OVER (
    PARTITION BY user_id, business_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC)
"""

LIKED_SETS = flat(frequent_sets(_LIKED_MEMBERS, 10))

ANCHORED_SETS = flat(f"""
WITH top AS (
    SELECT item AS anchor, count(*) AS n FROM ({USER_MEMBERS})
    GROUP BY ALL ORDER BY n DESC, anchor LIMIT 1
)
SELECT ids, support, anchor, support / n AS share
FROM ({frequent_sets(USER_MEMBERS, 8)}) JOIN top ON list_contains(ids, anchor)
""")

VISIT_SEQUENCES = f"""
WITH RECURSIVE visits AS (
    SELECT user_id, business_id, min(reviewed_at) AS first_at FROM ({REVIEW_EDGES}) GROUP BY ALL
), paths(user_id, ids, last_at) AS (
    SELECT user_id, [business_id], first_at FROM visits
    UNION ALL
    SELECT user_id, list_append(ids, business_id), first_at
    FROM paths JOIN visits USING (user_id) WHERE first_at > last_at
    QUALIFY count(*) OVER (PARTITION BY ids, business_id) >= 10
)
SELECT {PIPE_DELIMITED_IDS} AS sequence, len(ids) AS k, count(*) AS support FROM paths WHERE k > 1 GROUP BY ids
"""

_FILTERED_MEMBERS = active_members(
    f"SELECT *, unnest([0, 5, 10]) AS more_than FROM ({REVIEW_EDGES})",
    "more_than",
    "more_than,",
)

THRESHOLD_SWEEP = f"""
SELECT g.more_than, min_support,
       (SELECT count(DISTINCT basket_id) FROM ({_FILTERED_MEMBERS}) f WHERE f.more_than = g.more_than)
           AS n_baskets,
       count(ids) AS n_itemsets, count(*) FILTER (len(ids) = 1) AS n_items,
       coalesce(max(len(ids)), 0) AS max_k
FROM (SELECT *, unnest([10, 15, 30, 60])::BIGINT AS min_support FROM range(0, 11, 5) t(more_than)) g
LEFT JOIN ({frequent_sets(_FILTERED_MEMBERS, 10, "more_than,")}) s
       ON s.more_than = g.more_than AND support >= min_support
GROUP BY g.more_than, min_support
"""

_IMMEDIATE_SUBSETS = f"""
SELECT unnest([[id FOR id IN ids IF id <> dropped] FOR dropped IN ids]) AS ids, support
FROM ({FREQUENT_REVIEW_SETS})
"""

CLOSED_SETS = flat(
    f"FROM ({FREQUENT_REVIEW_SETS}) ANTI JOIN ({_IMMEDIATE_SUBSETS}) USING (ids, support)"
)

MAXIMAL_SETS = flat(
    f"FROM ({FREQUENT_REVIEW_SETS}) ANTI JOIN ({_IMMEDIATE_SUBSETS}) USING (ids)"
)

_HUNDREDTH_PAIR_SUPPORT = f"""coalesce((
SELECT p.support FROM ({pair_supports(USER_MEMBERS)}) p
WHERE a < b ORDER BY 1 DESC LIMIT 1 OFFSET 99
), 1)"""

TOP_SETS = flat(f"""
SELECT *, row_number() OVER (ORDER BY support DESC, len(ids), ids) AS position
FROM ({frequent_sets(USER_MEMBERS, _HUNDREDTH_PAIR_SUPPORT)}) WHERE len(ids) > 1 QUALIFY position <= 100
""")

COMPLETE_USER_GROUPS = f"""
SELECT {PIPE_DELIMITED_IDS} AS user_ids, len(ids) AS n_users, count(*) AS n_businesses,
       string_agg(basket_id, '|' ORDER BY basket_id) AS business_ids
FROM ({occurrences(transposed(USER_MEMBERS), 12)}) WHERE len(ids) > 1 GROUP BY ids
QUALIFY n_users = max(n_users) OVER (PARTITION BY business_ids)
"""

"""DuckDB SQL for the results of :mod:`basketry.plans.reports`."""

from basketry.plans.common_sql import (
    CSV_EDGES,
    FREQUENT_REVIEW_SETS,
    SAVED_LINES,
    active_members,
    flat,
    frequent_sets,
    supports,
    transposed,
)
from basketry.plans.files_sql import STATE_EDGES, TYPED_REVIEW_LINES

_ACTIVE_SETS = frequent_sets(active_members(CSV_EDGES, 5), 15)

SHARED_BUSINESS_SETS = flat(frequent_sets(active_members(CSV_EDGES, 0), 15))

SHARED_USER_SETS = flat(frequent_sets(transposed(active_members(CSV_EDGES, 0)), 12))

ACTIVE_USER_SETS = flat(_ACTIVE_SETS)


def _candidates_sql(members: str, min_support: int) -> str:
    """Build SQL for the itemsets frequent in either of two chunks, with their global support."""
    chunks = f"""
    SELECT basket_id, ('0x' || md5(basket_id)[1:8])::BIGINT % 2 AS chunk,
           (count(*) OVER (PARTITION BY chunk) * {min_support} - 1) // count(*) OVER () + 1
           AS threshold
    FROM edges GROUP BY basket_id"""
    chunked_members = f"FROM edges JOIN ({chunks}) USING (basket_id)"
    local_itemsets = frequent_sets(chunked_members, "threshold", "chunk, threshold,")
    return flat(f"""
    WITH edges AS ({members}),
    candidates AS (SELECT ids, count(*) AS n_chunks FROM ({local_itemsets}) GROUP BY ids)
    SELECT *, support >= {min_support} AS frequent
    FROM candidates JOIN ({supports("FROM edges", "FROM candidates")}) USING (ids)""")


REPORT_CANDIDATES = _candidates_sql(active_members(CSV_EDGES, 0), 15)

USER_SET_CANDIDATES = f"""
SELECT * EXCLUDE (n_chunks) FROM ({_candidates_sql(transposed(active_members(CSV_EDGES, 0)), 16)})
"""

_DELIVERED_EDGES = f"SELECT * FROM ({TYPED_REVIEW_LINES}) WHERE status = 'ok'"

SETS_IN_BOTH_SOURCES = flat(f"""
SELECT ids, a.support AS archive_support, d.support AS delivery_support
FROM ({FREQUENT_REVIEW_SETS}) a
JOIN ({frequent_sets(active_members(_DELIVERED_EDGES, 0), 15)}) d USING (ids)
""")

MINER_COMPARISON_COUNTS = f"""
SELECT unnest(['Task2', 'Task3', 'Intersection']) AS label, count(*) AS count FROM ({_ACTIVE_SETS})
"""

_EDGES_WITH_NON_EMPTY_IDS = (
    f"SELECT * FROM ({STATE_EDGES}) WHERE user_id <> '' AND business_id <> ''"
)

STATE_SETS = flat(frequent_sets(active_members(_EDGES_WITH_NON_EMPTY_IDS, 2), 8))

SAVED_AND_MINED_SETS = flat(f"""
SELECT ids, support,
       CASE WHEN support IS NULL THEN 'saved' WHEN was_saved THEN 'both'
            ELSE 'mined' END AS found_in
FROM (SELECT DISTINCT ids, true AS was_saved FROM ({SAVED_LINES}) WHERE ids IS NOT NULL)
FULL JOIN ({_ACTIVE_SETS}) USING (ids)
""")

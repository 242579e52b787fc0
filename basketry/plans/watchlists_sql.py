"""DuckDB SQL for the results of :mod:`basketry.plans.watchlists`."""

from basketry.plans.common_sql import (
    QUOTED_IDS,
    USER_MEMBERS,
    WATCH_ENTRIES,
    flat,
    matching_baskets,
    supports,
)

WATCHED_SET_MATCHES = flat(f"""
SELECT ids, basket_id AS user_id, n - len(ids) AS n_other
FROM ({matching_baskets(USER_MEMBERS, WATCH_ENTRIES)})
JOIN (SELECT basket_id, count(*) AS n FROM ({USER_MEMBERS}) GROUP BY ALL) USING (basket_id)
""")

WATCHED_SET_SUPPORTS = flat(
    f"SELECT *, support >= 15 AS frequent FROM ({supports(USER_MEMBERS, WATCH_ENTRIES)})"
)

NUMBERED_UNION = f"""
SELECT row_number() OVER (ORDER BY len(ids), ids) AS position, len(ids) AS k,
       '(' || {QUOTED_IDS} || ')' AS label, count(*) AS n_entries
FROM ({WATCH_ENTRIES}) GROUP BY ids
"""

LIST_OVERLAPS = f"""
WITH lists AS (SELECT list_name, list(DISTINCT ids) AS sets FROM ({WATCH_ENTRIES}) GROUP BY ALL)
SELECT a.list_name AS left_list, b.list_name AS right_list, len(a.sets) AS n_left,
       len(b.sets) AS n_right, len(list_intersect(a.sets, b.sets)) AS n_common
FROM lists a JOIN lists b ON a.list_name < b.list_name
"""

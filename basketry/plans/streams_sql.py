"""DuckDB SQL for the final tables of :mod:`basketry.plans.streams`."""

from basketry.plans.common_sql import (
    READY_MEMBERS,
    REVIEW_EDGES,
    USER_MEMBERS,
    WATCH_ENTRIES,
    flat,
    frequent_sets,
    pair_supports,
)

_BASKET_EXPR = "array_to_string(list_sort(list(DISTINCT business_id)), '|') AS basket"
_DATED_EDGES = f"{REVIEW_EDGES} AND reviewed_at IS NOT NULL"

DEDUPLICATED_STATE_EDGES = f"""
SELECT review_id, user_id, business_id
FROM (SELECT DISTINCT review_id, user_id, business_id FROM ({REVIEW_EDGES}))
JOIN businesses USING (business_id) WHERE state = 'NV'
"""

ACTIVE_BASKETS = f"""
SELECT user_id, count(*) AS n_rows, count(DISTINCT business_id) AS n_items, {_BASKET_EXPR},
       max(reviewed_at) AS last_reviewed_at
FROM ({REVIEW_EDGES}) GROUP BY user_id HAVING n_rows > 5
"""

MONTHLY_SUPPORTS = f"""
SELECT date_trunc('month', reviewed_at AT TIME ZONE 'UTC')::DATE AS month_start, business_id,
       count(*) AS n_rows, count(DISTINCT user_id) AS support
FROM ({_DATED_EDGES}) GROUP BY ALL
"""

FREQUENT_PAIRS = f"""
SELECT a AS item_a, b AS item_b, support FROM ({pair_supports(USER_MEMBERS)})
WHERE a < b AND support >= 15
"""

WATCHLIST_ALERTS = flat(f"""
WITH visits AS (
    SELECT user_id, business_id, min(reviewed_at) AS first_at FROM ({_DATED_EDGES}) GROUP BY ALL
), completions AS (
    SELECT ids, max(first_at) AS completed_at
    FROM (SELECT DISTINCT ids, unnest(ids) AS business_id FROM ({WATCH_ENTRIES}))
    JOIN visits USING (business_id) GROUP BY ids, user_id HAVING count(*) = len(ids)
)
SELECT ids, count(*) AS support, list_sort(list(completed_at))[15] AS frequent_since
FROM completions GROUP BY ids HAVING support >= 15
""")

_BASKET_QUARTERS = """
SELECT basket_id, date_trunc('quarter', made_at AT TIME ZONE 'UTC')::DATE AS quarter_start,
       count(*) OVER (PARTITION BY quarter_start) AS n_baskets
FROM basket_records WHERE made_at IS NOT NULL
"""

SETS_PER_QUARTER = flat(
    frequent_sets(
        f"FROM ({READY_MEMBERS}) JOIN ({_BASKET_QUARTERS}) USING (basket_id)",
        "greatest(5, n_baskets / 50)",
        "quarter_start, n_baskets,",
    )
)

TRIPS = f"""
WITH marked AS (
    SELECT *, epoch_us(reviewed_at) - epoch_us(lag(reviewed_at) OVER in_order) > 86400000000 AS gap
    FROM ({_DATED_EDGES}) WINDOW in_order AS (PARTITION BY user_id ORDER BY reviewed_at)
), cut AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY user_id ORDER BY reviewed_at) AS trip
    FROM marked
)
SELECT user_id, min(reviewed_at) AS trip_start, max(reviewed_at) AS trip_end,
       count(DISTINCT review_id) AS n_reviews, {_BASKET_EXPR}
FROM cut GROUP BY user_id, trip
"""

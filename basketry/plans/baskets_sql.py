"""DuckDB SQL equivalents of the queries in :mod:`basketry.plans.baskets`."""

from basketry.plans.common_sql import (
    REVIEW_EDGES,
    USER_MEMBERS,
    pair_supports,
    transposed,
)

_PAIRS = (
    f"SELECT user_id, business_id, count(*) AS times FROM ({REVIEW_EDGES}) GROUP BY ALL"
)

_BOTH_ORIENTATIONS = f"""
SELECT 'user' AS basket_by, user_id AS basket_id, business_id AS item FROM ({REVIEW_EDGES})
UNION ALL SELECT 'business', business_id, user_id FROM ({REVIEW_EDGES})
"""

BASKET_SIZES = f"""
SELECT basket_by, count(*) AS n_rows FROM ({_BOTH_ORIENTATIONS}) GROUP BY basket_by, basket_id
"""

USER_BASKETS = f"""
SELECT user_id, count(*) AS n_rows, count(DISTINCT business_id) AS n_items,
       array_to_string(list_sort(list(DISTINCT business_id)), '|') AS basket, n_rows > 5 AS active
FROM ({REVIEW_EDGES}) GROUP BY user_id
"""

BUSINESS_BASKETS = f"""
SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY user_id) AS position,
       count(*) OVER basket AS n_items, (sum(times) OVER basket)::BIGINT AS n_rows
FROM ({_PAIRS}) WINDOW basket AS (PARTITION BY business_id)
"""

FILTER_PROFILE = f"""
WITH sizes AS ({BASKET_SIZES})
SELECT basket_by, f.n_rows, count(*) FILTER (s.n_rows = f.n_rows) AS n_baskets,
       count(*) FILTER (s.n_rows > f.n_rows) AS baskets_kept,
       sum(if(s.n_rows > f.n_rows, s.n_rows, 0))::BIGINT AS rows_kept, count(*) AS total_baskets
FROM (SELECT DISTINCT * FROM sizes) f JOIN sizes s USING (basket_by) GROUP BY basket_by, f.n_rows
"""

ITEM_COUNTS = f"""
SELECT basket_by, item, count(*) AS n_rows, count(DISTINCT basket_id) AS support,
       support / any_value(n) AS share
FROM (SELECT *, count(DISTINCT basket_id) OVER (PARTITION BY basket_by) AS n FROM ({_BOTH_ORIENTATIONS}))
GROUP BY basket_by, item
"""

BUSINESS_PAIR_COUNTS = f"""
WITH frequent AS (FROM ({_PAIRS}) QUALIFY count(*) OVER (PARTITION BY business_id) >= 15)
SELECT a.business_id AS larger, b.business_id AS smaller,
       sum(a.times * b.times)::BIGINT AS n_rows, count(*) AS support
FROM frequent a JOIN frequent b USING (user_id) WHERE a.business_id > b.business_id GROUP BY ALL
"""

USER_PAIR_COUNTS = f"""
SELECT a AS user_a, b AS user_b, support, n_a AS n_items_a, n_b AS n_items_b
FROM ({pair_supports(transposed(USER_MEMBERS))}) WHERE a < b AND support >= 5
"""

PRUNED_BASKETS = f"""
SELECT basket_id AS user_id, string_agg(a, '|' ORDER BY a) AS basket, count(a) AS n_kept,
       count(*) - count(a) AS n_removed
FROM ({USER_MEMBERS})
LEFT JOIN (SELECT DISTINCT a FROM ({pair_supports(USER_MEMBERS)}) WHERE support >= 15) ON a = item
GROUP BY basket_id HAVING n_kept > 0
"""

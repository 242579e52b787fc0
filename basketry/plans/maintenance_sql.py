"""DuckDB SQL equivalents of the queries in :mod:`basketry.plans.maintenance`."""

from basketry.plans.common_sql import (
    REVIEW_EDGES,
    USER_MEMBERS,
    flat,
    frequent_sets,
    json_objects,
    supports,
)

JOIN_OUTCOMES = """
SELECT CASE WHEN user_id IS NULL OR business_id IS NULL THEN 'null_id'
            WHEN n IS NULL THEN 'unknown_business'
            WHEN n = 0 THEN 'other_state'
            WHEN n > 1 THEN 'multiplied' ELSE 'kept' END AS outcome,
       count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
       count(DISTINCT business_id) AS n_businesses, coalesce(sum(n), 0)::BIGINT AS n_pairs
FROM reviews
LEFT JOIN (SELECT business_id, count(*) FILTER (state = 'NV') AS n FROM businesses GROUP BY ALL)
USING (business_id)
GROUP BY ALL
"""

STATE_SUMMARY = f"""
SELECT state, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT business_id) AS n_businesses,
       count(DISTINCT user_id) FILTER (n > 5) AS n_active_users
FROM (SELECT *, count(*) OVER (PARTITION BY state, user_id) AS n
      FROM ({REVIEW_EDGES}) JOIN businesses USING (business_id) WHERE state <> '')
GROUP BY state
"""

MERGED_REVIEWS = f"""
WITH archive AS (SELECT DISTINCT review_id, user_id, business_id, stars FROM reviews),
delivery AS (
    SELECT try_cast(doc ->> 'review_id' AS BIGINT) AS review_id,
           doc ->> 'user_id' AS user_id, doc ->> 'business_id' AS business_id,
           if(json_type(doc, 'stars') LIKE '%BIGINT',
              try_cast(doc ->> 'stars' AS INT), NULL) AS stars
    FROM ({json_objects("review_lines")})
    WHERE json_type(doc, 'review_id') LIKE '%BIGINT' AND review_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY review_id)
), changes AS (FROM delivery EXCEPT FROM archive)
SELECT *, if(review_id IN (SELECT review_id FROM archive), 'updated', 'inserted') AS action
FROM changes
UNION ALL
SELECT *, 'unchanged' FROM archive ANTI JOIN changes USING (review_id)
"""

RELISTED_PAIRS = f"""
WITH pairs AS (SELECT user_id, business_id, count(*) AS n FROM ({REVIEW_EDGES}) GROUP BY ALL),
relisted AS (
    SELECT doc ->> 'business_id' AS business_id, doc ->> 'state' AS state
    FROM ({json_objects("business_lines")})
), compared AS (
    SELECT user_id, business_id,
           n * (SELECT count(*) FROM businesses b
                WHERE b.business_id = p.business_id AND state = 'NV') AS old_rows,
           n * (SELECT count(*) FROM relisted b
                WHERE b.business_id = p.business_id AND state = 'NV') AS new_rows
    FROM pairs p
)
SELECT *, CASE WHEN old_rows = 0 THEN 'insert' WHEN new_rows = 0 THEN 'delete'
               ELSE 'update' END AS action
FROM compared WHERE old_rows <> new_rows
"""

_OLD_WINDOW_MEMBERS = (
    f"{USER_MEMBERS} WHERE received_at < TIMESTAMPTZ '2024-07-01 00:00:00Z'"
)
_NEW_WINDOW_MEMBERS = (
    f"{USER_MEMBERS} WHERE received_at >= TIMESTAMPTZ '2022-07-01 00:00:00Z'"
)

ITEMSET_CHANGES = flat(f"""
WITH either AS (
    SELECT ids FROM ({frequent_sets(_OLD_WINDOW_MEMBERS, 15)}) UNION SELECT ids FROM ({frequent_sets(_NEW_WINDOW_MEMBERS, 15)})
)
SELECT ids, coalesce(o.support, 0) AS old_support, coalesce(n.support, 0) AS new_support,
       CASE WHEN old_support < 15 THEN 'insert' WHEN new_support < 15 THEN 'delete'
            WHEN old_support = new_support THEN 'keep' ELSE 'update' END AS action
FROM either
LEFT JOIN ({supports(_OLD_WINDOW_MEMBERS, "FROM either")}) o USING (ids)
LEFT JOIN ({supports(_NEW_WINDOW_MEMBERS, "FROM either")}) n USING (ids)
""")

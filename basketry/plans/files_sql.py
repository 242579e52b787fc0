"""DuckDB SQL equivalents of the queries in :mod:`basketry.plans.files`."""

from basketry.plans.common_sql import (
    CSV_LINES,
    PIPE_DELIMITED_IDS,
    QUOTED_IDS,
    SAVED_LINES,
    WATCH_ENTRIES,
    json_objects,
)

STATE_EDGES = f"""
SELECT r.doc ->> 'user_id' AS user_id, r.doc ->> 'business_id' AS business_id
FROM ({json_objects("review_lines")}) r
JOIN ({json_objects("business_lines")}) b ON (r.doc ->> 'business_id') = (b.doc ->> 'business_id')
WHERE (b.doc ->> 'state') = 'NV'
"""

_PARSE_ERROR_CASES = "WHEN coalesce(trim(line, ' '), '') = '' THEN 'blank' WHEN doc IS NULL THEN 'malformed'"

TYPED_REVIEW_LINES = f"""
SELECT line_id, doc ->> 'user_id' AS user_id, doc ->> 'business_id' AS business_id,
       CASE {_PARSE_ERROR_CASES} WHEN user_id IS NULL OR business_id IS NULL THEN 'incomplete'
            ELSE 'ok' END AS status,
       if(json_type(doc, 'review_id') LIKE '%BIGINT',
          try_cast(doc ->> 'review_id' AS BIGINT), NULL) AS review_id,
       if(json_type(doc, 'stars') LIKE '%BIGINT', try_cast(doc ->> 'stars' AS INT), NULL) AS stars,
       try_strptime(doc ->> 'date', '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS reviewed_at
FROM ({json_objects("review_lines")})
"""

TYPED_BUSINESS_LINES = f"""
WITH typed AS (
    SELECT line_id, doc ->> 'business_id' AS business_id, doc ->> 'state' AS state,
           CASE {_PARSE_ERROR_CASES} WHEN business_id IS NULL OR state IS NULL THEN 'incomplete'
                ELSE 'ok' END AS status
    FROM ({json_objects("business_lines")})
)
SELECT * FROM typed LEFT JOIN (
    SELECT status, business_id, count(*) AS n_listings, count(DISTINCT state) AS n_states
    FROM typed WHERE status = 'ok' GROUP BY ALL
) USING (status, business_id)
"""

TYPED_EDGE_LINES = f"SELECT * EXCLUDE (file_name) FROM ({CSV_LINES})"

TYPED_ITEMSET_LINES = f"""
SELECT line_id, {PIPE_DELIMITED_IDS} AS itemset, len(ids) AS k, ids = listed AS was_canonical,
       CASE WHEN coalesce(line, '') = '' THEN 'blank' WHEN ids IS NULL THEN 'malformed'
            ELSE 'ok' END AS status
FROM ({SAVED_LINES})
"""

EXPORTED_PAIR_COUNTS = """
SELECT user_id, business_id, count(*) AS n_rows FROM reviews
WHERE user_id <> '' AND business_id <> '' GROUP BY ALL
"""

STORED_ITEMSETS = f"""
SELECT DISTINCT {PIPE_DELIMITED_IDS} AS itemset, len(ids) AS k, {QUOTED_IDS} AS line FROM ({WATCH_ENTRIES})
"""

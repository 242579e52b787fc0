"""Shared DuckDB SQL fragments and builders that query views named after the input tables."""

from __future__ import annotations

REVIEW_EDGES = (
    "SELECT * FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL"
)

USER_MEMBERS = (
    f"SELECT DISTINCT user_id AS basket_id, business_id AS item FROM ({REVIEW_EDGES})"
)

READY_MEMBERS = """
SELECT DISTINCT * FROM (SELECT basket_id, made_at, unnest(members) AS item FROM basket_records)
WHERE item IS NOT NULL
"""

N_READY = "(SELECT count(*) FROM basket_records)"

WATCH_ENTRIES = """
SELECT list_name, list_sort(list_distinct(members)) AS ids FROM watch_itemsets WHERE len(ids) > 0
"""

_FIELD = '("(?:[^"]|"")*"|[^",]*)'

CSV_LINES = f"""
WITH raw AS (
    SELECT *, [regexp_extract(line, '^{_FIELD}(,|$)', 1),
               regexp_extract(line, '^{_FIELD},{_FIELD}(,|$)', 2)] AS quoted,
           (SELECT line FROM edge_lines ORDER BY line_id LIMIT 1) AS first_line
    FROM edge_lines
), unquoted AS (
    SELECT *, [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f) FOR f IN quoted] AS fields
    FROM raw
)
SELECT line_id, file_name,
       CASE WHEN coalesce(line, '') = '' THEN 'blank'
            WHEN line = first_line THEN 'header'
            WHEN NOT regexp_full_match(line, '{_FIELD}(,{_FIELD})*') THEN 'misquoted'
            WHEN list_contains(fields, '') THEN 'incomplete'
            ELSE 'edge' END AS status,
       if(status = 'edge', fields[1], NULL) AS user_id,
       if(status = 'edge', fields[2], NULL) AS business_id
FROM unquoted
"""

CSV_EDGES = f"SELECT * FROM ({CSV_LINES}) WHERE status = 'edge'"

SAVED_LINES = """
SELECT *, if(length(line) >= 2 AND starts_with(line, '''') AND ends_with(line, ''''),
             string_split(line[2:-2], ''', '''), NULL) AS listed,
       list_sort(list_distinct(listed)) AS ids
FROM itemset_lines
"""

# Expressions that format the ids list column as pipe-delimited or quoted text.
PIPE_DELIMITED_IDS = "array_to_string(ids, '|')"
QUOTED_IDS = "'''' || array_to_string(ids, ''', ''') || ''''"


def json_objects(table: str) -> str:
    """Build SQL that adds a ``doc`` column: the line if it is a valid JSON object, else NULL."""
    return f"""
    SELECT *, CASE WHEN json_valid(line) AND starts_with(ltrim(line), '{{') THEN line END AS doc
    FROM {table}"""


def active_members(
    edges_sql: str, row_threshold: int | str, group_cols: str = ""
) -> str:
    """Build SQL for the ``(basket_id, item)`` rows of users with more than ``row_threshold`` edges.

    If given, ``group_cols`` must end with a comma.
    """
    return f"""
    SELECT DISTINCT {group_cols} user_id AS basket_id, business_id AS item FROM ({edges_sql})
    QUALIFY count(*) OVER (PARTITION BY {group_cols} user_id) > {row_threshold}"""


def occurrences(
    members_sql: str, min_support: int | str, group_cols: str = "", where: str = "true"
) -> str:
    """Build SQL for one ``(basket_id, ids, support)`` row per frequent itemset and containing basket.

    Itemsets are extended recursively, one item at a time in ascending order, while they remain
    frequent and satisfy ``where``.
    """
    return f"""
    WITH RECURSIVE member AS MATERIALIZED ({members_sql}), held({group_cols} basket_id, ids, support) AS (
        SELECT {group_cols} basket_id, [item], count(*) OVER (PARTITION BY {group_cols} item) AS n
        FROM member QUALIFY n >= {min_support}
        UNION ALL
        SELECT {group_cols} basket_id, list_append(ids, item),
               count(*) OVER (PARTITION BY {group_cols} ids, item) AS n
        FROM held JOIN member USING ({group_cols} basket_id)
        WHERE item > ids[-1] AND {where} QUALIFY n >= {min_support}
    )
    SELECT * FROM held"""


def frequent_sets(
    members_sql: str, min_support: int | str, group_cols: str = "", where: str = "true"
) -> str:
    """Build SQL for one ``(ids, support)`` row per frequent itemset."""
    occurrences_sql = occurrences(members_sql, min_support, group_cols, where)
    return f"SELECT DISTINCT {group_cols} ids, support FROM ({occurrences_sql})"


def flat(itemsets_sql: str) -> str:
    """Build SQL that replaces ``ids`` with a pipe-delimited ``itemset`` and its size ``k``."""
    return f"SELECT {PIPE_DELIMITED_IDS} AS itemset, len(ids) AS k, * EXCLUDE (ids) FROM ({itemsets_sql})"


def matching_baskets(members_sql: str, itemsets_sql: str) -> str:
    """Build SQL for one ``(ids, basket_id)`` row per given itemset and basket containing all its items."""
    return f"""
    SELECT ids, basket_id
    FROM (SELECT ids, unnest(ids) AS item FROM (SELECT DISTINCT ids FROM ({itemsets_sql})))
    JOIN ({members_sql}) USING (item)
    GROUP BY ALL HAVING count(*) = len(ids)"""


def supports(members_sql: str, itemsets_sql: str) -> str:
    """Build SQL for one ``(ids, support)`` row per given itemset with nonzero support."""
    return f"SELECT ids, count(*) AS support FROM ({matching_baskets(members_sql, itemsets_sql)}) GROUP BY ids"


def pair_supports(members_sql: str) -> str:
    """Build SQL for ``(a, b, support, n_a, n_b)`` of each co-occurring item pair, in both orders."""
    return f"""
    WITH counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM ({members_sql}))
    SELECT x.item AS a, y.item AS b, count(*) AS support, x.n AS n_a, y.n AS n_b
    FROM counted x JOIN counted y USING (basket_id) WHERE x.item <> y.item GROUP BY ALL"""


def transposed(members_sql: str) -> str:
    """Build SQL that swaps the ``basket_id`` and ``item`` columns."""
    return f"SELECT m.item AS basket_id, m.basket_id AS item FROM ({members_sql}) m"


FREQUENT_REVIEW_SETS = frequent_sets(USER_MEMBERS, 15)

FREQUENT_READY_SETS = frequent_sets(READY_MEMBERS, f"{N_READY} / 100")

"""DuckDB reference queries for :mod:`basketry.plans.associations`."""

from basketry.plans.common_sql import (
    PIPE_DELIMITED_IDS,
    FREQUENT_REVIEW_SETS,
    READY_MEMBERS,
    USER_MEMBERS,
    frequent_sets,
    matching_baskets,
    pair_supports,
    supports,
    transposed,
)


def _rules_sql(itemsets_sql: str, min_confidence: float = 0.5) -> str:
    """Build SQL returning ``(ids, consequent, whole, support, confidence, n_consequent)`` per rule."""
    return f"""
    WITH sets AS ({itemsets_sql}), splits AS (
        SELECT *, [id FOR id IN whole IF id <> consequent] AS ids
        FROM (SELECT ids AS whole, support, unnest(ids) AS consequent FROM sets)
    )
    SELECT s.*, s.support / a.support AS confidence, c.support AS n_consequent
    FROM splits s JOIN sets a ON a.ids = s.ids JOIN sets c ON c.ids = [consequent]
    WHERE s.support >= {min_confidence} * a.support"""


_N_USERS = f"(SELECT count(DISTINCT basket_id) FROM ({USER_MEMBERS}))"

RULES = f"""
SELECT {PIPE_DELIMITED_IDS} AS antecedent, consequent, support, confidence,
       confidence * {_N_USERS} / n_consequent AS lift
FROM ({_rules_sql(FREQUENT_REVIEW_SETS)})
"""

PRODUCTIVE_RULES = f"""
WITH rules AS ({_rules_sql(FREQUENT_REVIEW_SETS, 0)}), rivalled AS (
    SELECT r.ids, r.consequent, r.support, r.confidence,
           r.confidence - greatest(max(s.confidence), r.n_consequent / {_N_USERS}) AS improvement
    FROM rules r LEFT JOIN rules s
      ON s.consequent = r.consequent AND s.ids <> r.ids AND list_has_all(r.ids, s.ids)
    GROUP BY r.ids, r.consequent, r.support, r.confidence, r.n_consequent
)
SELECT {PIPE_DELIMITED_IDS} AS antecedent, * EXCLUDE (ids)
FROM rivalled WHERE confidence >= 0.5 AND improvement > 0
"""

RECOMMENDATIONS_BY_RULE = f"""
WITH rules AS ({_rules_sql(FREQUENT_REVIEW_SETS)}), offered AS (
    SELECT basket_id, consequent AS item, max(confidence) AS confidence
    FROM ({matching_baskets(USER_MEMBERS, "FROM rules")}) JOIN rules USING (ids) GROUP BY ALL
)
SELECT basket_id AS user_id, item AS business_id, confidence,
       row_number() OVER (PARTITION BY basket_id ORDER BY confidence DESC, item) AS position
FROM offered ANTI JOIN ({USER_MEMBERS}) USING (basket_id, item) QUALIFY position <= 3
"""

_TRAINING = "made_at < TIMESTAMPTZ '2024-01-01 00:00:00Z'"
_TRAINING_SETS = frequent_sets(
    f"{READY_MEMBERS} AND {_TRAINING}",
    f"(SELECT count(*) FROM basket_records WHERE {_TRAINING}) / 100",
)
_TEST_MEMBERS = f"{READY_MEMBERS} AND NOT {_TRAINING}"

EVALUATED_RULES = f"""
WITH rules AS ({_rules_sql(_TRAINING_SETS)})
SELECT array_to_string(r.ids, '|') AS antecedent, consequent, confidence AS train_confidence,
       coalesce(m.support, 0) AS test_matches, coalesce(h.support, 0) AS test_hits,
       test_hits / m.support AS test_confidence
FROM rules r
LEFT JOIN ({supports(_TEST_MEMBERS, "FROM rules")}) m ON m.ids = r.ids
LEFT JOIN ({supports(_TEST_MEMBERS, "SELECT whole AS ids FROM rules")}) h ON h.ids = whole
"""

RELATED_BUSINESSES = f"""
SELECT a AS business_id, b AS related_id, support, support / (n_a + n_b - support) AS jaccard,
       row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, support DESC, b) AS position
FROM ({pair_supports(USER_MEMBERS)}) WHERE support >= 3 QUALIFY position <= 5
"""

_LARGE_BASKETS = (
    f"FROM ({USER_MEMBERS}) QUALIFY count(*) OVER (PARTITION BY basket_id) > 5"
)

SIMILAR_USERS = f"""
SELECT a AS user_a, b AS user_b, support AS n_common, support / (n_a + n_b - support) AS jaccard
FROM ({pair_supports(transposed(_LARGE_BASKETS))}) WHERE a < b AND jaccard >= 0.5
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE links AS (
    FROM ({pair_supports(USER_MEMBERS)}) WHERE support >= 5 AND 5 * support >= n_a + n_b - support
), reach(business_id, reached) AS (
    SELECT a, a FROM links UNION SELECT business_id, b FROM reach JOIN links ON a = reached
)
SELECT business_id, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE a = business_id) AS n_links
FROM reach GROUP BY business_id
"""

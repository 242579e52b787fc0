"""DuckDB SQL equivalents of the queries in :mod:`basketry.plans.insights`."""

from basketry.plans.common_sql import flat

HIGH_REVENUE_SETS = flat("""
WITH RECURSIVE paid AS MATERIALIZED (
    SELECT basket_id, m.code AS item, sum(m.amount) AS amount,
           (count(*) OVER (PARTITION BY m.code), m.code) AS place
    FROM (SELECT basket_id, unnest(members) AS m FROM priced_baskets)
    WHERE m.code IS NOT NULL AND m.amount > 0 GROUP BY basket_id, m.code
), cell AS MATERIALIZED (
    SELECT basket_id, item, amount, sum(amount) OVER () AS total,
           dense_rank() OVER (ORDER BY place) AS rank,
           sum(amount) OVER (PARTITION BY basket_id ORDER BY place DESC) AS from_here
    FROM paid
), held(basket_id, ids, last, spent) AS (
    SELECT DISTINCT basket_id, []::VARCHAR[], 0::BIGINT, 0::HUGEINT FROM cell
    UNION ALL
    SELECT basket_id, list_append(ids, item), rank, spent + amount
    FROM held JOIN cell USING (basket_id) WHERE rank > last
    QUALIFY count(*) OVER (PARTITION BY ids, item) >= 5
        AND 200 * sum(spent + from_here) OVER (PARTITION BY ids, item) >= total
)
SELECT list_sort(held.ids) AS ids, count(*) AS support, sum(spent)::BIGINT AS revenue,
       revenue / (SELECT sum(amount) FROM paid) AS revenue_share
FROM held GROUP BY held.ids HAVING 200 * revenue >= (SELECT sum(amount) FROM paid)
""")

MINIMAL_LOW_RATING_PATTERNS = """
WITH RECURSIVE rated AS (
    SELECT DISTINCT review_id, business_id, stars <= 2 AS low,
           year(reviewed_at AT TIME ZONE 'UTC')::VARCHAR AS year
    FROM reviews WHERE stars BETWEEN 1 AND 5
), trait AS MATERIALIZED (
    SELECT DISTINCT review_id, kind, kind || '=' || value AS name
    FROM (UNPIVOT (FROM rated LEFT JOIN businesses USING (business_id))
          ON category, city, state, year INTO NAME kind VALUE value)
    WHERE value <> ''
), held(review_id, low, traits, last) AS (
    SELECT review_id, low, []::VARCHAR[], '' FROM rated
    UNION ALL
    SELECT review_id, low, list_append(traits, name), kind
    FROM held JOIN trait USING (review_id) WHERE kind > last
), totals AS (
    SELECT count(*) AS n_all, count(*) FILTER (low) AS n_all_low FROM rated
), qualifying AS (
    SELECT traits, count(*) AS support, count(*) FILTER (low) AS n_low,
           (n_low * n_all) / (support * n_all_low) AS lift
    FROM held, totals WHERE len(traits) > 0 GROUP BY traits, n_all, n_all_low
    HAVING support >= 30 AND n_low > 0 AND 2 * n_low * n_all >= 3 * support * n_all_low
)
SELECT array_to_string(traits, '|') AS pattern, len(traits) AS k, support, n_low, lift
FROM qualifying q
WHERE NOT EXISTS (
    FROM qualifying s WHERE len(s.traits) < len(q.traits) AND list_has_all(q.traits, s.traits)
)
"""

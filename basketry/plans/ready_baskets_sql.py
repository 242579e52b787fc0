"""DuckDB SQL for the results of :mod:`basketry.plans.ready_baskets`."""

from basketry.plans.common_sql import (
    FREQUENT_READY_SETS,
    N_READY,
    QUOTED_IDS,
    READY_MEMBERS,
    flat,
    frequent_sets,
    occurrences,
    pair_supports,
    supports,
)

SETS_WITH_SHARE = flat(
    f"SELECT *, support / {N_READY} AS share FROM ({FREQUENT_READY_SETS})"
)

_BASKET_CHUNKS = f"""
SELECT basket_id, ('0x' || md5(basket_id::VARCHAR)[1:8])::BIGINT % 3 AS chunk,
       count(*) OVER (PARTITION BY chunk) AS chunk_baskets,
       (chunk_baskets * (({N_READY} + 99) // 100) + {N_READY} - 1) // {N_READY} AS threshold
FROM basket_records
"""

_LOCAL_SETS = frequent_sets(
    f"FROM ({READY_MEMBERS}) JOIN ({_BASKET_CHUNKS}) USING (basket_id)",
    "threshold",
    "chunk, chunk_baskets, threshold,",
)

SETS_PER_CHUNK = flat(
    f"SELECT * RENAME (support AS local_support) FROM ({_LOCAL_SETS})"
)

VERIFIED_CANDIDATES = flat(f"""
WITH candidates AS (SELECT ids, count(*) AS n_chunks FROM ({_LOCAL_SETS}) GROUP BY ids)
SELECT *, support * 100 >= {N_READY} AS frequent
FROM candidates JOIN ({supports(READY_MEMBERS, "FROM candidates")}) USING (ids)
""")

REPORT_LINES = f"""
SELECT len(ids) AS k, count(*) AS n_itemsets,
       string_agg('(' || {QUOTED_IDS} || ')', ',' ORDER BY ids) AS line
FROM ({FREQUENT_READY_SETS}) GROUP BY k
"""

_BEFORE_CUTOFF = "made_at < TIMESTAMPTZ '2023-07-01 00:00:00Z'"
_N_BEFORE = f"(SELECT count(*) FROM basket_records WHERE {_BEFORE_CUTOFF})"
_N_AFTER = f"(SELECT count(*) FROM basket_records WHERE NOT {_BEFORE_CUTOFF})"

EMERGING_SETS = flat(f"""
WITH later AS ({frequent_sets(f"{READY_MEMBERS} AND NOT {_BEFORE_CUTOFF}", f"{_N_AFTER} / 100")})
SELECT ids, coalesce(earlier.support, 0) AS support_before, later.support AS support_after,
       (later.support / {_N_AFTER}) / (earlier.support / {_N_BEFORE}) AS growth
FROM later LEFT JOIN ({supports(f"{READY_MEMBERS} AND {_BEFORE_CUTOFF}", "FROM later")}) earlier USING (ids)
WHERE support_after * {_N_BEFORE} >= 2 * support_before * {_N_AFTER}
""")

_BASKET_YEARS = """
SELECT basket_id, year(made_at AT TIME ZONE 'UTC') AS period,
       count(*) OVER (PARTITION BY period) AS n_baskets
FROM basket_records WHERE made_at IS NOT NULL
"""

_YEARLY_SETS = frequent_sets(
    f"FROM ({READY_MEMBERS}) JOIN ({_BASKET_YEARS}) USING (basket_id)",
    "n_baskets / 100",
    "period, n_baskets,",
)

STABLE_SETS = flat(f"""
SELECT ids, sum(s.support)::BIGINT AS support,
       min(s.support / n_baskets) AS min_share, max(s.support / n_baskets) AS max_share
FROM ({_YEARLY_SETS}) s
GROUP BY ids HAVING count(*) = (SELECT count(DISTINCT period) FROM ({_BASKET_YEARS}))
""")

_BEFORE_2024 = f"{READY_MEMBERS} AND made_at < TIMESTAMPTZ '2024-01-01 00:00:00Z'"

SETS_AFTER_APPEND = flat(f"""
WITH overall AS ({FREQUENT_READY_SETS})
SELECT ids, coalesce(earlier.support, 0) AS old_support,
       overall.support - old_support AS added_support, overall.support
FROM overall LEFT JOIN ({supports(_BEFORE_2024, "FROM overall")}) earlier USING (ids)
""")

NEGATIVE_BORDER = flat(f"""
WITH frequent AS ({FREQUENT_READY_SETS}), bordering AS (
    SELECT DISTINCT [item] AS ids FROM ({READY_MEMBERS})
    UNION ALL
    SELECT list_sort(f.ids || one.ids) AS grown
    FROM frequent f JOIN frequent one ON len(one.ids) = 1 AND NOT list_has_any(f.ids, one.ids)
    GROUP BY grown HAVING count(*) = max(len(f.ids)) + 1
), border AS (FROM bordering ANTI JOIN frequent USING (ids))
SELECT ids, coalesce(support, 0) AS support
FROM border LEFT JOIN ({supports(READY_MEMBERS, "FROM border")}) USING (ids)
""")

PAIR_CORRELATIONS = f"""
WITH items AS (
    SELECT item, count(*)::DOUBLE AS n, {N_READY} AS total FROM ({READY_MEMBERS})
    GROUP BY item HAVING count(*) * 100 >= {N_READY}
), pairs AS (
    SELECT x.item AS item_a, y.item AS item_b, x.n AS a, y.n AS b, x.total AS n,
           coalesce(s.support, 0) AS support
    FROM items x JOIN items y ON x.item < y.item
    LEFT JOIN ({pair_supports(READY_MEMBERS)}) s ON s.a = x.item AND s.b = y.item
)
SELECT item_a, item_b, support, support * n / (a * b) AS lift,
       (support * n - a * b) / nullif(sqrt(a * b * (n - a) * (n - b)), 0) AS phi
FROM pairs
"""

PATTERN_SCORES = f"""
WITH found AS ({occurrences(READY_MEMBERS, f"{N_READY} / 100")})
SELECT basket_id, count(ids) AS n_itemsets, coalesce(max(len(ids)), 0) AS max_k,
       coalesce(sum(support) / {N_READY} / (SELECT count(DISTINCT ids) FROM found), 0) AS score
FROM basket_records LEFT JOIN found USING (basket_id) GROUP BY basket_id
"""

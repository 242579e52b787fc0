"""DuckDB SQL for the results of :mod:`basketry.plans.warehouse`."""

from basketry.plans.common_sql import active_members, flat, frequent_sets

_EUROPEAN_LINES = """
SELECT o_custkey AS user_id, l_suppkey::VARCHAR AS business_id
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN supplier ON l_suppkey = s_suppkey
JOIN nation ON s_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
WHERE r_name = 'EUROPE' AND o_custkey IS NOT NULL
"""

_ORDER_BRANDS = """
SELECT DISTINCT l_orderkey AS basket_id, p_brand AS item
FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_brand IS NOT NULL
"""

_PART_BUYERS = """
SELECT DISTINCT l_partkey AS basket_id, o_custkey::VARCHAR AS item
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
WHERE c_mktsegment = 'BUILDING' AND l_partkey IS NOT NULL
"""

SUPPLIER_SETS = flat(frequent_sets(active_members(_EUROPEAN_LINES, 5), 40))

BRAND_SETS = flat(
    frequent_sets(_ORDER_BRANDS, "(SELECT count(DISTINCT basket_id) FROM member) / 200")
)

CUSTOMER_SETS = flat(frequent_sets(_PART_BUYERS, 5))

BRAND_TRIPLES = f"""
WITH brands AS ({_ORDER_BRANDS})
SELECT concat_ws('|', a.item, b.item, c.item) AS itemset, count(*) AS support
FROM brands a JOIN brands b USING (basket_id) JOIN brands c USING (basket_id)
WHERE a.item < b.item AND b.item < c.item GROUP BY ALL
"""

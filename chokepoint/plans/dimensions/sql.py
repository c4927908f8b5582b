"""DuckDB SQL equivalents of the dimension jobs, run against views named after the raw tables."""

from chokepoint.functions.sql_text import lookup_label, parse_double, parse_bigint

TYPED_CROSSWALK = (
    f"SELECT * REPLACE ({parse_bigint('hs_code')} AS hs_code) FROM commodity_crosswalk"
)

CROSSWALK_FANOUT_AUDIT = f"""
WITH facts AS (
    SELECT 'price' AS link, commodity AS link_value, count(*) AS n FROM price_bars WHERE feed = 'commodity' GROUP BY ALL
    UNION ALL
    SELECT 'export', cmdcode::VARCHAR, count(*) FROM trade_exports GROUP BY ALL
), entries AS (
    SELECT 'price' AS link, price_commodity AS link_value, count(*) AS n FROM commodity_crosswalk GROUP BY ALL
    UNION ALL
    SELECT 'export', hs_code::VARCHAR, count(*) FROM ({TYPED_CROSSWALK}) GROUP BY ALL
)
SELECT link, link_value, coalesce(f.n, 0) AS fact_rows, coalesce(e.n, 0) AS crosswalk_rows,
       coalesce(f.n * e.n, f.n, e.n) AS linked_rows,
       CASE WHEN e.n IS NULL THEN 'no_entry' WHEN f.n IS NULL THEN 'no_facts'
            WHEN e.n > 1 THEN 'multiplied' ELSE 'single' END AS status
FROM facts f FULL JOIN entries e USING (link, link_value)
WHERE link_value IS NOT NULL
"""

GOODS_MAP_CONFLICTS = f"""
WITH goods AS (
    SELECT category, customsitem_8_digits, customsitem_6_digits, count(*) AS line_count,
           sum({parse_double("quantity")}) AS total_quantity
    FROM customs_lines GROUP BY 1, 2, 3
), named AS (
    SELECT *, {lookup_label("category", "category")} AS category_name, {lookup_label("hs8", "customsitem_8_digits")} AS hs8_name,
           {lookup_label("hs6", "customsitem_6_digits")} AS hs6_name,
           (SELECT list(DISTINCT mapped_commodity_name ORDER BY mapped_commodity_name) FROM ({TYPED_CROSSWALK})
            WHERE hs_code = {parse_bigint("customsitem_6_digits")} AND mapped_commodity_name IS NOT NULL) AS linked
    FROM goods
)
SELECT category, customsitem_8_digits, customsitem_6_digits, category_name, hs8_name, hs6_name,
       array_to_string(linked, '; ') AS crosswalk_names,
       len(list_distinct(list_concat([category_name, hs8_name, hs6_name], linked))) AS name_count, line_count,
       total_quantity
FROM named WHERE name_count >= 2
"""

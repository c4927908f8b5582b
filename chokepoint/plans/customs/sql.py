"""DuckDB SQL equivalents of the customs jobs, run against views named after the raw tables."""

from chokepoint.functions.sql_text import (
    day,
    lookup_label,
    mean,
    parse_double,
    parse_bigint,
)

DECODED_LINES = f"""
SELECT * REPLACE ({parse_double("quantity")} AS quantity),
       CASE WHEN {parse_bigint("year")} BETWEEN 1 AND 9999 AND {parse_bigint("month")} BETWEEN 1 AND 12
            THEN make_date({parse_bigint("year")}, {parse_bigint("month")}, 1) END AS report_date,
       coalesce({lookup_label("category", "category")}, {lookup_label("hs8", "customsitem_8_digits")}) AS commodity,
       coalesce({lookup_label("country", "origin_country")}, origin_country) AS country
FROM customs_lines
"""

CUSTOMS_DETAIL = f"""
SELECT autonomytype, autonomytypeid, category, currencycode, customshouse, customsitem_2_digits, customsitem_6_digits,
       customsitem_8_digits, date, description, exempt_customsitem, generalcustomstax,
       governmentproceduretypeenglishname, governmentproceduretypename, istradeagreementwithquota, month,
       currencyamount, origin_country, purchasetax, quantity, quantity_measurementunitid,
       quantity_measurementunitname, termsofsale, tradeagreementname, vat, year, report_date, commodity, country
FROM ({DECODED_LINES})
"""

IMPORT_SCORE = f"""
WITH lines AS ({DECODED_LINES}), grid AS (
    SELECT commodity,
           unnest((SELECT list(DISTINCT report_date) FROM lines WHERE report_date IS NOT NULL)) AS report_date
    FROM (SELECT DISTINCT label AS commodity FROM code_maps WHERE map_name IN ('category', 'hs8'))
), cells AS (
    SELECT commodity, report_date, coalesce(sum(quantity), 0) AS q
    FROM grid LEFT JOIN lines USING (commodity, report_date) GROUP BY ALL
), trended AS (
    SELECT *, dense_rank() OVER (ORDER BY report_date DESC) AS month_number, {mean("q", "OVER earlier")} AS b
    FROM cells WINDOW earlier AS (PARTITION BY commodity ORDER BY report_date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT year(report_date) AS year, month(report_date) AS month, month_number, commodity,
       round(q)::BIGINT AS current_month_quantity, round(b)::BIGINT AS avg_previous_12_months_quantity,
       if(b >= 100000, (q - b) * 100 / b, 0) AS score,
       CASE WHEN round(b) < 100000 THEN NULL WHEN score <= -80 THEN 'Red Node' WHEN score <= -20 THEN 'Red'
            WHEN score <= 0 THEN 'Yellow' ELSE 'Green' END AS status_color
FROM trended WHERE b IS NOT NULL
"""

IMPORT_ORIGIN_SHORTFALL = f"""
WITH lines AS (SELECT * FROM ({DECODED_LINES}) WHERE report_date IS NOT NULL), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT report_date) FROM lines)) AS report_date
    FROM (SELECT DISTINCT customsitem_8_digits, origin_country FROM lines)
    WHERE customsitem_8_digits IS NOT NULL AND origin_country IS NOT NULL
), cells AS (
    SELECT customsitem_8_digits, origin_country, year(report_date) AS year, month(report_date) AS month,
           coalesce(sum(quantity), 0) AS quantity
    FROM grid LEFT JOIN lines USING (customsitem_8_digits, origin_country, report_date) GROUP BY 1, 2, 3, 4
), trended AS (
    SELECT *, avg(quantity) OVER (PARTITION BY customsitem_8_digits, origin_country ORDER BY year, month
                                  ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS baseline
    FROM cells
)
SELECT *, (quantity - baseline) * 100 / nullif(baseline, 0) AS score,
       if(score <= -80, 'Red Node', 'Red') AS status_color
FROM trended WHERE baseline >= 100000 AND score <= -20
"""

CUSTOMS_MONTH_RELOAD = f"""
SELECT report_date, count(*) AS line_count, sum(quantity) AS total_quantity,
       count(*) FILTER (loaded_at >= TIMESTAMP '2025-04-01') AS added_lines,
       CASE added_lines WHEN 0 THEN 'untouched' WHEN line_count THEN 'new' ELSE 'amended' END AS change
FROM ({DECODED_LINES}) WHERE report_date IS NOT NULL GROUP BY 1
"""

CUSTOMS_ROLLUP = f"""
SELECT (3 - grouping(year) - grouping(commodity) - grouping(country))::BIGINT AS depth, year, commodity, country,
       count(*) AS line_count, sum(quantity) AS total_quantity, sum(vat) AS total_vat,
       count(DISTINCT customsitem_8_digits) AS goods_codes
FROM (SELECT * REPLACE ({parse_bigint("year")} AS year, {parse_double("vat")} AS vat) FROM ({DECODED_LINES}))
GROUP BY ROLLUP (year, commodity, country) HAVING count(*) > 0
"""

IMPORT_ORIGIN_CONCENTRATION = f"""
WITH origins AS (
    SELECT commodity, {parse_bigint("year")} AS year, origin_country, sum(quantity) AS quantity FROM ({DECODED_LINES})
    WHERE commodity IS NOT NULL AND origin_country IS NOT NULL AND quantity > 0 GROUP BY 1, 2, 3
), shares AS (
    SELECT *, quantity / sum(quantity) OVER (PARTITION BY commodity, year) AS part FROM origins WHERE year IS NOT NULL
)
SELECT commodity, year, sum(quantity) AS total_quantity, count(*) AS origins,
       first(origin_country ORDER BY part DESC, origin_country) AS top_origin, max(part) AS top_share,
       sum(part * part) AS concentration
FROM shares GROUP BY 1, 2
"""

IMPORT_EVENT_EXPOSURE = f"""
WITH dated AS (
    SELECT nullif(location_country, '') AS place, date_trunc('month', {day("date", "yyyy-MM-dd")}) AS month_start
    FROM geo_events
), lines AS (
    SELECT *, (SELECT count(*) FROM dated WHERE place = origin_country AND month_start = report_date) AS e
    FROM ({DECODED_LINES}) WHERE report_date IS NOT NULL AND commodity IS NOT NULL AND quantity > 0
)
SELECT commodity, year(report_date) AS year, month(report_date) AS month, sum(quantity) AS total_quantity,
       sum(quantity * e) / sum(quantity) AS exposure, sum(quantity * sign(e)) / sum(quantity) AS exposed_share
FROM lines GROUP BY commodity, report_date
"""

# The model has no SQL implementation, so this query returns the forecast output without the predictions.
IMPORT_ACTUALS_AND_BASELINES = f"""
WITH lines AS ({DECODED_LINES}), recent AS (
    SELECT DISTINCT report_date FROM lines WHERE year(report_date) < 2025 ORDER BY 1 DESC LIMIT 12
), baselines AS (
    SELECT commodity, unnest(range(1, 7)) AS month, total / (SELECT count(*) FROM recent) AS baseline_quantity
    FROM (SELECT commodity, coalesce(sum(quantity) FILTER (report_date IN (FROM recent)), 0) AS total
          FROM lines WHERE commodity IS NOT NULL AND year(report_date) < 2025 GROUP BY 1)
)
SELECT b.commodity, 2025::BIGINT AS year, b.month, coalesce(sum(quantity), 0) AS actual_quantity, baseline_quantity
FROM baselines b LEFT JOIN lines l ON l.commodity = b.commodity AND report_date = make_date(2025, b.month, 1)
GROUP BY b.commodity, b.month, baseline_quantity
"""

_COST = " + ".join(
    f"coalesce({parse_double(column)}, 0)"
    for column in ("currencyamount", "generalcustomstax", "purchasetax", "vat")
)

IMPORT_COST_BRIDGE = f"""
WITH lines AS (
    SELECT [commodity, currencycode, customsitem_8_digits, origin_country, quantity_measurementunitid] AS line,
           report_date, sum(quantity) AS q, sum({_COST}) AS c
    FROM ({DECODED_LINES})
    WHERE commodity IS NOT NULL AND report_date IS NOT NULL AND quantity > 0 AND {parse_double("currencyamount")} > 0
    GROUP BY 1, 2
), bases AS (
    SELECT line, (report_date + INTERVAL 12 MONTH)::DATE AS report_date, q AS q0, c AS c0 FROM lines
)
SELECT line[1] AS commodity, line[2] AS currencycode, report_date, sum(c) AS cost, sum(c0) AS prev_cost,
       coalesce(sum((q - q0) * c0 / q0), 0) AS volume_effect, coalesce(sum(c - q * c0 / q0), 0) AS price_effect,
       coalesce(sum(c) FILTER (c0 IS NULL), 0) AS new_cost, coalesce(sum(c0) FILTER (c IS NULL), 0) AS lost_cost
FROM lines FULL JOIN bases USING (line, report_date) GROUP BY 1, 2, 3 HAVING count(c) > 0 AND count(c0) > 0
"""

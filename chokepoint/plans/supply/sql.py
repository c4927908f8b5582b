"""DuckDB SQL equivalents of the supply jobs, run against views named after the raw tables."""

from chokepoint.functions.sql_text import day, lookup_label, mean, parse_double
from chokepoint.plans.dimensions.sql import TYPED_CROSSWALK

_TRIMMED_ISO = day("trim(date, ' ')", "yyyy-M-d")

_SCORED_AGRI = f"""
SELECT *, {day("date", "yyyy-M-d", "M/d/yyyy", "d/M/yyyy")} AS report_date FROM supply_reports
WHERE feed = 'agri' AND commodity_description IS NOT NULL
"""

_INDUSTRIAL = f"""
SELECT symbol, country_name, split_part(category, ' ', 1) AS product, {parse_double("obs_value")} AS figure,
       date_trunc('month', coalesce({day("date", "d/M/yyyy")}, {_TRIMMED_ISO}))::DATE AS report_date
FROM supply_reports
WHERE feed = 'industrial' AND category IN ('Cement Production', 'Steel Production') AND figure IS NOT NULL
"""

OIL_FLOWS = f"""
SELECT energy_product, ref_area, flow_breakdown, {parse_double("obs_value")} AS figure, loaded_at,
       {day("date", "yyyy-M", "d/M/yyyy", "yyyy-M-d", "M/d/yyyy")} AS report_date
FROM supply_reports WHERE feed = 'oil' AND unit_measure = 'KBD' AND figure IS NOT NULL AND report_date IS NOT NULL
"""

SUPPLY_BALANCE = f"""
WITH oil AS (
    SELECT {lookup_label("oil_product", "energy_product")} AS product, {day("date", "d/M/yyyy")} AS report_date,
           {parse_double("obs_value")} AS figure,
           CASE WHEN flow_breakdown = if(energy_product = 'CRUDEOIL', 'INDPROD', 'REFGROUT')
                THEN ['Production', 'Total Supply']
                WHEN flow_breakdown IN ('TOTIMPSB', 'STOCKCH') THEN ['Total Supply']
                WHEN flow_breakdown = 'TOTDEMO' THEN ['Domestic Consumption']
                WHEN flow_breakdown IN ('INDPROD', 'REFGROUT', 'OSOURCES') THEN [] END AS measures
    FROM supply_reports WHERE feed = 'oil' AND starts_with(unit_description, 'Thousand Barrels per day')
), reports AS (
    SELECT commodity_description AS sub_commodity, report_date, value, [attribute_description] AS measures
    FROM ({_SCORED_AGRI}) WHERE attribute_description IN ('Domestic Consumption', 'Production', 'Total Supply')
    UNION ALL
    SELECT * FROM oil WHERE product IS NOT NULL AND figure IS NOT NULL AND measures IS NOT NULL
    UNION ALL
    SELECT product, report_date, figure, ['Production', 'Total Supply'] FROM ({_INDUSTRIAL})
)
SELECT sub_commodity, report_date, sum(if('Domestic Consumption' IN measures, value, 0)) AS domestic_consumption,
       sum(if('Production' IN measures, value, 0)) AS production,
       sum(if('Total Supply' IN measures, value, 0)) AS total_supply
FROM reports WHERE report_date >= DATE '2024-01-01' GROUP BY 1, 2
"""


def _status(score: str) -> str:
    return f"""CASE WHEN {score} < -80 THEN 'Red Node' WHEN {score} <= -5 THEN 'Red'
                    WHEN {score} <= 0 THEN 'Yellow' WHEN {score} > 0 THEN 'Green' END"""


def _supply_scores(series: str) -> str:
    return f"""
WITH classified AS (
    SELECT *, coalesce({lookup_label("supply_equals", "sub_commodity")},
                       (SELECT arg_min(label, entry_id) FROM code_maps
                        WHERE map_name = 'supply_contains' AND contains(sub_commodity, code)),
                       sub_commodity) AS class
    FROM ({SUPPLY_BALANCE})
), named AS (
    SELECT *, unnest(if(sub_commodity = 'Crude Oil', ['Brent', 'Crude Oil (WTI)'], [class])) AS name FROM classified
), trended AS (
    SELECT *, dense_rank() OVER (PARTITION BY name ORDER BY report_date DESC) AS month_num,
           {mean("total_supply", "OVER earlier")} AS b
    FROM named
    WINDOW earlier AS (PARTITION BY {series} ORDER BY report_date, sub_commodity
                       ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT name AS mapped_commodity_name, month_num, report_date, sub_commodity, domestic_consumption, production,
       total_supply, total_supply - domestic_consumption AS supply_consumption,
       if(month_num = 1, (total_supply / nullif(b, 0) - 1) * 100, NULL) AS score, {_status("score")} AS status_color
FROM trended
UNION ALL BY NAME
SELECT code AS mapped_commodity_name FROM code_maps
WHERE map_name = 'supply_universe' AND code NOT IN (SELECT name FROM named)
"""


SUPPLY_SCORE = _supply_scores("name")
SUPPLY_SCORE_WITH_OWN_BASELINES = _supply_scores("name, sub_commodity")

COUNTRY_SUPPLY_SCORE = f"""
WITH totals AS (
    SELECT commodity_description AS sub_commodity, country_name, report_date, sum(value) AS total_supply
    FROM ({_SCORED_AGRI})
    WHERE attribute_description = 'Total Supply' AND value IS NOT NULL AND report_date >= DATE '2024-01-01'
    GROUP BY ALL
)
SELECT sub_commodity, country_name, report_date,
       row_number() OVER (PARTITION BY sub_commodity, country_name ORDER BY report_date DESC) AS month_num,
       total_supply,
       avg(total_supply) OVER (PARTITION BY sub_commodity, country_name ORDER BY report_date
                               ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS baseline,
       (total_supply / nullif(baseline, 0) - 1) * 100 AS score, {_status("round(score, 6)")} AS status_color
FROM totals
"""


def _changes(reports_sql: str, series: str, order: str, cap: int) -> str:
    return f"""
SELECT commodity_code::VARCHAR AS commodity_code, country_code, sub_commodity, country, unit_id::VARCHAR AS unit_id,
       unit_description, attribute_id::VARCHAR AS attribute_id, attribute_description, month, calendar_year,
       current_value, report_date, prev_date, previous_value, current_value - previous_value AS change,
       if(abs(change / nullif(previous_value, 0) * 100) <= {cap}, change / previous_value * 100, NULL) AS pct_change,
       commodity
FROM (
    SELECT *, lag(report_date) OVER w AS prev_date, lag(current_value) OVER w AS previous_value FROM ({reports_sql})
    WINDOW w AS (PARTITION BY {series} ORDER BY {order})
)
"""


AGRI_SUPPLY_CHANGES = _changes(
    f"""SELECT *, commodity_description AS sub_commodity, country_name AS country, value AS current_value,
               coalesce({day("date", "d/M/yyyy", "yyyy-M-d H:m:s")}, {_TRIMMED_ISO}) AS report_date,
               coalesce({lookup_label("agri_group", "commodity_description")}, 'Unknown') AS commodity
        FROM supply_reports WHERE feed = 'agri'""",
    series="commodity_code, country_code, attribute_id, sub_commodity, country, attribute_description",
    order="report_date, current_value, calendar_year, month, unit_id, unit_description",
    cap=10000,
)

OIL_SUPPLY_CHANGES = _changes(
    f"""WITH kept AS (
            SELECT *, {lookup_label("oil_product", "energy_product")} AS commodity FROM ({OIL_FLOWS})
            WHERE report_date >= DATE '2024-01-01'
        ), flows AS (
            SELECT energy_product, commodity, ref_area, report_date, flow_breakdown AS attribute_id,
                   coalesce({lookup_label("oil_flow", "flow_breakdown")}, flow_breakdown) AS attribute_description,
                   figure AS current_value
            FROM kept
            UNION ALL
            SELECT energy_product, commodity, ref_area, report_date, 'TOTSUPPLY', 'Total Supply',
                   coalesce(sum(figure) FILTER (flow_breakdown IN ('REFGROUT', 'INDPROD', 'TOTIMPSB', 'STOCKCH')), 0)
            FROM kept GROUP BY 1, 2, 3, 4
        )
        SELECT *, energy_product AS commodity_code, ref_area AS country_code, commodity AS sub_commodity,
               coalesce({lookup_label("country", "ref_area")}, ref_area) AS country, 'KBD' AS unit_id,
               'Thousand Barrels per day' AS unit_description, month(report_date) AS month,
               year(report_date) AS calendar_year
        FROM flows WHERE commodity IS NOT NULL""",
    series="commodity_code, country_code, attribute_id",
    order="report_date, current_value",
    cap=1000,
)

INDUSTRIAL_SUPPLY_CHANGES = _changes(
    f"""SELECT symbol AS commodity_code, country_name AS country_code, product AS sub_commodity,
               country_name AS country,
               'TE_UNIT' AS unit_id, 'Thousand Metric Tons' AS unit_description, 'PRODUCTION' AS attribute_id,
               'Production' AS attribute_description, month(report_date) AS month, year(report_date) AS calendar_year,
               figure AS current_value, report_date, product AS commodity
        FROM ({_INDUSTRIAL})""",
    series="commodity_code, country_code, commodity",
    order="report_date, current_value",
    cap=1000,
)

SUPPLY_DETAIL = f"""
SELECT r.*, x.sub_commodity AS crosswalk_sub_commodity, mapped_commodity_name, hs_name, hs_code, news_commodity,
       price_commodity
FROM ({AGRI_SUPPLY_CHANGES} UNION ALL {OIL_SUPPLY_CHANGES} UNION ALL {INDUSTRIAL_SUPPLY_CHANGES}) r
FULL JOIN ({TYPED_CROSSWALK}) x ON commodity = supply_commodity
"""

AGRI_BALANCE = """
SELECT commodity_code, country_code, commodity_description, country_name, unit_id, unit_description, attribute_id,
       attribute_description, month, calendar_year, value, date AS curr_date, converted_value
FROM supply_reports WHERE feed = 'agri'
"""

AGRI_BALANCE_SHEET = """
SELECT commodity_description, country_name, calendar_year, month,
       sum(value) FILTER (attribute_description = 'Production') AS production,
       sum(value) FILTER (attribute_description = 'Imports') AS imports,
       sum(value) FILTER (attribute_description = 'Exports') AS exports,
       sum(value) FILTER (attribute_description = 'Domestic Consumption') AS domestic_consumption,
       sum(value) FILTER (attribute_description = 'Total Supply') AS total_supply,
       sum(value) FILTER (attribute_description = 'Ending Stocks') AS ending_stocks,
       total_supply - domestic_consumption AS supply_consumption,
       ending_stocks / nullif(domestic_consumption, 0) * 100 AS stocks_to_use_pct
FROM supply_reports
WHERE feed = 'agri' AND attribute_description IN
      ('Production', 'Imports', 'Exports', 'Domestic Consumption', 'Total Supply', 'Ending Stocks')
GROUP BY 1, 2, 3, 4
"""

SUPPLY_REVISION_HISTORY = """
WITH loads AS (
    SELECT commodity_code, country_code, attribute_id, calendar_year, month, loaded_at, max(value) AS value
    FROM supply_reports WHERE feed = 'agri' GROUP BY ALL
), starts AS (
    SELECT * FROM loads
    WINDOW w AS (PARTITION BY commodity_code, country_code, attribute_id, calendar_year, month ORDER BY loaded_at)
    QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
)
SELECT commodity_code, country_code, attribute_id, calendar_year, month, row_number() OVER w AS version, value,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY commodity_code, country_code, attribute_id, calendar_year, month ORDER BY loaded_at)
"""

AGRI_PREVIOUS_REPORTS = """
WITH winners AS (
    FROM supply_reports WHERE feed = 'agri' AND calendar_year IS NOT NULL AND month BETWEEN 1 AND 12
    QUALIFY 1 = row_number() OVER (
        PARTITION BY commodity_code, country_code, attribute_id, calendar_year, month
        ORDER BY loaded_at DESC, value DESC, date DESC, converted_value DESC, commodity_description DESC,
                 country_name DESC, unit_id DESC, unit_description DESC, attribute_description DESC)
)
SELECT commodity_code, country_code, commodity_description, country_name, unit_id, unit_description, attribute_id,
       attribute_description, month, calendar_year, value, date AS curr_date, lag(date) OVER series AS prev_date,
       lag(month) OVER series AS prev_month, lag(calendar_year) OVER series AS prev_year,
       lag(value) OVER series AS value_prev, value - value_prev AS monthly_change,
       monthly_change / nullif(value_prev, 0) * 100 AS percent_change, converted_value
FROM winners WINDOW series AS (PARTITION BY commodity_code, country_code, attribute_id ORDER BY calendar_year, month)
"""

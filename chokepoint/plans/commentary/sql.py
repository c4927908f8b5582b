"""DuckDB reference queries for the commentary jobs, run against views named after the raw tables."""

from chokepoint.functions.sql_text import day, title_case

COMMODITY_SUMMARIES = f"""
SELECT {day("trim(date, ' ')", "d/M/yyyy")} AS forecast_extracted,
       CASE {title_case("commodity")} WHEN 'Lpg' THEN 'LPG' WHEN 'Crb' THEN 'CRB Index' WHEN 'Rapeseed Oil' THEN 'Rapeseed'
            WHEN 'Brent Crude Oil' THEN 'Brent' ELSE {title_case("commodity")} END AS commodity,
       reason_type, opinion AS summaries, countries
FROM market_notes
WHERE feed = 'commodity' AND opinion IS NOT NULL AND trim(date, ' ') GLOB '[0-9][0-9]/[0-9][0-9]/[0-9][0-9][0-9][0-9]'
"""

DIGITAL_SUMMARIES = f"""
SELECT coalesce({day("date", "yyyy-M-d", "d/M/yyyy", "M/d/yyyy", "d/M/yyyy H:m:s", "yyyy-M-d H:m:s")},
                {day("trim(date, ' ')", "yyyy-M-d")}) AS forecast_extracted,
       if({title_case("commodity")} = 'Lpg', 'LPG', {title_case("commodity")}) AS commodity,
       reason_type, reasons AS summaries, countries
FROM market_notes WHERE feed = 'digital'
"""

AGRI_OUTLOOK = f"""
SELECT countries, change_type, outlook, date AS report_date, commodity, {day("date", "d/M/yyyy")} AS date
FROM market_notes WHERE feed = 'agri'
"""

FREIGHT_SUMMARIES = """
SELECT date AS forecast_extracted, commodity AS commodities, summaries, prompts, model_answer, reason_type, reasons,
       countries, source,
       CASE commodity WHEN 'baltic' THEN 'Baltic Dry' WHEN 'crb' THEN 'CRB Index'
            WHEN 'containerized-freight-index' THEN 'Containerized Freight Index' ELSE commodity END AS index_name
FROM market_notes WHERE feed = 'freight'
"""

FREIGHT_OUTLOOK = f"""
SELECT symbol, name, date, last, unit, url, importance, forecast1, forecastdate1, forecast2, forecastdate2,
       forecast3, forecastdate3, forecast4, forecastdate4, forecast1_perc_change, forecast2_perc_change,
       forecast3_perc_change, forecast4_perc_change, {day("n.forecast_extracted", "yyyy-MM-dd")} AS forecast_extracted,
       commodities, summaries, prompts, model_answer, index_name
FROM (SELECT * FROM forecast_sheets WHERE feed = 'freight') FULL JOIN ({FREIGHT_SUMMARIES}) n ON name = index_name
"""

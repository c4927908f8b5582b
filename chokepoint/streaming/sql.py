"""DuckDB reference queries over the raw tables, giving each stream's expected output once all input is processed."""

from chokepoint.functions.sql_text import day
from chokepoint.plans.customs.sql import DECODED_LINES
from chokepoint.plans.events.sql import DATED_EVENTS
from chokepoint.plans.freight.sql import FREIGHT_HISTORY
from chokepoint.plans.news.sql import MARKET_STORIES
from chokepoint.plans.prices.sql import DAILY_BARS
from chokepoint.plans.supply.sql import OIL_FLOWS

WEEKLY_PRICE_BARS = f"""
SELECT feed, symbol, commodity, date_trunc('week', day)::DATE AS week_start, max(day) AS last_day,
       first(open ORDER BY day DESC, close DESC, open DESC) AS open, max(high) AS high, min(low) AS low,
       first(close ORDER BY day DESC, close DESC) AS close, count(*) AS bar_count
FROM ({DAILY_BARS}) WHERE day IS NOT NULL GROUP BY 1, 2, 3, 4
"""

NEWS_WINDOWS = f"""
SELECT commodity, day + later::INTEGER AS as_of, count(*) AS total, count(*) FILTER (bad) AS bad_news,
       bad_news / total * 100 AS bad_percent
FROM (SELECT commodity, day, bad, unnest(range(31)) AS later FROM ({MARKET_STORIES}))
WHERE commodity IS NOT NULL AND year(as_of) <= 9999 GROUP BY 1, 2
"""

DISTINCT_FREIGHT_QUOTES = (
    f"SELECT DISTINCT * FROM ({FREIGHT_HISTORY}) WHERE date IS NOT NULL"
)

IMPORT_TOTALS = f"""
SELECT commodity, year(report_date) AS year, month(report_date) AS month, count(*) AS line_count,
       coalesce(sum(quantity), 0) AS total_quantity,
       count(*) FILTER (date_diff('month', report_date, loaded_at) >= 2) AS late_lines
FROM ({DECODED_LINES}) WHERE commodity IS NOT NULL AND report_date IS NOT NULL GROUP BY commodity, report_date
"""

LATEST_OIL_FIGURES = f"""
WITH dates AS (
    SELECT energy_product, ref_area, flow_breakdown, report_date,
           first(figure ORDER BY loaded_at DESC, figure DESC) AS current_value
    FROM ({OIL_FLOWS}) GROUP BY ALL
), latest AS (
    SELECT *, lag(report_date) OVER w AS prev_date, lag(current_value) OVER w AS previous_value FROM dates
    WINDOW w AS (PARTITION BY energy_product, ref_area, flow_breakdown ORDER BY report_date)
    QUALIFY lead(report_date) OVER w IS NULL
)
SELECT * EXCLUDE (change), if(abs(change) <= 1000, change, NULL) AS pct_change
FROM (SELECT *, (current_value - previous_value) / nullif(previous_value, 0) * 100 AS change FROM latest)
"""

EVENT_BURSTS = f"""
WITH acts AS (SELECT * FROM ({DATED_EVENTS}) WHERE subject <> ''), starts AS (
    SELECT DISTINCT subject, day AS first_day FROM acts a
    WHERE NOT EXISTS (SELECT 1 FROM acts b WHERE b.subject = a.subject AND b.day BETWEEN a.day - 3 AND a.day - 1)
)
SELECT a.subject, first_day, max(day) AS last_day, count(*) AS events, try_cast(sum(reported) AS BIGINT) AS reports
FROM acts a ASOF JOIN starts s ON a.subject = s.subject AND day >= first_day GROUP BY 1, 2
"""

NEWS_CORROBORATION = f"""
WITH days AS (
    SELECT country, tag, {day("date", "d/M/yyyy", "d/M/yyyy H:m:s")} AS news_day, count(*) AS stories FROM news_stories
    WHERE country <> '' AND tag <> 'NEUTRAL' AND news_day IS NOT NULL GROUP BY 1, 2, 3
)
SELECT days.*, count(day) AS events, min(day) AS first_event_day
FROM days LEFT JOIN ({DATED_EVENTS})
ON location_country_name = country AND category = replace(lower(tag), '_', ' ') AND abs(day - news_day) <= 3
GROUP BY 1, 2, 3, 4
"""

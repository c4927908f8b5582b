"""DuckDB SQL equivalents of the price jobs, which query views named after the raw tables."""

from chokepoint.functions.sql_text import TODAY, day
from chokepoint.plans.dimensions.sql import TYPED_CROSSWALK

DAILY_BARS = f"""
SELECT *, {day("date", "d/M/yyyy", "yyyy-M-d")} AS day FROM price_bars WHERE feed IN ('commodity', 'digital')
"""

CLOSING_BARS = f"""
SELECT *, date_trunc('week', day)::DATE AS week FROM ({DAILY_BARS})
WHERE day IS NOT NULL AND symbol IS NOT NULL AND close > 0
"""

DAILY_CLOSES = (
    f"SELECT feed, symbol, day, max(close) AS close FROM ({CLOSING_BARS}) GROUP BY ALL"
)

WEEKLY_CLOSES = f"""
SELECT feed, symbol, week, first(close ORDER BY day DESC, close DESC) AS close FROM ({CLOSING_BARS}) GROUP BY ALL
"""


def _weekly_scores(feed: str) -> str:
    return f"""
WITH weeks AS (
    SELECT symbol, commodity, date_trunc('week', day) AS week, max(date) AS date, max(day) AS parsed_date,
           max(high) AS high, min(low) AS low,
           first(open ORDER BY day DESC, close DESC, open DESC) FILTER (day IS NOT NULL) AS open,
           first(close ORDER BY day DESC, close DESC) FILTER (day IS NOT NULL) AS close
    FROM ({DAILY_BARS}) WHERE feed = '{feed}' GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, commodity ORDER BY week DESC) AS latest_week_rank FROM weeks
)
SELECT w.symbol, w.date, w.parsed_date, w.open, w.high, w.low, w.close, w.commodity, w.latest_week_rank,
       if(p.close <> 0, (w.close - p.close) / p.close * 100, 0) AS week_over_week_percent_change,
       if(p.close IS NULL, 0, w.close - p.close) AS week_over_week_difference,
       week_over_week_percent_change AS score
FROM ranked w LEFT JOIN ranked p
  ON p.symbol = w.symbol AND p.commodity = w.commodity AND p.latest_week_rank = w.latest_week_rank + 1
"""


DIGITAL_PRICE_SCORE = _weekly_scores("digital")

PRICE_SCORE = f"""
SELECT m.code AS mapped_commodity_name, s.*,
       CASE WHEN score >= 10 THEN 'Red Node' WHEN score >= 5 THEN 'Red'
            WHEN score >= 0 THEN 'Yellow' WHEN score < 0 THEN 'Green' END AS status_color
FROM (SELECT code, label FROM code_maps WHERE map_name = 'price_name' UNION ALL SELECT 'Diesel', NULL) m
LEFT JOIN ({_weekly_scores("commodity")}) s ON lower(s.commodity) = lower(m.label)
"""

PRICE_HISTORY = f"""
SELECT symbol, {day("date", "d/M/yyyy")} AS date, open, high, low, close, commodity
FROM price_bars WHERE feed = 'commodity'
UNION ALL
SELECT product, {day("period[1:4] || '-' || period[6:7]", "yyyy-M")}, value, value, value, value, product_name
FROM price_bars WHERE feed = 'spot' AND duoarea = 'RGC'
"""

ENRICHED_PRICES = f"""
SELECT symbol, {day("date", "dd/MM/yyyy")} AS date, open, high, low, close, commodity AS commodities,
       sub_commodity, mapped_commodity_name, hs_name, hs_code, news_commodity
FROM (SELECT * FROM price_bars WHERE feed = 'commodity') FULL JOIN ({TYPED_CROSSWALK}) ON commodity = price_commodity
"""

DIGITAL_PRICES = f"""
SELECT symbol, {day("date", "d/M/yyyy")} AS date, open, high, low, close, commodity
FROM price_bars WHERE feed = 'digital'
"""

MONTHLY_PRICE_BARS = f"""
SELECT feed, symbol, commodity, date_trunc('month', day)::DATE AS month_start, min(day) AS first_day,
       max(day) AS last_day, count(DISTINCT day) AS trading_days, first(open ORDER BY day, open DESC) AS open,
       max(high) AS high, min(low) AS low, first(close ORDER BY day DESC, close DESC) AS close
FROM ({DAILY_BARS}) WHERE day IS NOT NULL GROUP BY 1, 2, 3, 4
"""

_HORIZONS = " UNION ALL ".join(
    f"""SELECT feed, symbol, name, last, unit, url, importance, 'forecast{n}' AS forecast_type,
               forecast{n} AS forecast_value, forecast{n}_perc_change AS forecast_change,
               forecastdate{n} AS target_text, {day(f"forecastdate{n}", "d/M/yyyy")} AS target_day
        FROM forecast_sheets"""
    for n in range(1, 5)
)


def _forecasts(feed: str, name_alias: str, date_column: str) -> str:
    return f"""
SELECT symbol, name AS {name_alias}, last, unit, url, importance, forecast_type, forecast_value, forecast_change,
       {date_column} AS forecast_date
FROM ({_HORIZONS}) WHERE feed = '{feed}'
"""


PRICE_FORECASTS = _forecasts("commodity", "commodity", "target_day")
DIGITAL_FORECASTS = _forecasts("digital", "name", "target_text")
FREIGHT_FORECASTS = _forecasts("freight", "index_name", "target_day")

FORECAST_ACCURACY = f"""
SELECT f.feed, f.symbol, forecast_type, count(*) AS forecasts,
       avg((forecast_value - close) / close * 100) AS bias_pct,
       avg(abs((forecast_value - close) / close * 100)) AS abs_error_pct,
       avg(abs((last - close) / close * 100)) AS naive_error_pct
FROM ({_HORIZONS}) f ASOF JOIN ({DAILY_CLOSES}) c ON f.feed = c.feed AND f.symbol = c.symbol AND target_day >= day
WHERE forecast_value IS NOT NULL AND target_day <= {TODAY} AND day >= target_day - 7
GROUP BY ALL
"""

LATEST_PRICES = f"""
WITH closes AS ({DAILY_CLOSES}), prices AS (
    SELECT feed, symbol, max(day) AS last_day, arg_max(close, day) AS now,
           arg_max(close, day) FILTER (day <= {TODAY} - 7) AS week_ago,
           arg_max(close, day) FILTER (day <= {TODAY} - 30) AS month_ago
    FROM closes WHERE day <= {TODAY} GROUP BY ALL
)
SELECT feed, symbol, last_day, now AS close, {TODAY} - last_day AS days_stale,
       (now - week_ago) / week_ago * 100 AS change_7d_pct, (now - month_ago) / month_ago * 100 AS change_30d_pct
FROM prices
"""

PRICE_VOLATILITY = f"""
WITH moves AS (
    SELECT *, (close - lag(close) OVER w) / lag(close) OVER w * 100 AS return_pct, row_number() OVER w AS n
    FROM ({DAILY_CLOSES}) WINDOW w AS (PARTITION BY feed, symbol ORDER BY day)
)
SELECT m.feed, m.symbol, m.day AS date, m.close, m.return_pct,
       if(count(p.return_pct) = 20, stddev_samp(p.return_pct), NULL) AS volatility,
       m.return_pct / nullif(volatility, 0) AS shock
FROM moves m LEFT JOIN moves p ON p.feed = m.feed AND p.symbol = m.symbol AND p.n BETWEEN m.n - 20 AND m.n - 1
GROUP BY m.feed, m.symbol, m.day, m.close, m.return_pct
"""

PRICE_ALERT_EPISODES = f"""
WITH weeks AS (
    SELECT *, lag(close) OVER w AS previous, row_number() OVER w AS n,
           count(*) OVER (PARTITION BY feed, symbol) AS observed
    FROM ({WEEKLY_CLOSES}) WINDOW w AS (PARTITION BY feed, symbol ORDER BY week)
), alerts AS (
    SELECT *, (close - previous) / previous * 100 AS change,
           n - row_number() OVER (PARTITION BY feed, symbol ORDER BY week) AS run
    FROM weeks WHERE (close - previous) / previous * 100 >= 5
)
SELECT feed, symbol, min(week) AS start_week, max(week) AS end_week, count(*) AS weeks, max(change) AS peak_change,
       (arg_max(close, n) - arg_min(previous, n)) / arg_min(previous, n) * 100 AS total_change,
       max(n) = max(observed) AS is_open
FROM alerts GROUP BY feed, symbol, run
"""

PRICE_RETURN_CORRELATION = f"""
WITH weeks AS (
    SELECT lower(commodity) AS name, symbol, week, first(close ORDER BY day DESC, close DESC) AS close
    FROM ({CLOSING_BARS}) GROUP BY ALL
), moves AS (
    SELECT w.name, w.week, avg((w.close - p.close) / p.close * 100) AS change
    FROM weeks w JOIN weeks p ON p.name = w.name AND p.symbol = w.symbol AND p.week = w.week - 7 GROUP BY ALL
)
SELECT a.name AS commodity_a, b.name AS commodity_b, count(*) AS weeks,
       if(count(DISTINCT a.change) > 1 AND count(DISTINCT b.change) > 1, corr(a.change, b.change), NULL) AS correlation
FROM moves a JOIN moves b ON a.week = b.week AND a.name < b.name GROUP BY 1, 2 HAVING count(*) >= 4
"""

PRICE_BAR_VALIDATION = f"""
WITH checked AS (
    SELECT *, CASE WHEN symbol IS NULL OR commodity IS NULL THEN 'missing_key' WHEN day IS NULL THEN 'bad_date'
                   WHEN close IS NULL THEN 'missing_close'
                   WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'not_positive'
                   WHEN high < low THEN 'high_below_low' END AS flaw
    FROM ({DAILY_BARS})
)
SELECT feed, symbol, date, open, high, low, close, commodity, loaded_at, coalesce(flaw, 'conflict') AS reason
FROM checked b
WHERE flaw IS NOT NULL OR EXISTS (
    SELECT 1 FROM checked o
    WHERE o.flaw IS NULL AND o.feed = b.feed AND o.symbol = b.symbol AND o.commodity = b.commodity
      AND o.day = b.day AND o.close <> b.close
)
"""

PRICE_BAR_UPSERT = f"""
SELECT feed, symbol, commodity, day AS date, open, high, low, close, loaded_at
FROM ({DAILY_BARS}) WHERE day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed, symbol, commodity, day ORDER BY loaded_at DESC, close DESC, open DESC, high DESC, low DESC
) = 1
"""

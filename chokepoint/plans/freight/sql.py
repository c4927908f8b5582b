"""DuckDB SQL equivalents of the freight jobs, run against views named after the raw tables."""

from chokepoint.functions.sql_text import (
    TODAY,
    day,
    parse_grouped_double,
    mean,
    parse_double,
)
from chokepoint.plans.prices.sql import WEEKLY_CLOSES

FREIGHT_HISTORY = f"""
SELECT symbol, {day("date", "d/M/yyyy")} AS date, {parse_grouped_double("open")} AS open, {parse_grouped_double("high")} AS high,
       {parse_grouped_double("low")} AS low, {parse_grouped_double("close")} AS close, commodity
FROM freight_quotes WHERE feed = 'index'
UNION ALL
SELECT if(feed = 'dirty', 'BAID', 'BCTI'), {day("date", "d/M/yyyy")}, NULL, {parse_double("price")}, {parse_double("price")},
       {parse_double("price")}, if(feed = 'dirty', 'Baltic Dirty Tanker', 'Baltic Clean Tanker')
FROM freight_quotes WHERE feed IN ('dirty', 'clean')
"""

_INDEX_VALUES = f"""
SELECT CASE feed WHEN 'dirty' THEN 'Baltic Dirty Tanker' WHEN 'clean' THEN 'Baltic Clean Tanker'
                 WHEN 'index' THEN commodity END AS index_name,
       symbol, {day("date", "d/M/yyyy")} AS date,
       if(feed = 'index', coalesce({parse_grouped_double("open")}, {parse_grouped_double("close")}), {parse_double("price")})
           AS index_value
FROM freight_quotes WHERE index_name IS NOT NULL AND index_value IS NOT NULL
"""

FREIGHT_INDEX_NORMALIZED = f"""
SELECT *, (index_value - min(index_value) OVER w) / nullif(max(index_value) OVER w - min(index_value) OVER w, 0)
              AS normalized_value
FROM ({_INDEX_VALUES}) WINDOW w AS (PARTITION BY index_name)
"""

_WEIGHTS = """
SELECT code AS commodity_name, weight,
       CASE map_name WHEN 'weight_dirty' THEN 'Baltic Dirty Tanker' WHEN 'weight_clean' THEN 'Baltic Clean Tanker'
                     WHEN 'weight_dry' THEN 'baltic' WHEN 'weight_container' THEN 'contain' END AS index_name
FROM code_maps WHERE index_name IS NOT NULL
"""

_STATUS = """CASE WHEN percent_change < -20 THEN 'Red Node' WHEN percent_change < -8 THEN 'Red'
                  WHEN percent_change <= 0 THEN 'Yellow' ELSE 'Green' END"""

SHIPPING_SCORE = f"""
WITH means AS (
    SELECT index_name, avg(normalized_value) FILTER (date >= {TODAY} - 7) AS recent,
           avg(normalized_value) FILTER (date BETWEEN {TODAY} - 14 AND {TODAY} - 8) AS earlier
    FROM ({FREIGHT_INDEX_NORMALIZED}) GROUP BY 1
), exposure AS (
    SELECT commodity_name, sum(coalesce((recent - earlier) / nullif(earlier, 0) * 100 * weight, 0)) AS w
    FROM ({_WEIGHTS}) LEFT JOIN means USING (index_name) GROUP BY 1
)
SELECT commodity_name, 1 - w / 100 AS last_7_avg_score, 1::DOUBLE AS prior_7_avg_score, 0 - w AS score_change,
       0 - w AS percent_change, {_STATUS} AS status_color
FROM exposure
"""

SHIPPING_SCORE_BACKTEST = f"""
WITH days AS (SELECT {TODAY} - back::INTEGER AS as_of FROM range(365) t(back)), known AS (
    SELECT as_of, index_name, date,
           (index_value - min(index_value) OVER w) / nullif(max(index_value) OVER w - min(index_value) OVER w, 0)
               AS scaled
    FROM days JOIN ({_INDEX_VALUES}) ON date <= as_of WINDOW w AS (PARTITION BY as_of, index_name)
), means AS (
    SELECT as_of, index_name, avg(scaled) FILTER (date >= as_of - 7) AS recent,
           avg(scaled) FILTER (date BETWEEN as_of - 14 AND as_of - 8) AS earlier
    FROM known GROUP BY 1, 2
), daily_weights AS (
    SELECT *, unnest((SELECT list(as_of) FROM days)) AS as_of FROM ({_WEIGHTS})
)
SELECT as_of, commodity_name,
       0 - sum(coalesce((recent - earlier) / nullif(earlier, 0) * 100 * weight, 0)) AS percent_change,
       {_STATUS} AS status_color
FROM daily_weights LEFT JOIN means USING (as_of, index_name) GROUP BY 1, 2
"""

FREIGHT_QUOTE_VALIDATION = " UNION ALL ".join(
    f"""SELECT feed, symbol, date, loaded_at, '{field}' AS field_name, {field} AS raw_value FROM freight_quotes
        WHERE {feed_filter} AND {field} IS NOT NULL AND {parse_expr} IS NULL"""
    for field, feed_filter, parse_expr in [
        ("date", "true", day("date", "d/M/yyyy")),
        ("price", "feed IN ('dirty', 'clean')", parse_double("price")),
        *(
            (price_col, "feed = 'index'", parse_grouped_double(price_col))
            for price_col in ("open", "high", "low", "close")
        ),
    ]
)

FREIGHT_PRICE_SENSITIVITY = f"""
WITH levels AS (
    SELECT date_trunc('week', date)::DATE AS week, {mean("index_value")} AS level FROM ({_INDEX_VALUES})
    WHERE index_name = 'baltic' AND index_value > 0 GROUP BY 1
), closes AS (
    SELECT * FROM ({WEEKLY_CLOSES}) WHERE feed = 'commodity'
), points AS (
    SELECT c.symbol, (l.level - pl.level) / pl.level * 100 AS x, (c.close - pc.close) / pc.close * 100 AS y
    FROM closes c JOIN closes pc ON pc.symbol = c.symbol AND pc.week = c.week - 7
    JOIN levels l ON l.week = c.week JOIN levels pl ON pl.week = c.week - 7
)
SELECT symbol, count(*) AS weeks, if(count(DISTINCT x) > 1, covar_pop(x, y) / var_pop(x), NULL) AS slope,
       avg(y) - slope * avg(x) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, pow(corr(x, y), 2), NULL) AS r_squared
FROM points GROUP BY 1 HAVING count(*) >= 4
"""

"""DuckDB SQL equivalents of the news jobs, run against views named after the raw tables."""

from chokepoint.functions.sql_text import TODAY, day, parse_double, title_case
from chokepoint.plans.dimensions.sql import TYPED_CROSSWALK
from chokepoint.plans.prices.sql import CLOSING_BARS

_CANONICAL_NAME = f"""
CASE {title_case("commodity")} WHEN 'Lpg' THEN 'LPG' WHEN 'Rapeseed Oil' THEN 'Rapeseed'
     WHEN 'Brent Crude Oil' THEN 'Brent' ELSE {title_case("commodity")} END
"""

MARKET_STORIES = f"""
SELECT * REPLACE ({_CANONICAL_NAME} AS commodity), tag IS DISTINCT FROM 'NEUTRAL' AS bad
FROM (
    SELECT *, {day("date", "d/M/yyyy")} AS day FROM news_stories WHERE feed = 'historic'
    UNION ALL
    SELECT *, {day("date", "d/M/yyyy H:m:s", "d/M/yyyy")} FROM news_stories
    WHERE feed = 'recent' AND title IS NOT NULL AND commodity NOT IN ('BAID', 'BCTI')
)
"""

_MINING_STORIES = f"""
SELECT {title_case("commodity")} AS commodity, {day("date", "d/M/yyyy")} AS day, tag IS DISTINCT FROM 'NEUTRAL' AS bad
FROM news_stories WHERE feed = 'mining' AND title IS NOT NULL
"""

_STEPPED_VOLUME_FACTOR = "if(busiest IN (3, 4), NULL, trunc((n - 3) / (busiest - 3)))"
_SMOOTH_VOLUME_FACTOR = "if(n <= 3, 0, (n - 3) / (busiest - 3))"


def _score_formula(volume_factor: str = _STEPPED_VOLUME_FACTOR) -> str:
    """Build SQL for the unrounded score and its components from the counts n, n_bad, m, m_bad and busiest."""
    return f"""
if(n = 0, 0, n_bad / n * 100) AS p, if(m = 0, 0, m_bad / m * 100) AS q,
CASE WHEN q <> 0 THEN (p - q) / q * 100 WHEN p > 0 THEN 100 ELSE 0 END AS c,
0.1 + 0.9 * ln(n + 1) / nullif(ln(busiest + 1), 0) AS f, {volume_factor} AS k,
(0.6 * p + 0.2 * greatest(c, 0) + 20 * f)
    * CASE WHEN n = 1 THEN 0.3 WHEN n = 2 THEN 0.5 WHEN k >= 0 THEN 0.6 + 0.4 * sqrt(k) END AS exact_score
"""


def _status(score: str) -> str:
    return f"""CASE WHEN {score} > 80 THEN 'Red Node' WHEN {score} >= 60 THEN 'Red'
                    WHEN {score} >= 30 THEN 'Yellow' ELSE 'Green' END"""


def _rounded(expr: str, scale: int) -> str:
    return f"round({expr}::DECIMAL(28, 10), {scale})::DOUBLE"


def _scores(stories_query: str, volume_factor: str = _STEPPED_VOLUME_FACTOR) -> str:
    return f"""
WITH stories AS ({stories_query}), recent AS (
    SELECT commodity, count(*) AS total, count(*) FILTER (bad) AS bad FROM stories
    WHERE day >= {TODAY} - 30 GROUP BY 1
), earlier AS (
    SELECT commodity, count(*) AS total, count(*) FILTER (bad) AS bad FROM stories
    WHERE day BETWEEN {TODAY} - 60 AND {TODAY} - 31 GROUP BY 1
), counts AS (
    SELECT commodity, coalesce(r.total, 0) AS n, coalesce(r.bad, 0) AS n_bad, coalesce(e.total, 0) AS m,
           coalesce(e.bad, 0) AS m_bad, max(coalesce(r.total, 0)) OVER () AS busiest
    FROM recent r FULL JOIN earlier e USING (commodity)
)
SELECT commodity, n AS last_30_days_total, n_bad AS last_30_days_bad_news,
       {_rounded("p", 1)} AS last_30_days_bad_percent, m AS prior_30_days_total, m_bad AS prior_30_days_bad_news,
       {_rounded("q", 1)} AS prior_30_days_bad_percent, {_rounded("c", 1)} AS bad_news_percent_change,
       {_rounded("f", 2)} AS news_frequency_factor, {_rounded("exact_score", 1)} AS score
FROM (SELECT *, {_score_formula(volume_factor)} FROM counts)
"""


MINING_NEWS_SCORE = _scores(_MINING_STORIES)

BANDED_NEWS = (
    f"SELECT *, {_status('score')} AS status_color FROM ({_scores(MARKET_STORIES)})"
)
SMOOTHLY_DAMPED_NEWS = f"SELECT *, {_status('score')} AS status_color FROM ({_scores(MARKET_STORIES, _SMOOTH_VOLUME_FACTOR)})"

NEWS_SCORE = f"""
SELECT s.*, sub_commodity, mapped_commodity_name, hs_name, hs_code, news_commodity
FROM ({BANDED_NEWS}) s FULL JOIN ({TYPED_CROSSWALK}) ON commodity = news_commodity
"""

NEWS_SCORE_BACKTEST = f"""
WITH counts AS (
    SELECT as_of, commodity, count(*) FILTER (day >= as_of - 30) AS n,
           count(*) FILTER (day >= as_of - 30 AND bad) AS n_bad, count(*) FILTER (day < as_of - 30) AS m,
           count(*) FILTER (day < as_of - 30 AND bad) AS m_bad
    FROM (SELECT {TODAY} - back::INTEGER AS as_of FROM range(365) t(back))
    JOIN ({MARKET_STORIES}) ON day BETWEEN as_of - 60 AND as_of
    WHERE commodity IS NOT NULL GROUP BY 1, 2
)
SELECT as_of, commodity, n AS last_total, n_bad AS last_bad, m AS prior_total, m_bad AS prior_bad,
       exact_score AS score, {_status(_rounded("exact_score", 1))} AS status_color
FROM (SELECT *, {_score_formula()} FROM (SELECT *, max(n) OVER (PARTITION BY as_of) AS busiest FROM counts))
"""

# The mapping of generated IDs to stories is unspecified, so both story table queries omit the ID column.
NEWS_FEED_WITHOUT_IDS = f"""
SELECT title, day AS date, description, country, if(feed = 'recent', 'Commodity', category) AS category,
       if(feed = 'recent', NULL, symbol) AS symbol, url,
       try_cast(round({parse_double("importance")}) AS BIGINT) AS importance, tag,
       {parse_double("confidence")} AS tag_confidence, commodity
FROM ({MARKET_STORIES}) s WHERE s.date <> ''
"""

MINING_NEWS_WITHOUT_IDS = f"""
SELECT title, url AS link, description, {day("date", "d/M/yyyy")} AS date, article_text, commodity, tag,
       {parse_double("confidence")} AS tag_confidence
FROM news_stories WHERE feed = 'mining'
"""

COMMODITY_NAME_AUDIT = f"""
WITH names AS (
    SELECT feed, commodity AS raw_name, if(feed = 'mining', {title_case("commodity")}, {_CANONICAL_NAME}) AS canonical_name,
           count(*) AS story_count
    FROM news_stories WHERE commodity IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, count(DISTINCT raw_name) OVER (PARTITION BY canonical_name) AS spellings,
       EXISTS (SELECT 1 FROM commodity_crosswalk WHERE news_commodity = canonical_name) AS in_crosswalk
FROM names
"""

NEWS_PRICE_REACTION = f"""
WITH bad_days AS (
    SELECT commodity, day AS news_day, count(*) AS bad_stories FROM ({MARKET_STORIES}) WHERE bad GROUP BY 1, 2
), closes AS (
    SELECT news_commodity, symbol, day, max(close) AS close
    FROM ({CLOSING_BARS}) JOIN commodity_crosswalk ON commodity = price_commodity
    WHERE feed = 'commodity' GROUP BY ALL
), around AS (
    SELECT commodity, news_day, symbol, bad_stories, arg_max(close, day) FILTER (day < news_day) AS close_before,
           arg_max(close, day) FILTER (day > news_day) AS close_after
    FROM bad_days JOIN closes ON commodity = news_commodity AND day BETWEEN news_day - 7 AND news_day + 7
    GROUP BY ALL
)
SELECT *, (close_after - close_before) / close_before * 100 AS reaction_pct FROM around WHERE reaction_pct IS NOT NULL
"""

"""DuckDB SQL equivalents of the overview jobs, run against views named after the raw tables."""

from chokepoint.functions.sql_text import TODAY, day, lookup_label
from chokepoint.plans.commentary import sql as commentary
from chokepoint.plans.customs import sql as customs
from chokepoint.plans.events import sql as events
from chokepoint.plans.freight import sql as freight
from chokepoint.plans.news import sql as news
from chokepoint.plans.prices import sql as prices
from chokepoint.plans.supply import sql as supply
from chokepoint.plans.trade import sql as trade

_STATUS_ORDER = "['Green', 'Yellow', 'Red', 'Red Node']"

RISK_BOARD = f"""
WITH signals(kind, name, status) AS (
    SELECT 'price', mapped_commodity_name, status_color FROM ({prices.PRICE_SCORE}) WHERE latest_week_rank = 1
    UNION ALL SELECT 'news', mapped_commodity_name, status_color FROM ({news.NEWS_SCORE})
    UNION ALL SELECT 'shipping', commodity_name, status_color FROM ({freight.SHIPPING_SCORE})
    UNION ALL SELECT 'import', commodity, status_color FROM ({customs.IMPORT_SCORE}) WHERE month_number = 1
    UNION ALL SELECT 'supply', mapped_commodity_name, status_color FROM ({supply.SUPPLY_SCORE}) WHERE month_num = 1
    UNION ALL SELECT 'export', mapped_commodity_name, status_color FROM ({trade.EXPORT_SCORE})
              QUALIFY quarter_num = max(quarter_num) OVER ()
), graded AS (
    SELECT *, list_position({_STATUS_ORDER}, status) AS grade FROM signals WHERE name IS NOT NULL
)
SELECT if(name = 'Crude Oil (WTI)', 'Crude Oil', name) AS commodity,
       arg_max(status, grade) FILTER (kind = 'price') AS price_status,
       arg_max(status, grade) FILTER (kind = 'news') AS news_status,
       arg_max(status, grade) FILTER (kind = 'shipping') AS shipping_status,
       arg_max(status, grade) FILTER (kind = 'import') AS import_status,
       arg_max(status, grade) FILTER (kind = 'export') AS export_status,
       arg_max(status, grade) FILTER (kind = 'supply') AS supply_status,
       arg_max(status, grade) AS worst_status, count(DISTINCT kind) FILTER (status LIKE 'Red%') AS red_signals
FROM graded GROUP BY 1
"""

SCORE_REFRESH = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, status_color, count(*) AS row_count
        FROM (SELECT {status_expr} AS status_color FROM ({query})) GROUP BY status_color"""
    for name, query, status_expr in [
        ("price_score", prices.PRICE_SCORE, "status_color"),
        ("digital_price_score", prices.DIGITAL_PRICE_SCORE, "NULL::VARCHAR"),
        ("news_score", news.NEWS_SCORE, "status_color"),
        ("mining_news_score", news.MINING_NEWS_SCORE, "NULL::VARCHAR"),
        ("shipping_score", freight.SHIPPING_SCORE, "status_color"),
        ("import_score", customs.IMPORT_SCORE, "status_color"),
        ("export_score", trade.EXPORT_SCORE, "status_color"),
        ("supply_score", supply.SUPPLY_SCORE, "status_color"),
    ]
)

DATASET_REFRESH = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, (SELECT count(*) FROM ({query})) AS row_count,
               (SELECT count(*) FROM (DESCRIBE {query})) AS column_count"""
    for name, query in {
        "enriched_prices": prices.ENRICHED_PRICES,
        "digital_prices": prices.DIGITAL_PRICES,
        "freight_history": freight.FREIGHT_HISTORY,
        "price_forecasts": prices.PRICE_FORECASTS,
        "digital_forecasts": prices.DIGITAL_FORECASTS,
        "freight_forecasts": prices.FREIGHT_FORECASTS,
        "freight_summaries": commentary.FREIGHT_SUMMARIES,
        "freight_outlook": commentary.FREIGHT_OUTLOOK,
        "news_feed": f"SELECT NULL AS id, * FROM ({news.NEWS_FEED_WITHOUT_IDS})",
        "mining_news": f"SELECT NULL AS id, * FROM ({news.MINING_NEWS_WITHOUT_IDS})",
        "commodity_summaries": commentary.COMMODITY_SUMMARIES,
        "digital_summaries": commentary.DIGITAL_SUMMARIES,
        "agri_outlook": commentary.AGRI_OUTLOOK,
        "geo_events_archive": events.GEO_EVENTS_ARCHIVE,
        "customs_detail": customs.CUSTOMS_DETAIL,
        "trade_availability": trade.TRADE_AVAILABILITY,
        "export_detail": trade.EXPORT_DETAIL,
        "agri_balance": supply.AGRI_BALANCE,
        "supply_detail": supply.SUPPLY_DETAIL,
    }.items()
)

_DATE_TEXTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, feed, date FROM {table}"
    for table in (
        "price_bars",
        "freight_quotes",
        "supply_reports",
        "news_stories",
        "market_notes",
        "geo_events",
    )
)
_PATTERNS = (
    "yyyy-M-d",
    "d/M/yyyy",
    "M/d/yyyy",
    "d/M/yyyy H:m:s",
    "yyyy-M-d H:m:s",
    "yyyy-M",
)
_FIRST_PATTERN = " ".join(
    f"WHEN {day('date', pattern)} IS NOT NULL THEN '{pattern}'" for pattern in _PATTERNS
)

DATE_FORMAT_AUDIT = f"""
SELECT table_name, feed,
       CASE WHEN coalesce(date, '') = '' THEN 'missing' {_FIRST_PATTERN} ELSE 'unreadable' END AS pattern,
       count(*) AS row_count,
       count(*) FILTER ({day("date", "d/M/yyyy")} <> {day("date", "M/d/yyyy")}) AS ambiguous_rows,
       min({day("date", *_PATTERNS)}) AS first_day, max({day("date", *_PATTERNS)}) AS last_day
FROM ({_DATE_TEXTS}) WHERE NOT (table_name = 'price_bars' AND feed = 'spot') GROUP BY 1, 2, 3
"""

_LANDED_TABLES = {
    **dict.fromkeys(
        [
            "price_bars",
            "freight_quotes",
            "supply_reports",
            "news_stories",
            "geo_events",
        ],
        "feed",
    ),
    **dict.fromkeys(["customs_lines", "trade_exports"], "NULL::VARCHAR"),
}
_LANDINGS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {feed_expr} AS feed, {TODAY} - loaded_at::DATE AS age FROM {table}"
    for table, feed_expr in _LANDED_TABLES.items()
)

FEED_FRESHNESS = f"""
SELECT table_name, feed, count(*) FILTER (age <= 30) AS last_rows,
       count(*) FILTER (age BETWEEN 31 AND 60) AS prior_rows, {TODAY} - min(age)::INTEGER AS last_landed,
       min(age) AS days_silent, ((last_rows / 31) / nullif(prior_rows / 30, 0) - 1) * 100 AS rate_change_pct
FROM (
    FROM ({_LANDINGS}) WHERE age >= 0
    UNION ALL SELECT 'price_bars', unnest(['commodity', 'digital', 'spot']), NULL
    UNION ALL SELECT 'freight_quotes', unnest(['dirty', 'clean', 'index']), NULL
    UNION ALL SELECT 'supply_reports', unnest(['agri', 'oil', 'industrial']), NULL
    UNION ALL SELECT 'news_stories', unnest(['historic', 'recent', 'mining']), NULL
    UNION ALL SELECT 'geo_events', unnest(['live', 'archive']), NULL
    UNION ALL SELECT unnest(['customs_lines', 'trade_exports']), NULL, NULL
) GROUP BY 1, 2
"""

REPEATED_ROW_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {feed_expr} AS feed, sum(copies)::BIGINT AS row_count,
               row_count - count(*) AS repeated_rows, max(copies) AS most_copies
        FROM (SELECT * EXCLUDE (loaded_at), count(*) AS copies FROM {table} GROUP BY ALL)
        GROUP BY 2 HAVING count(*) > 0"""
    for table, feed_expr in _LANDED_TABLES.items()
)

_NEWS_ITEMS = f"SELECT commodity, {TODAY}::VARCHAR AS item, score, status_color FROM ({{}}) WHERE commodity IS NOT NULL"
_EXPORT_ITEMS = """SELECT mapped_commodity_name AS commodity, quarter_num::VARCHAR AS item,
                          availability_adjusted_score_normalized AS score, status_color FROM ({})"""
_SUPPLY_ITEMS = """SELECT mapped_commodity_name AS commodity, sub_commodity AS item, score, status_color
                   FROM ({}) WHERE month_num = 1"""

SCORE_RULE_CHANGES = " UNION ALL ".join(
    f"""SELECT '{option}' AS option, commodity, item, d.score AS default_score, d.status_color AS default_status,
               o.score AS optional_score, o.status_color AS optional_status
        FROM ({template.format(default_sql)}) d FULL JOIN ({template.format(optional_sql)}) o USING (commodity, item)
        WHERE d.status_color IS DISTINCT FROM o.status_color"""
    for option, template, default_sql, optional_sql in [
        ("smooth", _NEWS_ITEMS, news.BANDED_NEWS, news.SMOOTHLY_DAMPED_NEWS),
        (
            "pad_codes",
            _EXPORT_ITEMS,
            trade.EXPORT_SCORE,
            trade.EXPORT_SCORE_WITH_PADDED_CODES,
        ),
        (
            "own_baseline",
            _SUPPLY_ITEMS,
            supply.SUPPLY_SCORE,
            supply.SUPPLY_SCORE_WITH_OWN_BASELINES,
        ),
    ]
)


def _statuses_as_of(days_ago: int, status_col: str) -> str:
    as_of = f"({TODAY} - {days_ago})"
    snapshot_ctes = ", ".join(
        f"{table} AS (FROM main.{table} WHERE loaded_at < {as_of} + 1)"
        for table in _LANDED_TABLES
    )
    return f"""
WITH {snapshot_ctes}
SELECT commodity, unnest(['price', 'news', 'shipping', 'import', 'export', 'supply']) AS score,
       unnest([price_status, news_status, shipping_status, import_status, export_status, supply_status]) AS {status_col}
FROM ({RISK_BOARD.replace(TODAY, as_of)})
"""


RISK_BOARD_CHANGES = f"""
SELECT *, CASE WHEN earlier_status IS NULL THEN 'gained' WHEN current_status IS NULL THEN 'lost'
               WHEN list_position({_STATUS_ORDER}, current_status) > list_position({_STATUS_ORDER}, earlier_status) THEN 'worse'
               ELSE 'better' END AS direction
FROM ({_statuses_as_of(7, "earlier_status")})
FULL JOIN ({_statuses_as_of(0, "current_status")}) USING (commodity, score)
WHERE earlier_status IS DISTINCT FROM current_status
"""

COMMODITY_MONTH_PANEL = f"""
WITH facts(source, name, day, amount) AS (
    SELECT 'price', mapped_commodity_name, parsed_date, score FROM ({prices.PRICE_SCORE})
    UNION ALL SELECT 'news', commodity, date, if(tag = 'NEUTRAL', 0, 1) FROM ({news.NEWS_FEED_WITHOUT_IDS})
    UNION ALL SELECT 'import', commodity, report_date, quantity FROM ({customs.CUSTOMS_DETAIL})
    UNION ALL SELECT 'supply', mapped_commodity_name, report_date, total_supply FROM ({supply.SUPPLY_SCORE})
    UNION ALL SELECT 'export', commodity, {day("period", "yyyyMM")}, netwgt FROM ({trade.BILATERAL_FLOWS})
), named AS (
    SELECT *, if(name = 'Crude Oil (WTI)', 'Crude Oil', name) AS commodity
    FROM facts WHERE name <> '' AND day IS NOT NULL
)
SELECT commodity, date_trunc('month', day)::DATE AS month_start, any_value({lookup_label("domain", "commodity")}) AS sector,
       avg(amount) FILTER (source = 'price') AS mean_price_score, count(*) FILTER (source = 'news') AS stories,
       count(*) FILTER (source = 'news' AND amount = 1) AS bad_stories,
       sum(amount) FILTER (source = 'import') AS import_quantity,
       sum(amount) FILTER (source = 'export') AS export_netwgt, sum(amount) FILTER (source = 'supply') AS total_supply
FROM named GROUP BY 1, 2
"""

_RECENT = f"BETWEEN {TODAY} - 30 AND {TODAY}"

ORIGIN_COUNTRY_PROFILE = f"""
WITH shares AS (
    SELECT origin_country, country, commodity, sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY commodity) AS part
    FROM ({customs.CUSTOMS_DETAIL})
    WHERE commodity IS NOT NULL AND quantity > 0 AND date_diff('month', report_date, {TODAY}) BETWEEN 0 AND 11
    GROUP BY 1, 2, 3
), origins AS (
    SELECT origin_country, country, count(*) AS commodities,
           first(commodity ORDER BY part DESC, commodity) AS top_commodity, max(part) AS top_share
    FROM shares WHERE origin_country <> '' GROUP BY 1, 2
), told AS (
    SELECT country AS about, tag FROM ({news.NEWS_FEED_WITHOUT_IDS}) WHERE date {_RECENT}
), noted AS (
    SELECT countries FROM ({commentary.COMMODITY_SUMMARIES}) WHERE forecast_extracted {_RECENT}
    UNION ALL SELECT countries FROM ({commentary.DIGITAL_SUMMARIES}) WHERE forecast_extracted {_RECENT}
    UNION ALL SELECT countries FROM ({commentary.AGRI_OUTLOOK}) WHERE date {_RECENT}
)
SELECT *, (SELECT count(*) FROM ({events.DATED_EVENTS})
           WHERE day {_RECENT} AND location_country = origin_country) AS events,
       (SELECT count(*) FROM told WHERE about = country) AS stories,
       (SELECT count(*) FROM told WHERE about = country AND tag IS DISTINCT FROM 'NEUTRAL') AS bad_stories,
       (SELECT count(*) FROM noted WHERE list_contains(string_split(countries, '; '), country)) AS notes
FROM origins
"""

IMPORT_WARNING_HIT_RATE = f"""
WITH statuses(signal, commodity, day, status) AS (
    SELECT 'price', mapped_commodity_name, parsed_date, status_color FROM ({prices.PRICE_SCORE})
    UNION ALL SELECT 'news', commodity, as_of, status_color FROM ({news.NEWS_SCORE_BACKTEST})
    UNION ALL SELECT 'shipping', commodity_name, as_of, status_color FROM ({freight.SHIPPING_SCORE_BACKTEST})
), warnings AS (
    SELECT signal, commodity, day, bool_or(status LIKE 'Red%') AS warned FROM statuses
    WHERE day IS NOT NULL AND status IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY day = max(day) OVER (PARTITION BY signal, commodity, date_trunc('month', day))
), cases AS (
    SELECT *, 12 * (year - year(day)) + month - month(day) AS lead_months, status_color LIKE 'Red%' AS red
    FROM warnings JOIN ({customs.IMPORT_SCORE}) USING (commodity)
)
SELECT signal, commodity, lead_months, count(*) FILTER (warned AND red) AS hits,
       count(*) FILTER (warned) - hits AS false_alarms, count(*) FILTER (red) - hits AS misses,
       count(*) - hits - false_alarms - misses AS quiet, hits / nullif(hits + false_alarms, 0) AS precision,
       hits / nullif(hits + misses, 0) AS recall
FROM cases WHERE lead_months BETWEEN 1 AND 3 AND red IS NOT NULL GROUP BY 1, 2, 3
"""


def _version_counts(dataset: str, query: str, float_cols: str) -> str:
    snapshot_ctes = ", ".join(
        f"{table} AS (FROM main.{table} WHERE loaded_at < '2025-06-01')"
        for table in _LANDED_TABLES
    )
    rounded_query = f"SELECT * REPLACE ({', '.join(f'round({name}, 6) AS {name}' for name in float_cols.split())}) FROM ({query})"
    return f"""(
WITH earlier AS MATERIALIZED (WITH {snapshot_ctes} {rounded_query}), now AS MATERIALIZED ({rounded_query})
SELECT '{dataset}' AS dataset, (SELECT count(*) FROM earlier) AS earlier_rows,
       (SELECT count(*) FROM now) AS current_rows,
       (SELECT count(*) FROM (FROM now EXCEPT ALL FROM earlier)) AS added_rows,
       (SELECT count(*) FROM (FROM earlier EXCEPT ALL FROM now)) AS removed_rows
)"""


DATASET_VERSION_DIFF = " UNION ALL ".join(
    [
        _version_counts(
            "enriched_prices", prices.ENRICHED_PRICES, "open high low close"
        ),
        _version_counts("digital_prices", prices.DIGITAL_PRICES, "open high low close"),
        _version_counts(
            "freight_history", freight.FREIGHT_HISTORY, "open high low close"
        ),
        _version_counts("news_feed", news.NEWS_FEED_WITHOUT_IDS, "tag_confidence"),
        _version_counts("mining_news", news.MINING_NEWS_WITHOUT_IDS, "tag_confidence"),
        _version_counts(
            "geo_events_archive", events.GEO_EVENTS_ARCHIVE, "loc_lat loc_lon"
        ),
        _version_counts("customs_detail", customs.CUSTOMS_DETAIL, "quantity"),
        _version_counts("agri_balance", supply.AGRI_BALANCE, "value converted_value"),
        _version_counts(
            "supply_detail",
            supply.SUPPLY_DETAIL,
            "current_value previous_value change pct_change",
        ),
    ]
)

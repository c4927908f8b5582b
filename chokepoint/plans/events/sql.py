"""DuckDB SQL equivalents of the event jobs, run against views named after the raw tables."""

from chokepoint.functions.sql_text import (
    TODAY,
    day,
    lookup_label,
    parse_double,
    parse_bigint,
)

DATED_EVENTS = f"""
SELECT *, {day("date", "yyyy-MM-dd")} AS day, coalesce({parse_bigint("event_count")}, 1) AS reported
FROM geo_events WHERE day IS NOT NULL
"""

MENTIONS = """
SELECT actor FROM (SELECT subject AS actor FROM geo_events UNION ALL SELECT object FROM geo_events) WHERE actor <> ''
"""

_COORDINATES = (
    f"{parse_double('loc_lat')} AS loc_lat, {parse_double('loc_lon')} AS loc_lon"
)

GEO_EVENTS_LIVE = f"SELECT * EXCLUDE (feed, loaded_at) REPLACE ({_COORDINATES}) FROM geo_events WHERE feed = 'live'"

GEO_EVENTS_ARCHIVE = f"""
SELECT * EXCLUDE (feed, loaded_at) REPLACE (
    {day("date", "yyyy-MM-dd")} AS date, {_COORDINATES}, {parse_bigint("action_root_code")} AS action_root_code,
    {parse_bigint("action_code")} AS action_code, {parse_bigint("cluster_all")} AS cluster_all, {parse_bigint("event_count")} AS event_count
)
FROM geo_events WHERE feed = 'archive'
"""

EVENT_ACTIVITY_CHANGE = f"""
WITH counts AS (
    SELECT location_country, category, count(*) FILTER (day >= {TODAY} - 30) AS last_events,
           count(*) FILTER (day < {TODAY} - 30) AS prior_events
    FROM ({DATED_EVENTS}) WHERE day >= {TODAY} - 60 GROUP BY 1, 2
)
SELECT *, if(prior_events = 0, 100, (last_events - prior_events) / prior_events * 100) AS percent_change,
       last_events / nullif(sum(last_events) OVER (PARTITION BY location_country), 0) * 100 AS last_share_pct
FROM counts
"""

EVENT_MAP_CELLS = f"""
WITH placed AS (
    SELECT *, date_trunc('month', day)::DATE AS month_start, floor(loc_lat)::BIGINT AS lat_cell,
           floor(loc_lon)::BIGINT AS lon_cell,
           count(category) OVER (PARTITION BY month_start, lat_cell, lon_cell, category) AS frequency
    FROM (SELECT * REPLACE ({_COORDINATES}) FROM ({DATED_EVENTS}))
    WHERE loc_lat BETWEEN -90 AND 90 AND loc_lon BETWEEN -180 AND 180
)
SELECT month_start, lat_cell, lon_cell, count(*) AS events, try_cast(sum(reported) AS BIGINT) AS reports,
       count(DISTINCT cluster_all) AS stories, first(category ORDER BY frequency DESC, category) AS top_category
FROM placed GROUP BY 1, 2, 3
"""

EVENT_ACTOR_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT subject AS one, object AS other FROM geo_events WHERE subject <> '' AND object <> ''
    UNION
    SELECT object, subject FROM geo_events WHERE subject <> '' AND object <> ''
), named(actor, group_name) USING KEY (actor) AS (
    SELECT DISTINCT actor, actor FROM ({MENTIONS})
    UNION ALL
    SELECT other, min(n.group_name)
    FROM named n JOIN links ON one = n.actor JOIN recurring.named known ON known.actor = other
    WHERE n.group_name < known.group_name GROUP BY 1
)
SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size FROM named
"""


def _most_frequent_sql(column: str, code_expr: str) -> str:
    counts_sql = f"SELECT location_country AS place, {column} AS text, count(*) AS n FROM geo_events GROUP BY 1, 2"
    return f"(SELECT first(text ORDER BY n DESC, text) FROM ({counts_sql}) WHERE place = {code_expr} AND text <> '')"


def _actor_columns_sql(role: str) -> str:
    code_expr = f"nullif({role}_country, '')"
    return f"""{role}, {role}_country,
       coalesce({lookup_label("country", code_expr)}, {_most_frequent_sql("location_country_name", code_expr)}) AS {role}_country_name,
       {_most_frequent_sql("location_country_region", code_expr)} AS {role}_country_region"""


EVENT_ACTOR_REGIONS = f"""
SELECT feed, {day("date", "yyyy-MM-dd")} AS date, title, category, action_root_name, {_actor_columns_sql("subject")},
       {_actor_columns_sql("object")}, location_country, location_country_region
FROM geo_events
"""

"""DuckDB SQL equivalents of the trade jobs, run against views named after the raw tables."""

from chokepoint.functions.sql_text import day, lookup_label, parse_double
from chokepoint.plans.customs.sql import DECODED_LINES
from chokepoint.plans.dimensions.sql import TYPED_CROSSWALK


def _zero_pad(code: str, width: int) -> str:
    return f"lpad({code}, greatest({width}, length({code}))::INTEGER, '0')"


def _cast_flags_to_bigint(flags: str) -> str:
    return ", ".join(f"{flag}::BIGINT AS {flag}" for flag in flags.split())


_COMMODITY = lookup_label("hs6", _zero_pad("cmdcode::VARCHAR", 6))

BILATERAL_FLOWS = f"SELECT *, {_COMMODITY} AS commodity FROM trade_exports WHERE isaggregate IS NOT TRUE"

SHIPMENTS = f"""
SELECT * FROM ({BILATERAL_FLOWS}) WHERE commodity IS NOT NULL AND reportercode IS NOT NULL AND netwgt > 0
"""

SUPPLIER_WEIGHTS = f"""
SELECT commodity, partnercode AS buyer, reportercode AS seller, sum(netwgt) AS weight FROM ({SHIPMENTS})
WHERE reportercode <> partnercode GROUP BY ALL
"""


def _export_scores(load_filter: str = "true", code: str = "cmdcode::VARCHAR") -> str:
    return f"""
WITH mapped AS (
    SELECT {lookup_label("hs6", code)} AS name, refyear * 4 + (refmonth - 1) // 3 AS q, reportercode, netwgt
    FROM trade_exports WHERE {load_filter} AND netwgt IS NOT NULL AND refyear IS NOT NULL AND refmonth BETWEEN 1 AND 12
), records AS (
    SELECT * FROM mapped WHERE name IS NOT NULL
    UNION ALL
    SELECT * REPLACE ('Brent' AS name) FROM mapped WHERE name = 'Crude Oil'
), published AS (
    SELECT reportercode, year(month_start) * 4 + quarter(month_start) - 1 AS q, sum(totalrecords) AS total
    FROM (SELECT *, {day("period", "yyyyMM")} AS month_start FROM trade_releases) GROUP BY 1, 2
), totals AS (
    SELECT name, q, sum(netwgt) AS weight, count(*) AS n, sum(coalesce(total, 0))::DOUBLE AS coverage
    FROM records LEFT JOIN published USING (reportercode, q) WHERE q < (SELECT max(q) FROM records) GROUP BY ALL
), changes AS (
    SELECT t.*, p.weight AS previous, if(p.weight > 0, (t.weight - p.weight) / p.weight * 100, 0) AS dw,
           if(p.coverage > 0, (t.coverage - p.coverage) / p.coverage * 100, 0) AS dc
    FROM totals t LEFT JOIN totals p ON p.name = t.name AND p.q = t.q - 1
), grid AS (
    SELECT name, unnest((SELECT list(DISTINCT q) FROM totals)) AS q
    FROM (SELECT label AS name FROM code_maps WHERE map_name = 'hs6' UNION SELECT 'Brent' UNION SELECT 'Jet Fuel')
)
SELECT name AS mapped_commodity_name, q // 4 AS refyear, q % 4 + 1 AS quarter, refyear * 10 + quarter AS quarter_num,
       weight AS total_netwgt, previous AS prev_total_netwgt, coalesce(n, 0) AS record_count,
       coverage AS total_availability_records, dw AS netwgt_qoq_change, dc AS totalrecords_qoq_change,
       coalesce(usual, 0) AS avg_totalrecords_change, dw AS worldwide_exports_score_continuous,
       dw - (dc - usual) AS availability_adjusted_score,
       sign(dw - (dc - usual)) * least(abs(dw - (dc - usual)), 100) AS availability_adjusted_score_normalized,
       CASE WHEN availability_adjusted_score <= -40 THEN 'Red Node' WHEN availability_adjusted_score <= -10 THEN 'Red'
            WHEN availability_adjusted_score < 0 THEN 'Yellow' WHEN n > 0 THEN 'Green' END AS status_color
FROM grid LEFT JOIN changes USING (name, q)
LEFT JOIN (SELECT name, avg(dc) AS usual FROM changes GROUP BY 1) USING (name)
"""


EXPORT_SCORE = _export_scores()
EXPORT_SCORE_WITH_PADDED_CODES = _export_scores(code=_zero_pad("cmdcode::VARCHAR", 6))

EXPORT_SCORE_RESTATEMENT = f"""
SELECT mapped_commodity_name, quarter_num, e.total_netwgt AS earlier_netwgt, c.total_netwgt AS current_netwgt,
       e.availability_adjusted_score_normalized AS earlier_score,
       c.availability_adjusted_score_normalized AS current_score,
       e.status_color AS earlier_status, c.status_color AS current_status,
       c.record_count - e.record_count AS added_records,
       e.status_color IS DISTINCT FROM c.status_color AS status_changed
FROM ({_export_scores("loaded_at < TIMESTAMP '2025-01-01'")}) e
LEFT JOIN ({EXPORT_SCORE}) c USING (mapped_commodity_name, quarter_num)
"""

EXPORT_LANE_CHANGE = """
WITH totals AS (
    SELECT reportercode, partnercode, cmdcode, refyear * 4 + (refmonth - 1) // 3 AS q, sum(netwgt) AS weight
    FROM trade_exports
    WHERE isaggregate IS NOT TRUE AND refmonth BETWEEN 1 AND 12
      AND refyear + reportercode + partnercode + cmdcode + netwgt IS NOT NULL
    GROUP BY ALL
)
SELECT reportercode, partnercode, cmdcode, q // 4 * 10 + q % 4 + 1 AS quarter_num, t.weight AS total_netwgt,
       p.weight AS prev_total_netwgt, if(p.weight > 0, (t.weight - p.weight) / p.weight * 100, 0) AS netwgt_qoq_change,
       row_number() OVER (PARTITION BY reportercode, partnercode, cmdcode ORDER BY q DESC) AS recency_rank
FROM totals t LEFT JOIN (SELECT * REPLACE (q + 1 AS q) FROM totals) p USING (reportercode, partnercode, cmdcode, q)
WHERE q < (SELECT max(q) FROM totals)
"""

_RELEASE_FLAGS = """isoriginalclassification isextendedflowcode isextendedpartnercode isextendedpartner2code
    isextendedcmdcode isextendedcustomscode isextendedmotcode"""
_EXPORT_FLAGS = """isoriginalclassification isleaf isqtyestimated isaltqtyestimated isnetwgtestimated
    isgrosswgtestimated isreported isaggregate"""
_RELEASES = (
    f"SELECT * REPLACE ({_cast_flags_to_bigint(_RELEASE_FLAGS)}) FROM trade_releases"
)
_ISO_TIMESTAMP_REGEX = (
    r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d(:?\d\d)?)?$"
)

TRADE_AVAILABILITY = f"""
SELECT *, {day("period", "yyyyMM")} AS period_date, {day("prev_periods::VARCHAR", "yyyyMM")} AS prev_periods_date,
       coalesce(try_cast(regexp_extract(lastreleased, '{_ISO_TIMESTAMP_REGEX}', 1) AS TIMESTAMP),
                {day("lastreleased", "d/M/yyyy", "yyyy-M-d")}) AS lastreleased_ts
FROM ({_RELEASES})
"""

EXPORT_DETAIL = f"""
SELECT e.*, datasetcode, r.typecode AS release_typecode, r.freqcode AS release_freqcode, r.period AS release_period,
       r.reportercode AS release_reportercode, r.reporteriso AS release_reporteriso,
       r.reporterdesc AS release_reporterdesc, r.classificationcode AS release_classificationcode,
       r.classificationsearchcode AS release_classificationsearchcode,
       r.isoriginalclassification AS release_isoriginalclassification, isextendedflowcode, isextendedpartnercode,
       isextendedpartner2code, isextendedcmdcode, isextendedcustomscode, isextendedmotcode, totalrecords,
       datasetchecksum, firstreleased, lastreleased, totalrecords_prev, prev_periods, totalrecords_normalized,
       sub_commodity, mapped_commodity_name, hs_name, hs_code, {day("refperiodid", "yyyyMMdd")} AS date,
       coalesce({_COMMODITY}, 'Other') AS commodity
FROM (SELECT * EXCLUDE (loaded_at) REPLACE (refperiodid::VARCHAR AS refperiodid, {_cast_flags_to_bigint(_EXPORT_FLAGS)})
      FROM trade_exports) e
LEFT JOIN ({_RELEASES}) r ON r.reportercode = e.reportercode AND r.period = e.period
FULL JOIN ({TYPED_CROSSWALK}) ON cmdcode = hs_code
"""

EXPORT_TOTALS_MERGE = """
SELECT reportercode, cmdcode, period, count(*) AS record_count, sum(netwgt) AS total_netwgt,
       sum(primaryvalue) AS total_value
FROM (
    SELECT * FROM trade_exports WHERE isaggregate IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY period, reportercode, partnercode, partner2code, cmdcode, customscode, motcode
        ORDER BY loaded_at DESC, netwgt DESC, primaryvalue DESC
    ) = 1
) GROUP BY ALL
"""

TOP_EXPORTERS = f"""
WITH ranked AS (
    SELECT commodity, refyear,
           row_number() OVER (PARTITION BY commodity, refyear ORDER BY sum(netwgt) DESC, reportercode) AS position,
           reportercode, sum(netwgt) AS total_netwgt,
           sum(netwgt) / sum(sum(netwgt)) OVER (PARTITION BY commodity, refyear) * 100 AS share_pct
    FROM ({SHIPMENTS}) WHERE refyear IS NOT NULL GROUP BY commodity, refyear, reportercode
)
SELECT r.*, p.position AS prev_position
FROM ranked r LEFT JOIN ranked p
  ON p.commodity = r.commodity AND p.reportercode = r.reportercode AND p.refyear = r.refyear - 1
WHERE r.position <= 5
"""

UPSTREAM_SUPPLIER_TIERS = f"""
WITH RECURSIVE major AS (
    SELECT commodity, buyer, seller FROM ({SUPPLIER_WEIGHTS})
    QUALIFY weight * 5 >= sum(weight) OVER (PARTITION BY commodity, buyer)
), reached(commodity, importer_code, supplier_code, tier) USING KEY (commodity, importer_code, supplier_code) AS (
    SELECT commodity, buyer, seller, 1::BIGINT FROM major
    UNION ALL
    SELECT DISTINCT r.commodity, r.importer_code, m.seller, r.tier + 1
    FROM reached r JOIN major m ON m.commodity = r.commodity AND m.buyer = r.supplier_code
    ANTI JOIN recurring.reached known
      ON known.commodity = r.commodity AND known.importer_code = r.importer_code AND known.supplier_code = m.seller
)
SELECT * FROM reached WHERE importer_code <> supplier_code
"""

REPORTING_GAPS = f"""
WITH filings AS (
    SELECT reportercode, {day("period", "yyyyMM")} AS period_date, kind
    FROM (SELECT reportercode, period, 'export' AS kind FROM trade_exports
          UNION ALL SELECT reportercode, period, 'release' FROM trade_releases)
    WHERE reportercode IS NOT NULL AND period_date IS NOT NULL
), cells AS (
    SELECT reportercode, period_date, count(*) FILTER (kind = 'export') AS export_rows,
           count(*) FILTER (kind = 'release') AS release_rows
    FROM (SELECT *, unnest((SELECT list(DISTINCT period_date) FROM filings)) AS period_date
          FROM (SELECT DISTINCT reportercode FROM filings))
    LEFT JOIN filings USING (reportercode, period_date) GROUP BY 1, 2
)
SELECT *, CASE WHEN export_rows > 0 THEN 'no_release' WHEN release_rows > 0 THEN 'no_exports' ELSE 'both' END AS gap,
       (SELECT max(e.period_date) FROM cells e
        WHERE e.reportercode = c.reportercode AND e.period_date < c.period_date AND e.export_rows > 0)
           AS last_export_month
FROM cells c WHERE export_rows = 0 OR release_rows = 0
"""

UNMAPPED_TRADE_CODES = f"""
WITH customs AS (
    SELECT 'customs' AS source, customsitem_8_digits AS code, count(*) AS row_count,
           sum({parse_double("quantity")}) AS total_amount
    FROM customs_lines
    WHERE {lookup_label("category", "category")} IS NULL AND {lookup_label("hs8", "customsitem_8_digits")} IS NULL GROUP BY 2
), exports AS (
    SELECT 'exports', cmdcode::VARCHAR AS code, count(*), sum(netwgt) FROM trade_exports
    WHERE {lookup_label("hs6", "cmdcode::VARCHAR")} IS NULL GROUP BY 2
)
SELECT *, {lookup_label("hs8", _zero_pad("code", 8))} AS padded_commodity FROM customs
UNION ALL
SELECT *, {lookup_label("hs6", _zero_pad("code", 6))} FROM exports
"""

EXPORT_UNIT_VALUE_OUTLIERS = """
SELECT reportercode, partnercode, cmdcode, refyear, period, netwgt, primaryvalue, primaryvalue / netwgt AS unit_value,
       median(unit_value) OVER w AS median_unit_value, unit_value / median_unit_value AS ratio
FROM trade_exports WHERE cmdcode IS NOT NULL AND refyear IS NOT NULL AND netwgt > 0 AND primaryvalue > 0
WINDOW w AS (PARTITION BY cmdcode, refyear)
QUALIFY count(*) OVER w >= 5 AND (ratio > 10 OR ratio < 0.1)
"""

IMPORT_UNIT_MIX = f"""
SELECT commodity, quantity_measurementunitname AS unit, count(*) AS line_count, sum(quantity) AS total_quantity,
       sum(quantity) / nullif(sum(sum(quantity)) OVER w, 0) * 100 AS share_pct, count(*) OVER w AS units
FROM ({DECODED_LINES}) WHERE commodity IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2
WINDOW w AS (PARTITION BY commodity) QUALIFY units > 1
"""

EXPORT_NOWCAST = f"""
WITH flows AS (
    SELECT reportercode, {day("period", "yyyyMM")} AS filed, commodity, if(netwgt > 0, netwgt, 0) AS weight
    FROM ({BILATERAL_FLOWS}) WHERE reportercode IS NOT NULL AND filed IS NOT NULL
), filings AS (
    SELECT DISTINCT reportercode, filed FROM flows
), months AS (
    SELECT DISTINCT filed AS period_date FROM flows
), sources AS (
    SELECT * FROM months JOIN filings ON filed <= period_date
    WINDOW latest AS (PARTITION BY reportercode, period_date ORDER BY filed DESC)
    QUALIFY row_number() OVER latest <= if(max(filed) OVER latest = period_date, 1, 3)
), weights AS (
    SELECT commodity, period_date, filed = period_date AS is_filed, sum(weight) / n AS weight
    FROM (SELECT *, count(*) OVER (PARTITION BY reportercode, period_date) AS n FROM sources)
    JOIN flows USING (reportercode, filed) GROUP BY commodity, period_date, reportercode, is_filed, n
)
SELECT commodity, period_date, coalesce(sum(weight) FILTER (is_filed), 0) AS reported_netwgt,
       coalesce(sum(weight) FILTER (NOT is_filed), 0) AS estimated_netwgt, coalesce(sum(weight), 0) AS total_netwgt,
       count(*) FILTER (NOT is_filed AND weight > 0) AS missing_reporters
FROM (SELECT DISTINCT commodity, unnest((SELECT list(period_date) FROM months)) AS period_date FROM flows)
LEFT JOIN weights USING (commodity, period_date) WHERE commodity IS NOT NULL GROUP BY 1, 2
"""

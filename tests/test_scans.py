"""Tests for how many times each job scans its fact tables, across all Spark actions it triggers."""

import pytest

from chokepoint.catalog import JOBS
from chokepoint.sources.raw import read_table
from chokepoint.sources.schemas import RAW_SCHEMAS

SINGLE_SCAN_COUNTS = dict.fromkeys(
    ["price_bars", "news_stories", "freight_quotes", "customs_lines", "trade_exports"],
    1,
)

# supply_reports is scanned once for each of its three feeds.
EXPECTED_SCAN_COUNTS = {
    "supply_detail": {"supply_reports": 3},
    "price_score": {"price_bars": 1},
    "risk_board_changes": SINGLE_SCAN_COUNTS | {"supply_reports": 3},
    "score_rule_changes": {"news_stories": 1, "trade_exports": 1, "supply_reports": 3},
    "export_lane_change": {"trade_exports": 1},
    "export_unit_value_outliers": {"trade_exports": 3},
}


@pytest.mark.parametrize("name", EXPECTED_SCAN_COUNTS)
def test_fact_table_scan_counts_match_expected(spark, tiny_dir, name):
    def with_scan_counter(df, counter):
        def count_scan(batches):
            counter.add(1)
            yield from batches

        return df.coalesce(1).mapInArrow(count_scan, df.schema)

    scan_counters = {
        table: spark.sparkContext.accumulator(0) for table in EXPECTED_SCAN_COUNTS[name]
    }
    for table in RAW_SCHEMAS:
        df = read_table(spark, tiny_dir, table)
        (
            with_scan_counter(df, scan_counters[table])
            if table in scan_counters
            else df
        ).createOrReplaceGlobalTempView(table)
    JOBS[name](spark, "catalog:global_temp").toArrow()
    assert {
        table: counter.value for table, counter in scan_counters.items()
    } == EXPECTED_SCAN_COUNTS[name]

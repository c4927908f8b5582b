"""Persisted trade tables: the release log, row-level exports and incrementally updated monthly totals."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, trunc

from chokepoint.functions.dates import (
    COMPACT_DATE,
    COMPACT_MONTH,
    DAY_FIRST,
    YEAR_FIRST,
    parse_timestamp,
)
from chokepoint.operators.cleaning import conform_to_schema
from chokepoint.operators.joins import broadcast_if_small, link_dimension
from chokepoint.operators.series import latest_versions
from chokepoint.plans.dimensions.crosswalk import JOIN_COLUMNS, read_crosswalk
from chokepoint.plans.trade.flows import OTHER, filter_bilateral_flows, with_commodity
from chokepoint.sources.datasets import Dataset
from chokepoint.sources.raw import read_table, read_tables, stream_table
from chokepoint.sources.schemas import RAW_SCHEMAS
from chokepoint.sources.stored import StoredTable, resolve_output_dir
from chokepoint.streaming.deliveries import process_batches_by_cutoff

# Default cutoff marking the end of the first batch of exports.
EXPORT_CUTOFFS = (datetime(2025, 4, 1),)

RECORD_KEY = (
    "period",
    "reportercode",
    "partnercode",
    "partner2code",
    "cmdcode",
    "customscode",
    "motcode",
)

# Deduplication keeps the version of a record that sorts highest by these columns, in order.
PRECEDENCE_COLUMNS = ("loaded_at", "netwgt", "primaryvalue")

# Both datasets publish flags as 1 or 0 so that charts can sum them.
TRADE_AVAILABILITY = Dataset(
    "trade_availability",
    f"""{RAW_SCHEMAS["trade_releases"].replace("boolean", "bigint")},
    period_date date, prev_periods_date date, lastreleased_ts timestamp_ntz""",
)
EXPORT_DETAIL = Dataset(
    "export_detail",
    """typecode string, freqcode string, refperiodid string, refyear bigint, refmonth bigint, period string,
    reportercode bigint, reporteriso string, reporterdesc string, flowcode string, flowdesc string,
    partnercode bigint, partneriso string, partnerdesc string, partner2code bigint, partner2iso string,
    partner2desc string, classificationcode string, classificationsearchcode string,
    isoriginalclassification bigint, cmdcode bigint, cmddesc string, aggrlevel bigint, isleaf bigint,
    customscode string, customsdesc string, moscode bigint, motcode bigint, motdesc string,
    qtyunitcode bigint, qtyunitabbr string, qty double, isqtyestimated bigint, altqtyunitcode bigint,
    altqtyunitabbr string, altqty double, isaltqtyestimated bigint, netwgt double, isnetwgtestimated bigint,
    grosswgt double, isgrosswgtestimated bigint, cifvalue double, fobvalue double, primaryvalue double,
    legacyestimationflag bigint, isreported bigint, isaggregate bigint, cmd_code bigint,

    datasetcode bigint, release_typecode string, release_freqcode string, release_period string,
    release_reportercode bigint, release_reporteriso string, release_reporterdesc string,
    release_classificationcode string, release_classificationsearchcode string,
    release_isoriginalclassification bigint, isextendedflowcode bigint, isextendedpartnercode bigint,
    isextendedpartner2code bigint, isextendedcmdcode bigint, isextendedcustomscode bigint,
    isextendedmotcode bigint, totalrecords bigint, datasetchecksum bigint, firstreleased string,
    lastreleased string, totalrecords_prev bigint, prev_periods bigint, totalrecords_normalized double,

    sub_commodity string, mapped_commodity_name string, hs_name string, hs_code bigint, date date,
    commodity string""",
)


def parse_releases(trade_releases: DataFrame) -> DataFrame:
    """Parse each release's two periods as dates and its release time as a timestamp, ignoring any UTC offset."""
    parsed = trade_releases.withColumns(
        {
            "period_date": COMPACT_MONTH.read(col("period")),
            "prev_periods_date": COMPACT_MONTH.read(col("prev_periods").cast("string")),
            "lastreleased_ts": parse_timestamp(
                col("lastreleased"), DAY_FIRST, YEAR_FIRST
            ),
        }
    )
    return conform_to_schema(parsed, TRADE_AVAILABILITY.columns)


def enrich_exports(
    trade_exports: DataFrame,
    trade_releases: DataFrame,
    code_maps: DataFrame,
    crosswalk: DataFrame,
) -> DataFrame:
    """Join exports to all matching crosswalk entries on HS code and all matching releases on reporter and period.

    Unmatched exports and crosswalk entries are kept. Release columns that collide with export columns are prefixed.
    """
    column_renames = {
        name: f"release_{name}"
        for name in trade_releases.columns
        if name in trade_exports.columns
    }
    releases = broadcast_if_small(trade_releases.withColumnsRenamed(column_renames))
    crosswalk_entries = crosswalk.select(*JOIN_COLUMNS)
    with_crosswalk = link_dimension(
        trade_exports, crosswalk_entries, "cmdcode", "hs_code"
    )
    with_releases = with_crosswalk.join(
        releases,
        expr("reportercode = release_reportercode AND period = release_period"),
        "left",
    )
    enriched = with_commodity(with_releases, code_maps, OTHER).withColumn(
        "date", col("refperiodid").cast("string")
    )
    return conform_to_schema(enriched, EXPORT_DETAIL.columns, dates=[COMPACT_DATE])


def export_tables(
    spark: SparkSession, output_dir: str
) -> tuple[StoredTable, StoredTable]:
    """Declare the tables for current export records and their monthly totals, both partitioned by quarter."""
    records_schema = """period string, reportercode bigint, partnercode bigint, partner2code bigint, cmdcode bigint,
        customscode string, motcode bigint, loaded_at timestamp_ntz, netwgt double, primaryvalue double, quarter date"""
    totals_schema = """reportercode bigint, cmdcode bigint, period string, record_count bigint, total_netwgt double,
        total_value double, quarter date"""
    return (
        StoredTable.declare(
            spark, output_dir, "current_export_records", records_schema, "quarter"
        ),
        StoredTable.declare(
            spark, output_dir, "export_totals", totals_schema, "quarter"
        ),
    )


def merge_exports(
    records: StoredTable, totals: StoredTable, delivery: DataFrame, label: str
) -> None:
    """Upsert a batch of records, keeping the latest version of each, then recompute totals for affected quarters.

    Totals are recomputed from the stored records, so a rerun recovers from a failure between the two writes.
    """
    merge_keys = ["quarter", *RECORD_KEY]
    updates = filter_bilateral_flows(delivery).withColumn(
        "quarter", trunc(COMPACT_MONTH.read(col("period")), "quarter")
    )
    updates = updates.select(*merge_keys, *PRECEDENCE_COLUMNS)
    merged_records = records.merge(
        updates, lambda df: latest_versions(df, merge_keys, PRECEDENCE_COLUMNS), label
    )
    updated_totals = merged_records.groupBy(
        "quarter", "reportercode", "cmdcode", "period"
    ).agg(
        count("*").alias("record_count"),
        F.sum("netwgt").alias("total_netwgt"),
        F.sum("primaryvalue").alias("total_value"),
    )
    totals.replace_partitions(updated_totals, label)


def trade_availability(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log of each trade reporter's releases, with parsed periods and timestamps."""
    return TRADE_AVAILABILITY.publish(
        parse_releases(read_table(spark, input_dir, "trade_releases")), output_dir
    )


def export_detail(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """Write every export row, enriched with its release, crosswalk entries, date and commodity."""
    tables = read_tables(
        spark, input_dir, "trade_exports", "trade_releases", "code_maps"
    )
    return EXPORT_DETAIL.publish(
        enrich_exports(*tables, crosswalk or read_crosswalk(spark, input_dir)),
        output_dir,
    )


def export_totals_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = EXPORT_CUTOFFS,
) -> DataFrame:
    """Incrementally update the monthly export totals with late-arriving records and corrections."""
    export_stream = stream_table(spark, input_dir, "trade_exports").select(
        *RECORD_KEY, *PRECEDENCE_COLUMNS, "isaggregate"
    )
    records, totals = export_tables(spark, resolve_output_dir(spark, output_dir))
    process_batches_by_cutoff(
        export_stream, totals, cutoffs, partial(merge_exports, records, totals)
    )
    return totals.read().drop("quarter")

"""Streaming sessionization of coded events into bursts of activity."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, expr, trunc

from chokepoint.functions.numbers import sum_columns
from chokepoint.operators.cleaning import union_feeds
from chokepoint.operators.joins import broadcast_if_small
from chokepoint.plans.events.tables import get_dated_events, report_count
from chokepoint.session import releasing_stages, stage
from chokepoint.settings import FILES_PER_BATCH
from chokepoint.sources.raw import stream_table
from chokepoint.sources.stored import StoredTable, resolve_output_dir
from chokepoint.streaming.runner import run_stream

# Maximum gap in days between a subject's consecutive events within one burst.
BURST_GAP_DAYS = 3


def unite_bursts(spans: DataFrame) -> DataFrame:
    """Merge each subject's date intervals (single events or stored bursts) that are at most `BURST_GAP_DAYS` apart.

    Identical intervals are pre-aggregated, so the date range bounds the window partition size even for skewed subjects.
    """
    sum_exprs = sum_columns("events", "reports")
    subject_window = Window.partitionBy("subject").orderBy("first_day", "last_day")
    max_previous_end = F.max("last_day").over(
        subject_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("subject", "first_day", "last_day")
        .agg(*sum_exprs)
        .withColumn(
            "after_gap", datediff("first_day", max_previous_end) > BURST_GAP_DAYS
        )
        .withColumn("burst", count_if("after_gap").over(subject_window))
        .groupBy("subject", "burst")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            *sum_exprs,
        )
    )


def merge_bursts(table: StoredTable, spans: DataFrame, label: str) -> None:
    """Merge new intervals into the stored bursts, which are partitioned by the quarter of their end date.

    A quarter is rewritten only if a new interval, or a stored burst within the gap threshold of one, ends in it.
    """
    quarter = trunc("last_day", "quarter")
    with releasing_stages(table.spark):
        if quarters := table.partitions():
            spans = stage(unite_bursts(spans).withColumn("quarter", quarter))
            quarters &= _get_affected_quarters(table, quarters, spans)
        bursts_df = unite_bursts(union_feeds(table.read(quarters), spans))
        table.replace_partitions(
            bursts_df.withColumn("quarter", quarter), label, also=quarters
        )


def stream_event_bursts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str = "",
) -> DataFrame:
    """Incrementally sessionize each subject's events into bursts. A late-arriving event can merge two bursts."""
    ddl = "subject string, first_day date, last_day date, events bigint, reports decimal(38, 0), quarter date"
    table = StoredTable.declare(
        spark, resolve_output_dir(spark, output_dir), "event_bursts", ddl, "quarter"
    )
    events_df = get_dated_events(
        stream_table(spark, input_dir, "geo_events", files_per_batch).filter(
            "subject != ''"
        )
    )
    spans = events_df.withColumn("reports", report_count()).selectExpr(
        "subject", "day AS first_day", "day AS last_day", "1 AS events", "reports"
    )
    run_stream(spans, table, partial(merge_bursts, table), every)
    return (
        table.read()
        .drop("quarter")
        .withColumn("reports", col("reports").try_cast("bigint"))
    )


def _get_affected_quarters(
    table: StoredTable, existing: set[str], spans: DataFrame
) -> set[str]:
    """Return the quarters of the new intervals and of any stored bursts that they could merge with.

    Intervals are aggregated by subject and quarter, so each stored burst is compared with at most one row per quarter.
    """
    start = F.min("first_day") - BURST_GAP_DAYS
    end = F.max("last_day") + BURST_GAP_DAYS
    quarter_str = col("quarter").cast("string")
    min_starts = dict(
        spans.groupBy(quarter_str).agg(trunc(start, "quarter").cast("string")).collect()
    )
    if not min_starts:
        return set()
    bursts_df = table.read(
        quarter
        for quarter in existing - min_starts.keys()
        if quarter >= min(min_starts.values())
    )
    bounds_df = spans.groupBy(col("subject").alias("actor"), "quarter").agg(
        start.alias("start"), end.alias("end")
    )
    overlap_condition = expr(
        "subject = actor AND first_day <= end AND last_day >= start"
    )
    overlapping_df = bursts_df.join(
        broadcast_if_small(bounds_df.drop("quarter")), overlap_condition, "left_semi"
    )
    return min_starts.keys() | {
        quarter
        for (quarter,) in overlapping_df.select(quarter_str).distinct().collect()
    }

"""Agricultural reports with previous-report columns, updated incrementally as late and corrected reports arrive."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trunc

from chokepoint.functions.dates import month_start
from chokepoint.functions.numbers import percent_change
from chokepoint.operators.cleaning import union_feeds
from chokepoint.operators.ordering import SLICE, with_adjacent_rows, slice_long_series
from chokepoint.operators.series import latest_versions
from chokepoint.plans.supply.farm import AGRI_BALANCE, REPORT_CUTOFFS
from chokepoint.session import stage
from chokepoint.sources.datasets import Dataset
from chokepoint.sources.raw import filter_feeds, stream_table
from chokepoint.sources.stored import StoredTable, resolve_output_dir
from chokepoint.streaming.deliveries import process_batches_by_cutoff

SERIES = ("commodity_code", "country_code", "attribute_id")
PERIOD = ("calendar_year", "month")

# Deduplication order: for each series and month, keep the report that sorts highest by these columns.
PRECEDENCE = (
    "loaded_at",
    "value",
    "curr_date",
    "converted_value",
    "commodity_description",
    "country_name",
    "unit_id",
    "unit_description",
    "attribute_description",
)

# Maps each lag column to its source column in the previous report.
_PREVIOUS = {
    "prev_date": "curr_date",
    "prev_month": "month",
    "prev_year": "calendar_year",
    "value_prev": "value",
}

_KEY = (*SERIES, *PERIOD, "quarter")

AGRI_PREVIOUS_REPORTS = Dataset(
    "agri_previous_reports",
    """commodity_code bigint, country_code string, commodity_description string, country_name string, unit_id bigint,
    unit_description string, attribute_id bigint, attribute_description string, month bigint, calendar_year bigint,
    value double, curr_date string, prev_date string, prev_month bigint, prev_year bigint, value_prev double,
    monthly_change double, percent_change double, converted_value double, loaded_at timestamp_ntz, quarter date""",
    roles=AGRI_BALANCE.roles,
)


def link_previous_reports(
    reports_df: DataFrame, probe: DataFrame | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to one report per series and month, then add lag columns and the change from the previous report.

    Year and month must be non-null. `probe` is an optional, cheaper DataFrame for estimating series sizes. Columns in
    `keep` are retained in the output and used as final tie-breakers.
    """
    deduplicate = partial(latest_versions, keys=_KEY, precedence=[*PRECEDENCE, *keep])
    latest_df = slice_long_series(
        deduplicate(reports_df), SERIES, PERIOD, (probe or reports_df).select(*SERIES)
    )
    if SLICE not in latest_df.columns:
        # Every series fits in one task, including duplicates, so deduplication and the lag can share one shuffle.
        latest_df = deduplicate(reports_df.repartition(*SERIES))
    lagged_df = with_adjacent_rows(
        latest_df, SERIES, PERIOD, list(_PREVIOUS.values()), has_nulls=False
    )
    value = col("value")
    previous = col("before.value")
    change_columns = {
        "monthly_change": value - previous,
        "percent_change": percent_change(value, previous),
    }
    lag_columns = {name: col("before")[source] for name, source in _PREVIOUS.items()}
    return lagged_df.withColumns(lag_columns | change_columns).select(
        *AGRI_PREVIOUS_REPORTS.schema().names, *keep
    )


def get_changed_reports(stored_df: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return the rows a batch inserts or updates, with lag columns. Stage `delivery`, as it is read several times.

    Rows before the batch's earliest month cannot change. The latest such row in each series is still used as input,
    regardless of age, but only with the columns needed for the next report's lag values.
    """
    first_year, first_month = delivery.agg(F.min(struct(*PERIOD))).first()[0] or (
        None,
        None,
    )
    year, month = map(col, PERIOD)
    is_earlier = (year < first_year) | ((year == first_year) & (month < first_month))
    lookback_df = latest_versions(
        stored_df.filter(is_earlier), SERIES, [*PERIOD, "curr_date", "value"]
    )
    candidates_df = stored_df.filter(~is_earlier).select(*delivery.columns, *_PREVIOUS)

    batch_series_df = delivery.select(struct(*SERIES).alias("series")).distinct()
    existing_df = union_feeds(candidates_df, lookback_df).join(
        batch_series_df, struct(*SERIES) == col("series"), "left_semi"
    )
    lag_struct = struct(*_PREVIOUS)
    reports_df = union_feeds(
        existing_df.select(*delivery.columns, lag_struct.alias("stored_link")), delivery
    )
    lagged_df = link_previous_reports(
        reports_df, probe=union_feeds(candidates_df, delivery), keep=["stored_link"]
    )
    # Incoming rows have a null `stored_link`, so ties keep the stored copy and any retained incoming row is a change.
    return lagged_df.filter(~lag_struct.eqNullSafe(col("stored_link"))).drop(
        "stored_link"
    )


def merge_reports(table: StoredTable, delivery: DataFrame, label: str) -> None:
    """Upsert a batch and update the lag columns, rewriting only the quarter partitions with changed rows."""
    if not table.partitions():
        table.replace_partitions(link_previous_reports(delivery), label)
        return
    changed_df = stage(get_changed_reports(table.read(), stage(delivery)))
    precedence = ["is_new", *changed_df.drop(*_KEY).columns]
    table.merge(
        changed_df.withColumn("is_new", lit(True)),
        lambda df: latest_versions(df, _KEY, precedence),
        label,
    )


def agri_previous_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = REPORT_CUTOFFS,
) -> DataFrame:
    """Maintain each monthly agricultural value alongside its previous report, handling late and corrected data."""
    path = f"{resolve_output_dir(spark, output_dir)}/{AGRI_PREVIOUS_REPORTS.name}"
    table = StoredTable(spark, path, AGRI_PREVIOUS_REPORTS.schema(), "quarter")
    stream_df = (
        filter_feeds(stream_table(spark, input_dir, "supply_reports"), "agri")
        .filter("calendar_year IS NOT NULL AND month BETWEEN 1 AND 12")
        .withColumnRenamed("date", "curr_date")
        .withColumn("quarter", trunc(month_start(*map(col, PERIOD)), "quarter"))
    )
    process_batches_by_cutoff(
        stream_df.select(*_KEY, *PRECEDENCE),
        table,
        cutoffs,
        partial(merge_reports, table),
    )
    return table.read().drop("loaded_at", "quarter")

"""Streaming jobs for physical supply data: customs lines and oil reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    desc,
    lead,
    lit,
    row_number,
    to_date,
)

from chokepoint.functions.numbers import percent_change, sum_columns
from chokepoint.operators.series import latest_versions
from chokepoint.plans.customs.lines import (
    get_dated_lines,
    line_quantity,
    with_commodity,
    year_and_month,
)
from chokepoint.plans.supply.reports import CHANGE_CAP, get_oil_flows
from chokepoint.settings import FILES_PER_BATCH
from chokepoint.sources.raw import read_table, stream_table
from chokepoint.sources.stored import StoredTable, resolve_output_dir
from chokepoint.streaming.runner import merge_stream_into

# A customs line is late if it is loaded at least this many calendar months after its report month.
LATE_MONTHS = 2

OIL_SERIES_KEY = ("energy_product", "ref_area", "flow_breakdown")


def stream_import_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str = "",
) -> DataFrame:
    """Incrementally aggregate customs lines into monthly import totals and late-arrival counts per commodity."""
    schema = "commodity string, year bigint, month bigint, line_count bigint, total_quantity double, late_lines bigint"
    table = StoredTable.declare(
        spark, resolve_output_dir(spark, output_dir), "import_totals", schema
    )
    lines = get_dated_lines(
        stream_table(spark, input_dir, "customs_lines", files_per_batch)
    )
    measures = {
        "line_count": lit(1),
        "total_quantity": coalesce(line_quantity(), lit(0.0)),
        "late_lines": (
            to_date("loaded_at") >= add_months("report_date", LATE_MONTHS)
        ).cast("int"),
    }
    increments = (
        with_commodity(lines, read_table(spark, input_dir, "code_maps"))
        .filter("commodity IS NOT NULL")
        .withColumns(measures)
        .select("commodity", *year_and_month(), *measures)
    )

    def aggregate_totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy("commodity", "year", "month").agg(*sum_columns(*measures))

    return merge_stream_into(increments, table, aggregate_totals, every)


def newest_oil_figures(rows: DataFrame) -> DataFrame:
    """Merge new reports and stored rows into one row per series, with the values for its two latest report dates.

    Both load timestamps are retained so that a later correction can replace either value. Older dates are
    dropped because they can never be among the latest two again.
    """
    observations = rows.selectExpr(
        *OIL_SERIES_KEY,
        """stack(2, report_date, current_value, loaded_at, prev_date, previous_value, prev_loaded_at)
        AS (report_date, current_value, loaded_at)""",
    ).filter("report_date IS NOT NULL")
    deduplicated = latest_versions(
        observations, [*OIL_SERIES_KEY, "report_date"], ["loaded_at", "current_value"]
    )
    newest_first = Window.partitionBy(*OIL_SERIES_KEY).orderBy(desc("report_date"))
    prev_columns = {
        "prev_date": "report_date",
        "previous_value": "current_value",
        "prev_loaded_at": "loaded_at",
    }
    return (
        deduplicated.withColumns(
            {
                name: lead(source).over(newest_first)
                for name, source in prev_columns.items()
            }
        )
        .withColumn("age", row_number().over(newest_first))
        .filter("age = 1")
        .withColumn(
            "pct_change",
            percent_change(col("current_value"), col("previous_value"), CHANGE_CAP),
        )
    )


def stream_oil_latest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str = "",
) -> DataFrame:
    """Upsert the latest value and percent change of each oil series as reports and corrections arrive."""
    schema = """energy_product string, ref_area string, flow_breakdown string, report_date date, current_value double,
        prev_date date, previous_value double, pct_change double, loaded_at timestamp_ntz,
        prev_loaded_at timestamp_ntz"""
    table = StoredTable.declare(
        spark, resolve_output_dir(spark, output_dir), "latest_oil_figures", schema
    )
    reports = get_oil_flows(
        stream_table(spark, input_dir, "supply_reports", files_per_batch)
    ).select(
        *OIL_SERIES_KEY, "report_date", col("value").alias("current_value"), "loaded_at"
    )
    return merge_stream_into(reports, table, newest_oil_figures, every).drop(
        "loaded_at", "prev_loaded_at"
    )

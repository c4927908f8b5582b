"""Customs line tables: the fully decoded detail, and a month-partitioned table for incremental loads."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from chokepoint.plans.customs.lines import (
    GOODS_MAP,
    get_dated_lines,
    line_month,
    line_quantity,
    with_commodity,
    with_country,
)
from chokepoint.session import run_concurrently
from chokepoint.sources.datasets import Dataset
from chokepoint.sources.raw import landed_since, read_tables, stream_table
from chokepoint.sources.schemas import RAW_SCHEMAS
from chokepoint.sources.stored import StoredTable, resolve_output_dir
from chokepoint.streaming.deliveries import process_batches_by_cutoff

# Default batch boundary: the load time at which the first batch of lines ends.
LINE_CUTOFFS = (datetime(2025, 4, 1),)

CUSTOMS_DETAIL = Dataset(
    "customs_detail",
    """autonomytype string, autonomytypeid bigint, category string, currencycode string, customshouse string,
    customsitem_2_digits string, customsitem_6_digits string, customsitem_8_digits string, date string,
    description string, exempt_customsitem string, generalcustomstax string,
    governmentproceduretypeenglishname string, governmentproceduretypename string,
    istradeagreementwithquota string, month string, currencyamount string, origin_country string,
    purchasetax string, quantity double, quantity_measurementunitid string, quantity_measurementunitname string,
    termsofsale string, tradeagreementname string, vat string, year string, report_date date, commodity string,
    country string""",
)


def decode_lines(
    customs_lines: DataFrame, code_maps: DataFrame, goods_map: str = GOODS_MAP
) -> DataFrame:
    """Parse each line's quantity and add its report month, commodity and country name. Unmapped lines are kept."""
    lines = with_country(with_commodity(customs_lines, code_maps, goods_map), code_maps)
    return lines.withColumns(
        {"quantity": line_quantity(), "report_date": line_month()}
    ).drop("loaded_at")


def customs_detail(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    goods_map: str = GOODS_MAP,
) -> DataFrame:
    """Write the decoded customs lines for drill-down from the import score to individual declarations."""
    lines = decode_lines(
        *read_tables(spark, input_dir, "customs_lines", "code_maps"), goods_map
    )
    return CUSTOMS_DETAIL.publish(lines, output_dir)


def customs_month_reload(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = LINE_CUTOFFS,
) -> DataFrame:
    """Append new batches to the month-partitioned table and summarize the changes since the last cutoff.

    The load is idempotent: each batch is appended once, and only to the partitions it has lines for.
    Lines without a valid month go to a quarantine table.
    """
    raw_stream = stream_table(spark, input_dir, "customs_lines")
    base_dir = resolve_output_dir(spark, output_dir)
    schema = RAW_SCHEMAS["customs_lines"]
    monthly_table = StoredTable.declare(
        spark,
        base_dir,
        "customs_by_month",
        f"{schema}, report_date date",
        "report_date",
    )
    quarantine_table = StoredTable.declare(
        spark, base_dir, "customs_quarantine", schema
    )

    def append_batch(batch: DataFrame, batch_label: str) -> None:
        append_valid = partial(
            monthly_table.append, get_dated_lines(batch), batch_label
        )
        append_invalid = partial(
            quarantine_table.append, batch.filter(line_month().isNull()), batch_label
        )
        run_concurrently(spark, {"dated": append_valid, "undated": append_invalid})

    process_batches_by_cutoff(raw_stream, monthly_table, cutoffs, append_batch)
    is_added = landed_since(max(cutoffs)) if cutoffs else lit(True)
    monthly_summary = (
        monthly_table.read()
        .groupBy("report_date")
        .agg(
            count("*").alias("line_count"),
            F.sum(line_quantity()).alias("total_quantity"),
            count_if(is_added).alias("added_lines"),
        )
    )
    added_count = col("added_lines")
    change_type = (
        when(added_count == 0, "untouched")
        .when(added_count == col("line_count"), "new")
        .otherwise("amended")
    )
    return monthly_summary.withColumn("change", change_type)

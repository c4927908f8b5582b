"""Commodity crosswalk: maps between the names and codes that different feeds use for the same commodity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, least, lit, when

from chokepoint.operators.cleaning import conform_to_schema, union_feeds
from chokepoint.sources.datasets import Dataset
from chokepoint.sources.raw import filter_feeds, read_table, read_tables

CROSSWALK = Dataset(
    "crosswalk",
    """sub_commodity string, mapped_commodity_name string, hs_name string, hs_code bigint,
    news_commodity string, price_commodity string, supply_commodity string, supply_sub_commodity string""",
)

# Columns added to every dataset that is joined to the crosswalk.
JOIN_COLUMNS = ("sub_commodity", "mapped_commodity_name", "hs_name", "hs_code")


def read_crosswalk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw crosswalk and parse `hs_code` as a number. Duplicate rows and keys are kept."""
    return conform_to_schema(
        read_table(spark, input_dir, "commodity_crosswalk"), CROSSWALK.columns
    )


def store_crosswalk(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed crosswalk for downstream datasets to join to."""
    return CROSSWALK.publish(read_crosswalk(spark, input_dir), output_dir)


def audit_fanout(
    price_bars: DataFrame, trade_exports: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Count the fact, crosswalk and expected output rows per join key, without running the join."""

    def select_join_keys(
        df: DataFrame, join_name: str, key_column: str, is_fact: bool
    ) -> DataFrame:
        join_key = col(key_column).cast("string").alias("link_value")
        return df.select(
            lit(join_name).alias("link"), join_key, lit(is_fact).alias("is_fact")
        )

    join_keys = union_feeds(
        select_join_keys(
            filter_feeds(price_bars, "commodity"), "price", "commodity", is_fact=True
        ),
        select_join_keys(crosswalk, "price", "price_commodity", is_fact=False),
        select_join_keys(trade_exports, "export", "cmdcode", is_fact=True),
        select_join_keys(crosswalk, "export", "hs_code", is_fact=False),
    )
    counts = (
        join_keys.filter("link_value IS NOT NULL")
        .groupBy("link", "link_value")
        .agg(
            count_if("is_fact").alias("fact_rows"),
            count_if(~col("is_fact")).alias("crosswalk_rows"),
        )
    )
    fact_rows = col("fact_rows")
    dim_rows = col("crosswalk_rows")
    status = (
        when(dim_rows == 0, "no_entry")
        .when(fact_rows == 0, "no_facts")
        .when(dim_rows > 1, "multiplied")
    )
    joined_rows = when(least(fact_rows, dim_rows) > 0, fact_rows * dim_rows).otherwise(
        fact_rows + dim_rows
    )
    return counts.withColumns(
        {"linked_rows": joined_rows, "status": status.otherwise("single")}
    )


def crosswalk_fanout_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the fan-out and unmatched keys from joining prices and exports to the crosswalk."""
    fact_tables = read_tables(spark, input_dir, "price_bars", "trade_exports")
    return audit_fanout(*fact_tables, read_crosswalk(spark, input_dir))

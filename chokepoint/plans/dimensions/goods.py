"""Consistency audit of the code maps that assign imported goods to commodities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    size,
    sort_array,
)

from chokepoint.functions.numbers import read_whole
from chokepoint.operators.lookups import get_code_map, map_codes
from chokepoint.plans.customs.lines import GOODS_MAP, line_quantity
from chokepoint.plans.dimensions.crosswalk import read_crosswalk
from chokepoint.sources.raw import read_tables


def find_conflicts(
    customs_lines: DataFrame,
    code_maps: DataFrame,
    crosswalk: DataFrame,
    goods_map: str = GOODS_MAP,
) -> DataFrame:
    """Return category and goods code combinations that map to multiple commodity names, with their import totals."""
    lookups = {
        "category_name": ("category", "category"),
        "hs8_name": ("customsitem_8_digits", goods_map),
        "hs6_name": ("customsitem_6_digits", "hs6"),
    }
    keys = [code_column for code_column, _ in lookups.values()]
    aggregations = count("*").alias("line_count"), F.sum(line_quantity()).alias(
        "total_quantity"
    )
    goods = customs_lines.groupBy(keys).agg(*aggregations)
    for output_column, (code_column, map_name) in lookups.items():
        goods = map_codes(
            goods, col(code_column), get_code_map(code_maps, map_name), output_column
        )
    entries = crosswalk.selectExpr(
        "hs_code AS code", "mapped_commodity_name AS name"
    ).dropna()
    crosswalk_lookup = entries.groupBy("code").agg(
        sort_array(collect_set("name")).alias("label")
    )
    goods = map_codes(
        goods, read_whole(col("customsitem_6_digits")), crosswalk_lookup, "linked"
    )
    commodity_names = array_union(array(*lookups), coalesce("linked", array()))
    return goods.select(
        *keys,
        *lookups,
        array_join("linked", "; ").alias("crosswalk_names"),
        size(array_compact(commodity_names)).cast("bigint").alias("name_count"),
        "line_count",
        "total_quantity",
    ).filter("name_count > 1")


def goods_map_conflicts(
    spark: SparkSession, input_dir: str, goods_map: str = GOODS_MAP
) -> DataFrame:
    """Find the imported goods that the goods maps and the crosswalk assign to different commodities."""
    tables = read_tables(spark, input_dir, "customs_lines", "code_maps")
    return find_conflicts(*tables, read_crosswalk(spark, input_dir), goods_map)

"""World market metrics per commodity: top exporters, trade lane counts, unit values and exporter clusters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_double,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from chokepoint.operators.clustering import refine_clusters
from chokepoint.operators.lookups import get_code_map
from chokepoint.operators.series import with_period_change
from chokepoint.operators.sketches import build_partial_sketches
from chokepoint.plans.trade.flows import (
    LANE_KEY,
    OTHER,
    filter_bilateral_flows,
    get_shipments,
    with_commodity,
    with_unit_value,
)
from chokepoint.session import checkpoint
from chokepoint.sources.raw import read_tables

# 2^14 registers give a standard error of 0.8%.
LANE_SKETCH_BITS = 14

# A KLL sketch is exact up to this many values, with a rank error of about 0.15% beyond that.
QUANTILE_SKETCH_SIZE = 2000


def rank_exporters(
    trade_exports: DataFrame, code_maps: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` reporters by weight per commodity and year, with market share and prior-year rank."""
    totals = (
        get_shipments(trade_exports.filter("refyear IS NOT NULL"), code_maps)
        .groupBy("commodity", "refyear", "reportercode")
        .agg(F.sum("netwgt").alias("total_netwgt"))
    )
    market_window = Window.partitionBy("commodity", "refyear")
    ranked = totals.withColumns(
        {
            "position": row_number()
            .over(market_window.orderBy(desc("total_netwgt"), "reportercode"))
            .cast("bigint"),
            "share_pct": col("total_netwgt")
            / F.sum("total_netwgt").over(market_window)
            * 100,
        }
    )
    exporter_keys = ["commodity", "reportercode"]
    return (
        with_period_change(
            ranked,
            exporter_keys,
            "refyear",
            "position",
            previous="prev_position",
            adjacent=lambda year: year - 1,
        )
        .filter(col("position") <= top_n)
        .select(
            "commodity",
            "refyear",
            "position",
            "reportercode",
            "total_netwgt",
            "share_pct",
            "prev_position",
        )
    )


def estimate_lanes(trade_exports: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct lane counts per commodity and year, plus an all-years rollup.

    The rollup has a null year and merges the yearly sketches, so the rows are read and hashed only once.
    """
    flows = with_commodity(
        filter_bilateral_flows(trade_exports).dropna(subset=["refyear", *LANE_KEY]),
        code_maps,
        OTHER,
    )
    yearly_sketches = build_partial_sketches(
        flows,
        ["commodity", "refyear"],
        hll_sketch_agg(xxhash64(*LANE_KEY), LANE_SKETCH_BITS),
    )
    return yearly_sketches.groupingSets(
        [["commodity", "refyear"], ["commodity"]], "commodity", "refyear"
    ).agg(
        F.sum("records").alias("record_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("lanes"),
    )


def estimate_unit_values(trade_exports: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of value per kilogram for each commodity and year."""
    group_keys = ["commodity", "refyear"]
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    flows = with_commodity(
        with_unit_value(filter_bilateral_flows(trade_exports)), code_maps, OTHER
    )
    sketches = build_partial_sketches(
        flows, group_keys, kll_sketch_agg_double("unit_value", QUANTILE_SKETCH_SIZE)
    )
    merged = sketches.groupBy(group_keys).agg(
        F.sum("records").alias("record_count"),
        expr("kll_merge_agg_double(sketch) AS sketch"),
    )
    quantile_exprs = (
        f"kll_sketch_get_quantile_double(sketch, {probability}D) AS {name}"
        for name, probability in probabilities.items()
    )
    return merged.selectExpr(*group_keys, "record_count", *quantile_exprs)


def cluster_exporters(
    trade_exports: DataFrame, code_maps: DataFrame, num_clusters: int = 6
) -> DataFrame:
    """Cluster reporters with k-means, using each commodity's share of their export weight as features.

    Clusters are initialized by top commodity, so the result is deterministic and no worse than that baseline.
    """
    flows = get_shipments(trade_exports, code_maps)
    weights = flows.groupBy("reportercode", "commodity").agg(
        F.sum("netwgt").alias("netwgt")
    )
    commodity_labels = (
        get_code_map(code_maps, "hs6").agg(sort_array(collect_set("label"))).scalar()
    )
    # The collected map is bounded: each reporter has at most one entry per lookup label.
    commodity_mixes = weights.groupBy("reportercode").agg(
        F.sum("netwgt").alias("total_netwgt"),
        F.min(struct(-col("netwgt"), "commodity"))["commodity"].alias("leading"),
        map_from_entries(collect_list(struct("commodity", "netwgt"))).alias("mix"),
    )
    feature_vector = expr(
        "transform(axes, axis -> coalesce(mix[axis], 0) / total_netwgt) AS vector"
    )
    profiles = checkpoint(
        commodity_mixes.withColumn("axes", commodity_labels).select(
            "reportercode", "total_netwgt", "leading", feature_vector
        )
    )
    seed_commodities = (
        profiles.groupBy("leading")
        .count()
        .orderBy(desc("count"), "leading")
        .head(num_clusters - 1)
    )
    initial_cluster = array_position(
        lit([row.leading for row in seed_commodities]).cast("array<string>"),
        col("leading"),
    )
    clustered = refine_clusters(
        profiles.withColumn("cluster", initial_cluster), num_clusters
    )
    return clustered.select("reportercode", "total_netwgt", "cluster", "distance")


def top_exporters(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the five largest exporters of each commodity and year, with market share and prior-year rank."""
    return rank_exporters(*read_tables(spark, input_dir, "trade_exports", "code_maps"))


def approx_trade_lanes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct trade lanes per commodity; fewer lanes mean fewer supply alternatives."""
    return estimate_lanes(*read_tables(spark, input_dir, "trade_exports", "code_maps"))


def approx_unit_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of each commodity's export value per kilogram."""
    return estimate_unit_values(
        *read_tables(spark, input_dir, "trade_exports", "code_maps")
    )


def exporter_profile_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster exporters by commodity mix to identify potential substitute suppliers."""
    return cluster_exporters(
        *read_tables(spark, input_dir, "trade_exports", "code_maps")
    )

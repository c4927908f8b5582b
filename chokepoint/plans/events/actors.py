"""Event actor analysis: the most frequent actors and the connected components of the actor graph."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, inline, lit

from chokepoint.operators.graphs import connected_components
from chokepoint.operators.joins import attach
from chokepoint.operators.sketches import build_partial_sketches
from chokepoint.sources.raw import read_table


def find_frequent_actors(geo_events: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Find actors whose estimated share of subject and object mentions is at least `min_share`, in a single pass.

    Each task emits a fixed-size sketch instead of its distinct actors, and sketches are merged in two levels.
    The estimation error is less than `min_share / 5` times the total number of mentions.
    """
    mentions = geo_events.select(
        explode(array("subject", "object")).alias("actor")
    ).filter("actor != ''")
    sketch_size = math.ceil(20 / min_share)
    sketches = build_partial_sketches(
        mentions, [], expr(f"approx_top_k_accumulate(actor, {sketch_size})")
    )
    # Group by a constant so that empty input returns no rows; a global aggregate would return one.
    top_actors = sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {math.ceil(2 / min_share)}) AS leaders"
        ),
        F.sum("records").alias("total_mentions"),
    )
    estimates = top_actors.select(
        inline("leaders").alias("actor", "mentions"), "total_mentions"
    )
    return estimates.filter(col("mentions") >= min_share * col("total_mentions"))


def cluster_actors(geo_events: DataFrame) -> DataFrame:
    """Return each actor with the name and size of its connected component.

    Actors that share an event are connected. Each component is named after the actor that sorts first.
    """
    actors = geo_events.selectExpr(
        "nullif(subject, '') AS subject", "nullif(object, '') AS object"
    ).dropna(how="all")
    edges = actors.selectExpr(
        "coalesce(subject, object) AS source", "coalesce(object, subject) AS target"
    )
    nodes = connected_components(edges)
    components = nodes.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    return attach(nodes, components, ["component"]).selectExpr(
        "node AS actor", "group_name", "group_size"
    )


def frequent_event_actors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the actors that account for a significant share of all mentions (heavy hitters)."""
    return find_frequent_actors(read_table(spark, input_dir, "geo_events"))


def event_actor_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find groups of transitively connected actors, through which a disruption could propagate."""
    return cluster_actors(read_table(spark, input_dir, "geo_events"))

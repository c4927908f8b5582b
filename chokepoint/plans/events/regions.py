"""Enrich event actors with country names and regions, which the feed provides only for locations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from chokepoint.operators.cleaning import conform_to_schema, union_feeds
from chokepoint.operators.joins import broadcast_if_small
from chokepoint.operators.lookups import get_code_map
from chokepoint.session import stage
from chokepoint.sources.datasets import COUNTRY, Dataset
from chokepoint.sources.raw import read_tables

_ACTOR_ROLES = ("subject", "object")
_LOCATION_FIELDS = ("country", "country_name", "country_region")

EVENT_ACTOR_REGIONS = Dataset(
    "event_actor_regions",
    """feed string, date date, title string, category string, action_root_name string, subject string,
    subject_country string, subject_country_name string, subject_country_region string, object string,
    object_country string, object_country_name string, object_country_region string, location_country string,
    location_country_region string""",
    roles={
        f"{role}_{field}": COUNTRY
        for role in _ACTOR_ROLES
        for field in _LOCATION_FIELDS
    }
    | {"location_country": COUNTRY, "location_country_region": COUNTRY},
)


def build_country_lookup(geo_events: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Build a lookup from country `code` to `name` and most frequent `region`.

    The name comes from the code map, falling back to the most frequent name in the events.
    """
    mentions = geo_events.selectExpr(
        "location_country AS code",
        "stack(2, 'name', location_country_name, 'region', location_country_region) AS (kind, text)",
    )
    candidates = union_feeds(
        mentions.filter("text != ''").groupBy("code", "kind", "text").count(),
        get_code_map(code_maps, "country").selectExpr(
            "code", "'label' AS kind", "label AS text"
        ),
    )

    def get_most_frequent(kind: str) -> Column:
        return F.min(when(col("kind") == kind, struct(-col("count"), "text")))["text"]

    name = coalesce(get_most_frequent("label"), get_most_frequent("name"))
    return (
        candidates.filter("code != ''")
        .groupBy("code")
        .agg(name.alias("name"), get_most_frequent("region").alias("region"))
    )


def enrich_actor_regions(geo_events: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Parse each event's date and add the country name and region of its subject and object."""
    country_lookup = broadcast_if_small(
        stage(build_country_lookup(geo_events, code_maps))
    )
    events = geo_events
    for role in _ACTOR_ROLES:
        events = events.join(
            country_lookup.toDF(*(f"{role}_{field}" for field in _LOCATION_FIELDS)),
            f"{role}_country",
            "left",
        )
    return conform_to_schema(events, EVENT_ACTOR_REGIONS.columns)


def event_actor_regions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all events with the country and region of both actors, for maps of actor interactions."""
    events = enrich_actor_regions(
        *read_tables(spark, input_dir, "geo_events", "code_maps")
    )
    return EVENT_ACTOR_REGIONS.publish(events, output_dir)

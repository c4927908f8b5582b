"""Live and archived event tables used by the map visualizations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from chokepoint.functions.dates import YEAR_FIRST_PADDED
from chokepoint.functions.numbers import read_whole
from chokepoint.operators.cleaning import conform_to_schema, parse_dates
from chokepoint.sources.datasets import COUNTRY, LATITUDE, LONGITUDE, Dataset
from chokepoint.sources.raw import filter_feeds, read_table

# Both tables have the same columns; the live table keeps its date, codes and counts as strings.
_COLUMNS = """date {day}, title string, snippet string, subject string, subject_type string, subject_country string,
    action string, action_root_code {whole}, action_root_name string, action_code {whole}, action_name string,
    object string, object_type string, object_country string, category string, location string,
    location_country string, location_country_name string, location_country_region string, loc_lat double,
    loc_lon double, cluster_all {whole}, event_count {whole}, data_source string"""
_ROLES = {
    "subject_country": COUNTRY,
    "object_country": COUNTRY,
    "location_country": COUNTRY,
    "location_country_name": COUNTRY,
    "location_country_region": COUNTRY,
    "loc_lat": LATITUDE,
    "loc_lon": LONGITUDE,
}

GEO_EVENTS_LIVE = Dataset(
    "geo_events_live", _COLUMNS.format(day="string", whole="string"), _ROLES
)
GEO_EVENTS_ARCHIVE = Dataset(
    "geo_events_archive", _COLUMNS.format(day="date", whole="bigint"), _ROLES
)


def get_dated_events(geo_events: DataFrame) -> DataFrame:
    """Parse `date` into a `day` column for both feeds, dropping events without a valid date."""
    return parse_dates(
        geo_events, "date", [YEAR_FIRST_PADDED], output="day", required=True
    )


def report_count() -> Column:
    """Return an event's report count, defaulting to 1, as a decimal wide enough to sum without overflow."""
    return coalesce(read_whole(col("event_count")), lit(1)).cast("decimal(38, 0)")


def archived_events(geo_events: DataFrame) -> DataFrame:
    """Return the archived events cast to the archive schema."""
    return conform_to_schema(
        filter_feeds(geo_events, "archive"), GEO_EVENTS_ARCHIVE.columns
    )


def geo_events_live(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the live events as a view with numeric coordinates and geographic roles, without copying them."""
    events = filter_feeds(read_table(spark, input_dir, "geo_events"), "live")
    return GEO_EVENTS_LIVE.publish_view(
        conform_to_schema(events, GEO_EVENTS_LIVE.columns)
    )


def geo_events_archive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archived events with typed columns and geographic roles."""
    return GEO_EVENTS_ARCHIVE.publish(
        archived_events(read_table(spark, input_dir, "geo_events")), output_dir
    )

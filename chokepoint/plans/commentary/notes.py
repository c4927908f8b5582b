"""Commentary tables displayed alongside the scores on the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chokepoint.functions import dates
from chokepoint.functions.names import apply_aliases
from chokepoint.operators.cleaning import (
    canonicalize_names,
    conform_to_schema,
    parse_dates,
)
from chokepoint.operators.joins import pair_feeds
from chokepoint.sources.datasets import COUNTRY, Dataset
from chokepoint.sources.raw import filter_feeds, read_table

# Overrides for display names that differ from the title-cased slug.
COMMODITY_ALIASES = {
    "Lpg": "LPG",
    "Crb": "CRB Index",
    "Rapeseed Oil": "Rapeseed",
    "Brent Crude Oil": "Brent",
}
DIGITAL_ALIASES = {"Lpg": "LPG"}

# Freight index display names, keyed by slug. The forecast sheets use the same names.
INDEX_NAMES = {
    "baltic": "Baltic Dry",
    "containerized-freight-index": "Containerized Freight Index",
    "crb": "CRB Index",
}

COMMODITY_NOTE_DATE = dates.DatePattern("dd/MM/yyyy", trimmed=True)
DIGITAL_NOTE_DATES = (
    dates.YEAR_FIRST_TRIMMED,
    dates.DAY_FIRST,
    dates.MONTH_FIRST,
    dates.DAY_FIRST_DATETIME,
    dates.YEAR_FIRST_DATETIME,
)

_SUMMARY_COLUMNS = "forecast_extracted date, commodity string, reason_type string, summaries string, countries string"

COMMODITY_SUMMARIES = Dataset(
    "commodity_summaries", _SUMMARY_COLUMNS, roles={"countries": COUNTRY}
)
DIGITAL_SUMMARIES = Dataset(
    "digital_summaries", _SUMMARY_COLUMNS, roles={"countries": COUNTRY}
)
AGRI_OUTLOOK = Dataset(
    "agri_outlook",
    "countries string, change_type string, outlook string, report_date string, commodity string, date date",
    roles={"countries": COUNTRY},
)
FREIGHT_SUMMARIES = Dataset(
    "freight_summaries",
    """forecast_extracted string, commodities string, summaries string, prompts string, model_answer string,
    reason_type string, reasons string, countries string, source string, index_name string""",
)
FREIGHT_OUTLOOK = Dataset(
    "freight_outlook",
    """symbol string, name string, date string, last double, unit string, url string, importance bigint,
    forecast1 double, forecastdate1 string, forecast2 double, forecastdate2 string,
    forecast3 double, forecastdate3 string, forecast4 double, forecastdate4 string,
    forecast1_perc_change double, forecast2_perc_change double,
    forecast3_perc_change double, forecast4_perc_change double,
    forecast_extracted date, commodities string, summaries string, prompts string, model_answer string,
    index_name string""",
)


def get_commodity_notes(market_notes_df: DataFrame) -> DataFrame:
    """Return commodity notes with a non-null opinion and a well-formed date, even if not a valid calendar date."""
    is_valid = col("opinion").isNotNull() & COMMODITY_NOTE_DATE.fits(col("date"))
    notes_df = filter_feeds(market_notes_df, "commodity").filter(is_valid)
    column_mapping = {"forecast_extracted": "date", "summaries": "opinion"}
    typed_df = conform_to_schema(
        notes_df, _SUMMARY_COLUMNS, column_mapping, dates=[COMMODITY_NOTE_DATE]
    )
    return canonicalize_names(typed_df, "commodity", COMMODITY_ALIASES)


def get_digital_notes(market_notes_df: DataFrame) -> DataFrame:
    """Return all digital-metal notes. Date formats vary, and ambiguous dates are parsed day-first."""
    column_mapping = {"forecast_extracted": "date", "summaries": "reasons"}
    typed_df = conform_to_schema(
        filter_feeds(market_notes_df, "digital"),
        _SUMMARY_COLUMNS,
        column_mapping,
        dates=DIGITAL_NOTE_DATES,
    )
    return canonicalize_names(typed_df, "commodity", DIGITAL_ALIASES)


def get_agri_notes(market_notes_df: DataFrame) -> DataFrame:
    """Return all agricultural notes with both the raw and the parsed report date."""
    return conform_to_schema(
        filter_feeds(market_notes_df, "agri"),
        AGRI_OUTLOOK.columns,
        {"report_date": "date"},
        dates=[dates.DAY_FIRST],
    )


def get_freight_notes(market_notes_df: DataFrame) -> DataFrame:
    """Return all freight notes with their index display name."""
    notes_df = filter_feeds(market_notes_df, "freight").withColumn(
        "index_name", apply_aliases(col("commodity"), INDEX_NAMES)
    )
    return conform_to_schema(
        notes_df,
        FREIGHT_SUMMARIES.columns,
        {"forecast_extracted": "date", "commodities": "commodity"},
    )


def join_forecasts_with_summaries(
    forecast_sheets_df: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Full outer join freight forecast sheets with freight summaries on index name."""
    notes_df = summaries.select(
        "forecast_extracted",
        "commodities",
        "summaries",
        "prompts",
        "model_answer",
        "index_name",
    )
    notes_df = parse_dates(notes_df, "forecast_extracted", [dates.YEAR_FIRST_PADDED])
    return pair_feeds(
        filter_feeds(forecast_sheets_df, "freight").drop("feed"),
        notes_df,
        "name",
        "index_name",
    )


def commodity_summaries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the commodity commentary with parsed dates and the dashboard's commodity names."""
    return COMMODITY_SUMMARIES.publish(
        get_commodity_notes(read_table(spark, input_dir, "market_notes")), output_dir
    )


def digital_summaries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the digital-metal commentary with parsed dates and the dashboard's commodity names."""
    return DIGITAL_SUMMARIES.publish(
        get_digital_notes(read_table(spark, input_dir, "market_notes")), output_dir
    )


def agri_outlook(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the agricultural outlook notes with a parsed report date."""
    return AGRI_OUTLOOK.publish(
        get_agri_notes(read_table(spark, input_dir, "market_notes")), output_dir
    )


def freight_summaries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the freight commentary with index display names."""
    return FREIGHT_SUMMARIES.publish(
        get_freight_notes(read_table(spark, input_dir, "market_notes")), output_dir
    )


def freight_outlook(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Publish the freight forecasts joined with the commentary for the same index."""
    summaries = summaries or get_freight_notes(
        read_table(spark, input_dir, "market_notes")
    )
    outlook_df = join_forecasts_with_summaries(
        read_table(spark, input_dir, "forecast_sheets"), summaries
    )
    return FREIGHT_OUTLOOK.publish(outlook_df, output_dir)

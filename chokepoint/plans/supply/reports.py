"""Shared parsing helpers and constants for the oil and industrial feeds."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc

from chokepoint.functions.dates import (
    DAY_FIRST,
    MONTH_FIRST,
    YEAR_FIRST,
    YEAR_FIRST_TRIMMED,
    YEAR_MONTH,
    parse_date,
)
from chokepoint.functions.names import apply_aliases
from chokepoint.functions.numbers import read_number
from chokepoint.operators.cleaning import with_non_null_column, parse_dates
from chokepoint.sources.raw import filter_feeds

# Reports dated before this are too old to be scored.
DEFAULT_START_DATE = date(2024, 1, 1)

INDUSTRIAL_COMMODITIES = {"Cement Production": "Cement", "Steel Production": "Steel"}

# Oil feed codes: the crude product code and the flow codes used in the supply balance.
CRUDE = "CRUDEOIL"
WELL_OUTPUT = "INDPROD"
REFINERY_OUTPUT = "REFGROUT"
IMPORTS = "TOTIMPSB"
STOCK_CHANGE = "STOCKCH"
OTHER_SOURCES = "OSOURCES"
DEMAND = "TOTDEMO"

# Code and description of the oil reporting unit.
OIL_UNIT = "KBD"
OIL_UNIT_NAME = "Thousand Barrels per day"

# Percent changes beyond these thresholds come from a near-zero base or a unit change, and are set to null.
AGRI_CHANGE_CAP = 10_000
CHANGE_CAP = 1_000


def parse_observed_values(reports_df: DataFrame) -> DataFrame:
    """Parse `obs_value` of oil or industrial reports into a numeric `value`, dropping unparseable rows."""
    return with_non_null_column(reports_df, "value", read_number(col("obs_value")))


def get_oil_flows(supply_reports: DataFrame) -> DataFrame:
    """Return oil reports measured in thousand barrels per day that have a valid `value` and `report_date`."""
    reports_df = parse_observed_values(
        filter_feeds(supply_reports, "oil").filter(col("unit_measure") == OIL_UNIT)
    )
    return parse_dates(
        reports_df,
        "date",
        [YEAR_MONTH, DAY_FIRST, YEAR_FIRST, MONTH_FIRST],
        "report_date",
        required=True,
    )


def get_industrial_production(supply_reports: DataFrame) -> DataFrame:
    """Cement and steel production with a `value`, its `sub_commodity` and, as `report_date`, its month or null."""
    reports_df = parse_observed_values(
        filter_feeds(supply_reports, "industrial").filter(
            col("category").isin(*INDUSTRIAL_COMMODITIES)
        )
    )
    report_month = trunc(
        parse_date(col("date"), DAY_FIRST, YEAR_FIRST_TRIMMED), "month"
    )
    sub_commodity = apply_aliases(col("category"), INDUSTRIAL_COMMODITIES)
    return reports_df.withColumns(
        {"sub_commodity": sub_commodity, "report_date": report_month}
    )

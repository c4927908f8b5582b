"""Parsing and enrichment of customs line items: month, quantity, commodity and country."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from chokepoint.functions.dates import month_start
from chokepoint.functions.numbers import is_integer, read_number
from chokepoint.operators.cleaning import with_non_null_column
from chokepoint.operators.lookups import get_code_map, map_codes, get_distinct_values

# Code map used by the scores to look up commodities from eight-digit goods codes.
GOODS_MAP = "hs8"


def line_month() -> Column:
    """Parse the `year` and `month` strings into the first day of the month, or null if they are invalid."""
    year, month = col("year"), col("month")
    return when(
        is_integer(year) & is_integer(month),
        month_start(year.try_cast("int"), month.try_cast("int")),
    )


def line_quantity() -> Column:
    """Parse a line's quantity as a number in its declared unit."""
    return read_number(col("quantity"))


def get_dated_lines(customs_lines_df: DataFrame) -> DataFrame:
    """Return lines with a valid year and month, adding the first day of the month as `report_date`."""
    return with_non_null_column(customs_lines_df, "report_date", line_month())


def year_and_month() -> list[Column]:
    """Extract `year` and `month` from `report_date` as bigint columns."""
    return [
        expr("bigint(year(report_date)) AS year"),
        expr("bigint(month(report_date)) AS month"),
    ]


def with_commodity(
    lines_df: DataFrame, code_maps_df: DataFrame, goods_map: str = GOODS_MAP
) -> DataFrame:
    """Add `commodity`, looked up by category with a fallback to the raw goods code, or null if neither matches.

    Codes are never padded, because a seven-digit code and its padded form can identify different goods.
    """
    categorized_df = map_codes(
        lines_df, col("category"), get_code_map(code_maps_df, "category"), "commodity"
    )
    goods_lookup_df = get_code_map(code_maps_df, goods_map)
    return map_codes(
        categorized_df,
        col("customsitem_8_digits"),
        goods_lookup_df,
        "commodity",
        override=col("commodity"),
    )


def with_country(lines_df: DataFrame, code_maps_df: DataFrame) -> DataFrame:
    """Add the origin's name as `country`, falling back to the country code if it is unmapped."""
    origin = col("origin_country")
    return map_codes(
        lines_df,
        origin,
        get_code_map(code_maps_df, "country"),
        "country",
        default=origin,
    )


def get_positive_imports(
    customs_lines_df: DataFrame, code_maps_df: DataFrame
) -> DataFrame:
    """Return lines with a valid `report_date`, a mapped `commodity` and a positive `quantity`."""
    mapped_df = with_commodity(get_dated_lines(customs_lines_df), code_maps_df).filter(
        "commodity IS NOT NULL"
    )
    return with_non_null_column(mapped_df, "quantity", line_quantity()).filter(
        "quantity > 0"
    )


def get_tracked_commodities(code_maps_df: DataFrame) -> DataFrame:
    """Return every distinct `commodity` that a line can be mapped to."""
    mappings_df = get_code_map(code_maps_df, "category").union(
        get_code_map(code_maps_df, GOODS_MAP)
    )
    return get_distinct_values(mappings_df.select("label"), "commodity")


def aggregate_monthly_quantities(
    customs_lines_df: DataFrame, code_maps_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum `quantity` by commodity, month and any `extra_keys`.

    Unmapped lines are kept with a null commodity so that their months still appear in the result.
    """
    lines_df = with_commodity(get_dated_lines(customs_lines_df), code_maps_df)
    return lines_df.groupBy(*extra_keys, "commodity", "report_date").agg(
        F.sum(line_quantity()).alias("quantity")
    )

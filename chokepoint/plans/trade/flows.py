"""Filter export records to bilateral trade flows and map them to commodities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chokepoint.functions.names import zero_pad
from chokepoint.functions.numbers import is_finite_positive
from chokepoint.operators.lookups import get_code_map, map_codes

# Fallback commodity for codes missing from the hs6 map, used in tables that retain unmapped rows.
OTHER = "Other"

LANE_KEY = ("reportercode", "partnercode", "cmdcode")


def filter_bilateral_flows(trade_exports: DataFrame) -> DataFrame:
    """Drop aggregate rows (a reporter's total across all partners) to avoid double counting."""
    return trade_exports.filter("isaggregate IS NOT TRUE")


def get_numeric_hs6_map(code_maps: DataFrame, pad_codes: bool = True) -> DataFrame:
    """Return the small hs6 map with codes cast to bigint, to avoid casting every export row's code to a string.

    The feed stores codes as numbers, so codes with a leading zero match only when `pad_codes` is set.
    """
    numeric_code = col("code").try_cast("bigint")
    formatted_code = (
        zero_pad(numeric_code, 6) if pad_codes else numeric_code.cast("string")
    )
    return (
        get_code_map(code_maps, "hs6")
        .filter(col("code") == formatted_code)
        .withColumn("code", numeric_code)
    )


def with_commodity(
    exports_df: DataFrame,
    code_maps: DataFrame,
    default: str | None = None,
    pad_codes: bool = True,
) -> DataFrame:
    """Add `commodity` from `cmdcode` via `get_numeric_hs6_map`. Unmapped rows get `default`, or are dropped if it is None."""
    hs6_map_df = get_numeric_hs6_map(code_maps, pad_codes)
    if default is None:
        return map_codes(exports_df, col("cmdcode"), hs6_map_df, "commodity").filter(
            "commodity IS NOT NULL"
        )
    return map_codes(
        exports_df, col("cmdcode"), hs6_map_df, "commodity", default=lit(default)
    )


def get_shipments(trade_exports: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Return bilateral flows with a non-null reporter, a positive net weight and a mapped `commodity`."""
    valid_df = filter_bilateral_flows(trade_exports).filter(
        col("reportercode").isNotNull() & is_finite_positive("netwgt")
    )
    return with_commodity(valid_df, code_maps)


def with_unit_value(exports_df: DataFrame) -> DataFrame:
    """Filter to rows with a non-null year and positive weight and value, then add `unit_value` (value per kilogram)."""
    valid_df = exports_df.filter(
        col("refyear").isNotNull()
        & is_finite_positive("netwgt")
        & is_finite_positive("primaryvalue")
    )
    return valid_df.withColumn("unit_value", col("primaryvalue") / col("netwgt"))

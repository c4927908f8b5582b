"""Strict validation of the freight feeds, reporting the values that lenient parsing converts to null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, create_map, explode, lit, split, when

from chokepoint.functions.dates import DAY_FIRST
from chokepoint.functions.numbers import read_number
from chokepoint.plans.freight.quotes import TANKER_NAMES, freight_bars
from chokepoint.plans.prices.bars import BAR_COLUMNS, PRICE_COLUMNS
from chokepoint.sources.datasets import Dataset
from chokepoint.sources.raw import read_table
from chokepoint.sources.schemas import RAW_SCHEMAS
from chokepoint.sources.stored import resolve_output_dir

ACCEPTED_QUOTES = Dataset("accepted_freight_quotes", BAR_COLUMNS)
REJECTED_QUOTES = Dataset(
    "freight_quote_quarantine", f"{RAW_SCHEMAS['freight_quotes']}, unreadable string"
)


class UnparseableQuotesError(ValueError):
    """Raised when strict validation finds a freight quote that cannot be parsed."""


def flag_unparseable_fields(freight_quotes: DataFrame) -> DataFrame:
    """Add `unreadable`, a comma-separated list of the fields that fail to parse. Null inputs are not errors."""
    is_tanker = col("feed").isin(*TANKER_NAMES)
    is_index = col("feed") == "index"
    failure_conditions = {
        "date": DAY_FIRST.read(col("date")).isNull(),
        "price": is_tanker & read_number(col("price")).isNull(),
        **{
            price_col: is_index & read_number(col(price_col), ",").isNull()
            for price_col in PRICE_COLUMNS
        },
    }
    failed_fields = [
        when(col(name).isNotNull() & failed, name)
        for name, failed in failure_conditions.items()
    ]
    return freight_quotes.withColumn("unreadable", concat_ws(",", *failed_fields))


def explode_parse_errors(rejected_quotes: DataFrame) -> DataFrame:
    """Return one row per unparseable field of each rejected quote, with its raw value."""
    raw_values = create_map(
        *(
            expr
            for name in ("date", "price", *PRICE_COLUMNS)
            for expr in (lit(name), col(name))
        )
    )
    parse_errors = rejected_quotes.withColumn(
        "field_name", explode(split("unreadable", ","))
    )
    raw_value = raw_values[col("field_name")].alias("raw_value")
    return parse_errors.select(
        "feed", "symbol", "date", "loaded_at", "field_name", raw_value
    )


def freight_quote_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write valid freight quotes as typed rows, quarantine invalid ones in raw form, and return the parse errors.

    If `strict`, any parse error fails the job: the quarantine is written, but the accepted table is left unchanged.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    quotes = flag_unparseable_fields(read_table(spark, input_dir, "freight_quotes"))
    parse_errors = explode_parse_errors(
        REJECTED_QUOTES.publish(quotes.filter("unreadable != ''"), resolved_dir)
    )
    if strict and (error := parse_errors.first()):
        raise UnparseableQuotesError(
            f"unreadable {error.field_name} {error.raw_value!r}; see {REJECTED_QUOTES.name}"
        )
    ACCEPTED_QUOTES.publish(
        freight_bars(quotes.filter("unreadable = ''")), resolved_dir
    )
    return parse_errors

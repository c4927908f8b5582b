"""Date parsing helpers. Parsing returns null unless a pattern matches the entire string and the date is valid."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    lit,
    make_date,
    pmod,
    regexp_extract,
    trim,
    try_add,
    try_multiply,
    try_to_date,
    when,
)

# Regex for the digits accepted by each datetime pattern field.
_FIELD_REGEXES = {
    "yyyy": r"\d{4}",
    **dict.fromkeys(["MM", "dd", "HH", "mm", "ss"], r"\d\d"),
    **dict.fromkeys(["M", "d", "H", "m", "s"], r"\d\d?"),
}

# Matches an ISO 8601 timestamp and captures the local date and time without the zone offset.
_ISO_TIMESTAMP = (
    r"^((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)


@dataclass(frozen=True)
class DatePattern:
    """A numeric Spark datetime pattern. If `trimmed` is set, leading and trailing spaces are ignored."""

    layout: str
    trimmed: bool = False

    def fits(self, text: Column) -> Column:
        """Check whether the string matches this format, without validating the date."""
        return text.rlike(self._shape(_FIELD_REGEXES))

    def read(self, text: Column) -> Column:
        """Parse the string as a date. Checking the format first avoids a parser exception for each mismatch."""
        # Spark accepts year zero, but feeds use it as a placeholder for "unknown".
        matches_format = text.rlike(
            self._shape(_FIELD_REGEXES | {"yyyy": r"(?!0000)\d{4}"})
        )
        return when(
            matches_format,
            try_to_date(trim(text) if self.trimmed else text, self.layout),
        )

    def _shape(self, field_regexes: dict[str, str]) -> str:
        regex = re.sub(
            r"([A-Za-z])\1*",
            lambda field: field_regexes[field.group()],
            re.escape(self.layout),
        )
        return rf"^ *{regex} *\z" if self.trimmed else rf"^{regex}\z"


DAY_FIRST = DatePattern("d/M/yyyy")
DAY_FIRST_PADDED = DatePattern("dd/MM/yyyy")
DAY_FIRST_DATETIME = DatePattern("d/M/yyyy H:m:s")
MONTH_FIRST = DatePattern("M/d/yyyy")
YEAR_FIRST = DatePattern("yyyy-M-d")
YEAR_FIRST_PADDED = DatePattern("yyyy-MM-dd")
YEAR_FIRST_DATETIME = DatePattern("yyyy-M-d H:m:s")
YEAR_FIRST_TRIMMED = DatePattern("yyyy-M-d", trimmed=True)
YEAR_MONTH = DatePattern("yyyy-M")
COMPACT_MONTH = DatePattern("yyyyMM")
COMPACT_DATE = DatePattern("yyyyMMdd")


def parse_date(text: Column, *patterns: DatePattern) -> Column:
    """Parse a date using the first pattern that succeeds."""
    return coalesce(*(pattern.read(text) for pattern in patterns))


def parse_timestamp(text: Column, *patterns: DatePattern) -> Column:
    """Parse an ISO 8601 timestamp, dropping its zone. Fall back to midnight on the date parsed by `patterns`."""
    local_datetime = when(
        text.rlike(_ISO_TIMESTAMP), regexp_extract(text, _ISO_TIMESTAMP, 1)
    )
    fallbacks = (pattern.read(text).cast("timestamp_ntz") for pattern in patterns)
    return coalesce(local_datetime.try_cast("timestamp_ntz"), *fallbacks)


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if the year is outside 1-9999 or the month is outside 1-12."""
    is_valid = year.between(1, 9999) & month.between(1, 12)
    return when(is_valid, make_date(year.cast("int"), month.cast("int"), lit(1)))


def quarter_key(year: Column, month: Column) -> Column:
    """Return year * 10 + quarter (e.g. 20243), or null on overflow or if the month is outside 1-12."""
    return when(
        month.between(1, 12),
        try_add(try_multiply(year.cast("bigint"), lit(10)), ceil(month / 3)),
    )


def previous_quarter(quarter: Column) -> Column:
    """Return the previous quarter's key, handling year boundaries."""
    return quarter - when(pmod(quarter, 10) == 1, 7).otherwise(1)
